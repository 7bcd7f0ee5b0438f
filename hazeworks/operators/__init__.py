"""DataFrame operators that Spark does not provide, composed from its built-in ones.

Each is designed to handle data skew, so a hot key is still distributed across many tasks.
"""
