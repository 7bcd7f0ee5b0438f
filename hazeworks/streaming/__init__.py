"""Structured Streaming versions of the jobs, for processing data as it arrives.

Every job takes a streaming DataFrame and a `StreamOutput`, and returns its running queries. When
restarted with the same output, a job resumes from its checkpoint with exactly-once semantics.
"""
