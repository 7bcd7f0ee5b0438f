"""Jobs and reports, with one package per subject area.

In each package, `queries` has one function of (spark, data_dir) per result, `sql/` contains the
equivalent plain SQL, and the other modules implement the logic as DataFrame transformations.
"""
