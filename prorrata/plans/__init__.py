"""Job entry points: each takes a SparkSession and a data directory, and returns a DataFrame.

A job opens the source tables, applies its parameters and delegates to the implementing package.
Jobs that write take an `output_dir`, which defaults to a new directory under the session's
checkpoint directory and is suitable for trial runs. Run any job with ``python -m prorrata``.
"""
