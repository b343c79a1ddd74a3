"""Models trained on the accounting tables. Training is deterministic regardless of partitioning.

For iterative algorithms, Spark first aggregates the tables into a weighted summary of bounded size,
so the cost of fitting is independent of data volume. Scoring then runs over all rows.
"""
