"""Streaming queries that incrementally update stored tables.

Late rows are not dropped unless a stream is given a ``max_lateness``. Results that grow over
time are stored in Parquet, and each micro-batch rewrites only the affected rows. Spark's state
store holds the data needed to match later rows, and a watermark evicts it when lateness is
bounded.
"""
