"""Structured Streaming jobs over arriving feed files.

Each job reads a folder of parquet files as a stream, keeps its state in
Spark's state store or in an epoch-keyed sink, and can be stopped and
restarted at any time: the stream's checkpoint resumes from the last
committed offsets and the sink skips epochs it already published.
"""
