"""Structured Streaming versions of the reports.

Each job reads a folder of Parquet files as a stream, keeps its progress and
aggregation state in a checkpoint folder, and writes its result so that a
stop and restart at any point neither loses nor double-counts a record.
``available_now=True`` processes what is there and stops, which suits
scheduled runs; ``False`` keeps the query running.  ``state_partitions``
sets the number of state partitions for a job's first start (see
:func:`tallyhouse.streaming.sources.stream_session`).
"""
