"""Structured Streaming jobs that incrementally update stored tables as files arrive.

Records can arrive months late and must still be counted, so there are no watermarks. Append-only jobs keep
their state in Spark's RocksDB state store and write to the file sink. Jobs that update rows pre-aggregate
each micro-batch and merge it into a stored table. Both provide exactly-once semantics.
"""
