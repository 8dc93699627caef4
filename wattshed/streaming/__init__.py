"""Structured Streaming jobs that incrementally update stored results.

Bills and readings can arrive months late and must still be counted, so no watermark could safely evict
their state. Unbounded state is therefore kept in partitioned tables, and each batch reads only the
affected partitions. Spark's state store holds only state that is bounded by the number of meters.
Batches are idempotent, which together with Spark's offset tracking gives exactly-once results.
"""
