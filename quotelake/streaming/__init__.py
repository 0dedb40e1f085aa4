"""Structured Streaming jobs that update tables incrementally.

Data can arrive arbitrarily late: a backfill can deliver a bar from any year. Without a watermark,
Spark could never evict entries from its state store, so each job keeps its state in its output
table and merges every micro-batch into only the affected date partitions. Merges are idempotent,
which together with checkpointing lets a job resume after being interrupted at any point.
"""
