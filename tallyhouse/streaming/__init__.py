"""Streaming jobs that update tables incrementally.

Rows may arrive weeks late and must still be included, so a watermark could never evict state.
State is therefore stored in partitioned tables rather than on executors, and each micro-batch reads
and rewrites only the affected partitions. Results do not depend on batch size or arrival order.
"""
