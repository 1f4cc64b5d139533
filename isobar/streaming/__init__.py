"""Structured Streaming over delivered files: enrich, daily means, hottest day, alerts and verdicts.

Files are read with the file stream source, one file per micro-batch, and each
batch is handled by ``foreachBatch`` writing idempotently: a replayed batch
rebuilds exactly the partitions it wrote before. Together with the query's
checkpoint, a restart neither loses nor repeats input.
"""
