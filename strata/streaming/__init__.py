"""Streaming jobs: Silver tables and daily totals kept current as lines arrive.

Structured Streaming tracks which input has been processed (the query's
checkpoint).  Each micro-batch is merged into a Parquet table partitioned by a
merge key, rewriting only the partitions the batch touches.  A merge is a pure
function of the stored rows and the batch, so a batch replayed after a failure
leaves the table as it was, and a restarted query neither loses nor repeats
lines.
"""

# Size of the files that one micro-batch takes, unless a single file is larger.
BATCH_BYTES = 1 << 30
