"""Structured Streaming ingestion of landing files.

Every stream writes through foreachBatch into folders partitioned by the micro-batch
id. Spark replays a micro-batch with the same id and the same files after a restart,
and each write replaces exactly that batch's partition, so a replay never duplicates
rows; state read by a batch (files already processed, order numbers already seen) is
read from the partitions of earlier batches only.
"""

# Landing files keep the time stamps of where they come from. Spark skips files much older
# than the newest one it has seen, so the age it allows is set beyond any backfill.
ANY_AGE = "36500d"
