"""Structured Streaming jobs.

Each job keeps its checkpoint and output table in its own directory, exposes `start` to run the
query and `read` to load the table, and restarts with exactly-once guarantees. Stays can end months
after admission, so no job uses a watermark and late data is never dropped. State therefore grows
with the number of keys, which is why `bedspan.session` configures the on-disk RocksDB state store.
"""
