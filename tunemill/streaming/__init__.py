"""Tables maintained incrementally with Structured Streaming.

Plays can arrive weeks late and timestamps can be off by decades, so no job uses a watermark, which
would drop rows. State that grows over time is persisted in tables partitioned by day, month or key
bucket. A micro-batch reads only the partitions its rows can affect, and compacts only those it
writes to. The track totals and trend ranking, which no batch reads, each use a single partition.
"""
