"""courtside: a star-schema warehouse for a basketball scoreboard, built on Spark.

The library turns seven transactional source tables and their change feed into
a type-1 star schema (teams, players, matches, venues, a sparse time dimension
and two fact tables), keeps it current by incremental batch loads or by a
Structured Streaming replication of the change feed, checks it, reconciles it
with the source and serves the scoreboard's reports.  Every step is a
DataFrame plan; storage is Parquet.
"""

__version__ = "0.1.0"
