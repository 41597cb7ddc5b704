"""tierlake: analytics across a keyed hot store and a Parquet lake, on Spark.

Recent rows live in a keyed operational store (the hot tier); history lives in
Parquet (the lake). The package reads both tiers as DataFrames, types the
all-string lake exports, joins and unions the tiers while their schemas drift,
writes reports and archives, and manages the data's lifecycle (day offloads,
time-to-live expiry, time-window compaction, keyed upserts), all with Spark's
public DataFrame, SQL and Structured Streaming APIs.

Subpackages:

- ``sources``: reading stores, files and views.
- ``sinks``: writing Parquet and JSON Lines datasets.
- ``functions``: column expressions (text parsing, expiry).
- ``operators``: DataFrame-to-DataFrame building blocks (joins, unions,
  dedupe, upserts, ordering, graph components, profiles).
- ``plans``: ready-made jobs over the shop's tables, one function per job.
- ``streaming``: Structured Streaming jobs with checkpointed progress.
"""

__version__ = "0.1.0"
