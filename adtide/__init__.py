"""adtide: mobile ad-log analytics on Spark.

Ingests raw bidding logs into typed Parquet, reports funnel and spend KPIs,
tags events, builds business-area lookups from geocoder responses, links
device identifiers into unified identities and keeps weighted tag profiles.
Every job is a DataFrame transformation; see the subpackages:

- ``functions``: column expressions (blank test, lenient numbers, geohash, time).
- ``sources``: readers and writers (raw log, dictionaries, reports, stores).
- ``operators``: DataFrame-to-DataFrame jobs (reports, tags, geo, identity, ...).
- ``plans``: ready-made jobs over a folder of tables, one function per job.
- ``streaming``: the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
