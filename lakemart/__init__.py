"""lakemart: Spark-native bronze/silver/gold marts built from raw public-API payloads.

Subpackages:

* ``functions``  - scalar ``Column`` expressions (text cleaning, parsing, hashing, calendars)
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (dedupe, change capture, quality)
* ``sources``    - reading tables, landed files, landed API pages, in-executor fetching
* ``sinks``      - write modes: overwrite, append, upsert, slice replace, control state
* ``streaming``  - append-only Structured Streaming refresh of cleaned tables
* ``plans``      - the five domain marts, their analytical queries and their jobs
"""

__all__ = ["functions", "operators", "sources", "sinks", "streaming", "plans"]
