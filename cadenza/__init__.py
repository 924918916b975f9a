"""cadenza: turn a music service's raw listening logs and song catalogue into query-ready tables.

The library stages JSON and CSV inputs, matches plays to the catalogue, builds star schemas under
four load profiles (row-wise, warehouse, lake and staged), writes partitioned and key-sliced
Parquet tables, loads new log files incrementally with Structured Streaming and audits data
quality. Everything is expressed with DataFrame and Spark SQL operations so Catalyst plans it.

Subpackages: ``sources`` (readers), ``operators`` (row and table operators), ``functions``
(column expressions), ``plans`` (dimensions, facts, serving tables, quality, whole jobs),
``sinks`` (writers and table loads) and ``streaming`` (the incremental load).
"""

__version__ = "0.1.0"
