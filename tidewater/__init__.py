"""tidewater: change-data-capture and agency-feed processing on Apache Spark.

The library turns database change envelopes, raw broker message frames and
bronze JSON change files into queryable tables. Every transform is a plain
``DataFrame -> DataFrame`` function that works in batch and in Structured
Streaming; only ``sources`` and ``sinks`` know about storage formats.

Packages:

- ``sources``   readers for change tables, message frames, schema registries,
                bronze JSON files and JDBC snapshots.
- ``functions`` column expressions: topic routing, wire-type conversions,
                variable-scale decimals, JSON payloads.
- ``operators`` DataFrame operators: envelope flattening, latest-per-key
                merges, frame decoding, feed normalisation, blocked prefix
                scans, top-k, as-of joins, connected components.
- ``sinks``     catalog tables with idempotent batch commits, schema evolution
                and topic-partitioned message folders.
- ``streaming`` Structured Streaming jobs built from the operators above.
- ``plans``     the named jobs and reports, each a function of
                ``(spark, data_dir)`` returning a DataFrame.
"""

__version__ = "0.1.0"
