"""Rivulet: clickstream ingestion and analytics on Apache Spark.

The package turns an archive (or live stream) of Kafka-shaped clickstream
messages into ten day-partitioned event tables and the reports built on
them.  Everything is expressed as DataFrame transformations so the same code
serves batch backfills and Structured Streaming.

Layout:

* ``sources``   -- reading the message archive, offset ledgers, resume points
* ``functions`` -- column-level building blocks (envelope framing, URL rules,
  tag lookups, keyword normalisation)
* ``operators`` -- DataFrame-level building blocks (decode, table projection,
  sinks, sessionisation, graph algorithms, sketches, models)
* ``plans``     -- named jobs: ingestion, backfill and the reports
* ``streaming`` -- long-running Structured Streaming applications
"""
