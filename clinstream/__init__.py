"""clinstream: HL7 v2 clinical message processing on Apache Spark.

Every job is a plain DataFrame-to-DataFrame function built from Spark's own
column functions, so the same code serves batch reads, Structured Streaming
micro-batches and SQL views.

Subpackages
-----------
functions   column expressions (HL7 parsing, text cleaning, topic labels)
sources     readers and writers (message files, the message bus, the code
            dictionary CSV, the stored segment table, keyed upsert tables)
operators   table jobs (message structuring, bus decoding, event tables,
            profiles, text preparation, topic modelling, recommendations)
plans       multi-step batch jobs (bulk loads, compaction, model pipelines)
streaming   Structured Streaming ingest, quarantine and publishing jobs
"""

__version__ = "0.1.0"
