"""caisse: point-of-sale analytics on Spark.

Sale messages from a topic are decoded into a raw (bronze) table, cleaned into
a sales (silver) table, and summarised into the aggregates a sales dashboard
reads. Everything is written with the DataFrame API so Catalyst plans it and
the work spreads over the cluster.

Sub-packages:

* ``functions``  - column expressions (money, event-time parsing, JSON keys)
* ``sources``    - reading and writing the topic and the tables
* ``operators``  - DataFrame -> DataFrame transformations and reports
* ``plans``      - end-to-end batch jobs that read, write and verify tables
* ``streaming``  - Structured Streaming versions of ingest and aggregates
"""

__version__ = "0.1.0"
