"""talentlake: a Spark-native data lake for technology job-market data.

Raw job-board pages, code-search pages, a developer survey and a public event
feed are turned into bronze, silver and gold tables, a star schema with dense
surrogate keys and integrity checks, running event counts over a stream, and a
set of ranking and listing queries.  Every step is a function over Spark
DataFrames, so it runs unchanged from a laptop to a large cluster.

Sub-packages:

* ``functions``  column expressions (text, numbers, timestamps, JSON)
* ``sources``    file, table-store and JDBC readers and writers
* ``operators``  cleaning, aggregation, keys, warehouse and serving operators
* ``streaming``  event parsing, stateful counts and idempotent stream sinks
* ``plans``      the stage jobs that chain operators over a lake layout
"""

__version__ = "0.1.0"
