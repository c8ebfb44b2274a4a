"""dockwright: a daily bike-share warehouse load and its table audits, on Apache Spark.

Subpackages:

* ``sources``: reading and writing tables (Parquet, CSV, JDBC) and the
  warehouse's write patterns (overwrite, append, day partitions, snapshots).
* ``functions``: column helpers (UTC days of instants, key-name tests, text
  normalisation).
* ``operators``: the models, gates and audits as DataFrame functions.
* ``plans``: end-to-end loads (one day, a backfill, the mart refresh).
* ``streaming``: Structured Streaming versions of the landing and fact jobs.
* ``jobs``: ready-to-run jobs over a folder of source tables.
"""

__version__ = "0.1.0"
