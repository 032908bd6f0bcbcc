"""amity: friendship-graph and business-review analytics on Apache Spark.

Jobs are DataFrame-in, DataFrame-out functions built from Spark's built-in
expressions, so Catalyst can push filters into the scans, prune columns and
pick join strategies.  Iterative, model-fitting and streaming jobs run their
rounds when called and return the resulting table.  Sub-packages:

* ``functions``  column expressions (id tokens, ratings, delimited fields)
* ``sources``    readers for parquet tables and the original text layouts
* ``sinks``      tab-separated reports and keyed tables
* ``operators``  reusable table operations (top-k, pair keys, joins)
* ``plans``      the analyses themselves
* ``streaming``  Structured Streaming versions of the review and graph jobs
* ``jobs``       every job bound to a folder of tables (``python -m amity``)
"""

__version__ = "0.1.0"
