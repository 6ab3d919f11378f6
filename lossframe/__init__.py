"""lossframe: claims reserving, policy feeds and quote reporting on Apache Spark.

Every job is a chain of DataFrame functions built from native Spark expressions, so Catalyst
can push filters into the Parquet scans, prune columns and plan the joins.  Sub-packages:

* ``sources``   - typed table readers and the file sinks used by the feeds and extracts.
* ``functions`` - Column-level building blocks (key padding, signed amounts, dates, thresholds).
* ``operators`` - reusable DataFrame operators (snapshots, ledger windows, joins, rules).
* ``plans``     - the end-to-end jobs, each taking ``(spark, data_dir, **params)``.
* ``streaming`` - incremental and Structured Streaming versions of the ledger and quote jobs.

``python -m lossframe`` runs any job from the command line and writes its result.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
