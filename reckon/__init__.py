"""reckon: reconciliation, word counting and routing jobs for event feeds on Spark.

The package is organised by role:

* ``reckon.sources``   -- reading tables, text files and headerless CSV feeds.
* ``reckon.functions`` -- column expressions (tokenizer, time arithmetic, record rendering).
* ``reckon.operators`` -- DataFrame-to-DataFrame operators (reconcile, routing, counts, profiles).
* ``reckon.plans``     -- whole jobs taking ``(spark, tables_dir)`` and returning a DataFrame.
* ``reckon.streaming`` -- the same jobs as Structured Streaming queries.
"""

__version__ = "0.1.0"
