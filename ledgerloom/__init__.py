"""ledgerloom: Spark DataFrame operators and pipelines that turn an acquired
company's raw CSV extracts into a reporting-ready monthly star schema.

Subpackages:

* ``functions``  -- column expressions (text, number and date cleaning).
* ``operators``  -- DataFrame operators (validation, dedup, keys, joins, upserts).
* ``sources``    -- readers and writers (tables, landing CSV text, warehouse layers).
* ``plans``      -- the bronze/silver/gold pipelines and the reports built on them.
* ``streaming``  -- file-stream ingestion of landing files and incremental refresh.
* ``jobs``       -- ready-to-run jobs of ``(spark, source_dir)`` over a folder of tables.
"""

__version__ = "0.1.0"
