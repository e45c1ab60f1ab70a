"""comptoir: retail sales analytics on Spark.

The library turns a shop chain's sales, shopper register, product catalogue,
refunds and raw sales-file feed into reports, audits and models. Every job is
a lazy Spark DataFrame plan built from Spark's own operators, so it runs the
same way on a laptop and on a cluster.

Layout:

* ``comptoir.tables``     declared schemas and loaders of the five input tables
* ``comptoir.sources``    the raw CSV feed: strict, lenient and fail-fast parsing
* ``comptoir.functions``  column expressions (money, text, parsing)
* ``comptoir.operators``  reusable DataFrame operators (joins, ranking,
                          running totals, reshaping, de-duplication, audits)
* ``comptoir.plans``      the jobs themselves, each ``job(spark, data_dir)``
* ``comptoir.streaming``  Structured Streaming ingest and running totals
"""

__version__ = "0.1.0"
