"""salesmart: an e-commerce sales mart built on Spark.

Loads order lines, customers, products and locations (full replace or
incremental upsert), repairs dirty codes, derives exact decimal measures,
builds a star schema (four dimensions, two facts), runs data-quality checks
and answers the queries behind sales, product and customer dashboards.

Layout:
    functions/  column expressions (measures, code repair, calendar fields)
    sources/    declared schemas, readers, loads and the partitioned table store
    operators/  DataFrame -> DataFrame transforms: staging, marts, checks, reports
    plans/      runnable jobs taking (spark, folder): every query of the mart
    streaming/  Structured Streaming upserts and incremental refreshes
"""

RUN_DATE = "2026-08-01"
"""Fixed run date used by the jobs for age and not-in-future checks."""
