"""souk: a Spark warehouse for a marketplace's raw order, customer, catalogue and city feeds.

The library cleans the feeds, models them as a star schema (calendar, city,
customer and product dimensions around an order-line fact), writes the tables and
KPI views, audits data quality and runs the analytics built on top of them.

Layout:
  functions/  Column builders (text, dates, numbers, vocabularies).
  sources/    Feed readers with required-column checks.
  operators/  Table-level building blocks (dedup, lookups, keys, SCD, sketches).
  plans/      Composed pipelines: cleaning, star schema, marts, quality, models.
  streaming/  Structured Streaming ingestion of landing files.
  sinks.py    Warehouse storage: atomic table publish, JDBC, layout.
  jobs/       One entry point per job, taking (spark, tables_dir).
"""

__version__ = "0.1.0"
