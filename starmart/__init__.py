"""starmart: sales-order ETL and star-schema analytics as Spark DataFrame jobs.

The package turns a raw ERP order-line export into a validated star schema
(four dimensions and a sales fact), reloads or incrementally merges a
Parquet warehouse, and answers the business questions asked of it: net
revenue, growth, fulfillment, customer value, vendor performance and data
quality.  Every step is a DataFrame-to-DataFrame function built from Spark's
own expressions, so Catalyst plans it and it scales with the cluster.

Layout:

* ``functions``  Column-level helpers (missing tokens, parsing, money, calendar keys).
* ``operators``  Generic DataFrame operators (keep-first dedup, dense keys,
  key lookup, exact median, quality rules, period-over-period growth).
* ``sources``    Readers and writers (export, warehouse folders, CSV).
* ``plans``      The jobs: staging, cleaning, star build, KPIs, quality reports,
  profiles, incremental merge and the daily full refresh.
* ``streaming``  Structured Streaming ingestion of the daily change extract.
"""

__version__ = "0.1.0"
