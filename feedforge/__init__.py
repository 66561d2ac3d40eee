"""feedforge: batch and streaming medallion ETL for a sales transaction feed on Spark.

The package turns a messy feed of transaction records into reporting tables:

* ``sources``   read landed JSON, JSON Lines and CSV files under a fixed all-string schema.
* ``functions`` column expressions that type and standardize raw text without failing rows.
* ``operators`` DataFrame-to-DataFrame steps: the quality gate, cleansing, deduplication,
  summaries and audits.
* ``tables``    a table store on plain Parquet with atomic replace and keyed upsert.
* ``plans``     end-to-end jobs: incremental loads, single stages, declarative full refresh,
  replay of the landing history.
* ``streaming`` Structured Streaming versions of the Bronze, Errors, Silver and Gold jobs.
* ``runs``      each job bound to a folder of Parquet tables, returning a DataFrame.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "tables", "schema"]
