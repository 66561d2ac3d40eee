"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operation over a table of documents, web pages or vectors. All of them
read whole tables and whole texts, keep only per-key or per-partition state in a task, and
stage intermediate results as Parquet in the shared folder named by ``spark.checkpoint.dir``.
"""
