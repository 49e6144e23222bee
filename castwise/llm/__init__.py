"""Preparing text corpora for language models: deduplication, decontamination, quality,
personal data, tokens and web archives.

Each module holds one operator with a general interface (DataFrame in, DataFrame out) and a
thin ``(spark, folder)`` function that applies it to a whole table. Work is spread by Spark;
inside a task, texts are handled as Arrow batches.
"""
