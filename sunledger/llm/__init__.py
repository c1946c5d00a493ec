"""Corpus operators for training-data pipelines: search, de-duplication, scoring, mixing and packing.

Every module holds one operator: a function from DataFrames to a DataFrame
with its own parameters, and a job of ``(spark, data_dir)`` that applies it to
the ``documents`` or ``embeddings`` table.  ``corpus_pipeline.py`` at the top
of the repository chains five of them.
"""
