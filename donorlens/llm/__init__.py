"""Preparing text corpora for language-model training: filters, deduplication, search, packing.

Each module holds one operator over DataFrames; `donorlens.llm.jobs` applies them to a folder
of tables. The package must be importable on the executors.
"""
