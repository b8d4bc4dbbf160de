"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames:
``language``, ``near_duplicates``, ``decontaminate``, ``secrets``,
``repeated_passages``, ``quality_rules``, ``quality_classifier``,
``token_counts``, ``packing`` and ``warc``. ``queries`` applies each of them to
the tables of a folder.
"""
