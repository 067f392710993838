"""Preparing text corpora for language-model training.

Each module holds one operator that takes and returns DataFrames;
``healthsync.llm.jobs`` runs them over a folder of tables.
"""
