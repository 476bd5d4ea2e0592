"""Operators for preparing text corpora for language-model training.

Each module holds one operator working on DataFrames; ``corpus_jobs`` applies
them to the tables of a folder.
"""
