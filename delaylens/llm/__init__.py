"""Preparation of text corpora for language-model training: filters, deduplication, mixing and packaging.

Each module holds one operator on Spark DataFrames; ``queries`` applies them to a folder of tables.
"""
