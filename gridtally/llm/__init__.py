"""Preparation of text corpora for language-model training, on Spark.

Near-duplicate joins, repeated-passage removal, quality scoring, secret
scans, URL filters, tokenization and packing.  Every operator takes and
returns DataFrames; ``queries.py`` applies them to a folder of tables.
"""
