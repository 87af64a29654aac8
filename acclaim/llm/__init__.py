"""Corpus preprocessing for language-model training: extraction, filtering, deduplication, tokenization and packing.

The operators take a DataFrame with `doc_id` and `text` columns. Every row is a document: IDs may be null or duplicated,
and null text is treated as empty. Other columns never affect the result, regardless of their names.
"""
