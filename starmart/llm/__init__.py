"""Operators that turn a raw text corpus into training data.

Each module holds one operator over a table of documents or web pages:
language identification, passage deduplication, quality scoring, licence
scanning, near and exact deduplication, personal data, web archives,
tokenisation and benchmark decontamination.
"""
