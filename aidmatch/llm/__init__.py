"""Operators that turn raw pages and documents into training data for language models.

Documents are rows with ``doc_id`` and ``text``; pages have ``page_id``, ``url`` and ``html``.
Operators that add columns overwrite existing columns of the same name and preserve all rows and
all other columns. IDs may be null or duplicated.
"""
