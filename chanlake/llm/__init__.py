"""Preparing language-model training data: filters, deduplication, mixing and token output.

Each module holds one operator over a table of documents (doc_id, text,
lang, source, ...) or pages, and the job that applies it to a whole tables
folder.  Nothing else in the library imports this package.
"""
