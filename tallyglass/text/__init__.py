"""Corpus statistics and sentiment analysis for document tables with ``doc_id`` and ``body`` columns.

Contexts and n-grams never cross document boundaries. Ranking ties are broken by code point order.
"""
