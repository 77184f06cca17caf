"""Preparing text for language-model training: cleaning, deduplication, scoring, mixing, tokens and archives.

Every operator takes and returns DataFrames and keeps each row of its input
in view: documents are never sampled, cut or capped.
"""
