"""Operators that prepare text corpora for training language models.

They cover language identification, quality scoring, personal data, repeated
lines, near-duplicates, benchmark passages, URL lists, tokenisation and exact
vector search. Every operator takes DataFrames and returns DataFrames; the
``queries`` module applies each of them to whole tables.
"""
