"""Preparation of text corpora for language models: one operator per module.

Every operator takes and returns DataFrames.  ``queries`` applies each one,
with production settings, to a folder of tables.
"""
