"""Preparation of text corpora for training language models.

Every operator takes and returns DataFrames and covers whole tables and whole
texts.  ``geoledger.llm.jobs`` applies them to a folder of tables.
"""
