"""Preparation of text corpora for training language models: scoring, filtering,
de-duplication, decontamination, packing, sharding, page extraction and archiving.

Each module holds one job as a general operator on DataFrames and a query function that
runs it over the tables of a folder. Nothing outside this package imports it.
"""
