"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames (deduplication, filtering,
decontamination, mixing, classification, pseudonymisation).
``rankline.llm.queries`` applies them to a folder of tables.  Nothing outside
this package imports it.
"""
