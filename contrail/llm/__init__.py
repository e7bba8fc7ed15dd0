"""Preparation of text corpora for language-model training.

Each module holds one operator on DataFrames of documents or vectors; all of
them treat a null text as an empty one unless their docstring says otherwise.
``queries`` applies the operators to whole tables of a data folder.
"""
