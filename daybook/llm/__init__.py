"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames and keeps its input's columns. Texts are
processed whole; a null text counts as an empty one. Where an operator adds a column whose
name the input already uses, the operator's column replaces it.
"""
