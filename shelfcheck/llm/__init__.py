"""Operators that turn a large text corpus into training data for language models.

Each takes and returns DataFrames. Unless documented otherwise, null text is treated as empty,
text is never truncated, and empty input produces empty output. Extra input columns do not affect
an operator, but any that share a name with an output column are overwritten.
"""
