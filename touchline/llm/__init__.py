"""Text and embedding operators for preparing language-model training data.

Every operator takes DataFrames and returns DataFrames; ``queries`` applies each to its whole table.
"""
