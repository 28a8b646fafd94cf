"""Operations that turn a document corpus into language-model training data.

Each module holds one operation on DataFrames; ``queries`` applies each of them to the raw
tables of a folder. Nothing else in the library imports this package.
"""
