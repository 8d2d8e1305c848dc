"""Operators for preparing language-model training data from a corpus of documents.

Each module holds one operator as a function from DataFrames to a DataFrame;
``queries`` applies them to a folder of tables with production parameters.
"""
