"""Operators that prepare text corpora for language-model training.

Each module holds one operator as functions from DataFrames to DataFrames;
``runs`` applies them to whole table folders. Nothing else in the library
imports this subpackage.
"""
