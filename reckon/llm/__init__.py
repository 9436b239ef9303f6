"""Operators for preparing text corpora for language-model training.

Each module holds one operator on DataFrames and the job that applies it to the tables of a
folder.  ``bytewords`` has the text splitting they share.
"""
