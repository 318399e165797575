"""Operators for preparing text corpora: cleaning, de-duplication, classification, formatting and packing.

Each module holds one operator as functions from DataFrames to DataFrames, and a job that applies it to
a table of the folder it is given.  Text work runs on the UTF-8 bytes of Arrow batches
(``salesflow.llm.textbytes``) or on built-in Spark functions.
"""
