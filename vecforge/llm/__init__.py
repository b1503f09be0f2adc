"""Training-data operators: cleaning, deduplicating and scoring text corpora.

Each module holds one operator as ``DataFrame -> DataFrame`` functions with
column names as arguments; ``jobs`` applies them to a folder of tables.
"""
