"""Operators that preprocess a text corpus for language model training.

Each takes a DataFrame of documents with `doc_id` and `text`, and reads no other columns unless documented. Null
text is treated as an empty string. Words are delimited by spaces, tabs and ASCII line breaks.
"""
