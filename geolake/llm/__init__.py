"""Operators that prepare web-scale text for language-model training.

Each module holds one operator that takes a DataFrame of documents (an integer
id column and a text column) and returns a DataFrame: language identification,
near-duplicate grouping, benchmark decontamination, masking of personal data,
scoring, filtering, packing and storage of token ids. ``queries`` applies them
to the stored tables.
"""
