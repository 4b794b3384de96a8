"""Whole jobs over a folder of the lake's tables.

Each public function takes a session and the folder holding the tables
(``<root>/<name>.parquet``) and returns a DataFrame. Jobs that write output
put it under a fresh location in the shared checkpoint folder unless a
location is passed in.
"""
