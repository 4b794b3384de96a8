"""Structured Streaming versions of the lake's jobs.

Each job reads a table as a file stream, checkpoints its progress (and any
state) under a checkpoint location, and writes its output so that a stop
and restart at any point gives the same final table as an uninterrupted
run: file sinks commit through their own log, and ``foreachBatch`` writers
replace the outputs of their batch id.
"""
