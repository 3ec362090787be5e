"""Structured Streaming jobs over arriving raw trade files.

Every job reads a folder of landed files with a declared schema, keeps its
progress and state in a checkpoint folder, and writes through an
exactly-once sink (the file sink, or ``foreachBatch`` writing one folder
per batch id so a replayed batch replaces its own output). Stopping a job
and starting it again with the same checkpoint neither loses nor repeats
rows.
"""
