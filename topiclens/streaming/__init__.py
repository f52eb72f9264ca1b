"""Structured Streaming versions of the cleaning and metadata jobs.

Inputs arrive as new files in a landing folder (token shards or metadata
files, written as Parquet with the corpus table schemas).  Every query
keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off.  Rows that are only ever added are written per micro-batch into a
folder named by the batch id, in overwrite mode; rows that change are kept in
a table with one row per key (``keyed``).  Either way a batch replayed after a
failure replaces its own output, so restarts neither lose nor repeat rows.
"""
