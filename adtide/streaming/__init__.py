"""Structured Streaming versions of the log jobs.

The ad log arrives as Parquet files in a folder; each job keeps its state and
progress in a checkpoint folder and restarts from it without losing or
double-counting rows. Results go to a changelog table: every micro-batch writes
the groups it changed into its own batch folder, overwriting that folder if the
batch is replayed after a failure, and readers take each key's row from the
latest batch. Writing only changed groups keeps each batch's output
proportional to its input, not to the whole result.
"""
