"""Structured Streaming jobs.

Each job reads its queue as a stream with an explicit schema and keeps its
progress in a checkpoint folder, so a restarted query resumes where it
stopped.  Micro-batch outputs are written to a folder named by the batch id
(``batch_id=N``) with overwrite, so a batch replayed after a failure
replaces its own partial output instead of adding to it.
"""
