"""Structured Streaming jobs over receivable and payable files as they arrive.

Files land in a folder; each job reads the files matching its table's name
pattern as a stream, keeps its progress in a checkpoint under the shared
checkpoint folder, and publishes after every micro-batch. ``available_now``
processes what has arrived and stops, which is how a scheduled run (and the
tests) drive them.
"""
