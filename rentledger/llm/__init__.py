"""Operators that prepare text corpora and conversations for language-model training.

Each module holds one operator as DataFrame-to-DataFrame functions and a job
``job(spark, root)`` that applies it to the tables under ``root``. Nothing outside
this package imports it.
"""
