"""Runnable jobs. Each public job takes ``(spark, root)``, reads the ERP tables under
``root`` with their declared schemas, and returns a lazy DataFrame; jobs that publish
or write also take an output folder (by default a new folder under the session's
checkpoint folder). SQL constants beside a job state the same result in plain SQL
over tables registered under their names; the tests run them on DuckDB and compare.
"""
