"""Reading and writing ERP tables in a relational database over JDBC.

Connection settings come from the environment:

* ``ERP_JDBC_URL``      - the JDBC URL (required)
* ``ERP_JDBC_USER``     - user name
* ``ERP_JDBC_PASSWORD`` - password
* ``ERP_JDBC_DRIVER``   - driver class, when the URL alone does not select one

Reads are split into ``num_partitions`` ranges of a numeric key so that each
executor pulls its own slice in parallel; the key's bounds come from one
``min``/``max`` query pushed down to the database.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def connection_from_env(env: dict[str, str] | None = None) -> tuple[str, dict[str, str]]:
    e = os.environ if env is None else env
    url = e.get("ERP_JDBC_URL")
    if not url:
        raise RuntimeError("ERP_JDBC_URL is not set")
    props = {k: e[v] for k, v in (("user", "ERP_JDBC_USER"), ("password", "ERP_JDBC_PASSWORD"),
                                  ("driver", "ERP_JDBC_DRIVER")) if e.get(v)}
    return url, props


def key_bounds(spark: SparkSession, url: str, table: str, key: str, props: dict[str, str]):
    """(min, max) of the split key, computed by the database."""
    row = (spark.read.format("jdbc").option("url", url)
           .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
           .options(**props).load().first())
    return row[0], row[1]


def read_jdbc(spark: SparkSession, table: str, split_column: str, num_partitions: int = 8,
              url: str | None = None, props: dict[str, str] | None = None,
              schema: str | None = None) -> DataFrame:
    """Read a table in ``num_partitions`` key ranges; ``schema`` is a DDL string of column types."""
    if url is None:
        url, env_props = connection_from_env()
        props = {**env_props, **(props or {})}
    props = props or {}
    lo, hi = key_bounds(spark, url, table, split_column, props)
    r = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if schema:
        r = r.option("customSchema", schema)
    if lo is None:
        return r.load()
    return (r.option("partitionColumn", split_column).option("lowerBound", str(lo))
             .option("upperBound", str(hi)).option("numPartitions", str(num_partitions)).load())


def write_jdbc(df: DataFrame, table: str, mode: str = "append", url: str | None = None,
               props: dict[str, str] | None = None, batch_size: int = 10000) -> None:
    """Write ``df`` to ``table``; each partition inserts in batches over its own connection."""
    if url is None:
        url, env_props = connection_from_env()
        props = {**env_props, **(props or {})}
    (df.write.format("jdbc").option("url", url).option("dbtable", table)
       .option("batchsize", str(batch_size)).options(**(props or {})).mode(mode).save())
