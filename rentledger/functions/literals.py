"""Small parameter tables (a horizon's months, a cost schedule, a list of rules) built
from literals inside the JVM.

``createDataFrame`` on a Python list ships the rows through a Python RDD, which
needs Python workers just to read them back; ``inline(array(struct(...)))`` over a
one-row range gives the same rows as a plain JVM plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def literal_rows(spark: SparkSession, rows: Sequence[Sequence[object]], schema: T.StructType) -> DataFrame:
    """A DataFrame holding ``rows`` with ``schema``; no rows gives an empty DataFrame of that schema."""
    if not rows:
        return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])
    structs = [F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(r, schema.fields)])
               for r in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))
