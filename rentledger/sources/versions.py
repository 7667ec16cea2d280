"""Published tables that readers always see whole.

Each publication writes its tables to a new folder and changes nothing that is already
there. The last step adds one small file to the target's pointer, which names the folder
to read. Until that file exists readers get the tables published before, and a run that
stops earlier leaves them as they were. A reader that has already started keeps its
folder, so a refresh never takes files away from it, and all tables of one publication
change together.

The library deletes no version. ``superseded_versions`` lists those that the owner of the
storage may remove.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.session import path_exists

_POINTER = "number long, version string, published_at timestamp"


def _pointer(spark: SparkSession, path: str) -> DataFrame:
    """Every publication under ``path``; none when nothing was ever published there."""
    if path_exists(spark, f"{path.rstrip('/')}/pointer"):
        return spark.read.schema(_POINTER).parquet(f"{path.rstrip('/')}/pointer")
    return spark.range(0).select(F.lit(0).cast("long").alias("number"), F.lit("").alias("version"),
                                 F.current_timestamp().alias("published_at"))


def _latest(spark: SparkSession, path: str, number: int | None = None):
    found = _pointer(spark, path)
    if number is not None:
        found = found.where(F.col("number") == number)
    return found.orderBy(F.desc("number"), F.desc("version")).first()


class Publication:
    """Tables written one after the other and made visible together by ``switch``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path, self.version = spark, path.rstrip("/"), uuid.uuid4().hex

    def write(self, df: DataFrame, name: str = "table") -> DataFrame:
        """Store ``df`` as ``name`` and return the stored rows, which readers don't see yet.

        ``df`` may read from what is published at the same target.
        """
        folder = f"{self.path}/versions/{self.version}/{name}"
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def switch(self) -> None:
        """Point readers to the tables written here. Of two publications at once the later number stays, whole."""
        last = _latest(self.spark, self.path)
        (self.spark.range(1).coalesce(1)
         .select(F.lit((last.number if last else 0) + 1).cast("long").alias("number"), F.lit(self.version).alias("version"),
                 F.current_timestamp().alias("published_at"))
         .write.mode("append").parquet(f"{self.path}/pointer"))


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table published at ``path`` by ``df`` and return the stored rows."""
    publication = Publication(df.sparkSession, path)
    stored = publication.write(df)
    publication.switch()
    return stored


def read_published(spark: SparkSession, path: str, name: str = "table", number: int | None = None) -> DataFrame:
    """The table ``name`` as last published at ``path``, or as publication ``number`` left it."""
    found = _latest(spark, path, number)
    if found is None:
        raise FileNotFoundError(f"nothing published at {path}" + (f" as number {number}" if number is not None else ""))
    return spark.read.parquet(f"{path.rstrip('/')}/versions/{found.version}/{name}")


def superseded_versions(spark: SparkSession, path: str, keep: int = 2) -> DataFrame:
    """(number, published_at, folder) of publications older than the last ``keep``, whose folders may be removed."""
    found = _pointer(spark, path)
    last = found.select(F.max("number")).scalar()
    return (found.where(F.col("number") <= last - keep)
            .select("number", "published_at", F.concat(F.lit(f"{path.rstrip('/')}/versions/"), "version").alias("folder")))
