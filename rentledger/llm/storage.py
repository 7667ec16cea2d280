"""Tables written between steps, so that a lost executor costs one step and not the whole job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentledger.session import work_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` under ``root``."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id="doc_id", folds: int = 5):
    """True for the documents kept apart to measure a trained model: crc32 of the id in text, mod ``folds``, is 0."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == 0
