"""Convert sparse vectors to MLlib vectors without a per-row Python UDF."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructField, StructType

from reelrank.functions.sparse import VECTOR_COLUMNS
from reelrank.sources.scratch import make_scratch_path


def stage_ml_vectors(df: DataFrame, size: int) -> DataFrame:
    """Materialize ``df``, replacing its vector columns with an MLlib ``features`` vector of the given size.

    The rows are written in the Parquet layout of MLlib's sparse vectors and read back as ``VectorUDT``.
    """
    vector_struct = struct(
        lit(0).cast("tinyint").alias("type"),
        lit(size).alias("size"),
        col("terms").alias("indices"),
        col("weights").alias("values"),
    )
    path = make_scratch_path(df.sparkSession)
    df.withColumn("features", vector_struct).drop(*VECTOR_COLUMNS).write.parquet(path)
    schema = StructType(
        [*df.drop(*VECTOR_COLUMNS).schema, StructField("features", VectorUDT())]
    )
    return df.sparkSession.read.schema(schema).parquet(path)
