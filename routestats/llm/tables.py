"""Small helpers for tables that operators build on the way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def stored(df: DataFrame, folder: str) -> DataFrame:
    """Write a table under a new folder of shared storage and read it back.

    Later steps then survive lost executors without recomputing it, and Spark
    knows its size and can split a hot key of a join with it.
    """
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def small_batches(spark: SparkSession) -> None:
    """Have the session hand rows to Python in batches of 4 MB, since whole texts are long."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))


def as_rows(docs: DataFrame, text_col: str = "text", **extra: Column) -> DataFrame:
    """(row, text) and the ``extra`` columns: all columns but the text are in one struct, where no name can clash."""
    small_batches(docs.sparkSession)
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text_col] or [F.lit(None).cast("string").alias("none")]
    return docs.select(F.struct(*rest).alias("row"), F.col(text_col).cast("string").alias("text"),
                       *[c.alias(name) for name, c in extra.items()])


def as_documents(rows: DataFrame, columns: list[str], text_col: str = "text") -> DataFrame:
    """Undo ``as_rows``: the given columns in their order."""
    return rows.select(*[F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in columns])
