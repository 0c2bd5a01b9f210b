"""Helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.session import checkpoint_dir
from retailkit.sources.tables import table_path

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the corpus folder."""
    return spark.read.parquet(table_path(root, name))


def fixed(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder: computed once, whatever executor is lost later."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def whole(text: Column) -> Column:
    """The text, or an empty one where it is NULL."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; all other letters as they are."""
    return F.translate(text, UPPER, UPPER.lower())


def replaced(column: str, text: Column) -> Column:
    """A column of the struct ``row`` for documents whose text is now ``text``: the text and its length follow it."""
    if column == "text":
        return text.alias("text")
    if column == "n_chars":
        return F.char_length(text).cast("long").alias("n_chars")
    return F.col("row").getField(column).alias(column)
