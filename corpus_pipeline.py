"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes a session, the documents that the stage before it kept, and the
folder holding the tables, and returns a DataFrame that is stored and read again
as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm import jobs, lines, mixing, quality, simhash
from retailkit.llm.common import read, replaced
from retailkit.sources.versions import new_location

LEFT = 0.1  # share of a text that must be left without shared lines; less is the rest of a copy


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit(docs, read(spark, root, "labels"))
    return docs.where(model.score(F.col("text")) >= jobs.GOOD)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that they share with earlier ones; those that lose nearly all of their text go."""
    kept = lines.drop_shared_lines(docs)
    left = F.char_length(F.btrim("text", F.lit(" \t\r\n"))) / F.char_length("row.text")
    kept = kept.where((F.col("n_dropped") == 0) | (left >= LEFT))
    return kept.select(*(replaced(c, F.col("text")) for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in the shares that their sources' weights ask for, repeated or cut where needed."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place of every piece of the mix in sequences of 2048 tokens."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``; each result is stored before the next stage reads it."""
    folder = new_location(spark, "corpus")
    docs = read(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage={number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
