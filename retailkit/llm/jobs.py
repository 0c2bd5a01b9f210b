"""Ready-to-run corpus jobs: each takes a session and the folder holding the tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailkit.llm import chat, embeddings, lines, mixing, packing, pages, private, quality, search, simhash, token_files, whitening
from retailkit.llm.common import read
from retailkit.sources.versions import new_location

GOOD = 0.3  # score from which a document counts as good
TOKENIZER = "word_bpe_49k.json"


def tokenizer_definition(folder: str | None = None) -> str:
    """Content of the tokenizer file, from ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], TOKENIZER).read_text(encoding="utf-8")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, with the rows held out from fitting marked."""
    docs = read(spark, root, "documents")
    scored = quality.score_documents(docs, quality.fit(docs, read(spark, root, "labels")))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the weighted mix of sources takes from every document."""
    return mixing.mix(read(spark, root, "documents")).select("row.doc_id", "size", "source_size", "target", "taken")


def shared_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Lines dropped from every document as repeated elsewhere, and a digest of what is left."""
    kept = lines.drop_shared_lines(read(spark, root, "documents"))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to compressed files, read them back, and digest each document's ids."""
    path = new_location(spark, "token-files")
    token_files.write_tokens(read(spark, root, "documents"), path, tokenizer_definition())
    ids = token_files.read_tokens(spark, path)
    return ids.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    return pack_documents(read(spark, root, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    pieces = packing.token_pieces(docs, tokenizer_definition())
    packed = packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))
    return packed.withColumns({"length": F.col("length").cast("long")})


def similar_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every embedding."""
    return embeddings.similar_vectors(read(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return pages.extract_main_text(read(spark, root, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))


def private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data found in every document: counts by format, and all spans."""
    found = private.find_private(read(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *(count(i).alias(f"n_{name}") for i, name in enumerate(private.KINDS[:4])),
        F.sha2(private.as_text(F.col("base")), 256).alias("base_sha256"), private.as_text(F.col("spans")).alias("spans"),
    )


def conversation_contents(turns: DataFrame) -> DataFrame:
    """Format all conversations as training windows, read them back, and digest what they hold and what is trained on."""
    read = chat.read_windows(chat.training_windows(turns))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"), F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"), F.col("n_chars").alias("formatted_chars"),
    )


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Place of every embedding on the four leading components, in standard deviations."""
    return whitening.whiten(read(spark, root, "embeddings"))


def documents_for_items(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search.search(read(spark, root, "documents"), read(spark, root, "benchmark"))
