"""Removal of lines that several documents share.

Every line is reduced to a key (white space stripped at both ends, A-Z in lower
case) and the key to a 128-bit hash.  A document contributes each of its hashes
once, so a count of rows per hash is a count of documents, mostly summed before
the shuffle.  Only the positions of dropped lines travel back to the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailkit.llm.common import WHITE, lower_ascii, whole


def _lines(text: Column) -> Column:
    return F.split(whole(text), "\n")


def _key(line: Column, min_chars: int) -> Column:
    """Two hashes of a line's key; NULL where the key is too short to count."""
    key = lower_ascii(F.btrim(line, F.lit(WHITE)))
    return F.when(F.char_length(key) >= min_chars, F.struct(F.xxhash64(key).alias("h"), F.xxhash64(F.lit(1), key).alias("g")))


def shared_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """``h, g, owner``: hashes of the keys that at least ``min_docs`` documents hold, and the smallest ``doc_id`` of these."""
    keys = F.array_distinct(F.transform(_lines(F.col("text")), lambda x: _key(x, min_chars)))
    held = docs.where("doc_id IS NOT NULL").select("doc_id", F.explode(keys).alias("key")).where("key IS NOT NULL")
    counted = held.groupBy("key.h", "key.g").agg(F.count("*").alias("n"), F.min("doc_id").alias("owner"))
    return counted.where(F.col("n") >= min_docs).select("h", "g", "owner")


def drop_shared_lines(docs: DataFrame, min_docs: int = 2, min_chars: int = 10) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with its remaining ``text``, ``n_lines`` and ``n_dropped``.

    Lines whose key has ``min_chars`` code points or more and is found in
    ``min_docs`` documents or more are dropped in all but the smallest
    ``doc_id`` that holds it; all others stay, joined by line ends.  A NULL or
    empty text is one empty line and comes back empty.  Repeated rows count as
    a document each, but share one ``doc_id``, so that none loses the lines it
    owns.  A row without ``doc_id`` is neither counted nor changed.  Columns of
    ``docs`` may have any names, as they stay inside ``row``.
    """
    shared = shared_lines(docs, min_docs, min_chars)
    # Rows that share a doc_id but not the text must not exchange positions.
    text_hash = F.xxhash64("text")
    keys = F.transform(_lines(F.col("text")), lambda x: _key(x, min_chars))
    found = docs.where("doc_id IS NOT NULL").select("doc_id", text_hash.alias("text_hash"), F.posexplode(keys).alias("pos", "key"))
    found = found.where("key IS NOT NULL").select("doc_id", "text_hash", "pos", "key.h", "key.g")
    # The inverted hash makes the join shuffle both sides, so that the rows of
    # a line found everywhere can be split over tasks.
    same = (F.bitwise_not(found["h"]) == F.bitwise_not(shared["h"])) & (found["g"] == shared["g"])
    extra = found.join(shared, same & (found["doc_id"] != shared["owner"]), "left_semi")
    dropped = extra.groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("th")).agg(F.collect_set("pos").alias("dropped"))

    rows = docs.select(F.struct("*").alias("row"))
    rows = rows.join(dropped, (F.col("row.doc_id") == F.col("id")) & (F.xxhash64("row.text") == F.col("th")), "left")
    lines = _lines(F.col("row.text"))
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), whole(F.col("row.text"))).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    )
    return rows.select("row", text.alias("text"), F.size(lines).cast("long").alias("n_lines"), F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))
