"""I-Match fingerprints: hashes of a document's telling terms.

Terms are words in lower case without the punctuation around them.  Those in a
band of document frequency carry a document's identity: not so common that all
have them, not so rare that one changed word matters.  As the band is given in
shares of all documents, its lexicon has a bounded number of terms, whatever the
size of the corpus: a document's distinct terms on average, divided by the
lower share.

A fingerprint has one part for each of several randomised subsets of the
lexicon: the hash of the document's sorted distinct terms in it.  A subset comes
in densities of 1/2, 1/4, 1/8 and so on, each within the one before, and a part
uses the thinnest that has any term of the document.  So texts of ten words and
of ten thousand alike keep about as many parts as they keep of their terms.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from retailkit.llm.common import whole
from retailkit.llm.tokens import slices

BAND = (0.002, 0.15)  # shares of all documents that hold a term of the lexicon
PARTS = 32  # randomised subsets
PUNCTUATION = ".,;:!?\"'()[]|"
PART_HEX = 8
NEIGHBOURS = 2000  # about the documents that are lined up in one group
_ODD = np.random.default_rng(7).integers(0, 1 << 63, (2, PARTS), np.uint64) * np.uint64(2) + np.uint64(1)


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each term of the texts, in order: the text's number and the term's hash; 0 for what is punctuation only."""
    split = pc.ascii_split_whitespace(texts)
    words = split.flatten().dictionary_encode()
    bare = pc.utf8_trim(pc.utf8_lower(words.dictionary), PUNCTUATION).to_numpy(zero_copy_only=False)
    hashes = np.array([xxh64_intdigest(w) >> 16 if w else 0 for w in bare], np.uint64)  # 48 bits: less to shuffle
    return np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy()), hashes[words.indices.to_numpy()]


def band_lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms whose share of all rows with text lies within ``band``; every row is counted."""

    def counted(batches):
        for batch in batches:
            for lo, hi in slices(batch["text"], 32 << 20):
                doc, term = _terms(batch["text"][lo:hi])
                order = np.lexsort((doc, term))
                doc, term = doc[order], term[order]
                new = np.ones(len(term), bool)
                new[1:] = (term[1:] != term[:-1]) | (doc[1:] != doc[:-1])
                kinds, counts = np.unique(term[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(kinds.view(np.int64)), pa.array(counts)], ["term", "n"])

    texts = docs.select("text").where("text IS NOT NULL")
    rows = texts.count()
    shares = texts.mapInArrow(counted, "term long, n long").where("term != 0").groupBy("term").agg(F.sum("n").alias("n"))
    kept = shares.where((F.col("n") >= band[0] * rows) & (F.col("n") <= band[1] * rows) & (F.col("n") > 1))
    return np.sort(kept.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))


def _parts(terms: np.ndarray) -> np.ndarray:
    """Hashes of sorted distinct terms in each subset, at the thinnest density that holds any."""
    if not len(terms):
        return np.zeros(PARTS, np.uint32)
    draws = terms[:, None] * _ODD[0]
    draws ^= draws >> np.uint64(29)
    draws *= _ODD[1]
    # A density of 2^-k holds the draws below 2^(64-k).
    reach = np.frexp(draws.min(0).astype(np.float64))[1]
    inside = draws <= np.where(reach >= 64, np.uint64(0xFFFFFFFFFFFFFFFF), (np.uint64(1) << np.minimum(reach, 63).astype(np.uint64)) - np.uint64(1))
    mixed = (draws ^ (draws >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return (np.where(inside, mixed, np.uint64(0)).sum(0) >> np.uint64(32)).astype(np.uint32)


def fingerprints(texts: pa.Array, lexicon: np.ndarray) -> list[str]:
    """One fingerprint a text, as hexadecimal digits; all zeros for a text without terms."""
    out = []
    for lo, hi in slices(texts, 32 << 20):
        doc, term = _terms(texts[lo:hi])
        place = np.minimum(np.searchsorted(lexicon, term), max(len(lexicon) - 1, 0))
        known = lexicon[place] == term if len(lexicon) else np.zeros(len(term), bool)
        bounds = np.searchsorted(doc, np.arange(hi - lo + 1))
        for a, b in zip(bounds, bounds[1:]):
            own = np.unique(term[a:b][known[a:b]])
            if not len(own):  # nothing of the lexicon: all its terms are as telling
                own = np.unique(term[a:b])
                own = own[own != 0]
            out.append(_parts(own).astype(">u4").tobytes().hex())
    return out


def fingerprint(text: Column, lexicon: np.ndarray) -> Column:
    """The I-Match fingerprint of a text column (NULL text: as an empty one)."""

    @F.pandas_udf("string")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(pa.array(texts, pa.string()), lexicon), dtype=object)

    return hashed(whole(text))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal parts of two fingerprints, 0 to 1."""
    same = [(F.substring(a, 1 + PART_HEX * i, PART_HEX) == F.substring(b, 1 + PART_HEX * i, PART_HEX)).cast("int") for i in range(PARTS)]
    return sum(same[1:], same[0]) / F.lit(float(PARTS))


def with_next(docs: DataFrame, values: list[str], prepare=lambda rows: rows) -> DataFrame:
    """Add ``next_<v>`` for each of ``values``: that of the next row in descending order of ``doc_id``, for the last row the first's.

    The rows are cut into ranges of ``doc_id`` of about :data:`NEIGHBOURS` rows.
    A range gets the first row of the range that follows as a guest.  Repeated
    ``doc_id`` stay together, and rows without one come last.  ``prepare`` adds
    costly columns to the rows, once for each row and guest.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)).cast("long"))
    rows = docs.select(*docs.columns, key.alias("_key"))
    n = rows.count()
    cuts = min(n // NEIGHBOURS, 10_000)
    bounds = rows.agg(F.percentile_approx("_key", [i / (cuts + 1) for i in range(1, cuts + 1)], 100_000)).first()[0] if cuts else []
    starts = np.array(sorted(set(bounds)), np.int64)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, keys.to_numpy(np.int64), "right").astype(np.int32))

    ranged = rows.withColumn("_range", range_of("_key"))
    firsts = dict(ranged.groupBy("_range").agg(F.max("_key")).collect())  # one row a range, 10,001 at most
    order = sorted(firsts, reverse=True)
    follows = [(firsts[b], a) for a, b in zip(order, order[1:] + order[:1])]
    if not follows:
        return prepare(docs).select("*", *(F.col(v).alias(f"next_{v}") for v in values))
    guests = F.broadcast(docs.sparkSession.createDataFrame(follows, "_first long, _to int"))
    guest_rows = rows.join(guests, F.col("_key") == F.col("_first")).select(*rows.columns, F.col("_to").alias("_range"), F.lit(True).alias("_guest"))
    line = Window.partitionBy("_range").orderBy("_guest", F.desc("_key"))
    lined = prepare(ranged.withColumn("_guest", F.lit(False)).unionByName(guest_rows))
    return lined.withColumns({f"next_{v}": F.lead(v).over(line) for v in values}).where("NOT _guest").drop("_key", "_range", "_guest")
