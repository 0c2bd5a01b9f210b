"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A document's fingerprint has a bit set where over half of its shingles' hashes
have it set, so similar texts get fingerprints a few bits apart.  Pairs within
``max_distance`` bits are found through a table of Hamming distances:

1. equal fingerprints are merged, so a group of copies is one row from here on;
2. every fingerprint is compared with reference patterns: :data:`PIVOTS` for
   each of its parts.  A distance to a reference changes by at most one for a
   changed bit, and not at all where the changed bits lie in other parts.  With
   ``max_distance + 2`` parts, two parts at least keep all their distances, so
   partners meet in a cell of equal distances for one choice of two parts;
3. within a cell, pairs whose coordinates differ by more than ``max_distance``
   anywhere are discarded, and the survivors verified bit by bit;
4. a cell of more than :data:`CROWDED` fingerprints is not paired.  Its members
   are linked through common centres instead: two fingerprints within
   ``2 r`` bits of each other both lie within ``r`` bits of some pattern, and
   all that lie within ``r`` bits of one are within ``2 r`` of each other.  A
   pattern links its members in a star, so the work follows their number.
"""

from __future__ import annotations

from itertools import combinations, islice
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from retailkit.llm.common import fixed, whole
from retailkit.operators.components import connected_components

PIVOTS = 12  # reference patterns for each part of the fingerprint
CROWDED = 32  # most fingerprints of a cell that are compared pair by pair
SLICE = 1 << 16  # shingles whose bits are counted at a time
HASH_SEED = 42


def fingerprint_of(text: str, shingle: int) -> int:
    """The signed 64-bit SimHash of a text; 0 for a text without words."""
    words = text.encode().lower().split()  # bytes: only A-Z change, only ASCII white space splits
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    set_bits, n = np.zeros(64, np.int64), 0
    while part := [xxh64_intdigest(s, HASH_SEED) for s in islice(shingles, SLICE)]:
        hashes = np.array(part, np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int32)
        n += len(part)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view(np.int64)[0])


def simhash(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit number (NULL text: as an empty one)."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_of(t, shingle) for t in texts], dtype="int64")

    return hashed(whole(text))


def as_hex(fingerprint: Column) -> Column:
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def _coordinates(fingerprint: Column, parts: int) -> list[list[Column]]:
    """Hamming distances of each part of the fingerprint to that part's reference patterns."""
    edges = [64 * i // parts for i in range(parts + 1)]
    rng = Random(parts)
    table = []
    for lo, hi in zip(edges, edges[1:]):
        own = F.shiftrightunsigned(fingerprint, lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1))
        table.append([F.bit_count(own.bitwiseXOR(F.lit(rng.getrandbits(hi - lo)))) for _ in range(PIVOTS)])
    return table


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links ``a, b`` that connect distinct fingerprints (column ``fp``) as far as steps of ``max_distance`` bits reach.

    ``max_distance`` is even.  Linked fingerprints are within it; of a crowded
    cell, enough links are returned to connect all that are.
    """
    if max_distance < 0 or max_distance % 2:
        raise ValueError("max_distance must be even: crowded cells are linked through centres at half of it")
    parts = max_distance + 2
    signatures = [F.xxhash64(F.lit(i), *c) for i, c in enumerate(_coordinates(F.col("fp"), parts))]
    cells = F.array(*(F.xxhash64(x, y) for x, y in combinations(signatures, 2)))
    members = fingerprints.select("fp", F.explode(cells).alias("cell"))
    shared = members.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select(F.col("cell").alias("of"), "n")
    # The inverted key makes the join shuffle both sides, so that a large cell's rows can be split.
    members = fixed(members.join(shared, F.bitwise_not("cell") == F.bitwise_not("of")).select("fp", "cell", "n"))

    few = members.where(F.col("n") <= CROWDED)
    pairs = few.select("cell", F.col("fp").alias("a")).join(few.select("cell", F.col("fp").alias("b")), "cell").where("a < b")
    apart = [F.abs(x - y) for p, q in zip(_coordinates(F.col("a"), parts), _coordinates(F.col("b"), parts)) for x, y in zip(p, q)]
    close = pairs.where(F.greatest(*apart) <= max_distance).where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)

    near = members.where(F.col("n") > CROWDED).select("fp", F.col("fp").alias("centre")).distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << i if i < 63 else -(1 << 63)).cast("long") for i in range(64)))
    for _ in range(max_distance // 2):
        near = near.select("fp", "centre", F.explode(flips).alias("flip")).select("fp", F.col("centre").bitwiseXOR(F.col("flip")).alias("centre")).distinct()
    stars = near.groupBy("centre").agg(F.collect_list("fp").alias("around")).where(F.size("around") > 1)
    stars = stars.select(F.array_min("around").alias("a"), F.explode("around").alias("b")).where("a < b")
    return close.select("a", "b").union(stars).distinct()


def _components(hashed: DataFrame, first: Column, max_distance: int) -> DataFrame:
    """``fp, first, component`` of every fingerprint, with the smallest ``first`` of its rows; linked ones share their component."""
    groups = hashed.groupBy("fp").agg(F.min(first).alias("first"))
    merged = connected_components(fingerprint_links(groups.select("fp"), max_distance))
    return groups.join(merged, F.col("fp") == F.col("node"), "left").select("fp", "first", F.coalesce("component", "fp").alias("component"))


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over fingerprints at
    most ``max_distance`` bits apart.  A NULL or wordless text has fingerprint
    zero and is linked like any other; texts shorter than a shingle are one
    shingle.  Repeated rows stay, each with its component; a row without
    ``doc_id`` gets the component of its text.  An empty table gives no rows,
    and columns other than ``doc_id`` and ``text`` are not read.
    """
    hashed = fixed(docs.select("doc_id", simhash(F.col("text"), shingle).alias("fp")))
    named = _components(hashed, F.col("doc_id"), max_distance)
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select(F.col("fp").alias("of"), "component_id")
    out = hashed.join(named, F.bitwise_not("fp") == F.bitwise_not("of"))
    return out.select("doc_id", as_hex(F.col("fp")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that of the smallest ``doc_id``.

    Groups are those of :func:`near_duplicates`.  Rows without ``doc_id`` give way
    to others; of rows that share their ``doc_id``, the text with the smallest
    hash stays, once.  Columns of ``docs`` may have any names.
    """
    # Without NULLs, the join and the grouping after it can share one partitioning.
    key = lambda of: F.struct(F.col(f"{of}doc_id").isNull().alias("nameless"), F.coalesce(f"{of}doc_id", F.lit(0)).alias("id"), F.xxhash64(F.lit(0), f"{of}text").alias("text"))
    hashed = fixed(docs.select(key("").alias("key"), simhash(F.col("text"), shingle).alias("fp")))
    firsts = _components(hashed, F.col("key"), max_distance).groupBy("component").agg(F.min("first").alias("kept")).select("kept")
    rows = docs.select(F.struct("*").alias("row")).withColumn("key", key("row."))
    kept = rows.join(firsts, F.col("key") == F.col("kept"), "left_semi").groupBy("key").agg(F.first("row").alias("row"))
    return kept.select("row.*")
