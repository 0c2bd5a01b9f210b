"""Near-duplicate vectors through a pivot-permutation index.

Reference vectors (pivots) describe every vector by the ones nearest to it, in
order.  Similar vectors have nearly the same nearest pivots, so candidates are
retrieved from inverted lists: a vector is listed under every pair of its
nearest pivots, and two vectors meet where they share two or more.  How many
pivots describe a vector is measured: as many as it takes for vectors just similar
enough to meet.  Each candidate pair is verified by its cosine in double precision.

Many models give vectors that all point roughly one way.  So pivots are chosen and
compared by what sets vectors apart from their mean direction.

No two pivots are close to each other.  So a dense group has few of its own, and
its members have the same nearest ones however large the group is.

Equal vectors are merged first.  A long list is cut into blocks and all pairs of
blocks are compared independently, so no task holds a whole list.
Pairs are counted where they are found and never written out: a block returns a
row for each of its vectors, with the number of links and one link that connects
it to its part of the block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailkit.llm.common import fixed
from retailkit.operators.components import connected_components

PIVOTS = (32, 2048)  # fewest and most pivots; between them, the square root of the vectors' number
DRAWN = 4  # vectors drawn for each pivot wanted
APART = 0.6  # cosine from which a drawn vector is too close to a pivot to be another
NEAR = (5, 24)  # fewest and most pivots that describe a vector
MEET = 0.985  # share of similar vectors that are to meet
PROBES = 1000  # vectors that this is measured on
BLOCK = 1024  # vectors of a list that are compared at a time
BATCH = 8192  # about the rows of lists that one call compares


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one; a zero vector stays.  Scaled first, so that no square is too large or small."""
    scaled = vectors / np.maximum(np.abs(vectors).max(1, keepdims=True, initial=0), np.finfo(float).tiny)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), np.finfo(float).tiny)


class Pivots:
    """Reference vectors for vectors of one length, from some ``drawn`` of these."""

    def __init__(self, drawn: np.ndarray, wanted: int, least: float):
        unit = _unit(drawn)
        self.mean = unit.mean(0)
        self.vectors = _spread(self._centred(unit), wanted)
        self.near = self._described_by(unit[-PROBES:], least)  # the first ones are mostly pivots

    def _centred(self, unit: np.ndarray) -> np.ndarray:
        return _unit(unit - self.mean)

    def _order(self, unit: np.ndarray, most: int) -> np.ndarray:
        return np.argsort(-(self._centred(unit) @ self.vectors.T), axis=1, kind="stable")[:, :most]

    def _described_by(self, unit: np.ndarray, least: float) -> int:
        """How many nearest pivots vectors need so that made-up partners at a cosine of ``least`` share two of them."""
        aside = np.random.default_rng(1).normal(size=unit.shape)
        aside = _unit(aside - (aside * unit).sum(1, keepdims=True) * unit)
        most = min(len(self.vectors), NEAR[1])
        a, b = self._order(unit, most), self._order(least * unit + (1 - least**2) ** 0.5 * aside, most)
        for near in range(min(NEAR[0], most), most):
            shared = sum((a[:, [i]] == b[:, :near]).any(1).astype(int) for i in range(near))
            if (shared >= 2).mean() >= MEET:
                return near
        return most

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The pivots that describe each vector, sorted by number."""
        return np.sort(self._order(_unit(vectors), self.near), axis=1).astype(np.int32)


def _spread(drawn: np.ndarray, wanted: int) -> np.ndarray:
    """The first ``wanted`` of the unit vectors ``drawn`` that are not close to one taken before."""
    taken, free = [], np.ones(len(drawn), bool)
    while free.any() and len(taken) < wanted:
        taken.append(int(free.argmax()))
        free &= drawn @ drawn[taken[-1]] < APART
        free[taken[-1]] = False
    return drawn[taken]


def _smallest_linked(close: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id that each row of a symmetric link matrix reaches."""
    label = ids.copy()
    while True:
        new = np.minimum(label, np.where(close, label[None, :], np.iinfo(np.int64).max).min(1))
        if (new == label).all():
            return label
        label = new


def _shared_earlier(a: np.ndarray, b: np.ndarray, second: int, first: int) -> np.ndarray:
    """Whether rows of sorted pivots share one before ``second``, besides ``first``: their pair belongs to another list."""
    share = np.zeros((len(a), len(b)), bool)
    for i in range(a.shape[1]):
        mine = a[:, i]
        use = (mine < second) & (mine != first)
        share[use] |= (b[None, :, :] == mine[use, None, None]).any(2)
    return share


def similar_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Rows of one label link if their cosine is ``least`` or more.  Rows without
    label, and vectors that are NULL, empty, zero or hold a NULL or non-finite
    component, link with nothing; nor do vectors of different lengths.
    Repeated rows are linked copies.  Rows without ``vec_id`` count as links of
    others and get the component of their vector.
    """
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists(v, lambda x: x != 0) & F.col("label").isNotNull(), F.lit(False))
    content = F.when(usable, F.struct("label", v.alias("vector")))
    rows = vectors.select("vec_id", content.alias("content"))
    groups = fixed(
        rows.where("content IS NOT NULL").groupBy("content").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
        .select("content", F.monotonically_increasing_id().alias("id"), "first", "copies")
    )
    linked, links = _links(groups.select("id", "copies", "content.label", "content.vector"), least)
    parts = connected_components(links)
    named = groups.join(linked, "id", "left").join(parts, F.col("id") == F.col("node"), "left")
    named = named.select("content", "first", (F.col("copies") - 1 + F.coalesce("found", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("part"))
    smallest = named.groupBy("part").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "part").select(F.col("content").alias("of"), "n_links", "component_id")
    # Keyed by a hash, the join shuffles both sides, so that copies of one vector can be split.
    out = rows.join(named, (F.xxhash64("content") == F.xxhash64("of")) & (F.col("content") == F.col("of")), "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))


def _links(groups: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Links found per ``id``, and links ``a, b`` that connect what is linked."""
    n = groups.count()
    wanted = min(max(PIVOTS[0], math.isqrt(n)), PIVOTS[1])
    drawn = groups.orderBy(F.xxhash64("vector"), "label").limit(DRAWN * wanted).select("vector").toPandas()["vector"]
    pivots = {length: Pivots(np.array([p for p in drawn if len(p) == length], float), wanted, least) for length in {len(p) for p in drawn}}

    @F.pandas_udf("array<int>")
    def nearest(batch: pd.Series) -> pd.Series:
        out = np.empty(len(batch), object)
        lengths = batch.map(len).to_numpy()
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            found = pivots[length].nearest(np.stack(batch.to_numpy()[at]).astype(float)) if length in pivots else np.zeros((len(at), 1), np.int32)
            for i, near in zip(at, found):
                out[i] = near
        return pd.Series(out)

    described = groups.withColumn("near", nearest("vector")).withColumn("length", F.size("vector"))
    pairs = F.flatten(F.transform("near", lambda p: F.transform(F.filter("near", lambda q: q > p), lambda q: F.struct(p.alias("p"), q.alias("q")))))
    # Vectors with fewer than two pivots to tell them apart share one list.
    pairs = F.when(F.size("near") > 1, pairs).otherwise(F.array(F.struct(F.lit(-1).alias("p"), F.lit(-1).alias("q"))))
    listed = fixed(described.select("label", "length", F.explode(pairs).alias("pair"), "id", "copies", "vector", "near").select("label", "length", "pair.p", "pair.q", "id", "copies", "vector", "near"))
    key = ["label", "length", "p", "q"]
    sizes = listed.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1").select(F.struct(*key).alias("list"), "n", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks"))
    blocked = listed.join(sizes, (F.xxhash64(*key) == F.xxhash64("list")) & (F.struct(*key) == F.col("list")))
    blocked = blocked.withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    blocked = blocked.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocked = blocked.withColumn("lo", F.least("own", "other")).withColumn("hi", F.greatest("own", "other"))

    # Most lists are short, so a task is handed many at a time.
    rows = sizes.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0] or 0
    blocked = blocked.withColumn("batch", F.pmod(F.xxhash64(*key, "lo", "hi"), F.lit(rows // BATCH + 1)))

    def compare(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values("id")
        p, q, own, split, ids, copies = (batch[c].to_numpy() for c in ("p", "q", "own", "split", "id", "copies"))
        vectors, near = batch["vector"].to_numpy(), batch["near"].to_numpy()
        out = [(ids[:0], copies[:0], ids[:0])]
        for at in batch.groupby([*key, "lo", "hi"], sort=False).indices.values():
            unit = _unit(np.stack(vectors[at]).astype(float))
            close = unit @ unit.T >= least
            np.fill_diagonal(close, False)
            if split[at[0]]:
                close &= own[at, None] != own[None, at]
            some = close.any(1)
            if some.any():
                at, close = at[some], close[np.ix_(some, some)]
                pivots_of = np.stack(near[at])
                close &= ~_shared_earlier(pivots_of, pivots_of, q[at[0]], p[at[0]])
                some = close.any(1)
                out.append((ids[at][some], (close @ copies[at])[some], _smallest_linked(close, ids[at])[some]))
        return pd.DataFrame(dict(zip(("id", "found", "to"), map(np.concatenate, zip(*out)))))

    blocked = blocked.select("batch", *key, "lo", "hi", (F.col("lo") != F.col("hi")).alias("split"), "own", "id", "copies", "vector", "near")
    found = fixed(blocked.groupBy("batch").applyInPandas(compare, "id long, found long, to long"))
    return found.groupBy("id").agg(F.sum("found").alias("found")), found.select(F.col("id").alias("a"), F.col("to").alias("b"))
