"""Ranked lexical search through a length-stratified index.

The score of a term depends on a document's length only through a whole number,
its normaliser ``m``.  So documents of equal ``m`` form a stratum, in which a
term's impact is the same for all documents that hold it equally often, and is
computed once for each of these frequencies.  The largest frequency of each term
in a stratum bounds what any of its documents can score.  Strata are visited from
the highest bound down, and those whose bound is below an item's results so far
are left out for that item.

Every task indexes the documents that it is given and returns its best ones for
every item; the best of these are the result.  So an item costs a task a few rows,
however common its terms are.
"""

from __future__ import annotations

from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailkit.llm.common import fixed, whole
from retailkit.llm.tokens import slices

ITEMS = 1024  # items that are looked up in one pass over the documents
POSTINGS = 1 << 22  # about the postings that a task indexes at a time
EXACT = 2.0**53  # scores below this are exact in floating-point products
UNNAMED = -(1 << 63)  # stands for a missing doc_id within a task
# Letters and digits, and all that is not ASCII, belong to terms; the rest separates them.
_FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def terms_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The terms of all texts in order, and for each the number of its text."""
    texts = pa.concat_arrays([texts.cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    folded = pa.py_buffer((data.to_pybytes() if data else b"").translate(_FOLD))
    split = pc.ascii_split_whitespace(pa.Array.from_buffers(pa.large_string(), len(texts), [None, offsets, folded], offset=texts.offset))
    terms = split.flatten()
    text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    real = pc.binary_length(terms).to_numpy() > 0
    return terms.filter(pa.array(real)), text[real]


def _counted(places: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of place and kind, in order, and how often each occurs."""
    codes, counts = np.unique(places.astype(np.int64) << 32 | kinds.astype(np.int64), return_counts=True)
    return codes >> 32, codes & 0xFFFFFFFF, counts


def index(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id, n, terms, counts`` of every row: the number of its terms, and those of ``vocabulary``, by place, with their occurrences."""
    wanted = pa.array(vocabulary, pa.large_string())

    def rows(batches):
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                terms, text = terms_of(batch["text"][lo:hi])
                n = np.bincount(text, minlength=hi - lo)
                known = pc.index_in(terms, value_set=wanted)
                held = known.is_valid().to_numpy(zero_copy_only=False)
                doc, term, count = _counted(text[held], known.drop_null().to_numpy())
                ends = pa.array(np.searchsorted(doc, np.arange(hi - lo + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (term, count)]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][lo:hi], pa.array(n), *lists], ["doc_id", "n", "terms", "counts"])

    texts = docs.select(F.col("doc_id").cast("long"), whole(F.col("text")).alias("text"))
    return texts.mapInArrow(rows, "doc_id long, n long, terms array<int>, counts array<int>")


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` highest scores of every row and their ids; of equal scores, those of the smallest ids."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :most]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


class Search:
    """Looks up items in the documents that a task holds, one segment of them after the other."""

    def __init__(self, wanted: np.ndarray, weights: np.ndarray, most: int):
        self.wanted, self.weights, self.most = wanted, weights, most  # wanted: occurrences of each term, by item
        self.scores, self.ids = np.zeros((len(wanted), most), np.int64), np.full((len(wanted), most), np.iinfo(np.int64).max)

    def _score(self, items: np.ndarray, terms: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum over the terms of an item's occurrences times their ``values`` (terms by columns), exact."""
        occurrences = self.wanted[items][:, terms]
        if float(occurrences.sum(1).max(initial=0)) * float(values.max(initial=0)) < EXACT:
            return np.rint(occurrences.astype(float) @ values.astype(float)).astype(np.int64)
        return occurrences @ values

    def add(self, ids: np.ndarray, m: np.ndarray, doc: np.ndarray, term: np.ndarray, count: np.ndarray) -> None:
        """Search a segment: ``ids`` and normalisers of its documents, and its postings."""
        strata, stratum = np.unique(m, return_inverse=True)
        place = stratum[doc]
        order = np.lexsort((count, term, place))
        doc, term, count, place = doc[order], term[order], count[order], place[order]
        # Postings of one stratum and frequency share their impact.
        kinds, kind = np.unique(place << 32 | count, return_inverse=True)
        tf = kinds & 0xFFFFFFFF
        impact = (1_000_000_000 * tf // (1000 * tf + 12 * strata[kinds >> 32]))[kind] * self.weights[term]
        last = np.ones(len(term), bool)  # a term's last posting in a stratum has its highest frequency
        last[:-1] = (term[1:] != term[:-1]) | (place[1:] != place[:-1])
        highest = np.zeros((len(self.weights), len(strata)), np.int64)
        highest[term[last], place[last]] = impact[last]
        everyone = np.arange(len(self.wanted))
        bounds = self._score(everyone, np.arange(len(self.weights)), highest)
        starts = np.searchsorted(place, np.arange(len(strata) + 1))
        members = np.argsort(stratum, kind="stable")
        firsts = np.searchsorted(stratum[members], np.arange(len(strata) + 1))
        row = np.empty(len(ids), np.int64)
        row[members] = np.arange(len(ids)) - firsts[stratum[members]]
        for s in np.argsort(-bounds.max(0, initial=0), kind="stable"):
            items = everyone[(bounds[:, s] > 0) & (bounds[:, s] >= self.scores[:, -1])]
            if not len(items):
                continue
            own = slice(starts[s], starts[s + 1])
            terms, at = np.unique(term[own], return_inverse=True)
            values = np.zeros((len(terms), firsts[s + 1] - firsts[s]), np.int64)
            values[at, row[doc[own]]] = impact[own]
            found = self._score(items, terms, values)
            hit = (found > 0) & (found >= self.scores[items, -1:])
            some, hits = hit.any(1), hit.any(0)
            items, found = items[some], found[np.ix_(some, hits)]
            names = np.broadcast_to(ids[members[firsts[s] : firsts[s + 1]][hits]], found.shape)
            both = np.hstack([self.scores[items], found]), np.hstack([self.ids[items], names])
            self.scores[items], self.ids[items] = _best(*both, self.most)


def _segments(batches):
    """The indexed rows of a task as ``ids, n, doc, term, count``, about :data:`POSTINGS` values at a time."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch["terms"].flatten()) + len(batch)
        if size >= POSTINGS:
            yield _joined(held)
            held, size = [], 0
    if held:
        yield _joined(held)


def _joined(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, ...]:
    table = pa.Table.from_batches(batches).combine_chunks()
    lists = pa.concat_arrays(table["terms"].chunks), pa.concat_arrays(table["counts"].chunks)
    doc = np.repeat(np.arange(len(table)), pc.list_value_length(lists[0]).to_numpy())
    ids = pc.fill_null(table["doc_id"], UNNAMED).to_numpy()
    return ids, table["n"].to_numpy(), doc, lists[0].flatten().to_numpy().astype(np.int64), lists[1].flatten().to_numpy().astype(np.int64)


def _look_up(docs: DataFrame, items: list, most: int) -> DataFrame:
    terms, item = terms_of(pa.array([r.text or "" for r in items], pa.string()))
    vocabulary = terms.unique().to_pylist()
    wanted = np.zeros((len(items), len(vocabulary)), np.int64)
    np.add.at(wanted, (item, pc.index_in(terms, value_set=pa.array(vocabulary, pa.large_string())).to_numpy()), 1)

    indexed = fixed(index(docs, vocabulary))
    documents, length = indexed.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = dict(indexed.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # at most the items' terms
    weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(vocabulary))], np.int64)

    def best(batches):
        search = Search(wanted, weights, most)
        for ids, n, doc, term, count in _segments(batches):
            search.add(ids, 75 + 25 * n * documents // max(length, 1), doc, term, count)
        at, place = np.nonzero(search.scores > 0)
        ids = search.ids[at, place]
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(ids, mask=ids == UNNAMED), pa.array(search.scores[at, place])], ["item", "doc_id", "score"])

    found = indexed.where(F.size("terms") > 0).mapInArrow(best, "item long, doc_id long, score long")
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= most)
    names = docs.sparkSession.createDataFrame([(i, r.item_id) for i, r in enumerate(items)], "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` highest-scoring rows of ``docs`` for every row of ``items`` (``item_id, text``).

    Terms are runs of letters, digits and characters beyond ASCII; only A-Z are
    put into lower case.  A term counts more the fewer documents hold it, and the
    more often, relative to its length, a document does.  Documents without any
    term of an item are no results of it, and equal scores rank by ``doc_id``.

    ``items`` are the questions, a set that fits the driver; :data:`ITEMS` of them
    are looked up at a time.  Equal rows of it are looked up once; rows that only
    share their ``item_id`` each have a ranking.  A NULL or empty text has no
    terms.  Repeated documents rank one after the other, and those without
    ``doc_id`` before others of their score.  Either table may be empty, which
    gives no rows; other columns play no part.
    """
    asked = items.select(F.col("item_id").cast("long"), "text").distinct().orderBy("item_id", "text").collect()
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for lo in range(0, len(asked), ITEMS):
        out = out.union(_look_up(docs, asked[lo : lo + ITEMS], most))
    return out
