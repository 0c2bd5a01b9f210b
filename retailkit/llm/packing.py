"""Packing of tokenised documents into as few fixed-size sequences as possible.

Only the lengths of the pieces matter for the packing, and there are no more of
these than a sequence has tokens.  So the plan is made from a count per length:

* *dominance reduction*: a piece and one that fills the rest of its sequence
  exactly can be fixed together without loss, as whatever else would share the
  sequence fits where that one is taken from; the same holds for the largest
  piece that fits if no two do, and for a piece that nothing fits beside;
* *best fit* for the rest, longest first, each into the fullest sequence that
  has room.

Sequences filled alike are planned together, whatever their number.  Spark then
numbers the pieces of each length and looks their places up in the plan.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailkit.llm.common import fixed, whole
from retailkit.llm.tokens import ID, encoder, slices

CHUNK = 1000  # about the pieces of one length that are numbered in one group
RUN_BYTES = 2 << 20  # about the text that a task encodes at a time
CACHED = 300_000  # encoded stretches that a Python process keeps; more are faster, but packing often shares a worker with other steps


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = 0, capacity: int = 2048) -> DataFrame:
    """``doc_id, piece, start, length, ids`` of every document's pieces.

    ``tokenizer`` is the content of a tokenizer's JSON file.  A document's ids
    end with ``end_id``; only if they exceed ``capacity`` are they cut, into
    pieces of that many.  ``ids`` holds little-endian unsigned 32-bit numbers.
    A NULL text is an empty one and has the end id alone.
    """
    schema = "doc_id long, piece int, start long, length int, ids binary"

    def cut(batches):
        for batch in batches:
            for lo, hi in slices(batch["text"], RUN_BYTES):
                ids, sizes = encoder(tokenizer, CACHED).encode(batch["text"][lo:hi])
                ends = np.cumsum(sizes)
                out = []
                for doc, a, b in zip(batch["doc_id"][lo:hi].to_pylist(), ends - sizes, ends):
                    own = np.append(ids[a:b], ID.type(end_id))
                    for piece, at in enumerate(range(0, len(own), capacity)):
                        part = own[at : at + capacity]
                        out.append((doc, piece, at, len(part), part.tobytes()))
                names = ["doc_id", "piece", "start", "length", "ids"]
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return docs.select(F.col("doc_id").cast("long"), whole(F.col("text")).alias("text")).mapInArrow(cut, schema)


class _Plan:
    """Places for counted lengths: rows ``(length, first number, items a sequence, first sequence, offset)``."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left, self.capacity = {k: v for k, v in counts.items() if v}, capacity
        self.used = dict.fromkeys(counts, 0)
        self.places: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._reduce()
        self._best_fit()

    def _put(self, length: int, items: int, each: int, first: int, offset: int) -> None:
        self.places.append((length, self.used[length], each, first, offset))
        self.used[length] += items
        self.left[length] -= items

    def _reduce(self) -> None:
        for length in sorted(self.left, reverse=True):
            while self.left[length]:
                rest = self.capacity - length
                present = sorted(k for k, n in self.left.items() if n > (k == length) and k <= rest)
                smallest = [k for k in present[:2] for _ in range(min(2, self.left[k] - (k == length)))][:2]
                if not present:
                    n = self.left[length]
                elif (partner := present[-1]) == rest or len(smallest) < 2 or sum(smallest) > rest:
                    n = self.left[length] // 2 if partner == length else min(self.left[length], self.left[partner])
                else:
                    break
                self._put(length, n, 1, self.sequences, 0)
                if present:
                    self._put(partner, n, 1, self.sequences, length)
                self.sequences += n

    def _best_fit(self) -> None:
        open_runs: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, sequences)
        free: list[int] = []

        def keep(room: int, first: int, n: int) -> None:
            if room and n:
                if not open_runs[room]:
                    insort(free, room)
                open_runs[room].append((first, n))

        for length in sorted(self.left, reverse=True):
            while items := self.left[length]:
                at = bisect_left(free, length)
                if at < len(free):
                    room = free[at]
                    first, n = open_runs[room].pop()
                    if not open_runs[room]:
                        free.pop(at)
                else:
                    room, first, n = self.capacity, self.sequences, -(-items // (self.capacity // length))
                    self.sequences += n
                each = room // length
                full = min(n, items // each)
                if full:
                    self._put(length, full * each, each, first, self.capacity - room)
                    keep(room - each * length, first, full)
                if full < n and (last := min(self.left[length], each - 1)):
                    self._put(length, last, last, first + full, self.capacity - room)
                    keep(room - last * length, first + full, 1)
                    full += 1
                keep(room, first + full, n - full)


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[np.ndarray, int]:
    """Places of all pieces given their count per length, sorted by length and number, and how many sequences they take."""
    plan = _Plan(counts, capacity)
    return np.array(sorted(plan.places), np.int64).reshape(-1, 5), plan.sequences


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``.

    Every row gets a place of its own, repeated rows too, and the places of a
    sequence follow each other from offset 0 without gaps.  Ties between pieces
    of one length are broken by a hash.  No rows give no sequences.
    """
    pieces = fixed(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    places, _ = plan_sequences(counts, capacity)
    chunk = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(max(1, sum(counts.values()) // CHUNK)))
    chunked = pieces.withColumn("_chunk", chunk)
    before = Window.partitionBy("length").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    firsts = chunked.groupBy("length", "_chunk").agg(F.count("*").alias("_n"))
    firsts = firsts.select("length", "_chunk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    order = Window.partitionBy("length", "_chunk").orderBy("doc_id", "piece")
    numbered = chunked.withColumn("_number", F.row_number().over(order) - 1).join(firsts, ["length", "_chunk"])

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        # Places are sorted by (length, first number): the last one not beyond a piece's own pair is its place.
        key = places[:, 0] << 48 | places[:, 1]
        of, first, each, sequence, offset = places[np.searchsorted(key, length.to_numpy(np.int64) << 48 | number.to_numpy(), "right") - 1].T
        nth = number.to_numpy() - first
        return pd.DataFrame({"sequence_id": sequence + nth // each, "offset": offset + nth % each * of})

    out = numbered.withColumn("_at", placed("length", F.col("_first") + F.col("_number")))
    return out.select(*pieces.columns, "_at.sequence_id", "_at.offset")
