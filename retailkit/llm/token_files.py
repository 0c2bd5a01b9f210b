"""Token-id files compressed by Re-Pair grammars.

A file set is a folder of Parquet files whose rows are blocks of consecutive
documents.  In a block, pairs of neighbouring ids that occur often are replaced
by new symbols, round after round; a rule per symbol says which pair it stands
for.  Rules are stored with the number of ids they expand to, so the documents
of a block can be found and decoded without expanding what lies before them.
Folder and files are written by Spark's own writer, so a lost task is repeated
and leaves nothing behind.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retailkit.llm.common import whole
from retailkit.llm.tokens import ID, encoder, slices

ROUNDS = 6  # rounds of pair replacement
RULES = 2048  # most rules of a round
LEAST = 12  # occurrences from which a pair gets a rule
BLOCK_SCHEMA = "shard int, block int, start long, doc_ids array<long>, ends array<long>, base long, rules binary, expands binary, symbols binary"


def _pairs_of_round(symbols: np.ndarray) -> np.ndarray:
    """The most frequent pairs such that no symbol is first in one and second in another: their occurrences never overlap."""
    wide = np.uint32 if symbols.dtype == np.uint16 else np.uint64
    half = wide(8 * symbols.itemsize)
    codes = symbols[:-1].astype(wide)
    codes <<= half
    codes |= symbols[1:]
    codes.sort()
    # A code occurs LEAST times if the one so many places before it is the same.
    often = codes[LEAST - 1 :][codes[LEAST - 1 :] == codes[: len(codes) - LEAST + 1]]
    begins = np.flatnonzero(np.concatenate([[True], often[1:] != often[:-1]])) if len(often) else np.zeros(0, int)
    kinds, counts = often[begins], np.diff(begins, append=len(often))
    first, second, chosen = set(), set(), []
    for code in kinds[np.argsort(-counts, kind="stable")[: 2 * RULES]].tolist():
        a, b = code >> int(half), code & (1 << int(half)) - 1
        if a != b and a not in second and b not in first and len(chosen) < RULES:
            first.add(a)
            second.add(b)
            chosen.append((a, b))
    return np.array(sorted(chosen), np.int64).reshape(-1, 2)


def compress(ids: np.ndarray, rounds: int = ROUNDS) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """``base, rules, expands, symbols``: symbol ``base + i`` stands for the pair ``rules[i]`` and ``expands[i]`` ids."""
    base = int(ids.max(initial=0)) + 1
    symbols = ids.astype(np.uint16 if base + rounds * RULES <= 1 << 16 else np.uint32)
    rules, sizes = [np.zeros((0, 2), np.int64)], np.ones(base, np.int64)
    for _ in range(rounds):
        pairs = _pairs_of_round(symbols) if len(symbols) >= LEAST else rules[0]
        if not len(pairs):
            break
        # Place of each first and second symbol in a table of rules; 0 stands for none.
        (heads, head), (tails, tail) = (np.unique(pairs[:, i], return_inverse=True) for i in (0, 1))
        row, column = np.zeros((2, len(sizes)), np.int16)
        row[heads], column[tails] = np.arange(1, len(heads) + 1), np.arange(1, len(tails) + 1)
        table = np.zeros((len(heads) + 1, len(tails) + 1), symbols.dtype)
        table[head + 1, tail + 1] = np.arange(len(sizes), len(sizes) + len(pairs))
        at = np.flatnonzero((row > 0)[symbols[:-1]])
        new = table[row[symbols[at]], column[symbols[at + 1]]]
        hit = new > 0
        at = at[hit]
        symbols[at] = new[hit]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        symbols = symbols[stays]
        sizes = np.concatenate([sizes, sizes[pairs].sum(1)])
        rules.append(pairs)
    return base, np.concatenate(rules).astype(ID), sizes[base:].astype(ID), symbols.astype(ID)


def expand(base: int, rules: np.ndarray, expands: np.ndarray, symbols: np.ndarray, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop`` of a compressed block; only symbols that reach into that range are expanded."""
    sizes = np.concatenate([np.ones(base, np.int64), expands])
    ends = np.cumsum(sizes[symbols])
    stop = (int(ends[-1]) if len(ends) else 0) if stop is None else stop
    lo, hi = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left") + 1
    skip = start - (int(ends[lo - 1]) if lo else 0)
    # What each symbol stands for, one after the other; a rule's symbols come before it.
    places = np.cumsum(sizes) - sizes
    meaning = np.empty(int(sizes.sum()), ID)
    meaning[:base] = np.arange(base)
    for at, end, (a, b) in zip(places[base:].tolist(), (places + sizes)[base:].tolist(), rules.tolist()):
        middle = at + int(sizes[a])
        meaning[at:middle] = meaning[places[a] : places[a] + sizes[a]]
        meaning[middle:end] = meaning[places[b] : places[b] + sizes[b]]
    part = symbols[lo:hi]
    own = sizes[part]
    found = np.arange(int(own.sum())) + np.repeat(places[part] - (np.cumsum(own) - own), own)
    return meaning[found[skip : skip + stop - start]]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Write the ids of all texts, each followed by ``end_id``, in ascending order of ``doc_id`` to the new folder ``path``.

    ``tokenizer`` is the content of a tokenizer's JSON file.  A NULL text is an
    empty one, rows without ``doc_id`` come first, and repeated rows are each
    written.  An empty table gives files without blocks.
    """

    def blocks(batches):
        number = start = 0
        shard = TaskContext.get().partitionId()
        for batch in batches:
            for lo, hi in slices(batch["text"]):
                ids, sizes = encoder(tokenizer).encode(batch["text"][lo:hi])
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
                base, rules, expands, symbols = compress(ids)
                row = {
                    "shard": shard, "block": number, "start": start, "doc_ids": batch["doc_id"][lo:hi].to_pylist(), "ends": ends, "base": base,
                    "rules": rules.tobytes(), "expands": expands.tobytes(), "symbols": symbols.tobytes(),
                }
                types = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), *[pa.binary()] * 3]
                yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], list(row))
                number, start = number + 1, start + len(ids)

    rows = docs.select(F.col("doc_id").cast("long"), whole(F.col("text")).alias("text"))
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every stored document; ``start`` counts the ids of all documents before it."""
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    last = F.max(F.col("start") + F.coalesce(F.element_at("ends", -1), F.lit(0)))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = stored.groupBy("shard").agg(last.alias("size")).select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    placed = stored.join(F.broadcast(shards), "shard")  # one row for each file

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rules, expands, symbols = (np.frombuffer(row[c], ID) for c in ("rules", "expands", "symbols"))
                ids = expand(row["base"], rules.reshape(-1, 2), expands, symbols)
                ends = np.array(row["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                bounds = pa.array(np.append(starts, ends[-1]) * ID.itemsize, pa.int64())
                texts = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, bounds.buffers()[1], pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"] + row["start"]), texts.cast(pa.binary())], ["doc_id", "start", "ids"])

    return placed.drop("shard", "block").mapInArrow(documents, "doc_id long, start long, ids binary")
