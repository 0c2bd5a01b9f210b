"""Training windows, whitening and search against plain versions over small invented rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from retailkit.llm import chat, search, whitening

TURNS = "conv_id long, turn long, role string, text string"


def _chats() -> list[tuple]:
    """Made-up chat turns, among them marks of the template, NULLs, repeated rows and a long conversation."""
    rng = random.Random(4)
    say = lambda most: " ".join("".join(rng.choices("abcdefg<>/\\", k=rng.randint(1, 6))) for _ in range(rng.randint(0, most)))
    rows = [(c, t, ("user", "assistant")[t % 2], say(12)) for c in range(12) for t in range(rng.randint(1, 9))]
    rows += [(50, 0, "system", "Be brief.")] + [(50, t, ("assistant", "user")[t % 2], say(12)) for t in range(1, 90)]
    marks = ["</turn>", "<says><turn>", "<\\/turn>\n", "<\\\\says>", "\\### Assistant: </turn> ok", "<turn", "<"]
    rows += [(60, t, ("user", "assistant")[t % 2], m + x) for t, (m, x) in enumerate((m, x) for m in marks for x in ("", " a"))]
    return rows + rows[3:6] + [(61, 0, None, None), (61, None, "assistant", "<turn>"), (61, 1, "</turn>", ""), (None, 1, "user", "x"), (None, 0, "system", "y")]


def _plain(rows: list[tuple]) -> dict:
    talks = defaultdict(list)
    for c, t, role, text in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks[c].append((role or "", text or ""))
    return talks


@pytest.mark.parametrize("part, budget, history", [(1024, 2048, 256), (8, 60, 20), (8, 40, 0), (1, 10, 5)])
def test_windows_hold_every_turn_once_as_new(spark, monkeypatch, part, budget, history):
    monkeypatch.setattr(chat, "PART", part)
    rows = _chats()
    turns = spark.createDataFrame([(*r, 1, "x") for r in rows], TURNS + ", part int, window string")
    windows = chat.training_windows(turns, budget, history).cache()
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.trained) for r in chat.read_windows(windows).collect()}
    talks = _plain(rows)
    assert got == {c: (own, "".join(x for role, x in own if role == "assistant")) for c, own in talks.items()}

    tokens = lambda text: sum(3 + len(re.findall(r"[^\W_]+|[^\w\s]|_", said)) for said in re.findall(r"<says>(.*?)</turn>\n", text, re.S))
    by_talk = defaultdict(list)
    for w in windows.orderBy("part", "window").collect():
        by_talk[w.conv_id].append(w)
        assert tokens(w.text) <= budget or w.text[w.new_from :].count("</turn>\n") == 1
        assert all(w.new_from <= s.start <= s.end <= len(w.text) for s in w.losses)
    for w in by_talk[50][1:]:
        assert w.text.startswith("<turn>system<says>Be brief.</turn>\n")
    for a, b in zip(by_talk[50], by_talk[50][1:]):
        repeated = b.text[: b.new_from].removeprefix("<turn>system<says>Be brief.</turn>\n")
        assert a.text.endswith(repeated) and tokens(repeated) <= history
    if part == 8 and history:
        assert sum("</turn>" in w.text[: w.new_from].removeprefix("<turn>system<says>Be brief.</turn>\n") for w in by_talk[50]) > 10


def test_no_conversations(spark):
    assert chat.read_windows(chat.training_windows(spark.createDataFrame([], TURNS))).count() == 0


VECTORS = "vec_id long, embedding array<float>, n int, x string"


def test_whitening_equals_a_full_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 12)) * np.linspace(3, 0.2, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0] + 5).astype(np.float32)
    rows = [(i, v.tolist(), 1, "a") for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [math.nan] * 12), (903, [math.inf] + [0.0] * 11), (904, [None] + [1.0] * 11), (905, [3e38] * 12)]
    rows += rows[:40] + [(None, rows[0][1], 1, "a")] + [(i, v, 1, "a") for i, v in odd]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(4)).toPandas()
    x = np.floor(vectors.astype(float) * 256).astype(int)
    values, axes = np.linalg.eigh(np.cov(np.unique(x, axis=0).T, bias=True))
    want = (x - x.mean(0)) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert len(got) == 4 * 341 and set(got.n) == {300} and got.identity_error.max() < 1e-9
    table = got.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").loc[list(range(300))].to_numpy()
    assert np.allclose(np.abs(table), np.abs(want), atol=1e-8)
    assert np.allclose(got.groupby("component").explained.first(), values[:-5:-1] / values.sum())
    first = got[got.component == 1].drop_duplicates("vec_id").set_index("vec_id").deviation
    assert first.loc[list(range(300))].tolist() == ((300 * x - x.sum(0)) ** 2).sum(1).tolist()


def test_tables_without_variance(spark):
    rows = [(1, [1.0, 2.0], 1, "a"), (2, [1.0, 2.0], 1, "a")]
    assert whitening.whiten(spark.createDataFrame(rows, VECTORS)).count() == 0
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    lengths = [(i, [float(i), 1.0][: 1 + i % 2], 1, "a") for i in range(8)]
    assert {r.n for r in whitening.whiten(spark.createDataFrame(lengths, VECTORS)).collect()} == {4}


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _ranking(docs: list, items: list, most: int) -> list[tuple]:
    held = [(r.doc_id, Counter(TERM.findall((r.text or "").translate(LOWER)))) for r in docs]
    n, length, holders = sum(bool(c) for _, c in held), sum(c.total() for _, c in held), Counter(t for _, c in held for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, c in held:
            m = 75 + 25 * c.total() * n // max(length, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in TERM.findall((text or "").translate(LOWER)) if c[t])
            if score:
                scores.append((-score, doc is not None, doc or 0, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, _, doc) in enumerate(sorted(scores)[:most], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("postings, items_at_a_time", [(1 << 22, 1024), (40, 3)])
def test_search_ranks_as_a_full_scan(spark, docs, odd_docs, monkeypatch, postings, items_at_a_time):
    monkeypatch.setattr(search, "POSTINGS", postings)
    monkeypatch.setattr(search, "ITEMS", items_at_a_time)
    for table in (docs, odd_docs):
        rows = table.collect()
        items = [(i, r.text and r.text[:90]) for i, r in enumerate(rows[:14])] + [(3, "one two one Über"), (3, "one two one Über"), (None, "two, ONE"), (70, None), (71, "...")]
        got = search.search(table, spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int"), 7)
        assert sorted((tuple(r) for r in got.collect()), key=str) == _ranking(rows, items, 7)


def test_search_with_an_empty_table(spark, docs):
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    assert search.search(docs.limit(0), items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
