"""Document operators against brute-force versions over small invented documents."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from retailkit.llm import lexicon, lines, mixing, private, quality, simhash
from retailkit.operators.components import connected_components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _groups(links: np.ndarray, ids: list[int]) -> list[int]:
    label = np.array(ids)
    while True:
        new = np.array([label[row].min() for row in links])
        if (new == label).all():
            return label.tolist()
        label = new


def test_components_of_a_chain_a_star_and_a_pair(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3), (201, 200), (200, 201)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == dict.fromkeys(range(1, 41), 1) | dict.fromkeys(range(100, 150), 100) | {200: 200, 201: 200}


def test_near_duplicates_match_all_pairs(docs):
    def reference(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
        hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    rows = docs.collect()
    prints = np.array([reference(r.text) for r in rows], np.uint64)
    groups = _groups(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2, [r.doc_id for r in rows])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {r.doc_id: (f"{int(p):016x}", g) for r, p, g in zip(rows, prints, groups)}


@pytest.mark.parametrize("crowded", [32, 1])
def test_fingerprint_links_connect_a_dense_ball(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = np.random.default_rng(3)
    prints = {0, -1, 1 << 62}
    for centre in rng.integers(-(1 << 62), 1 << 62, 6).tolist():
        prints |= {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 62, (15, 2))}
    ids = sorted(prints)
    links = simhash.fingerprint_links(spark.createDataFrame([(i,) for i in ids], "fp long"))
    found = {r.node: r.component for r in connected_components(links).collect()}
    bits = np.array(ids, np.int64).view(np.uint64)
    assert [found.get(i, i) for i in ids] == _groups(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 2, ids)


def test_shared_lines_match_a_plain_loop(docs):
    rows = {r.doc_id: (r.text or "").split("\n") for r in docs.collect()}
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = defaultdict(set)
    for i, own in rows.items():
        for line in own:
            holders[key(line)].add(i)
    keep = lambda i, line: len(key(line)) < 10 or len(holders[key(line)]) < 2 or min(holders[key(line)]) == i
    want = {i: ("\n".join(x for x in own if keep(i, x)), len(own), sum(not keep(i, x) for x in own)) for i, own in rows.items()}
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in lines.drop_shared_lines(docs).select("row.doc_id", "text", "n_lines", "n_dropped").collect()}
    assert got == want and sum(w[2] for w in want.values()) > 10


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs).select("row.source", "row.doc_id", "size", "source_size", "target", "taken").collect()
    words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    taken, size, target = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == words[r.doc_id] and 0 <= r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        size[r.source] += r["size"]
        target[r.source] = r.target
    total, level = sum(size.values()), {}
    weight = dict(zip(sorted(size, key=lambda s: (s is None, s or "")), (5, 2, 1) * len(size)))
    open_, left = set(size), total
    while True:  # full sources leave until none is above its limit
        level = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if level[s] > 3 * size[s]}
        if not full:
            break
        left -= sum(3 * size[s] for s in full)
        open_ -= full
    assert target == pytest.approx({s: level.get(s, 3 * size[s]) for s in size})
    assert all(abs(taken[s] - target[s]) <= 2 * mixing.BLOCK for s in size)
    again = mixing.mix(docs.repartition(3)).select("row.doc_id", "taken")
    assert {r.doc_id: r.taken for r in again.collect()} == {r.doc_id: r.taken for r in rows}


def test_mixed_documents_hold_the_words_taken(docs):
    taken = {r.doc_id: r.taken for r in mixing.mix(docs).select("row.doc_id", "taken").collect()}
    got = Counter()
    mixed = mixing.mixed_documents(docs)
    for r in mixed.collect():
        got[r.doc_id] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text))
    assert mixed.columns == docs.columns and got == Counter({i: n for i, n in taken.items() if n})


def test_quality_of_held_out_documents(spark):
    rng = np.random.default_rng(5)
    words = ["".join(rng.choice(list("aeiorstnl"), rng.integers(2, 8))) for _ in range(300)]
    rows = []
    for i in range(600):  # invented prose, a third of it shouted or stuttered
        own = rng.choice(words, 60).tolist()
        bad = i % 3 == 0
        own = [w.upper() + "!!" for w in own] if bad and i % 2 else [w for w in own[:8] for _ in range(8)] if bad else own
        rows.append((i, " ".join(own), int(not bad)))
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.fit(df.select("doc_id", "text"), df.select("doc_id", "quality"))
    scored = quality.score_documents(df, model).join(df, "doc_id").where("held_out").collect()
    assert len(scored) > 80 and np.mean([(r.score >= 0.3) == (r.quality == 1) for r in scored]) > 0.95
    none = quality.fit(df.select("doc_id", "text"), df.select("doc_id", "quality").limit(0))
    assert {r.score for r in quality.score_documents(df, none).collect()} == {0.5}


def test_fingerprints_follow_edits(docs):
    terms = lexicon.band_lexicon(docs, (0.0, 0.5))
    longer = docs.where(F.length("text") > 300)
    half = F.concat(F.expr("substring(text, 1, length(text) div 2)"), F.lit(" entirely other words follow here"))
    both = longer.select("text", lexicon.fingerprint(F.col("text"), terms).alias("a"), lexicon.fingerprint(half, terms).alias("b"))
    near = both.select("text", "a", lexicon.likeness(F.col("a"), F.col("b")).alias("near")).collect()
    assert np.mean([r.near for r in near]) > 0.2
    assert len({r.a for r in near}) > 0.9 * len({r.text for r in near})


@pytest.mark.parametrize("per_range", [2000, 7])
def test_next_document_in_descending_order(docs, monkeypatch, per_range):
    monkeypatch.setattr(lexicon, "NEIGHBOURS", per_range)
    order = sorted((r.doc_id for r in docs.collect()), reverse=True)
    got = {r.doc_id: r.next_doc_id for r in lexicon.with_next(docs.select("doc_id"), ["doc_id"]).collect()}
    assert got == dict(zip(order, order[1:] + order[:1]))


def test_private_data_by_format_and_context(spark):
    # Made-up addresses and numbers.
    rows = [(i, f"text and my account is user{i}@example.com, bye") for i in range(12)]
    rows += [(100, "so my account is ZX-99812-7 now"), (101, "pi is 3.14159265 here"), (102, None), (103, "call +1 (555) 010-9999 or 10.0.0.256 10.0.0.1; 4111 1111 1111 1111")]
    got = {r.doc_id: r.s for r in private.find_private(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", private.as_text(F.col("spans")).alias("s")).collect()}
    assert got[0] == "email:23:40" and got[100] == "identifier:17:27" and got[101] == got[102] == ""
    assert got[103] == "phone:5:22,ip:37:45,card:47:66"


def test_identifiers_found_by_context_support_further_patterns(spark):
    # Made-up addresses and staff numbers: each phrase shares its numbers only with the one before it.
    texts = [f"you can reach me user{i}@example.com" for i in range(30)]
    texts += [f"you can reach me S-10{i:02}" for i in range(10)] + [f"his badge number S-10{i:02}" for i in range(10)]
    texts += [f"his badge number S-20{i:02}" for i in range(4)] + [f"in the year 19{i:02}" for i in range(10)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.s for r in private.find_private(rows).select("doc_id", private.as_text(F.col("spans")).alias("s")).collect()}
    assert all(got[i] == "identifier:17:23" for i in range(30, 54))
    assert not any(got[i] for i in range(54, 64))


@pytest.mark.parametrize("operator", [
    simhash.near_duplicates, lambda d: lines.drop_shared_lines(d), lambda d: mixing.mix(d), private.find_private, mixing.mixed_documents,
], ids=["near_duplicates", "lines", "mix", "private", "mixed"])
def test_odd_rows_and_empty_tables(odd_docs, operator):
    assert operator(odd_docs.limit(0)).count() == 0
    rows = operator(odd_docs).count()
    assert rows == odd_docs.count() or operator is mixing.mixed_documents and rows


def test_secrets_are_found_after_words_that_introduce_them(spark):
    # Made-up keys: long mixtures of digits and letters, and one short value after the same words.
    rng = np.random.default_rng(6)
    key = lambda n: "".join(rng.choice(list("0123456789abcdef"), n))
    rows = [(i, f'set token = "{key(40)}" here') for i in range(8)] + [(20, 'set token = "4711-x9"'), (21, f"file {key(40)} is old")]
    got = {r.doc_id: r.s for r in private.find_private(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", private.as_text(F.col("spans")).alias("s")).collect()}
    assert [got[i] for i in range(8)] == ["identifier:13:53"] * 8 and (got[20], got[21]) == ("identifier:13:20", "")


def test_long_texts_full_of_personal_data():
    # Made-up addresses and numbers; work must not grow with the square of their number.
    text = " ".join(f"user{i}@example.com 10{i:05}x" for i in range(60_000))
    assert sum(not known for *_, known in private.mentions(text, private.formatted(text))) == 60_000


def test_fingerprints_are_computed_with_the_next_documents(docs):
    terms = lexicon.band_lexicon(docs, (0.0, 0.5))
    order = sorted(docs.collect(), key=lambda r: -r.doc_id)
    prints = {r.doc_id: r.p for r in docs.select("doc_id", lexicon.fingerprint(F.col("text"), terms).alias("p")).collect()}
    add = lambda rows: rows.withColumn("p", lexicon.fingerprint(F.col("text"), terms))
    got = {r.doc_id: (r.p, r.next_p) for r in lexicon.with_next(docs.select("doc_id", "text"), ["p"], add).collect()}
    assert got == {a.doc_id: (prints[a.doc_id], prints[b.doc_id]) for a, b in zip(order, order[1:] + order[:1])}
