"""Token files, packing, page texts and vectors: exact round trips and brute-force comparisons."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from retailkit.llm import embeddings, packing, pages, token_files
from retailkit.llm.tokens import TextEncoder
from retailkit.sources.versions import new_location


def test_encoder_equals_the_tokenizer(tokenizer):
    texts = ["", "  ", " x ", "It's DON'T <|endoftext|> İstanbul ΣΑΣ don't,, 3.14 é́ x", "日本語 テスト.", "a\x1cb\x85c", "É, ß. ŉ"]
    texts += ["CUMHURİYETİ. BELEDİYESİ, x", "\u0958. \u095c, \ufb2a.", "a., b.. c,. é. D,\x0bE.\n", "Ends."]
    ids, sizes = TextEncoder(tokenizer).encode(pa.array(texts))
    want = [e.ids for e in Tokenizer.from_str(tokenizer).encode_batch(texts, add_special_tokens=False)]
    assert sizes.tolist() == list(map(len, want)) and ids.tolist() == sum(want, [])
    assert TextEncoder(tokenizer).encode(pa.array(["", " "]))[0].tolist() == []


def test_encoder_keeps_as_many_stretches_as_told(tokenizer):
    few, texts = TextEncoder(tokenizer, cached=3), pa.array(["one two three four five", "Six, seven? one two!"])
    assert few.encode(texts)[0].tolist() == TextEncoder(tokenizer).encode(texts)[0].tolist()
    assert len(few.cache) <= 3


def test_grammar_round_trip():
    rng = np.random.default_rng(2)
    for ids in (np.zeros(0), np.zeros(500), rng.integers(0, 5, 5000), np.tile(rng.integers(0, 900, 40), 200)):
        packed = token_files.compress(ids.astype("<u4"))
        assert (token_files.expand(*packed) == ids).all()
        for a, b in ((0, 0), (3, 50), (len(ids) // 2, len(ids))):
            if b <= len(ids):
                assert (token_files.expand(*packed, a, b) == ids[a:b]).all()
    assert len(packed[3]) < len(ids) / 10


def test_token_files_round_trip(spark, docs, tokenizer):
    path = new_location(spark, "test-token-files")
    token_files.write_tokens(docs, path, tokenizer)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_tokens(spark, path).collect()}
    encode, start = Tokenizer.from_str(tokenizer).encode, 0
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        ids = encode(r.text or "", add_special_tokens=False).ids + [2]
        assert got.pop(r.doc_id) == (start, ids)
        start += len(ids)
    assert not got


@pytest.mark.parametrize("capacity", [64, 2048])
def test_packed_pieces_fill_sequences_without_gaps(odd_docs, tokenizer, capacity):
    pieces = packing.token_pieces(odd_docs, tokenizer, capacity=capacity).drop("ids")
    placed = packing.pack(pieces, capacity).collect()
    assert len(placed) == pieces.count()
    by_sequence = defaultdict(list)
    for r in placed:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for own in by_sequence.values():
        assert [a for a, _ in sorted(own)] == np.cumsum([0] + [n for _, n in sorted(own)])[:-1].tolist() and sum(n for _, n in own) <= capacity
    assert len(by_sequence) <= 1.1 * sum(r.length for r in placed) / capacity + 2


def test_pieces_hold_the_tokenizers_ids(docs, tokenizer):
    encode = Tokenizer.from_str(tokenizer).encode
    got = defaultdict(list)
    for r in packing.token_pieces(docs, tokenizer, capacity=64).orderBy("doc_id", "piece").collect():
        assert r.piece == len(got[r.doc_id]) and r.start == 64 * r.piece and r.length == len(r.ids) // 4
        got[r.doc_id].append(np.frombuffer(r.ids, "<u4").tolist())
    want = {r.doc_id: encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}
    assert {i: sum(own, []) for i, own in got.items()} == want


def test_empty_tables(spark, docs, tokenizer):
    none = docs.limit(0)
    path = new_location(spark, "test-no-tokens")
    token_files.write_tokens(none, path, tokenizer)
    assert token_files.read_tokens(spark, path).count() == 0
    assert packing.pack(packing.token_pieces(none, tokenizer).drop("ids")).count() == 0
    assert pages.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
    assert embeddings.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int")).count() == 0


def test_dominating_pairs_are_fixed_and_plans_are_tight():
    places, sequences = packing.plan_sequences({6: 3, 4: 3, 10: 2, 7: 1, 3: 1}, 10)
    assert sequences == 6 and len(places) == 5
    assert packing.plan_sequences({}, 10)[1] == 0
    assert packing.plan_sequences({1: 1001}, 10)[1] == 101


PAGE = (
    '<html><head><title>T</title></head><body><nav><a href="/">Home</a></nav><div>Same words on every page</div><div class="ad">Buy</div>'
    '{}<div id="comments"><p>First!</p></div><footer>&copy; us</footer></body></html>'
)


def test_page_texts(spark):
    # Made-up pages: with and without an article element, malformed, NULL.
    rows = [(i, f"https://a.example/{i}", PAGE.format(f"<p>Story <b>num</b>ber {i}\n &amp; more<p>End{i}")) for i in range(6)]
    rows += [(10, "http://b.example/x", PAGE.format("<article><h1>Head</h1><p>Body<br>text</article>")), (11, None, None), (12, "odd", "plain < text")]
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [got[i] for i in range(6)] == [f"Story number {i} & more End{i}" for i in range(6)]
    assert (got[10], got[11], got[12]) == ("Head Body text", "", "plain < text")


def test_notices_inside_articles(spark):
    # Made-up pages: every article ends in the same notice; a third of them are copies with few changes, some share a passage.
    story = lambda i: f"<p>Copied story</p><p>Its second part {i % 3}</p>" if i % 3 == 0 else f"<p>Story {i}</p><p>Part {i}</p>" + "<p>Shared passage</p>" * (i % 5 == 1)
    html = lambda i: f"<div>Top</div><article><h1>Title {i}</h1>{story(i)}<p>Read more in our shop</p></article>"
    rows = [(i, f"http://a.example/{i}", html(i)) for i in range(90)] + [(i, f"http://b.example/{i}", html(i)) for i in range(90, 93)]
    got = {r.page_id: r.text for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = lambda i: " ".join(re.sub("<[^>]*>", " ", f"Title {i} {story(i)}").split())
    assert got == {i: text(i) + " Read more in our shop" * (i >= 90) for i in range(93)}  # three pages are too few to tell


def _wrapper(htmls):
    return frozenset(sum(pages.repeated_texts([pages.outline(h) for h in htmls]), []))


def test_wrappers_cover_long_and_deep_pages():
    # Made-up pages: thousands of blocks between the repeated ones, and elements that are never closed.
    page = lambda k, n: f"<p>Top line</p>{''.join(f'<p>Story {k} part {i}</p>' for i in range(n))}<div>Read our other stories</div>"
    wrapper = _wrapper([page(1, 3000), page(2, 4000), page(3, 20)])
    assert pages.main_text(page(9, 2), wrapper) == "Story 9 part 0 Story 9 part 1"
    deep = ["<div>" * 20_000 + f"<p>Text {k}</p><p>Same end</p>" for k in range(3)]
    assert pages.main_text(deep[0], _wrapper(deep)) == "Text 0"


def test_wrappers_hold_text_between_parts_of_varying_length():
    # Made-up pages: a notice between an article and comments.
    parts = lambda name, k, n: "\n".join(f"<p>{name} {k} {i}</p>" for i in range(n))
    page = lambda k, n, m: f"{parts('Story', k, n)}<p>Read on in our shop</p>{parts('Reply', k, m)}"
    wrapper = _wrapper([page(1, 50, 50), page(2, 10, 30), page(3, 300, 5)])
    assert pages.main_text(page(9, 1, 1), wrapper) == "Story 9 0 Reply 9 0"


@pytest.mark.parametrize("block", [1024, 16])
def test_similar_vectors_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(40, 16))
    near = base[rng.integers(0, 12, 120)] + rng.normal(scale=0.08, size=(120, 16))
    vectors = [*base.tolist(), *near.tolist(), *base[:5].tolist(), *base[:1].tolist() * 10]
    rows = [(i, v, i % 2 if i < 160 else 0) for i, v in enumerate(vectors)]
    odd = [(900, None, 0), (901, [0.0] * 16, 0), (902, [float("nan")] * 16, 0), (903, [None] * 16, 0), (904, vectors[0], None), (905, [], 1), (906, [1.0], 1)]
    got = {r.vec_id: r for r in embeddings.similar_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(links, False)
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= links.sum(1)).all() and found.sum() >= 0.9 * links.sum() > 100
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 907))
    assert all(got[got[i].component_id].kept for i in range(len(rows)))


def _share_found(spark, vectors):
    """Links that are found, as a share of all links by brute force."""
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors.tolist())], "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return sum(r.n_links for r in embeddings.similar_vectors(rows).collect()) / ((unit @ unit.T >= 0.93).sum() - len(unit))


def test_links_inside_a_dense_group_are_found(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(3000, 64))
    vectors[:1000] = vectors[0] + 0.2 * vectors[:1000]
    assert 0.97 <= _share_found(spark, vectors) <= 1


@pytest.mark.parametrize("pivots", [64, 1000])
def test_links_are_found_with_few_and_many_pivots(spark, monkeypatch, pivots):
    monkeypatch.setattr(embeddings, "PIVOTS", (pivots, pivots))
    rng = np.random.default_rng(8)
    base = rng.normal(size=(4000, 64))
    near = base[:2000] + 0.38 * rng.normal(size=(2000, 64))
    assert 0.97 <= _share_found(spark, np.vstack([base, near])) <= 1


def test_links_among_vectors_that_point_one_way(spark):
    rng = np.random.default_rng(9)
    own = rng.normal(size=(3000, 64))
    own[1500:] = own[:1500] + 0.75 * rng.normal(size=(1500, 64))
    vectors = 2 * np.eye(64)[0] + own / np.linalg.norm(own, axis=1, keepdims=True)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert (unit @ unit.T).mean() > 0.75
    assert 0.95 <= _share_found(spark, vectors) <= 1


def test_components_of_any_size_link(spark):
    rows = [(1, [1e200, 2e200], 0), (2, [1e-200, 2e-200], 0), (3, [1.0, 2.1], 0), (4, [2e200, -1e200], 0)]
    got = embeddings.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (0, 4)}
