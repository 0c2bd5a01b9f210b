"""Small documents that the corpus tests build."""

from __future__ import annotations

import os
import random
from pathlib import Path

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


def made_up(n: int, seed: int = 1) -> list[tuple]:
    """Invented documents: NULL, empty and white texts, copies, near copies, shared lines and one long text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abdeilnorstu", k=rng.randint(2, 9))) for _ in range(400)] + ["é́t", "Über", "x-1", "3,5"]
    text = lambda k: "\n".join(" ".join(rng.choices(words, k=rng.randint(1, 12))).capitalize() + "." for _ in range(k))
    texts = [None, "", "  \n\t ", "one", "One two", "a\n\nb\n"] + [text(rng.randint(1, 12)) for _ in range(n)] + [text(900)]
    texts += texts[6:16] + [t + " end" for t in texts[10:20]] + [f"  A line that many share \n{t}" for t in texts[20:30]]
    return [(i * 3 + 1, t, "en", None if i % 7 == 0 else f"s{i % 4 * (i % 3)}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(made_up(60), DOCS).repartition(5).cache()


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Repeated rows, a row without id, and extra columns named as operators name theirs."""
    rows = made_up(12)
    more = rows + rows[6:9] + [(None, rows[8][1], None, None, None), (None, None, None, None, None)]
    clash = [(*r, 1, "x", 2, 3) for r in more]
    return spark.createDataFrame(clash, DOCS + ", size int, row string, component_id int, dropped int").cache()
