"""Personal data in texts: fixed formats, and identifiers found by bootstrapped contexts.

E-mail and IP addresses, card and phone numbers have formats of their own.  They
are also the seeds for identifiers that have none: the words before a seed are a
lexical pattern ("call me at ..."), and other things with digits that follow the
same words are likely of the same kind.  Long mixtures of letters and digits, the
shape of keys and tokens, are seeds too, but are reported only after such words.

Spark scores the graph of patterns and instances in turns.  A pattern is as good
as its instances are on average, an instance as good as the patterns it follows,
seeds are certain.  Patterns that stay above a confidence and have support from
several seeds give the identifiers after them away.  These identifiers support
further patterns, with the confidence of the pattern that found them, and the
scoring is repeated until no pattern is added.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from retailkit.llm.common import fixed, whole

KINDS = ("email", "ip", "card", "phone", "identifier")  # the last one is found by its context
TURNS = 3  # turns of scoring
CONFIDENCE = 0.6  # least score of a pattern that finds identifiers
SUPPORT = 5  # different seeds or identifiers found before that such a pattern needs
SPANS = "array<struct<kind:int,start:int,end:int>>"
MENTIONS = "array<struct<start:int,end:int,pattern:long,instance:long,seed:boolean,formatted:boolean>>"

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match starts where its digits start, so other places need not be tried.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_KEY = re.compile(r"(?=.*[A-Za-z])(?=(?:.*?[0-9]){4})[A-Za-z0-9_+/=-]{20,}")
_WITH_DIGITS = re.compile(r"(?<!\S)(?=\S*[0-9])\S+")


def _emails(text: str):
    """Spans of ``local@domain``, found from their at-signs."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _is_card(digits: str) -> bool:
    """12 to 19 digits whose checksum, with every second digit from the end doubled, is a multiple of ten."""
    if not 12 <= len(digits) <= 19:
        return False
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def formatted(text: str) -> list[tuple[int, int, int]]:
    """``kind, start, end`` of everything with a format of its own, by start and then kind."""
    found = [(0, *s) for s in _emails(text)]
    if _DIGIT.search(text):
        found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m[0].split("."))]
        found += [(2, *m.span()) for m in _CARD.finditer(text) if _is_card(m[0].replace(" ", "").replace("-", ""))]
        found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[1], s[0]))


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int, int, bool, bool]]:
    """Seeds and possible identifiers with the hashes of the two words before them and of themselves."""
    places = [(s, e, True, True) for _, s, e in spans]
    if _DIGIT.search(text):
        starts, ends = [s for _, s, _ in spans], [0, *accumulate((e for _, _, e in spans), max)]
        for m in _WITH_DIGITS.finditer(text):
            bare = m[0].strip(".,;:!?\"'()[]<>|")
            start = m.start() + m[0].find(bare)
            end = start + len(bare)
            # Of the spans that begin before its end, the one that reaches furthest tells whether any overlaps.
            if len(_DIGIT.findall(bare)) >= 4 and ends[bisect_left(starts, end)] <= start:
                places.append((start, end, _KEY.fullmatch(bare) is not None, False))
    out = []
    for start, end, seed, known in places:
        before = text[max(0, start - 200) : start].rstrip("\"'([<").lower().split()[-2:]
        if before:
            pattern = _DIGIT.sub("0", " ".join(before))
            out.append((start, end, _signed(pattern), _signed(text[start:end]), seed, known))
    return out


def _signed(text: str) -> int:
    return xxh64_intdigest(text) - (1 << 63)


def _judged(graph: DataFrame) -> DataFrame:
    """``sure, confidence`` of patterns that are sure enough to find identifiers, given distinct ``pattern, instance, known``.

    ``known`` is the score of an instance that is a seed or was found before, else NULL.
    """
    scores = graph.withColumn("score", F.coalesce("known", F.lit(0.0)))
    for _ in range(TURNS):
        patterns = scores.groupBy(F.col("pattern").alias("p")).agg(F.avg("score").alias("pattern_score"))
        # Inverted keys make the joins shuffle both sides, so that a frequent pattern's rows can be split.
        judged = scores.join(patterns, F.bitwise_not("pattern") == F.bitwise_not("p"))
        instances = judged.groupBy(F.col("instance").alias("i")).agg(F.avg("pattern_score").alias("instance_score"))
        joined = scores.join(instances, F.bitwise_not("instance") == F.bitwise_not("i"))
        scores = fixed(joined.select("pattern", "instance", "known", F.coalesce("known", "instance_score").alias("score")))
    final = scores.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.count("known").alias("support"))
    return final.where((F.col("confidence") >= CONFIDENCE) & (F.col("support") >= SUPPORT)).select(F.col("pattern").alias("sure"), "confidence")


def _scored(graph: DataFrame) -> DataFrame:
    """``sure`` patterns, given distinct ``pattern, instance, seed``: what they find supports others, until none is added."""
    graph = graph.select("pattern", "instance", F.when(F.col("seed"), 1.0).alias("known"))
    before = 0
    while True:
        sure = fixed(_judged(graph))
        accepted = sure.count()
        if accepted <= before:
            return sure.select("sure")
        before = accepted
        follows = graph.join(sure, F.bitwise_not("pattern") == F.bitwise_not("sure"))
        found = follows.groupBy(F.col("instance").alias("i")).agg(F.max("confidence").alias("found"))
        joined = graph.join(found, F.bitwise_not("instance") == F.bitwise_not("i"), "left")
        graph = fixed(joined.select("pattern", "instance", F.greatest("known", "found").alias("known")))


def find_private(docs: DataFrame) -> DataFrame:
    """``doc_id, base, spans`` for every row of ``docs``; both are arrays of ``kind, start, end`` in code points.

    ``base`` holds what has a format of its own, ``spans`` also the identifiers
    found by context; both are sorted by start, then kind, and ``end`` is
    exclusive.  A NULL text is an empty one and has none.  Repeated rows and
    rows without ``doc_id`` are each returned with their own text's spans.
    """

    @F.pandas_udf(f"base {SPANS}, mentions {MENTIONS}")
    def read(texts: pd.Series) -> pd.DataFrame:
        base = [formatted(t) for t in texts]
        seen = [mentions(t, b) for t, b in zip(texts, base)]
        as_rows = lambda names, rows: [dict(zip(names, r)) for r in rows]
        return pd.DataFrame({
            "base": [as_rows(("kind", "start", "end"), b) for b in base],
            "mentions": [as_rows(("start", "end", "pattern", "instance", "seed", "formatted"), m) for m in seen],
        })

    text_hash = F.xxhash64("doc_id", "text")
    rows = fixed(docs.select("doc_id", text_hash.alias("row"), read(whole(F.col("text"))).alias("found")).select("doc_id", "row", "found.*"))
    seen = rows.select("row", F.inline("mentions"))
    sure = _scored(fixed(seen.select("pattern", "instance", "seed").distinct()))
    extra = seen.where("NOT formatted").join(sure, F.bitwise_not("pattern") == F.bitwise_not("sure"), "left_semi")
    span = F.struct(F.lit(len(KINDS) - 1).alias("kind"), "start", "end")
    extra = extra.groupBy(F.col("row").alias("of")).agg(F.collect_set(span).alias("extra"))
    both = F.when(F.col("extra").isNull(), F.col("base")).otherwise(
        F.array_sort(F.concat("base", "extra"), lambda a, b: F.when(a.start != b.start, a.start - b.start).otherwise(a.kind - b.kind))
    )
    return rows.join(extra, F.col("row") == F.col("of"), "left").select("doc_id", "base", both.alias("spans"))


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s.kind), s.start.cast("string"), s.end.cast("string"))), ",")
