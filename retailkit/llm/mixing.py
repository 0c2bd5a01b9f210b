"""Mixing sources to target weights by Sainte-Lague apportionment.

The corpus is counted in blocks of equally many words.  The sources claim
blocks with their target sizes, and the blocks go to the highest quotients
``claim / (k + 1/2)``, so whole numbers of blocks follow the targets as closely
as they can.  A source's blocks are dealt to its regions in the same way, and a
region's to its shards (bounded groups of documents, chosen by a seeded hash),
with their sizes as claims.  Within a shard the documents are lined up in seeded
order and the quota is taken from the front, starting over when the line ends.

Everything is a DataFrame expression.  What passes through one task has a row
for each source, for each region of one source, or for each shard of one region.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailkit.llm.common import WORD, fixed, replaced, whole

BLOCK = 16  # words of a block
SHARD_WORDS = 32_768  # about the words of a shard
SHARD_DOCS = 256  # about the documents of a shard
REGION = 4096  # shards of a source that share out blocks among themselves
WEIGHTS = (5, 2, 1)
MAX_PASSES = 3  # most times that a source may be repeated


def _whole_partition(w):
    return w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def source_targets(sizes: DataFrame, weights=WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Add ``target``, and ``place`` in the sources' order, to one row per ``source`` with its ``source_size``.

    In order of code points, NULL last, the sources weigh ``weights``, over and
    over.  The targets share all words by weight; what a source cannot take, as
    it would be repeated more than ``max_passes`` times, goes to the others by
    weight.  In order of size per unit of weight, the full sources come first:
    one is full if its limit is below its share of what those before it leave.
    """
    placed = sizes.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = placed.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("place") % len(weights)).cast("double"))
    weighed = weighed.withColumn("most", (F.col("source_size") * max_passes).cast("double"))
    order = Window.orderBy(F.col("most") / F.col("weight"), "place")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(_whole_partition(order)) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    share = weighed.withColumn("level", left / F.sum("weight").over(onward))
    share = share.withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    # The first source that is not full sets the level for all that follow.
    open_level = F.first(F.when(~F.col("full"), F.col("level")), ignorenulls=True).over(_whole_partition(order))
    target = F.when(F.col("full"), F.col("most")).otherwise(open_level * F.col("weight"))
    return share.withColumn("target", target).select(*sizes.columns, "place", "target")


def apportion(claims: DataFrame, group: list[str], key: str, claim: str, seats: Column) -> DataFrame:
    """Add ``quota``: of ``seats`` whole seats per group, those that the row gets by highest quotients.

    A row's quota lies within half a seat of ``claim / d`` for one divisor
    ``d`` per group, and ``d`` is known up to half a seat per row.  So the seats
    below that range are given at once, and only the few quotients within it,
    three a row at most on average, are ranked.
    """
    every = _whole_partition(Window.partitionBy(*group))
    n, rows, total = F.col("_seats"), F.count("*").over(every), F.sum(claim).over(every)
    exact = claims.withColumn("_seats", seats.cast("double")).withColumn("_rows", rows).withColumn("_total", total)
    per_seat = F.when(F.col("_total") > 0, F.col(claim) / F.col("_total")).otherwise(F.lit(0.0))
    low = F.greatest(F.lit(0.0), F.floor(per_seat * (n - F.col("_rows") / 2) - 0.5))
    high = F.ceil(per_seat * (n + F.col("_rows") / 2) + 0.5)
    bounds = exact.withColumn("_low", low.cast("long")).withColumn("_high", high.cast("long"))
    open_seats = (F.col("_seats") - F.sum("_low").over(every)).cast("long")
    bounds = bounds.withColumn("_open", open_seats)
    ranked = bounds.where((F.col("_high") > F.col("_low")) & (F.col(claim) > 0)).select(
        *group, key, "_open", claim, F.explode(F.sequence(F.col("_low"), F.col("_high") - 1)).alias("_k")
    )
    highest = Window.partitionBy(*group).orderBy((F.col(claim) / (F.col("_k") + 0.5)).desc(), key, "_k")
    won = ranked.withColumn("_rank", F.row_number().over(highest)).where("_rank <= _open").groupBy(*group, key).agg(F.count("*").alias("_won"))
    return bounds.join(won, [*group, key], "left").select(*claims.columns, (F.col("_low") + F.coalesce("_won", F.lit(0))).alias("quota"))


def mix(docs: DataFrame, seed: int = 0, weights=WEIGHTS, max_passes: int = MAX_PASSES) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with its words ``size``, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts repeats: the document ``taken div size`` times and then
    its first ``taken mod size`` words.  It never exceeds ``max_passes`` times
    the size, and a source's sum is within about a block of its ``target``.
    A NULL text has no words and nothing taken; rows without source are a
    source of their own; repeated rows count as often as they occur; an empty
    table gives no rows.  Runs with one seed agree.  Columns of ``docs`` may
    have any names, as they stay inside ``row``.
    """
    size = F.regexp_count(whole(F.col("text")), F.lit(WORD)).cast("long")
    sized = docs.select(
        F.struct("*").alias("row"), F.col("source").alias("from"), size.alias("size"), F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    )
    sizes = fixed(sized.groupBy(F.col("from").alias("source")).agg(F.sum("size").alias("source_size"), F.count("*").alias("source_docs")))
    shards = F.greatest(F.ceil(F.col("source_size") / SHARD_WORDS), F.ceil(F.col("source_docs") / SHARD_DOCS))
    targets = source_targets(sizes, weights, max_passes).withColumn("everything", F.lit(0))
    blocks = F.round(F.sum("source_size").over(_whole_partition(Window.partitionBy("everything"))) / BLOCK)
    quotas = apportion(targets, ["everything"], "place", "target", blocks)
    sources = fixed(quotas.select("source", "place", "source_size", "target", shards.cast("long").alias("shards"), F.col("quota").alias("source_quota")))

    # Keyed by a hash, the join shuffles both sides if the sources are many; a hot source's rows can then be split.
    from_source = (F.xxhash64("from") == F.xxhash64("source")) & F.col("from").eqNullSafe(F.col("source"))
    placed = sized.join(sources, from_source).withColumn("shard", F.pmod("draw", "shards"))
    region = F.floor(F.col("shard") / REGION).alias("region")
    per_shard = fixed(placed.groupBy("place", region, "shard", "source_quota").agg(F.sum("size").alias("shard_size")))
    regions = per_shard.groupBy("place", "region", "source_quota").agg(F.sum("shard_size").alias("region_size"))
    regions = apportion(regions, ["place"], "region", "region_size", F.col("source_quota"))
    per_shard = per_shard.join(regions.select("place", "region", F.col("quota").alias("region_quota")), ["place", "region"])
    dealt = apportion(per_shard, ["place", "region"], "shard", "shard_size", F.col("region_quota"))
    total = F.least(F.col("quota") * BLOCK, F.col("shard_size") * max_passes)
    dealt = dealt.select("place", "shard", "shard_size", total.alias("total"))

    line = Window.partitionBy("place", "shard").orderBy("draw", "row.doc_id").rowsBetween(Window.unboundedPreceding, 0)
    lined = placed.withColumn("start", F.sum("size").over(line) - F.col("size")).join(dealt, ["place", "shard"])
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("total") / F.col("shard_size"))).otherwise(0)
    rest = F.col("total") - passes * F.col("shard_size")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("start")))
    return lined.select("row", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix as documents, with the columns of ``docs``: a row for each time that a document is taken.

    The last row of a document may hold its first words only, with the white
    space between them; its ``n_chars``, if there is such a column, is counted anew.
    """
    text, size, taken = F.col("row.text"), F.col("size"), F.col("taken")
    pieces = F.regexp_extract_all(text, F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    part = F.array_join(F.slice(pieces, F.lit(1), (taken % size).cast("int")), "")
    times = F.array_repeat(text, F.floor(taken / size).cast("int"))
    texts = F.when(taken % size > 0, F.concat(times, F.array(part))).otherwise(times)
    rows = mix(docs, seed).where("taken > 0").select("row", F.explode(texts).alias("taken_text"))
    return rows.select(*(replaced(c, F.col("taken_text")) for c in docs.columns))
