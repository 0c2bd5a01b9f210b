"""Conversations as training windows of a bounded number of tokens.

A window holds whole turns: the conversation's system turn, the last turns of the
window before it, up to a limit, and new turns.  Prefix sums of the turns' tokens
choose which new turns a window gets.  Only assistant texts are trained on, each in
the one window where it is new; repeated turns are context.

A turn is written as ``<turn>role<says>text</turn>`` and a line break.  Where a
role or text holds one of these three marks, it gets a backslash after the ``<``,
as do marks that have backslashes there already, so reading takes back one each.

Conversations are cut into parts by turn number, so that windows are chosen for
one part at a time and no task needs all turns of a long conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailkit.llm.common import whole

PART = 1024  # turn numbers of a part of a conversation
TOKEN = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]"  # a word or a sign counts as a token
_MARK = r"(\\*)(turn>|says>|/turn>)"


def escaped(text: Column) -> Column:
    """The text with a backslash more in everything that looks like a mark of the template."""
    return F.regexp_replace(text, "<" + _MARK, r"<\\$1$2")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<\\" + _MARK, "<$1$2")


def _piece(turn: Column) -> Column:
    return F.concat(F.lit("<turn>"), turn["role"], F.lit("<says>"), turn["said"], F.lit("</turn>\n"))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _piece), "")


def training_windows(turns: DataFrame, budget: int = 2048, history: int = 256) -> DataFrame:
    """``conv_id, part, window, text, new_from, losses`` for every window of the conversations in ``turns``.

    ``turns`` holds ``conv_id, turn, role, text``.  Windows follow each other by
    ``part`` and ``window``.  New turns begin after ``new_from`` characters of
    ``text``; ``losses`` are the ``start`` and ``end`` of what is trained on.  At
    most ``history`` tokens of earlier turns are repeated.  A window has at most
    ``budget`` tokens unless the system turn and a single new one need more:
    nothing is cut.  The system turn is a conversation's first one, if its role
    is ``system``.

    A NULL role or text is an empty one.  Rows without ``turn`` come first, rows of
    one turn number follow each other by role and text, and repeated rows all stay.
    Rows without ``conv_id`` form one conversation.  An empty table gives no rows,
    and other columns play no part.
    """
    turn = F.struct("turn", escaped(whole(F.col("role"))).alias("role"), escaped(whole(F.col("text"))).alias("said"))
    rows = turns.select(
        # Without NULLs, joins and windows can share one partitioning.
        F.coalesce("conv_id", F.lit(0)).alias("key"), F.col("conv_id").isNull().alias("nameless"),
        F.coalesce(F.floor(F.col("turn") / PART), F.lit(-(1 << 62))).alias("part"), turn.alias("at"),
    )
    rows = rows.withColumns({"tokens": 3 + F.regexp_count("at.said", F.lit(TOKEN)), "chars": F.char_length(_piece(F.col("at")))})
    conversation, part = ["key", "nameless"], ["key", "nameless", "part"]

    # One row for each part, with the part after it, and one for each system turn.
    parts = rows.groupBy(*part).agg(F.min(F.struct("at", "tokens")).alias("first"))
    along = Window.partitionBy(*conversation).orderBy("part")
    parts = parts.select(*part, F.lead("part").over(along).alias("next_part"), F.row_number().over(along).alias("number"), "first")
    system = parts.where("number = 1 AND first.at.role = 'system'")
    system = system.select(*conversation, F.col("part").alias("system_part"), F.col("first.tokens").alias("system_tokens"), _piece(F.col("first.at")).alias("system"))
    parts = parts.select(*part, "next_part").join(system.drop("system"), conversation, "left")

    # A window's new turns start in one half of its room, so they end within it; a turn longer than half stands alone.
    half = F.greatest(F.lit(budget - history) - F.coalesce("system_tokens", F.lit(0)), F.lit(2)) / 2
    order = Window.partitionBy(*part).orderBy("at")
    before = lambda value: F.coalesce(F.sum(value).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rows.join(parts, part).withColumn("alone", (F.col("tokens") > half).cast("int"))
    placed = placed.withColumns({"tokens_before": before("tokens"), "chars_before": before("chars"), "alone_before": before("alone"), "number": F.row_number().over(order)})
    placed = placed.withColumn("cell", F.struct(F.floor(F.col("tokens_before") / half), "alone_before", F.col("alone_before") + F.col("alone")))
    placed = placed.withColumn("opens", F.coalesce(F.col("cell") != F.lag("cell").over(order), F.lit(True)).cast("int"))
    placed = placed.withColumn("window", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))

    # The last turns of a window go to the next one too, which can be the first of the next part.
    placed = placed.withColumns({
        "end": F.max(F.col("tokens_before") + F.col("tokens")).over(Window.partitionBy(*part, "window")),
        "final": F.col("window") == F.max("window").over(Window.partitionBy(*part)),
    })
    is_system = F.coalesce((F.col("part") == F.col("system_part")) & (F.col("number") == 1), F.lit(False))
    own = F.struct("part", "window", F.lit(True).alias("new"))
    again = F.struct(
        F.when(F.col("final"), F.col("next_part")).otherwise(F.col("part")).alias("part"), F.when(F.col("final"), F.lit(1)).otherwise(F.col("window") + 1).alias("window"), F.lit(False).alias("new"),
    )
    targets = F.when((F.col("end") - F.col("tokens_before") <= history) & ~is_system, F.array(own, again)).otherwise(F.array(own))
    placed = placed.withColumn("to", F.explode(targets)).where("to.part IS NOT NULL")

    turn = F.struct(F.col("to.new").alias("new"), F.col("part").alias("of"), F.col("at.turn").alias("turn"), F.col("at.role").alias("role"), F.col("at.said").alias("said"), "chars_before")
    windows = placed.groupBy(*conversation, F.col("to.part").alias("part"), F.col("to.window").alias("window")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    windows = windows.where(F.exists("turns", lambda t: t.new)).join(system.drop("system_tokens"), conversation, "left")
    # In the window where the system turn is new, it stands among the new turns.
    is_new = (F.col("part") == F.col("system_part")) & (F.col("window") == 1)
    context = F.concat(F.when(is_new, F.lit("")).otherwise(whole(F.col("system"))), _joined(F.filter("turns", lambda t: ~t.new)))
    windows = windows.select(*conversation, "part", "window", context.alias("context"), F.filter("turns", lambda t: t.new).alias("new"))
    start = lambda t: F.char_length("context") + t.chars_before - F.col("new")[0]["chars_before"] + F.char_length(t.role) + len("<turn><says>")
    losses = F.transform(F.filter("new", lambda t: t.role == "assistant"), lambda t: F.struct(start(t).alias("start"), (start(t) + F.char_length(t.said)).alias("end")))
    return windows.select(
        F.when(~F.col("nameless"), F.col("key")).alias("conv_id"), "part", "window", F.concat("context", _joined(F.col("new"))).alias("text"),
        F.char_length("context").alias("new_from"), losses.alias("losses"),
    )


def read_windows(windows: DataFrame) -> DataFrame:
    """``conv_id, turns, trained, n_chars`` of every conversation, read from the texts of its windows.

    ``turns`` are its ``role`` and ``text`` in order, each once; ``trained`` is all
    text under the loss mask, and ``n_chars`` the length of all windows.
    """
    new = F.substring("text", F.col("new_from") + 1, F.char_length("text"))
    pieces = F.transform(F.filter(F.split(new, "</turn>\n"), lambda p: p != ""), lambda p: F.split(F.substring(p, F.lit(len("<turn>") + 1), F.char_length(p)), "<says>"))
    turns = F.transform(pieces, lambda p: F.struct(unescaped(p[0]).alias("role"), unescaped(p[1]).alias("text")))
    trained = F.array_join(F.transform("losses", lambda s: unescaped(F.substring("text", s.start + 1, s.end - s.start))), "")
    read = windows.select("conv_id", F.struct("part", "window", turns.alias("turns"), trained.alias("trained")).alias("w"), F.char_length("text").cast("long").alias("chars"))
    whole_conversation = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"), F.sum("chars").alias("n_chars"))
    return whole_conversation.select("conv_id", F.flatten("w.turns").alias("turns"), F.array_join("w.trained", "").alias("trained"), "n_chars")
