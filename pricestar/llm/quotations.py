"""Linking quoted passages to the messages they come from.

A line's quote level is the number of ``>`` marks it begins with.  Neighbouring lines of one
level form a passage.  The passage, its paragraphs and its lines are normalised (white space,
case of A-Z) and hashed, so a quote may be a part of a message or be wrapped anew.  Each such
piece of a quote is joined to the first message of its conversation that wrote it unquoted;
the nearest such message is the one replied to.  Replies then follow what they answer, without
the quotes.  Only built-in DataFrame functions are used.

Rows are messages ``conv_id, turn, role, text``.  Null text counts as empty, a message with a
null ``conv_id`` or ``turn`` links with nothing, and repeated rows stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from pricestar.llm.tables import saved

_MARKS = r"^(\s*>)+"


def _levels(text: Column) -> Column:
    """Lines as structs of quote level and text without marks."""
    def line(value: Column) -> Column:
        marks = F.regexp_extract(value, _MARKS, 0)
        level = F.length(F.regexp_replace(marks, r"[^>]", ""))
        return F.struct(level.alias("level"), F.regexp_replace(value, r"^(\s*>)+ ?", "").alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), line)


def _passages(rows: DataFrame) -> DataFrame:
    """``passages``, the runs of ``lines`` with one level, as structs of level and text.

    A passage begins where the level differs from the line before, so each line is looked at once.
    """
    line = lambda i: F.get("lines", i)
    begins = F.filter(F.sequence(F.lit(0), F.size("lines") - 1),
                      lambda i: (i == 0) | (line(i)["level"] != line(i - 1)["level"]))
    ends = F.concat(F.slice("begins", 2, F.size("begins")), F.array(F.size("lines")))

    def passage(begin: Column, end: Column) -> Column:
        text = F.array_join(F.transform(F.slice("lines", begin + 1, end - begin), lambda x: x["line"]), "\n")
        return F.struct(line(begin)["level"].alias("level"), text.alias("text"))

    return (rows.withColumn("begins", begins).withColumn("ends", ends)
            .withColumn("passages", F.zip_with("begins", "ends", passage)).drop("lines", "begins", "ends"))


def _folded(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _pieces(folded: Column) -> Column:
    """Normalised distinct texts: the whole passage first, then its paragraphs and lines."""
    none = F.array().cast("array<string>")
    paragraphs = F.when(folded.rlike(r"\n\s*\n"), F.split(folded, r"\n\s*\n")).otherwise(none)
    parts = F.when(F.contains(folded, F.lit("\n")), F.concat(F.array(folded), paragraphs, F.split(folded, "\n")))
    normal = F.transform(parts.otherwise(F.array(folded)), lambda t: F.trim(F.regexp_replace(t, r"\s+", " ")))
    return F.array_distinct(F.filter(normal, lambda t: t != ""))


def link_quotations(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, reply_to, quoted_passages, linked_passages, depth``.

    ``text`` is what the message itself says.  ``reply_to`` is the turn it answers: the latest
    earlier message whose passage it quotes, null if it quotes none.  ``depth`` counts the
    answers above it.
    """
    rows = _passages(messages.select("conv_id", "turn", "role", _levels(F.col("text")).alias("lines")))
    own = F.filter("passages", lambda p: p["level"] == 0)
    parts = saved(rows.select(
        "conv_id", "turn", "role",
        F.trim(F.array_join(F.transform(own, lambda p: p["text"]), "\n"), F.lit("\n ")).alias("text"),
        F.transform(F.transform("passages", lambda p: F.struct(p["level"], _folded(p["text"]).alias("text"))),
                    lambda p: F.struct((p["level"] > 0).alias("quoted"), F.transform(
                        _pieces(p["text"]), lambda t: F.xxhash64(t)).alias("pieces"))).alias("hashes")))
    known = parts.where("conv_id is not null and turn is not null")
    pieces = (known.select("conv_id", "turn", F.inline("hashes"))
              .select("conv_id", "turn", "quoted", F.get("pieces", F.lit(0)).alias("passage"),
                      F.explode("pieces").alias("piece")))
    # One row per piece and conversation, however many messages repeat it.
    original = pieces.where("not quoted").groupBy("conv_id", "piece").agg(F.min("turn").alias("source"))
    quoted = pieces.where("quoted").groupBy("conv_id", "turn", "passage", "piece").agg(F.count("*").alias("uses"))
    answers = (quoted.join(original, ["conv_id", "piece"], "left")
               .withColumn("source", F.when(F.col("source") < F.col("turn"), F.col("source")))
               .groupBy("conv_id", "turn", "passage").agg(F.max("source").alias("source"), F.max("uses").alias("uses"))
               .groupBy("conv_id", "turn").agg(F.max("source").alias("reply_to"),
                                               F.sum("uses").alias("quoted_passages"),
                                               F.sum(F.when(F.col("source").isNotNull(), F.col("uses")))
                                               .alias("linked_passages")))
    depths = _depths(known.select("conv_id", "turn").distinct().join(answers, ["conv_id", "turn"], "left"))
    linked = parts.select("conv_id", "turn", "role", "text").join(depths, ["conv_id", "turn"], "left")
    return linked.fillna(0, ["quoted_passages", "linked_passages", "depth"])


def _depths(nodes: DataFrame) -> DataFrame:
    """``nodes`` with ``depth`` and ``thread``, the first message above; links double in length per pass."""
    state = saved(nodes.select("*", F.col("reply_to").alias("up"),
                               F.col("reply_to").isNotNull().cast("int").alias("depth")))
    while state.where("up is not null").limit(1).count():
        above = state.select("conv_id", F.col("turn").alias("up"), F.col("up").alias("next"),
                             F.col("depth").alias("more"), F.coalesce("up", "turn").alias("top"))
        moved = state.where("up is not null").join(above, ["conv_id", "up"])
        state = saved(state.where("up is null").unionByName(
            moved.withColumn("depth", F.col("depth") + F.col("more")).withColumn("up", F.col("next"))
            .select(state.columns)))
    return state.drop("up")


def reply_ordered(messages: DataFrame) -> DataFrame:
    """Conversations without quotes, each message after the one it answers."""
    return link_quotations(messages).orderBy("conv_id", "depth", "turn")
