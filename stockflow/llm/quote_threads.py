"""Conversations rebuilt from the quotes in messages.

A line that begins with ">" quotes another message; each further ">" is a quote inside the quote.
What a message says on one level is a passage. Only letters and digits in lower case count, so
markers, punctuation, spacing and line breaks do not matter, and a quote may be wrapped anew.

A message replies to the one that says what it quotes. Short answers such as "Thanks" are common,
so what that message itself quotes counts too: the passages of the reply, one level up, are
compared with those of earlier messages, and the longest run of equal ones from the first level on
decides. That nothing more is quoted counts as one more passage. Where a quote was shortened, its
single lines lead to the message, with the next passage if possible and alone otherwise; of these
the most telling one decides, which the fewest messages have. Of messages that are alike in all
this, the first is taken. Following replies upwards gives the opening message of each conversation
and a message's depth in it. A conversation's messages are numbered in reply order: by depth, then
by the time sent, so each comes after the one that it answers.

Only earlier messages can be quoted, so replies never form a circle. Messages without quotes, with
quotes of unknown lines, and null or empty ones open a conversation of their own. Messages need a
unique id; rows with a null id are kept and link to nothing. Columns of the messages that are named
like one of the results give way to it. Equal passages and lines of many
messages cost one row each after a first aggregation.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.sources.store import output_root

RESULTS = ["parent", "conversation", "depth", "position", "reply"]
QUOTE = r"^\s*((?:>\s*)+)"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def passages(text: Column) -> Column:
    """What a text says by quote level: structs of level and lines, less all but letters and digits."""
    def parsed(line: Column) -> Column:
        level = F.length(F.regexp_replace(F.regexp_extract(line, QUOTE, 1), r"\s+", ""))
        return F.struct(level.alias("level"), F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", "").alias("plain"))

    def by_level(lines: Column) -> Column:
        return F.transform(F.array_sort(F.array_distinct(lines["level"])), lambda level: F.struct(
            level.alias("level"), F.filter(lines, lambda line: line["level"] == level)["plain"].alias("lines")))

    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), parsed)
    return _with(F.filter(lines, lambda line: line["plain"] != ""), by_level)


def keys(text: Column, level: int) -> Column:
    """Hashes of what a text says from a quote level on, as structs of doubt, place and key.

    Keys of a reply's first level equal those of the message it quotes at level 0. The longer the
    run of passages that a key stands for, the less the doubt; single lines come after passages.
    """
    def key(doubt: Column | int, place: Column | int, *parts: Column) -> Column:
        return F.struct(*[(x if isinstance(x, Column) else F.lit(x)).alias(name) for name, x in (
            ("doubt", doubt), ("place", place))], F.xxhash64(*parts).alias("key"))

    def listed(said: Column) -> Column:
        hashes = F.transform(said, lambda x: F.xxhash64(x["level"] - level, F.array_join(x["lines"], "")))
        lines = F.when(said[0]["level"] == level, said[0]["lines"])
        runs = _with(F.concat(hashes, F.array(F.lit(0).cast("long"))), lambda all_: F.transform(
            F.sequence(F.lit(1), F.size(all_)), lambda n: key(-2 * n, 0, F.slice(all_, 1, n))))
        inside = F.when(F.size(said) > 1, _with(hashes[1], lambda below: F.transform(
            lines, lambda line, place: key(-3, place, line, below))))
        alone = F.transform(lines, lambda line, place: key(-1, place, line))
        none = F.array().cast("array<struct<doubt:int,place:int,key:bigint>>")
        return F.when(F.size(said) > 0, F.concat(runs, F.coalesce(inside, none), F.coalesce(alone, none)))

    return _with(F.filter(passages(text), lambda x: x["level"] >= level), listed)


def unquoted(text: Column) -> Column:
    """A text without the lines that quote others."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda line: ~line.rlike(QUOTE)), "\n")


def replies(messages: DataFrame) -> DataFrame:
    """(id, parent) of messages that quote an earlier one; `messages` has id, sent and text."""
    known = messages.where("id IS NOT NULL")
    said, quoted = (known.select("id", "sent", F.inline(keys(F.col("text"), level))) for level in (0, 1))
    first = said.groupBy("key").agg(F.min(F.struct("sent", "id")).alias("origin"), F.count("*").alias("uses"))
    found = quoted.join(first, "key").where(F.col("origin") < F.struct("sent", "id"))
    return found.groupBy("id").agg(F.min(F.struct("doubt", "uses", "place", "origin")).alias("best")).select(
        "id", F.col("best.origin.id").alias("parent"))


def in_reply_order(linked: DataFrame) -> DataFrame:
    """Messages (id, sent, conversation, depth) with their position in the conversation, from 1.

    They are sorted over all tasks, so a long conversation may span several; its length in the tasks
    before then counts too. No task needs a whole conversation."""
    order = ["conversation", "depth", "sent", "id"]
    # A stored order, as a range sort run anew might cut elsewhere.
    placed = (linked.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id())
              .withColumn("_task", F.shiftright("_at", 33)).checkpoint())
    spans = placed.groupBy("conversation", "_task").agg(F.min("_at").alias("_first"), F.count("*").alias("_length"))
    before = Window.partitionBy("conversation").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_length").over(before), F.lit(0))).drop("_length")
    return placed.join(spans, ["conversation", "_task"]).withColumn(
        "position", F.col("_at") - F.col("_first") + F.col("_before") + 1).drop("_at", "_task", "_first", "_before")


def conversations(messages: DataFrame) -> DataFrame:
    """Messages with parent, conversation (id of the opening message), depth, position and reply text.

    In each round a message looks up where the message it points to points, so the distance to
    the opening message halves. Messages that have reached it take no part in later rounds, so a
    few long conversations don't cost a round over all messages.
    """
    output_root(messages.sparkSession)
    parents = replies(messages).checkpoint()
    arrived, moving = [], parents.select("id", F.col("parent").alias("top"), F.lit(1).alias("depth"))
    while True:
        above = reduce(DataFrame.union, arrived, moving).select(
            F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"))
        moved = moving.join(above, "top", "left").checkpoint()
        arrived.append(moved.where("next IS NULL").select("id", "top", "depth"))
        moving = moved.where("next IS NOT NULL").select(
            "id", F.col("next").alias("top"), (F.col("depth") + F.col("more")).alias("depth"))
        if moving.isEmpty():
            break
    up = reduce(DataFrame.union, arrived)
    linked = (messages.where("id IS NOT NULL").select("id", "sent").join(parents, "id", "left").join(up, "id", "left")
              .select("id", "sent", "parent", F.coalesce("top", "id").alias("conversation"),
                      F.coalesce("depth", F.lit(0)).alias("depth")))
    return (messages.drop(*RESULTS).join(in_reply_order(linked).drop("sent"), "id", "left")
            .withColumn("depth", F.coalesce("depth", F.lit(0))).withColumn("position", F.coalesce("position", F.lit(1)))
            .withColumn("reply", unquoted(F.col("text"))))
