"""Conversations rebuilt from messages that quote each other.

A line's quote level is the number of ``>`` before it. Every line is a passage:
lower-cased, with runs of white space as one blank, it is hashed and looked up
among what earlier messages wrote. So is all that a message says at one level,
alone and together with what that answers. A reply's parent is the latest message
before it that wrote what it quotes. Chains of parents then give each message's
conversation and depth, and the quotes are taken out of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from locusdepth.llm.store import written

MARKS = r"^[ \t>]*>"
ATTRIBUTION = r"(?i)^(on|am|le|el) .*(wrote|schrieb|écrit|escribió) ?:$"


def quoted_lines(text: Column) -> Column:
    """(level, body) of every line of a text."""
    def split(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 0)
        return F.struct(F.length(F.regexp_replace(marks, "[^>]", "")).alias("level"),
                        F.regexp_replace(line, MARKS, "").alias("body"))
    return F.transform(F.split(F.regexp_replace(text, "\r", ""), "\n"), split)


def introduces(lines: Column, at: Column) -> Column:
    """Whether line ``at`` says who wrote the quote that follows it, blank lines aside."""
    line = lines[at]
    after = F.filter(F.slice(lines, at + 2, F.size(lines)), lambda other: other["body"].rlike(r"[^ \t]"))
    return F.trim(line["body"]).rlike(ATTRIBUTION) & F.coalesce(F.get(after, F.lit(0))["level"] > line["level"], F.lit(False))


def passage_key(body: Column) -> Column:
    """Hash of a passage that ignores case and spacing."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(body), r"\s+", " ")))


def without_quotes(text: Column) -> Column:
    """The lines that the message itself adds, without the line that introduces a quote."""
    def said(lines: Column) -> Column:
        own = F.filter(lines, lambda line, at: (line["level"] == 0) & ~introduces(lines, at))
        return F.trim(F.array_join(F.transform(own, lambda line: line["body"]), "\n"))
    # A one-element transform names the lines, so that they are split once.
    return F.transform(F.array(quoted_lines(text)), said)[0]


def passages(messages: DataFrame, id_col: str, text_col: str, scope_cols: list[str]) -> DataFrame:
    """(id, level, kind, passage) of all that a message writes (level 0) or quotes (from 1 on).

    Kind 0 is a line, 1 all lines of a level, and 2 those with the lines one level
    deeper, which they answer. A message that only quotes has a passage of kind 2 too,
    so that a reply to it can be told by what lies below the gap.
    """
    lines = F.transform(
        F.array(F.filter(quoted_lines(F.col(text_col)), lambda line: line["body"].rlike(r"[^ \t]"))),
        lambda written_lines: F.transform(written_lines, lambda line, at: F.struct(
            line["level"].alias("level"), passage_key(line["body"]).alias("key"),
            introduces(written_lines, at).alias("introduces"))))[0]
    parsed = messages.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), (F.xxhash64(*scope_cols) if scope_cols else F.lit(0)).alias("scope"), lines.alias("lines"))

    def said(level: Column) -> Column:
        own = F.filter("lines", lambda line: (line["level"] == level) & ~line["introduces"])
        return F.struct(level.alias("level"), F.xxhash64(F.transform(own, lambda line: line["key"])).alias("key"),
                        F.size(own).alias("size"))
    levels = F.array_distinct(F.transform("lines", lambda line: line["level"]))
    spoken = F.filter(F.transform(levels, said), lambda text: text["size"] > 0)
    texts = parsed.withColumn("texts", F.map_from_entries(F.transform(
        spoken, lambda text: F.struct(text["level"], text["key"]))))

    def passage(level: Column, kind: int, *key: Column) -> Column:
        return F.struct(level.alias("level"), F.lit(kind).alias("kind"), F.xxhash64("scope", F.lit(kind), *key).alias("passage"))

    def at(level: Column) -> Column:
        return F.coalesce(F.try_element_at("texts", level), F.lit(0))
    spots = F.array_distinct(F.flatten(F.transform(F.map_keys("texts"), lambda n: F.array(n, F.greatest(n - 1, F.lit(0))))))
    return texts.select("id", F.explode(F.concat(
        F.transform("lines", lambda line: passage(line["level"], 0, line["key"])),
        F.transform(F.map_keys("texts"), lambda n: passage(n, 1, at(n))),
        F.transform(spots, lambda n: passage(n, 2, at(n), at(n + 1))))).alias("found")).select("id", "found.*")


def latest_authors(found: DataFrame) -> DataFrame:
    """(id, level, kind, parent) of every quoted passage that an earlier message wrote, the latest such one.

    Passages are sorted by hash and id over all tasks, so one that a large share of
    the messages use is spread over several. Each task carries the last author along
    its rows; what the last passage of a task knows is handed on to the next task.
    """
    ranged = found.repartitionByRange("passage", "id").withColumn("part", F.spark_partition_id())
    order = Window.partitionBy("part", "passage").orderBy("id", F.col("level") == 0)
    seen = written(
        ranged.select("*", F.last(F.when(F.col("level") == 0, F.col("id")), ignorenulls=True)
                      .over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("parent"),
                      F.lead("id").over(order).isNull().alias("ends"))
        .where("level > 0 or ends"), "authors")
    last = seen.where("ends").groupBy("part").agg(F.max(F.struct("passage", "parent")).alias("last")).select("part", "last.*")
    handed = last.select(
        F.lead("part").over(Window.orderBy("part")).alias("part"), "passage",
        F.last("parent", ignorenulls=True).over(Window.partitionBy("passage").orderBy("part")).alias("handed"))
    return (seen.where("level > 0").join(F.broadcast(handed), ["part", "passage"], "left")
            .select("id", "level", "kind", F.coalesce("parent", "handed").alias("parent")).where("parent is not null"))


def link_replies(messages: DataFrame, id_col: str, text_col: str, scope_cols: list[str]) -> DataFrame:
    """(id, parent) of every message that quotes an earlier one.

    Ids grow with time. Quotes are only looked up among messages with equal
    ``scope_cols``, such as a mailbox or channel, null being a value like any other;
    without any, among all. The lowest quote level with a known author decides. There a
    message that wrote all of the level in answer to the same text comes first, then
    one that wrote all of it, then the one that wrote most of its lines. Where several
    wrote the same, the latest before the reply is meant.
    """
    quoted = latest_authors(passages(messages, id_col, text_col, scope_cols))
    return (quoted.groupBy("id", "level", "kind", "parent").count().groupBy("id")
            .agg(F.max(F.struct(-F.col("level"), "kind", "count", "parent"))["parent"].alias("parent")))


def conversations(messages: DataFrame, id_col: str, text_col: str, scope_cols: list[str]) -> DataFrame:
    """``messages`` with ``conversation``, ``depth`` and ``parent``, and their text without quotes.

    The conversation is the id of its first message, which has depth 0 and no parent.
    Sorting by conversation, depth and id gives each conversation in reply order. A
    message that quotes nothing known starts its own; a null text stays null, and a
    null id has no conversation. Every round doubles how far up a message sees, so a
    thread a thousand replies deep takes ten, and messages that see their top are done. Columns with the three new names are replaced.
    """
    links = written(link_replies(messages, id_col, text_col, scope_cols), "replies")
    open_rows = links.select("id", "parent", F.col("parent").alias("top"), F.lit(1).alias("depth"), F.lit(False).alias("done"))
    chains = open_rows
    settled = open_rows.limit(0)
    while True:
        above = chains.select(F.col("id").alias("top"), F.col("top").alias("next"), F.col("depth").alias("more"),
                              F.col("done").alias("ends"))
        moved = written(open_rows.join(above, "top", "left").select(
            "id", "parent", F.coalesce("next", "top").alias("top"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("ends", F.lit(True)).alias("done")), "chains")
        settled, open_rows = settled.unionByName(moved.where("done")), moved.where("not done")
        chains = settled.unionByName(open_rows)
        if open_rows.isEmpty():
            break
    placed = chains.select(F.col("id").alias("_id"), F.col("parent").alias("_parent"), F.col("top").alias("_top"),
                           F.col("depth").alias("_depth"))
    kept = [c for c in messages.columns if c not in ("conversation", "depth", "parent")]
    return (messages.select(*kept).join(placed, F.col(id_col) == F.col("_id"), "left")
            .select(F.coalesce("_top", id_col).alias("conversation"), F.coalesce("_depth", F.lit(0)).alias("depth"),
                    F.col("_parent").alias("parent"),
                    *(without_quotes(F.col(c)).alias(c) if c == text_col else F.col(c) for c in kept)))
