"""Linking replies to what they quote, and conversations without quotations.

Quoted lines start with ``>``, one for each level.  Neighbouring lines of one
level form a passage.  Passages and their sentences are normalised and hashed,
and what a message quotes is looked up among what messages wrote themselves.  The
original of a first-level quote is the message replied to; where none is known,
that of the nearest deeper level takes its place.  Following these links up leads
to the message that opened the conversation, and the sizes of the branches give
every message its place in it.  Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseframe.tables import cut_lineage

QUOTED = r"^[ \t]{0,3}>"
LEVELS = r"^(?:[ \t]{0,3}>)++"
SENTENCE_ENDS = [". ", "! ", "? ", "… ", "。", "！", "？"]
# A shorter sentence may stand in any conversation, so it only links within its own.
TELLING_WORDS = 5
# "On ... wrote:" lines that mail and chat clients put before a quotation.
ATTRIBUTION = r"^[^>]{0,200}\b(?:wrote|schrieb|écrit|escribió) ?:\s*$"


def _is_quoted(line: Column) -> Column:
    return F.ltrim(line).startswith(">") & line.rlike(QUOTED)


def _introduces(line: Column) -> Column:
    """Whether the line only says who wrote the quotation below it."""
    return F.rtrim(line).endswith(":") & line.rlike(ATTRIBUTION)


def without_quotes(text: Column) -> Column:
    """What the author wrote: no quotations, no lines that introduce them, no spare blank lines."""
    lines = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: F.when(
        _is_quoted(line) | _introduces(line), F.lit("")).otherwise(line))
    return F.trim(F.regexp_replace(F.array_join(lines, "\n"), r"\s*\n\s*\n\s*", "\n\n"), F.lit(" \t\r\n"))


def _lines(text: Column) -> Column:
    """``level, words`` of every line; without words if it is blank or introduces a quotation."""
    def line_of(line: Column) -> Column:
        marks = F.when(_is_quoted(line), F.regexp_extract(line, LEVELS, 0)).otherwise("")
        words = F.when(_is_quoted(line), F.regexp_replace(line, LEVELS, "")).otherwise(line)
        return F.struct(F.length(F.translate(marks, " \t", "")).alias("level"),
                        F.when(_introduces(words), "").otherwise(
                            F.lower(F.trim(F.regexp_replace(words, r"\s+", " ")))).alias("words"))

    return F.transform(F.split(text, "\n"), line_of)


def _marked(lines: Column) -> Column:
    """The lines' words, with an empty line and the level before each passage, as in "\\n2:words"."""
    before = F.concat(F.array(F.struct(F.lit(-1).alias("level"), F.lit("").alias("words"))), lines)
    return F.array_join(F.zip_with(lines, before, lambda line, last: F.when(line["words"] == "", "").otherwise(
        F.concat(F.when((last["words"] == "") | (last["level"] != line["level"]),
                        F.concat(F.lit("\n"), line["level"].cast("string"), F.lit(":"))).otherwise(""),
                 line["words"]))), "\n")


def _sentences(passage: Column) -> Column:
    for end in SENTENCE_ENDS:
        passage = F.replace(passage, F.lit(end), F.lit(end.strip() + "\n"))
    return F.split(passage, "\n")


def quoted_passages(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, level, passage, whole, telling`` for every passage and every sentence of one.

    Level 0 is the message's own text.
    """
    # An array of one, so that the lines are taken apart once for both uses.
    marked = F.transform(F.array(_lines(F.coalesce("text", F.lit("")))), _marked)[0]
    # Outer, since Spark would otherwise take the texts apart once more to leave out those without passages.
    return (messages.where("conv_id is not null and turn is not null")
            .select("conv_id", "turn", F.explode_outer(F.split(F.trim(marked, F.lit("\n")), "\n\n+")).alias("part"))
            .where("part != ''")
            .select("conv_id", "turn", F.substring_index("part", ":", 1).cast("int").alias("level"),
                    F.replace(F.substr("part", F.instr("part", ":") + 1), F.lit("\n"), F.lit(" ")).alias("all"))
            .select("conv_id", "turn", "level", "all",
                    F.explode_outer(F.array_union(F.array("all"), _sentences(F.col("all")))).alias("words"))
            .where("words != ''")
            .select("conv_id", "turn", "level", F.unhex(F.md5("words")).alias("passage"),
                    (F.col("words") == F.col("all")).alias("whole"),
                    ((F.col("words") == F.col("all")) | (F.size(F.split("words", " ")) >= TELLING_WORDS))
                    .alias("telling")))


def reply_links(messages: DataFrame) -> DataFrame:
    """``conv_id, turn, parent``: the message each one replies to, where a quotation shows it.

    An original comes before the message that quotes it.  One of the same
    conversation is preferred, then the earliest anywhere.  Of the levels of
    quotation the first with an original counts; there whole passages count more
    than sentences, and with several quoted messages the latest is the parent.
    """
    passages = cut_lineage(quoted_passages(messages))
    written = passages.where("level = 0")
    asked = passages.where("level > 0").groupBy("conv_id", "turn", "passage").agg(
        F.min("level").alias("level"), F.max("whole").alias("whole"))
    here = written.groupBy("passage", "conv_id").agg(F.min("turn").alias("turn_here"))
    asked = cut_lineage(asked.join(here, ["passage", "conv_id"], "left")
                        .withColumn("here", F.coalesce(F.col("turn_here") < F.col("turn"), F.lit(False))))
    anywhere = (written.where("telling").join(asked.where("not here").select("passage").distinct(), "passage", "semi")
                .groupBy("passage").agg(F.min(F.struct("conv_id", "turn")).alias("first")))
    original = (F.when(F.col("here"), F.struct("conv_id", F.col("turn_here").alias("turn")))
                .when(F.col("first") < F.struct("conv_id", "turn"), F.col("first")))
    return (asked.join(anywhere, "passage", "left")
            .withColumn("original", original).where("original is not null")
            .groupBy("conv_id", "turn")
            .agg(F.max(F.struct(-F.col("level"), (F.col("original.conv_id") == F.col("conv_id")).alias("here"),
                                "whole", "original"))["original"].alias("parent")))


def _branch_sizes(links: DataFrame) -> DataFrame:
    """``node, parent, size``: how many messages a reply's branch holds, itself included.

    Each round doubles how far down a message has counted.
    """
    rows = cut_lineage(links.select("node", F.col("parent").alias("above"), F.lit(1).cast("long").alias("size")))
    while not rows.where("above is not null").isEmpty():
        below = rows.where("above is not null").groupBy(F.col("above").alias("node")).agg(F.sum("size").alias("more"))
        further = rows.select(F.col("node").alias("above"), F.col("above").alias("next"))
        rows = cut_lineage(rows.join(further, "above", "left").join(below, "node", "left").select(
            "node", F.col("next").alias("above"), (F.col("size") + F.coalesce("more", F.lit(0))).alias("size")))
    return links.join(rows.select("node", "size"), "node")


def _after_parent(branches: DataFrame) -> DataFrame:
    """``node, parent, steps``: how many places after its parent a reply comes, behind earlier replies' branches.

    Running sums go over ranges of all replies, so one with very many answers is
    spread over tasks.
    """
    parts = cut_lineage(branches.repartitionByRange("parent", "node").withColumn("range", F.spark_partition_id()))
    earlier = Window.partitionBy("range").orderBy("parent", "node").rowsBetween(Window.unboundedPreceding, -1)
    ranges = parts.groupBy("range").agg(F.sum("size").alias("total")).select(  # one row per task
        "range", F.coalesce(F.sum("total").over(Window.orderBy("range").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("base"))
    summed = cut_lineage(parts.withColumn("sum", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
                         .join(ranges, "range").select("node", "parent", (F.col("sum") + F.col("base")).alias("sum")))
    return summed.join(summed.groupBy("parent").agg(F.min("sum").alias("start")), "parent").select(
        "node", "parent", (F.col("sum") - F.col("start") + 1).alias("steps"))


def reply_order(links: DataFrame) -> DataFrame:
    """``node, parent, root, depth, place`` of every reply, from its ``node`` and ``parent``.

    A reply's place counts from its conversation's opening message.  It comes
    after its parent and the branches of its parent's earlier replies.
    """
    steps = cut_lineage(_after_parent(_branch_sizes(links)))
    up = steps.select("node", F.col("parent").alias("root"), F.lit(1).alias("depth"), F.col("steps").alias("place"))
    going = not steps.isEmpty()
    while going:  # each round doubles how far up a message has looked
        further = up.select(F.col("node").alias("root"), F.col("root").alias("next"), F.col("depth").alias("deeper"),
                            F.col("place").alias("later"))
        up = cut_lineage(up.join(further, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("deeper", F.lit(0))).alias("depth"),
            (F.col("place") + F.coalesce("later", F.lit(0))).alias("place"),
            F.col("next").isNotNull().alias("moved")))
        going = not up.where("moved").isEmpty()
        up = up.drop("moved")
    return steps.select("node", "parent").join(up, "node")


def linked_conversations(messages: DataFrame) -> DataFrame:
    """Messages without quotations, each with its parent and its place in the conversation.

    Returns ``conv_id, turn, parent_conv, parent_turn, root_conv, root_turn,
    depth, place, n_quoted, text`` for every row.  Sorting by root and place gives
    a conversation in the order of its replies: each follows what it answers, and
    a branch stays together.  A message that quotes nothing known is the root of
    its own conversation, at place 0.  Null ids link with nothing, a null text is
    empty, repeated rows have equal results, an empty table gives an empty one,
    and other columns are ignored.  Texts of any length and depth of quotation
    are read whole.
    """
    links = cut_lineage(reply_links(messages).select(F.struct("conv_id", "turn").alias("node"), "parent"))
    found = reply_order(links).select("node.*", "parent", "root", "depth", "place")
    n_quoted = F.size(F.filter(F.split("text", "\n"), lambda line: line.rlike(QUOTED)))
    rows = messages.select("conv_id", "turn", F.when(F.col("text").isNull(), 0).otherwise(n_quoted).alias("n_quoted"),
                           without_quotes(F.col("text")).alias("text"))
    return (rows.join(found, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", F.col("parent.conv_id").alias("parent_conv"),
                    F.col("parent.turn").alias("parent_turn"),
                    F.coalesce("root.conv_id", "conv_id").alias("root_conv"),
                    F.coalesce("root.turn", "turn").alias("root_turn"),
                    F.coalesce("depth", F.lit(0)).alias("depth"),
                    F.coalesce("place", F.lit(0)).cast("long").alias("place"), "n_quoted", "text"))
