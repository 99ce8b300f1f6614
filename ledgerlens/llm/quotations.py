"""Conversations in reply order, with quoted text linked to its original and removed.

Mail-style replies repeat earlier messages behind ``>`` marks, one more for each
reply. A message is split into passages: neighbouring lines with the same number of
marks. Quoted passages are matched sentence by sentence, by the hash of the letters
and digits alone, with the latest earlier message of the conversation that wrote the
same, so a quote may have been wrapped anew. A message answers the one that most of
its outermost quotes come from.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import sort_rows
from ..session import cut_lineage

QUOTE = re.compile(r"(?:\x20{0,3}>)+\x20?")
ATTRIBUTION = re.compile(r"\s*(?:on\b.*\bwrote|.*\bschrieb|.*\ba écrit|.*\bescribió)\s*:\s*", re.IGNORECASE)
#: Where a passage's sentences end: at their last mark or at an empty line.
SENTENCE_END = r"(?<=[.!?…])\s+|(?<=[。！？])|\n\s*\n"


def split_passages(text: str) -> list[tuple[int, str]]:
    """(level, text) for each stretch of lines with the same number of quote marks.

    Line ends are LF, CR LF or CR. A line that introduces a quote ("... wrote:" right
    above a deeper one) belongs to no passage.
    """
    lines = re.sub(r"\r\n?", "\n", text).split("\n")
    marks = [m[0] if (m := QUOTE.match(line)) else "" for line in lines]
    levels = [m.count(">") for m in marks]
    found: list[tuple[int, list[str]]] = []
    for line, mark, level, below in zip(lines, marks, levels, [*levels[1:], 0]):
        own = line[len(mark) :]
        if below > level and ATTRIBUTION.fullmatch(own):
            continue
        if not found or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(own)
    return [(level, "\n".join(own)) for level, own in found]


def _plain(text: Column) -> Column:
    """The text without case, space and punctuation."""
    return F.regexp_replace(F.lower(text), r"[\s\p{Z}\p{P}]+", "")


def _quote_links(messages: DataFrame) -> DataFrame:
    """(message, passage, level, original, length): sentences of quoted passages with the latest earlier message that wrote them.

    Lines count as well as sentences, for quotes of a list or of part of a sentence.
    """
    passages = messages.select("conv_id", "turn", "message", F.posexplode("passages").alias("passage", "p"))
    pieces = F.concat(F.split("p.text", SENTENCE_END), F.split("p.text", "\n"))
    sentence = F.explode(F.array_distinct(F.transform(pieces, _plain))).alias("sentence")
    keyed = passages.select("conv_id", "turn", "message", "passage", F.col("p.level").alias("level"), sentence).where("sentence <> ''")
    keyed = keyed.withColumn("length", F.length("sentence")).withColumn("sentence", F.sha2("sentence", 256))
    # a message's own words come after its quotes, so that no quote finds the message it stands in
    order = [F.col("turn").asc_nulls_last(), F.col("message"), F.desc("level")]
    earlier = Window.partitionBy("conv_id", "sentence").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    written = F.when(F.col("level") == 0, F.col("message"))
    found = keyed.withColumn("original", F.last(written, ignorenulls=True).over(earlier))
    return found.where("level > 0 and original is not null").select("message", "passage", "level", "original", "length")


def _threads(messages: DataFrame, replies: DataFrame) -> DataFrame:
    """(message, reply_to, thread, depth): each message's first ancestor and its distance.

    Pointers double their reach each round, and only messages still short of their thread's start go on.
    """
    nodes = messages.select("message").join(replies, "message", "left")
    answers = F.col("reply_to").isNotNull()
    thread = F.coalesce("reply_to", "message").alias("thread")
    state = nodes.select("message", "reply_to", thread, answers.cast("int").alias("depth"), answers.alias("open"))
    state = cut_lineage(state)
    while not (going := state.where("open")).isEmpty():
        above = state.select(F.col("message").alias("up"), F.col("thread").alias("top"), F.col("depth").alias("more"), F.col("open").alias("higher"))
        moved = going.join(above, F.col("thread") == F.col("up"))
        moved = moved.select("message", "reply_to", F.col("top").alias("thread"), (F.col("depth") + F.col("more")).alias("depth"), F.col("higher").alias("open"))
        state = cut_lineage(state.where("not open").unionByName(moved))
    return state.drop("open")


def _in_reply_order(placed: DataFrame) -> DataFrame:
    """``position`` from 0 in each conversation: threads by their first message, then messages by turn.

    All rows are numbered in one distributed sort, so a long conversation spreads over tasks.
    """
    order = [F.asc_nulls_last(c) for c in ("conv_id", "thread_turn", "thread", "turn", "message")]
    numbered = sort_rows(placed, order, "place")
    starts = numbered.groupBy(F.col("conv_id").alias("conversation")).agg(F.min("place").alias("start"))
    numbered = numbered.join(starts, F.col("conv_id").eqNullSafe(F.col("conversation")))
    return numbered.withColumn("position", F.col("place") - F.col("start"))


def link_quotations(conversations: DataFrame) -> DataFrame:
    """Messages without their quotes, in reply order.

    Takes (conv_id, turn, role, text) and returns for each row conv_id, turn, role, text
    (own words only), quotes (number of quoted passages), unlinked_quotes (the text of those
    that no earlier message wrote, so that nothing is lost), reply_to (turn of the answered
    message), depth (replies above it) and position (from 0 in its conversation). Threads come
    in the order of their first message, messages of a thread by turn, so an answer follows
    what it answers. A message without a linked quote starts a thread. Null texts stay null;
    rows with the same turn count as separate messages, rows without a turn come last. Rows
    without a conv_id form one conversation.
    """
    passages = F.udf(split_passages, "array<struct<level:int,text:string>>", useArrow=True)
    source = conversations.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("own"), F.col("text").isNull().alias("missing"))
    split = source.select("conv_id", "turn", "role", "missing", passages("own").alias("passages"))
    messages = cut_lineage(split.withColumn("message", F.monotonically_increasing_id()))
    links = cut_lineage(_quote_links(messages))

    nearest = links.groupBy("message").agg(F.min("level").alias("level"))
    votes = links.join(nearest, ["message", "level"]).groupBy("message", "original").agg(F.sum("length").alias("votes"))
    replies = votes.groupBy("message").agg(F.max(F.struct("votes", "original"))["original"].alias("reply_to"))
    threads = _threads(messages, replies)

    turns = messages.select(F.col("message").alias("reply_to"), F.col("turn").alias("reply_turn"))
    heads = messages.select(F.col("message").alias("thread"), F.col("turn").alias("thread_turn"))
    placed = messages.select("message", "conv_id", "turn").join(threads, "message").join(heads, "thread").join(turns, "reply_to", "left")
    placed = _in_reply_order(placed).select("message", F.col("reply_turn").alias("reply_to"), "depth", "position")

    linked = links.groupBy("message").agg(F.collect_set("passage").alias("linked"))
    own = F.concat_ws("\n", F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["text"]))
    is_quote = lambda p: (p["level"] > 0) & (_plain(p["text"]) != "")
    is_linked = lambda i: F.coalesce(F.array_contains("linked", i), F.lit(False))
    numbered = F.transform("passages", lambda p, i: F.struct(p["level"].alias("level"), p["text"].alias("text"), is_linked(i).alias("linked")))
    unlinked = F.transform(F.filter(numbered, lambda p: is_quote(p) & ~p["linked"]), lambda p: p["text"])
    return (
        messages.join(linked, "message", "left")
        .join(placed, "message")
        .select(
            "conv_id", "turn", "role",
            F.when(~F.col("missing"), F.trim(own, F.lit("\n \t"))).alias("text"),
            F.size(F.filter("passages", is_quote)).alias("quotes"),
            unlinked.alias("unlinked_quotes"),
            "reply_to", "depth", "position",
        )
    )
