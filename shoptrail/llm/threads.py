"""Conversation threading: link quotes to their source messages and sort messages in reply order.

A conversation is never collected into a single task, because the data can be heavily skewed: one
conversation may contain a third of all messages.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    asc_nulls_last,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    first,
    floor,
    inline,
    isnull,
    length,
    lit,
    lower,
    map_from_entries,
    max_by,
    min_by,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from shoptrail.llm.corpus import ScratchDirectory, materialize
from shoptrail.operators.asof import aggregate_before
from shoptrail.operators.joins import lookup, salted_lookup
from shoptrail.operators.ranking import number_rows

MESSAGE_KEY = ["conv_id", "turn", "digest"]

# A quote is a block of consecutive lines with the same ">" prefix; its level is the ">" count.
QUOTE_PREFIX_PATTERN = r"(?md)^(?:[ \t]*>)++"
QUOTE_BLOCK_PATTERN = r"(?md)^((?:[ \t]*>)++).*(?:\n\1(?![ \t]*>).*)*+"
QUOTED_LINE_PATTERN = r"(?md)^(?:.*wrote:[ \t\r]*\n)?[ \t]*>.*\n?"
SENTENCE_END_PATTERN = r"(?<=[.!?])\s+"

# Minimum fraction of a quote's passages, by length, that a message must contain to be its source.
MIN_MATCH_RATIO = 0.25


def thread_messages(messages: DataFrame) -> DataFrame:
    """Thread ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) and strip quoted text.

    Returns those columns plus ``position``, ``reply_to`` and ``quotes``. Quoted lines and any
    preceding "... wrote:" line are removed from the text. Each quote has a ``level`` and a
    ``source_turn``: the latest earlier message in the conversation whose unquoted text matches it.
    Matching ignores case, punctuation and line wrapping. A quote with no source keeps its text in
    ``unlinked_text``.

    A message replies to the source of its first outermost linked quote, falling back to the
    previous message. ``position`` is the zero-based depth-first index: each reply and its
    descendants come before the next reply to the same message.

    Null texts and roles stay null, and long texts are not truncated. Null ids form one
    conversation. Null turns sort last, ties are broken by hash, and duplicate rows are merged into
    one message. Other columns are ignored.
    """
    digest = xxhash64("role", isnull("role"), "text", isnull("text")).alias("digest")
    messages = messages.select("conv_id", "turn", digest, "role", "text")
    with ScratchDirectory(messages.sparkSession) as scratch:
        sort_keys = [asc_nulls_last(name) for name in MESSAGE_KEY]
        numbered = number_rows(
            scratch.keep(_hash_passages(messages)), sort_keys, "number"
        )
        replies = scratch.keep(_with_parents(numbered))
        parents = replies.selectExpr("number AS parent", "turn AS reply_to")
        positions = salted_lookup(replies, parents, ["parent"]).join(
            _compute_depth_first_order(replies, scratch), "number"
        )
        positions = materialize(
            positions.select(*MESSAGE_KEY, "position", "reply_to", "sources")
        )

    # A union and groupBy joins the texts back and deduplicates rows in a single shuffle.
    unioned = messages.unionByName(positions, allowMissingColumns=True)
    aggs = [
        first(name, True).alias(name)
        for name in unioned.columns
        if name not in MESSAGE_KEY
    ]
    quotes = transform(
        _extract_quotes(),
        lambda quote, index: struct(
            _quote_depth(quote).alias("level"),
            col("sources")[index]["turn"].alias("source_turn"),
            when(col("sources")[index].isNull(), quote).alias("unlinked_text"),
        ),
    )
    merged = unioned.groupBy(*MESSAGE_KEY).agg(*aggs).withColumn("quotes", quotes)
    unquoted_text = _strip_quotes().alias("text")
    return merged.select(
        "conv_id", "position", "turn", "role", unquoted_text, "reply_to", "quotes"
    )


def build_transcripts(threaded: DataFrame, part_messages: int = 256) -> DataFrame:
    """Aggregate the output of ``thread_messages`` into ``messages`` arrays in reply order.

    Returns one row per conversation. Conversations longer than ``part_messages`` are split into
    several rows, numbered by ``part``.
    """
    message = struct("position", "turn", "role", "text", "reply_to", "quotes")
    part = floor(col("position") / part_messages).alias("part")
    sorted_messages = sort_array(collect_list(message)).alias("messages")
    return threaded.groupBy("conv_id", part).agg(sorted_messages)


def _extract_quotes() -> Column:
    return regexp_extract_all(coalesce("text", lit("")), lit(QUOTE_BLOCK_PATTERN), 0)


def _quote_depth(quote: Column) -> Column:
    return regexp_count(regexp_extract(quote, QUOTE_PREFIX_PATTERN, 0), lit(">"))


def _strip_quotes() -> Column:
    unquoted = btrim(regexp_replace("text", QUOTED_LINE_PATTERN, ""), lit("\r\n"))
    return when(col("text").rlike(QUOTE_PREFIX_PATTERN), unquoted).otherwise(
        col("text")
    )


def _split_passages(text: Column) -> Column:
    """Split text into distinct lines and sentences, normalised to lowercase letters and digits."""
    passages = concat(
        split(lower(text), "\n"), split(lower(text), SENTENCE_END_PATTERN)
    )
    normalised = transform(passages, lambda x: regexp_replace(x, r"[^\p{L}\p{N}]+", ""))
    return array_remove(array_distinct(normalised), "")


def _hash_passages(messages: DataFrame) -> DataFrame:
    """Hash the unquoted (``said``) and ``quoted`` passages of each distinct message."""

    def hash_quote(quote: Column, index: Column) -> Column:
        passages = transform(
            _split_passages(quote),
            lambda x: struct(xxhash64(x).alias("passage"), length(x).alias("length")),
        )
        level = _quote_depth(quote).alias("level")
        return struct(index.alias("quote"), level, passages.alias("passages"))

    return messages.select(
        *MESSAGE_KEY,
        transform(
            _split_passages(_strip_quotes()), lambda passage: xxhash64(passage)
        ).alias("said"),
        transform(_extract_quotes(), hash_quote).alias("quoted"),
    ).dropDuplicates(MESSAGE_KEY)


def _resolve_quote_sources(numbered: DataFrame) -> DataFrame:
    """Find each message's quote ``sources`` and the message it replies to (``answers``)."""
    quotes = numbered.select("conv_id", "number", inline("quoted"))
    total_length = expr(
        "aggregate(passages.length, 0L, (total, length) -> total + length)"
    )
    quoted_passages = (
        quotes.withColumn("total", total_length)
        .select("*", inline("passages"))
        .drop("passages")
    )
    source = struct("number", "turn").alias("source")
    source_passages = numbered.select(
        "conv_id", "number", source, explode("said").alias("passage")
    )
    all_passages = source_passages.unionByName(
        quoted_passages, allowMissingColumns=True
    )
    return (
        aggregate_before(
            quoted_passages,
            all_passages,
            ["conv_id", "passage"],
            "number",
            "source",
            F.max,
        )
        .where("source IS NOT NULL")
        .groupBy("number", "quote", "level", "source")
        .agg(F.sum("length").alias("matched"), F.max("total").alias("total"))
        .where(col("matched") >= MIN_MATCH_RATIO * col("total"))
        .groupBy("number", "quote", "level")
        .agg(max_by("source", struct("matched", "source")).alias("source"))
        .groupBy("number")
        .agg(
            map_from_entries(collect_list(struct("quote", "source"))).alias("sources"),
            min_by("source.number", struct("level", "quote")).alias("answers"),
        )
    )


def _with_parents(numbered: DataFrame) -> DataFrame:
    """Add each message's ``parent`` number and the ``size`` of its conversation."""
    messages = numbered.select(*MESSAGE_KEY, "number")
    conversation_stats = messages.groupBy("conv_id").agg(
        F.min("number").alias("opening"), count("*").alias("size")
    )
    messages = salted_lookup(messages, conversation_stats, ["conv_id"])
    parent = expr("coalesce(answers, IF(number > opening, number - 1, NULL))")
    return lookup(messages, _resolve_quote_sources(numbered), ["number"]).withColumn(
        "parent", parent
    )


def _compute_depth_first_order(
    replies: DataFrame, scratch: ScratchDirectory
) -> DataFrame:
    """Map each message ``number`` to its ``position`` by ranking an Euler tour of the reply tree.

    The tour enters message n at step 2n and leaves it at step 2n + 1. Ranking uses pointer jumping:
    each step stores a pointer to an earlier step and the number of messages entered since then,
    and every iteration doubles the distance that the pointer covers.
    """
    children = replies.where("parent IS NOT NULL").select("parent", "number")
    prev_siblings = children.withColumn("elder", col("number"))
    prev_siblings = aggregate_before(
        children, prev_siblings, ["parent"], "number", "elder", F.max
    ).drop("parent")
    last_children = (
        children.groupBy("parent").agg(F.max("number")).toDF("number", "youngest")
    )
    tour = lookup(
        lookup(replies, prev_siblings, ["number"]), last_children, ["number"]
    ).selectExpr(
        "size",
        """stack(2,
            2 * number, coalesce(2 * elder + 1, 2 * parent), 1L,
            2 * number + 1, coalesce(2 * youngest + 1, 2 * number), 0L
        ) AS (step, earlier, entered)""",
    )
    (max_size,) = replies.agg(F.max("size")).first()
    tour, finished = scratch.keep(tour), []
    for iteration in range(((max_size or 1) - 1).bit_length() + 1):
        predecessors = tour.selectExpr(
            "step AS earlier", "earlier AS further", "entered AS before"
        )
        # Exclude steps that have reached the start; they would skew the join on the null key.
        active_steps = tour.where("earlier IS NOT NULL").join(predecessors, "earlier")
        active_steps = active_steps.selectExpr(
            "size", "step", "further", "entered + before"
        )
        tour = scratch.keep(tour.where("earlier IS NULL").union(active_steps))
        finished.append(tour.where(col("size") <= 2**iteration))
        tour = tour.where(col("size") > 2**iteration)
    entry_steps = reduce(DataFrame.union, finished).where("step % 2 = 0")
    return entry_steps.selectExpr("step DIV 2 AS number", "entered - 1 AS position")
