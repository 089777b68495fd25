"""Convert a chat service's event log into training text with a loss mask, using only built-in Spark functions.

An event is ``(conv_id, turn, message_id, seq, kind, role, text)``. ``turn`` orders messages within a conversation,
``message_id`` distinguishes messages in the same turn, and ``seq`` orders the events of a message. The kinds are:

- ``create``, ``edit`` and ``regenerate`` reset the message's text to the event's text;
- ``delta`` appends its text, as in a streamed reply;
- ``delete`` removes the message, unless a later event resets it.

Conversations are partitioned, sorted and rendered in pages of ``page_turns`` turns, so an arbitrarily long one never
lands in a single task. A page that is still skewed, because its messages share a turn or have a null turn, is
aggregated per message and split into parts. To reconstruct a conversation, concatenate its rows ordered by ``page``
(nulls last) and then ``part``. Only very long conversations have more than one row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    expr,
    lag,
    left,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    url_decode,
    url_encode,
    when,
)

from kithgraph.functions.rows import union_all
from kithgraph.plans.scratch import materialize
from kithgraph.plans.skew import HotKeys

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
PAGE_TURNS = 256

_PAGE_KEYS = ["conv_id", "page"]
_PART_KEYS = [*_PAGE_KEYS, "part"]
_MESSAGE_KEYS = [*_PAGE_KEYS, "turn", "message_id"]
_RESET_EVENT_TYPES = ("create", "edit", "regenerate", "delete")


def escape(text: Column) -> Column:
    r"""Escape every ``<|`` with a backslash. ``<\|`` gets an extra one, and so on, so the escaping is reversible."""
    return regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _resolve_final_messages(events: DataFrame) -> DataFrame:
    """Return each message's final role and text. Needs no shuffle if events are partitioned by page or message."""
    latest_first = Window.partitionBy(_MESSAGE_KEYS).orderBy(
        *map(desc, ("seq", "kind", "role", "text"))
    )
    later_events = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    is_superseded = (
        count_if(col("kind").isin(*_RESET_EVENT_TYPES)).over(later_events) > 0
    )
    is_duplicate = lag(struct("seq")).over(latest_first).eqNullSafe(struct("seq"))
    deduped = (
        events.withColumn("is_repeat", is_duplicate)
        .filter("NOT is_repeat")
        .withColumn("counts", ~is_superseded)
    )

    fragments = sort_array(collect_list(when(col("counts"), struct("seq", "text"))))
    latest_role = F.max(when(col("role").isNotNull(), struct("seq", "role")))
    messages = deduped.groupBy(_MESSAGE_KEYS).agg(
        coalesce(latest_role["role"], lit("")).alias("role"),
        array_join(fragments["text"], "").alias("text"),
        bool_or(col("counts") & (col("kind") == "delete")).alias("is_deleted"),
    )
    return messages.filter("NOT is_deleted").drop("is_deleted")


def _range_partition_messages(messages: DataFrame, num_parts: int) -> DataFrame:
    """Assign ``part`` by range partitioning. Bounds are sampled, so the result is materialized to be retry-safe."""
    partitioned = materialize(messages).repartitionByRange(
        num_parts, *_PAGE_KEYS, "turn", "role", "text", "message_id"
    )
    return materialize(partitioned.withColumn("part", spark_partition_id()))


def _fold_events_with_skew_split(events: DataFrame, page_turns: int) -> list[DataFrame]:
    """Return a DataFrame of messages for non-skewed pages, followed by one for skewed pages if there are any."""
    if page_turns < 1:
        raise ValueError(f"page_turns must be at least 1, not {page_turns}")
    valid_events = events.filter(col("kind").isin("delta", *_RESET_EVENT_TYPES)).select(
        "conv_id",
        expr(f"turn DIV {page_turns}").alias("page"),
        "turn",
        "message_id",
        "seq",
        "kind",
        "role",
        "text",
    )
    hot_pages = HotKeys.find(valid_events, _PAGE_KEYS)
    message_dfs = [
        _resolve_final_messages(
            valid_events.filter(~hot_pages.holds(_PAGE_KEYS)).repartition(*_PAGE_KEYS)
        ).withColumn("part", lit(0))
    ]
    if hot_pages:
        messages = _resolve_final_messages(
            valid_events.filter(hot_pages.holds(_PAGE_KEYS)).repartition(*_MESSAGE_KEYS)
        )
        message_dfs.append(
            _range_partition_messages(messages, sum(hot_pages.spread.values()))
        )
    return [
        messages.select(*_PART_KEYS, "turn", "role", "text") for messages in message_dfs
    ]


def fold_events(events: DataFrame, page_turns: int = PAGE_TURNS) -> DataFrame:
    """Reduce an event log, in any order, to its final messages ``(conv_id, page, part, turn, role, text)``.

    ``part`` is 0 unless the page has roughly ``hotKeyRows`` events or more. In that case part numbers increase in
    message order, but may be non-consecutive and may differ between runs.

    Events are deduplicated by message and ``seq``. If they differ, the last one ordered by kind, role and text is kept.
    A null ``seq`` sorts first. Events with a null or unknown kind are ignored, and null text is treated as empty. A
    message takes the latest non-null role of its events, defaulting to the empty string. A null ``conv_id``, ``turn``
    or ``message_id`` is treated as an ordinary key value.
    """
    return union_all(_fold_events_with_skew_split(events, page_turns))


def render_messages(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Render the output of :func:`fold_events` as ``(conv_id, page, part, formatted, loss_spans)``.

    Each turn consists of ``TURN_START``, the URL-encoded role, a newline, the escaped text and ``TURN_END``. Turns are
    ordered by ``turn`` (nulls last), with ties broken by role and text. ``loss_spans`` is the loss mask: the
    ``(start, length)`` of each ``trained_role`` text in ``formatted``, measured in code points and zero-based.
    """
    sort_cols = [col("turn").isNull(), "turn", "role", "text"]
    running_window = (
        Window.partitionBy(_PART_KEYS)
        .orderBy(sort_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rendered = concat(
        lit(TURN_START), url_encode("role"), lit("\n"), "body", lit(TURN_END)
    )
    turns = (
        messages.withColumn("body", escape(col("text")))
        .withColumn("rendered", rendered)
        .withColumn("stop", F.sum(length("rendered")).over(running_window))
        .withColumn("length", length("body").cast("bigint"))
    )
    span = struct(
        (col("stop") - len(TURN_END) - col("length")).alias("start"), "length"
    )
    return turns.groupBy(_PART_KEYS).agg(
        array_join(
            sort_array(collect_list(struct("stop", "rendered")))["rendered"], ""
        ).alias("formatted"),
        sort_array(collect_list(when(col("role") == trained_role, span))).alias(
            "loss_spans"
        ),
    )


def format_chats(events: DataFrame, page_turns: int = PAGE_TURNS) -> DataFrame:
    """Reduce an event log to messages and render them, using a single shuffle except for skewed pages.

    Extra columns are ignored, and an empty log returns no rows.
    """
    return union_all(
        [
            render_messages(messages)
            for messages in _fold_events_with_skew_split(events, page_turns)
        ]
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into an array of ``(role, text)`` structs."""

    def parse_turn(turn: Column) -> Column:
        role_and_body = split(left(turn, length(turn) - len(TURN_END)), "\n", 2)
        return struct(
            url_decode(role_and_body[0]).alias("role"),
            unescape(role_and_body[1]).alias("text"),
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_START)), ""), parse_turn
    )


def extract_masked_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return an array of the unescaped texts selected by the loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )


def audit_chats(pages: DataFrame) -> DataFrame:
    """Parse formatted pages and compute counts and checksums for reconciliation against the log's source.

    Returns ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars)``. ``turns_sha256`` covers the
    role and text of every turn, each followed by a newline. ``loss_sha256`` covers all text selected by the loss mask.
    Partial SHA-256 digests cannot be merged, so each of the few multi-page conversations is collected into one row.
    """
    formatted = col("formatted")
    turns = col("turns")
    text_cols = ("spelled", "masked")
    turn_texts = transform(
        turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parsed = pages.withColumn("turns", parse_turns(formatted)).select(
        *_PART_KEYS,
        size(turns).alias("n_turns"),
        length(formatted).alias("formatted_chars"),
        array_join(turn_texts, "").alias("spelled"),
        array_join(extract_masked_texts(formatted, col("loss_spans")), "").alias(
            "masked"
        ),
    )
    multi_page_ids = materialize(
        pages.filter("NOT page <=> 0 OR part > 0")
        .selectExpr("conv_id AS continued_id")
        .distinct()
    )
    single_page, multi_page = (
        parsed.join(multi_page_ids, expr("conv_id <=> continued_id"), how)
        for how in ("anti", "semi")
    )
    sorted_parts = sort_array(
        collect_list(struct(col("page").isNull(), "page", "part", *text_cols))
    )
    merged = multi_page.groupBy("conv_id").agg(
        *(F.sum(name).alias(name) for name in ("n_turns", "formatted_chars")),
        *(array_join(sorted_parts[name], "").alias(name) for name in text_cols),
    )
    return merged.unionByName(single_page.drop("page", "part")).select(
        "conv_id",
        "n_turns",
        sha2("spelled", 256).alias("turns_sha256"),
        length("masked").cast("bigint").alias("loss_chars"),
        sha2("masked", 256).alias("loss_sha256"),
        "formatted_chars",
    )
