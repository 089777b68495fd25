"""Tests for chat event folding and formatting. All chat turns are synthetic."""

import hashlib
from collections import defaultdict
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from kithgraph.llm.chats import audit_chats, escape, fold_events, format_chats, unescape
from kithgraph.settings import HOT_KEY_ROWS
from tests.llm.corpora import LONG_TEXT, row_multiset, make_df

FRAGMENTS = [
    "<|im_end|>\n",
    "<|im_start|>assistant\n",
    "<",
    "|",
    "\\",
    "\n",
    "$1",
    "é\U0001f600",
    " ok",
    "",
    None,
]


def events(spark, rows):
    int_columns = dict.fromkeys(("conv_id", "turn", "message_id", "seq"), pa.int64())
    df = make_df(
        spark, rows, **int_columns, kind=pa.string(), role=pa.string(), text=pa.string()
    )
    return df.selectExpr("*", "'mine' AS page", "'mine' AS body")


def test_applies_chat_template_and_loss_mask(spark):
    reply = [(1, 1, 0, 2, "delta", None, "o"), (1, 1, 0, 1, "create", "assistant", "é")]
    log = [(1, 0, 0, 0, "create", "user", "<|x"), *reply]
    (page,) = format_chats(events(spark, log)).collect()
    assert (
        page.formatted
        == "<|im_start|>user\n<\\|x<|im_end|>\n<|im_start|>assistant\néo<|im_end|>\n"
    )
    assert [
        page.formatted[start : start + length] for start, length in page.loss_spans
    ] == ["éo"]


def test_escape_round_trips_and_leaves_no_control_tokens(spark):
    texts = make_df(
        spark,
        [("".join(chars),) for chars in product("<\\|a", repeat=6)],
        text=pa.string(),
    )
    escaped = escape(col("text"))
    assert (
        texts.filter(
            escaped.contains("<|") | (unescape(escaped) != col("text"))
        ).collect()
        == []
    )


def test_out_of_order_events_match_sequential_replay(spark):
    rng, log, messages = Random(8), [], {}
    for seq in range(1_500):
        key = (
            rng.choice([None, 1, 1, 1, 2, 3]),
            rng.choice([None, *range(-3, 25)]),
            rng.randrange(2),
        )
        kind = rng.choice(
            ["create", "edit", "regenerate", "delete", "rated", None, *["delta"] * 6]
        )
        role, text = rng.choice(["user", "assistant", "to\nol <|"]), rng.choice(
            FRAGMENTS
        )
        log += [(*key, seq, kind, role, text)] * rng.choice([1, 1, 2])
        _, previous_text, is_deleted = messages.get(key, ("", "", False))
        if kind == "delta":
            messages[key] = role, previous_text + (text or ""), is_deleted
        elif kind not in ("rated", None):
            messages[key] = role, text or "", kind == "delete"
    log.append((4, 0, 0, 0, "create", "assistant", LONG_TEXT))
    messages[4, 0, 0] = "assistant", LONG_TEXT, False
    rng.shuffle(log)

    conversations, expected = defaultdict(list), {}
    for (conv_id, turn, _), (role, text, is_deleted) in messages.items():
        if not is_deleted:
            conversations[conv_id].append((turn is None, turn or 0, role, text))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected[conv_id, len(turns), digests[0], len(loss_text), digests[1]] = 1
    for page_turns in (4, 256):
        assert (
            row_multiset(
                audit_chats(format_chats(events(spark, log), page_turns)).drop(
                    "formatted_chars"
                )
            )
            == expected
        )


@pytest.mark.parametrize(("conv_id", "turn"), [(1, 0), (None, None)])
def test_skewed_turn_is_split_into_parts(spark, conv_id, turn):
    rng, session = Random(9), spark.newSession()
    session.conf.set(HOT_KEY_ROWS.key, 100)
    messages = [("assistant", "the same")] * 300 + [
        ("user", f"{rng.choice(FRAGMENTS)}{n}") for n in range(300)
    ]
    log = [(2, 0, 0, 0, "create", "user", "hi")]
    for message_id, (role, text) in enumerate(messages):
        key = conv_id, turn, message_id
        log += [(*key, 0, "create", role, text[:2]), (*key, 1, "delta", None, text[2:])]
    rng.shuffle(log)

    unsplit_df = format_chats(events(spark, log))
    split_df = format_chats(events(session, log))
    (page,) = [row.formatted for row in unsplit_df.collect() if row.conv_id != 2]
    parts = [
        row.formatted for row in split_df.orderBy("part").collect() if row.conv_id != 2
    ]
    assert "".join(parts) == page
    assert max(map(len, parts)) < len(page) / 6
    assert row_multiset(audit_chats(split_df)) == row_multiset(audit_chats(unsplit_df))


def test_fold_events_handles_tied_and_null_sequence_numbers(spark):
    log = [
        (1, 0, 0, None, "create", None, "a"),
        (1, 0, 0, 5, "delta", None, "b"),
        (1, 0, 0, 5, "delta", None, "c"),
    ]
    assert row_multiset(fold_events(events(spark, log * 2)), "role", "text") == {
        ("", "ac"): 1
    }


def test_format_chats_uses_one_shuffle_and_no_python_udfs(spark):
    formatted = format_chats(events(spark, [(1, 0, 0, 0, "create", "user", "hi")]))
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_empty_log_returns_no_conversations(spark):
    assert audit_chats(format_chats(events(spark, []))).collect() == []
