from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from kithgraph.llm import tokenizing
from kithgraph.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from kithgraph.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpora import library_ids

TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x85\xa0   \u3000\u0301Σ1.é",
    " ",
    "'s",
    "the",
    ",",
    " İ",
    "x" * 14,
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    max_size=5,
)

load = cache(Encoder)


def encode_texts(encoder, texts, end_id=None):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(name, texts):
    encoder = load(tokenizer_file(name))
    assert encoder.cuts_at_words
    assert encode_texts(encoder, texts, end_id=7) == [
        [*library_ids(name, text), 7] for text in texts
    ]


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_SLOTS", 4)
    monkeypatch.setattr(tokenizing, "_CACHE_IDS", 100)
    encoder = Encoder(tokenizer_file(BYTE_TOKENIZER))
    for step in range(1, 30):
        text = " ".join(f"word{number * step % 17}" for number in range(40))
        assert encode_texts(encoder, [text]) == [library_ids(BYTE_TOKENIZER, text)]


def test_context_sensitive_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    assert encode_texts(Encoder(str(tmp_path / "prefixed.json")), ["a\nb c"]) == [
        tokenizer.encode("a\nb c").ids
    ]
