"""Chunked token counts match each library's count for the full text. All text is synthetic."""

import random
from functools import cache

import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from feedwharf.errors import ConfigurationError
from feedwharf.llm import token_counts
from feedwharf.llm.token_counts import TokenCounter, TokenizerFile, count_tokens
from tests.llm.support import make_documents, generate_words
from tests.support.compare import assert_same_rows, get_physical_plan

TOKENIZER_FILES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "byte_bpe_50k.tiktoken",
    "piece_bpe_32k.model",
]
TEXT_FRAGMENTS = [
    *"a The 's 12 . é ΟΔΟΣ İ 東 \U0001f34e <|endoftext|> <s> ▁ ́ \0".split(),
    *(" ", " ", " ", "\n", "\n", "\r\n", "\t", "\xa0", "\x85", "\x1c", " ", "　", "﻿"),
]


@cache
def counters(name):
    tokenizer = TokenizerFile.read(name)
    return TokenCounter(tokenizer), tokenizer.load()


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(database=None, deadline=None, derandomize=True, max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_chunked_counts_match_full_text_counts(name, texts):
    chunked_counter, count_full_texts = counters(name)
    assert chunked_counter.separators
    assert chunked_counter.count(pa.array(texts)).tolist() == count_full_texts(texts)


def test_does_not_split_text_when_tokens_span_spaces():
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0}, unk_token="?")
    )
    counter = TokenCounter(TokenizerFile(".json", tokenizer.to_str().encode()))
    assert counter.count(pa.array(["a b\nc"])).tolist() == [1]


def test_counts_edge_case_and_long_documents_in_small_batches(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 1000)
    monkeypatch.setattr(token_counts, "REMEMBERED_PIECES", 10)
    long_text = " ".join(generate_words(random.Random(1), 60_000, "bb"))
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "same",
        5: "same",
        6: long_text,
        7: "ab" * 20_000,
        8: "a <|endoftext|> b",
    }
    tokenizer = TokenizerFile.read(TOKENIZER_FILES[0])
    encode = tokenizers.Tokenizer.from_buffer(tokenizer.content).encode
    non_null_texts = {doc_id: text or "" for doc_id, text in texts.items()}
    expected = [
        (doc_id, len(text.encode()), len(encode(text, add_special_tokens=False)))
        for doc_id, text in non_null_texts.items()
    ]

    docs_df = make_documents(spark, texts)
    assert_same_rows(
        count_tokens(docs_df.union(docs_df).coalesce(1), tokenizer), expected
    )
    assert "Exchange" not in get_physical_plan(count_tokens(docs_df, tokenizer))
    assert count_tokens(make_documents(spark, {}), tokenizer).count() == 0


def test_invalid_tokenizer_config_raises_descriptive_error(monkeypatch):
    with pytest.raises(ConfigurationError, match="vocabulary.txt"):
        TokenizerFile.read("vocabulary.txt")
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ConfigurationError, match="TOKENIZER_DIR"):
        TokenizerFile.read(TOKENIZER_FILES[0])
