import json
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linesift.llm import tokenizing
from linesift.llm.tokenizing import Encoder, tokenizer_path
from tests.llm.corpus import generate_text

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
TEXT_FRAGMENTS = [
    *"   \n\n\t\r.,'!aZ19\x00\x01\x1f\x7féİΣ磁😀\x85\xa0   　́﻿",
    *["'s", "'ll", "word", "<|endoftext|>", "<|startoftext|>"],
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join)
)


@cache
def definition(name: str) -> str:
    return Path(tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def both(definition: str, specials_as_text: bool = False) -> tuple[Encoder, Tokenizer]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = specials_as_text
    return Encoder(definition, specials_as_text), tokenizer


def assert_same_token_ids(encoder, tokenizer, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id=7)
    assert [
        token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
    ] == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 7]
        for text in texts
    ]


@pytest.mark.parametrize("specials_as_text", [False, True])
@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=150)
@given(texts=TEXTS_STRATEGY)
def test_per_word_encoding_matches_reference_tokenizer(name, specials_as_text, texts):
    assert_same_token_ids(*both(definition(name), specials_as_text), texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_common_alphabets_match_reference_tokenizer(name):
    texts = [
        f"{char} {char}a a{char}b {char}{char} a{char}"
        for char in map(chr, range(0x600))
    ]
    assert_same_token_ids(*both(definition(name)), texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_full_word_cache_does_not_change_token_ids(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    for seed in range(3):
        assert_same_token_ids(
            *both(definition(name)), [generate_text(seed, 2000), "x" * 5000]
        )


def test_unrecognized_tokenizer_falls_back_to_full_text_encoding():
    modified_config = json.loads(definition(TOKENIZER_FILES[0]))
    modified_config["pre_tokenizer"]["add_prefix_space"] = True
    assert_same_token_ids(
        *both(json.dumps(modified_config)), ["one, two.\nthree", "", None]
    )
