"""Encode texts as token ids using the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linesift.llm.arrays import binary_array, flatten_bytes, flatten_values

BATCH_BYTES = 5 * 2**19

_REMEMBERED_WORDS = 3 * 2**18
_CACHE_BYTES = 2**24
# Latin, Greek and Cyrillic code points. No two letters in this range compose under normalization.
_ALPHABET_CODE_POINTS = range(0x41, 0x500)
_CLOSING_PUNCTUATION = '!"#$%&)*,.:;?'

# (normalizer, pre-tokenizer) pairs, as serialized in a tokenizer file, for which no token spans
# a boundary returned by ``_find_word_boundaries``.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_CONFIGS = [
    (None, {**_BYTE_LEVEL, "use_regex": True}),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [
                {
                    "type": "Split",
                    "pattern": {"Regex": _WORD_PATTERN},
                    "behavior": "Removed",
                    "invert": True,
                },
                {**_BYTE_LEVEL, "use_regex": False},
            ],
        },
    ),
]
# UTF-8 lead bytes of non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_STARTS_VISIBLE = np.array(
    [code > 0x20 and code not in _SPACE_LEAD_BYTES for code in range(256)]
)
_IS_CLOSING_PUNCTUATION = np.array(
    [chr(code) in _CLOSING_PUNCTUATION for code in range(256)]
)
_IS_ASCII_LETTER = np.array([chr(code) in ascii_letters for code in range(256)])


def tokenizer_path(name: str) -> str:
    """Resolve ``name`` against the directory in the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most words in a corpus repeat, so if the tokenizer is known to encode words independently, their
    token ids are stored in a bounded cache. Otherwise each text is encoded as a whole.
    With ``specials_as_text``, special token strings in the input are treated as ordinary text.
    """

    def __init__(self, tokenizer_json: str, specials_as_text: bool = False):
        self._definition = tokenizer_json
        self._specials_as_text = specials_as_text
        self._wordwise = _is_wordwise(json.loads(tokenizer_json))
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and offsets, appending ``end_id`` to each text. Nulls count as empty."""
        data, offsets = flatten_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, offsets)
            if self._wordwise
            else np.unique(offsets)
        )
        ids, id_offsets = flatten_values(self._look_up(binary_array(data, boundaries)))
        pa.default_memory_pool().release_unused()
        id_offsets = id_offsets[np.searchsorted(boundaries, offsets)]
        return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
            len(offsets)
        )

    def _look_up(self, words: pa.Array) -> pa.Array:
        dict_array = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_array.dictionary).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(dict_indices >= 0)
        cache_indices = np.full(len(dict_array.dictionary), -1)
        cache_indices[dict_indices[hits]] = hits
        misses = dict_array.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        encoded = map(
            self._encode_word, misses.cast(pa.string()).to_numpy(zero_copy_only=False)
        )
        ids = pa.concat_arrays([self._word_ids, pa.array(encoded, self._word_ids.type)])
        if (
            len(ids) <= _REMEMBERED_WORDS
            and self._words.nbytes + misses.nbytes <= _CACHE_BYTES
        ):
            self._words, self._word_ids = pa.concat_arrays([self._words, misses]), ids
        return ids.take(cache_indices).take(dict_array.indices)

    @cached_property
    def _encode_word(self) -> Callable[[str], list[int]]:
        """Build a word encoder with a fast path for alphabetic words.

        Most cache misses contain only letters and go directly to the model, at a third of the cost.
        The normalizer and pre-tokenizer output for these words is precomputed once per letter.
        """
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text

        def encode_text(text: str) -> list[int]:
            return tokenizer.encode(text, add_special_tokens=False).ids

        if not self._wordwise:
            return encode_text

        def pre_tokenize(text: str) -> list[str]:
            normalized = (
                tokenizer.normalizer.normalize_str(text)
                if tokenizer.normalizer
                else text
            )
            return [
                piece
                for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
            ]

        letters = [
            char
            for char in map(chr, _ALPHABET_CODE_POINTS)
            if char.isalpha() and len(pre_tokenize(char)) == 1
        ]
        char_map = {ord(char): "".join(pre_tokenize(char)) for char in [" ", *letters]}
        is_alphabetic = re.compile(f" ?[{''.join(letters)}]+").fullmatch
        tokenize = tokenizer.model.tokenize

        def encode_word(word: str) -> list[int]:
            if is_alphabetic(word):
                return [token.id for token in tokenize(word.translate(char_map))]
            return encode_text(word)

        return encode_word


class BroadcastEncoder:
    """An ``Encoder`` wrapper that works on executors without access to the tokenizer file.

    The encoder is stored in a broadcast value, so each worker process loads it once and reuses its
    word cache across tasks.
    """

    def __init__(
        self, spark: SparkSession, tokenizer_file: str, specials_as_text: bool = False
    ):
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        self.vocabulary_size = Tokenizer.from_str(tokenizer_json).get_vocab_size()
        self._shared = spark.sparkContext.broadcast(
            {"settings": (tokenizer_json, specials_as_text)}
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = Encoder(*state["settings"])
        return state["encoder"].encode(texts, end_id)


def _is_wordwise(config: dict) -> bool:
    def is_boundary_safe(token: dict) -> bool:
        depends_on_context = token["single_word"] or token["lstrip"] or token["rstrip"]
        has_delimiter = re.search(
            rf"[\x00-\x20{_CLOSING_PUNCTUATION}]", token["content"]
        )
        return not (depends_on_context or has_delimiter or token["content"].isalpha())

    return (
        (config["normalizer"], config["pre_tokenizer"]) in _WORDWISE_CONFIGS
        and not config["model"].get("dropout")
        and all(map(is_boundary_safe, config["added_tokens"]))
    )


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their tokenization.

    Boundaries fall before a space or on both sides of a newline, provided a visible character
    follows, and between an ASCII letter and closing punctuation.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    is_boundary[spaces[_STARTS_VISIBLE[data[spaces + 1]]]] = True
    newlines = np.flatnonzero(data[:-1] == ord("\n"))
    newlines = newlines[_STARTS_VISIBLE[data[newlines + 1]]]
    is_boundary[newlines] = is_boundary[newlines + 1] = True
    before_punctuation = np.flatnonzero(_IS_CLOSING_PUNCTUATION.take(data[1:]))
    is_boundary[before_punctuation[_IS_ASCII_LETTER[data[before_punctuation]]] + 1] = (
        True
    )
    # Don't split before a text's last byte, since its lookahead byte belongs to the next text.
    is_boundary[offsets[offsets > 0] - 1] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
