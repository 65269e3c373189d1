import hashlib
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linesift.llm import queries
from linesift.llm.repeated_passages import remove_repeated_passages
from linesift.llm.suffix_arrays import (
    build_lcp_array,
    find_duplicates_across_runs,
    build_suffix_array,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    to_sorted_tuples,
)

BYTE_STRATEGY = st.sampled_from([0, 0, 1, 255])
SMALL_TASK_SIZES = {"shard_bytes": 1500, "windows_per_merge": 150}


def remove_repeated_passages_brute_force(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[n : n + length] for text in texts for n in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                duplicate_mask[start : start + length] = b"x" * length
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )
        yield doc_id, retained_bytes, [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ]


def assert_matches_brute_force(spark, rows, length, **sizes):
    actual = remove_repeated_passages(documents(spark, rows), length, **sizes).collect()
    assert {row.spans for row in actual} <= {"mine"}
    assert to_sorted_tuples(
        (row.doc_id, row.kept, list(map(tuple, row.removed))) for row in actual
    ) == (to_sorted_tuples(remove_repeated_passages_brute_force(rows, length)))


@settings(deadline=None)
@given(st.lists(BYTE_STRATEGY, max_size=60), st.integers(1, 4), st.integers(1, 40))
def test_suffix_and_lcp_arrays_match_brute_force(pattern, repeats, depth):
    text = b"".join(bytes([*pattern, 9 - number]) for number in range(repeats))[:-1]
    data = np.frombuffer(text, np.uint8)
    prefixes = sorted(
        (text[start : start + depth], start) for start in range(len(text))
    )
    suffix_array = build_suffix_array(data, depth)
    assert suffix_array.tolist() == [start for _, start in prefixes]
    adjacent_pairs = pairwise([b"", *(prefix for prefix, _ in prefixes)])
    expected_lcp = [len(commonprefix(pair)) for pair in adjacent_pairs]
    assert build_lcp_array(data, suffix_array, depth).tolist() == expected_lcp


@settings(deadline=None)
@given(
    st.lists(
        st.sets(st.tuples(BYTE_STRATEGY, BYTE_STRATEGY, BYTE_STRATEGY), min_size=1),
        min_size=1,
    )
)
def test_finds_duplicates_across_sorted_runs(runs):
    strings = [bytes(string) for run in runs for string in sorted(run)]
    run_offsets = np.cumsum([0, *map(len, runs)])[:-1]
    is_duplicate = find_duplicates_across_runs(np.array(strings, "S3"), run_offsets)
    assert is_duplicate.tolist() == [strings.count(string) > 1 for string in strings]


@pytest.mark.parametrize("sizes", [{}, SMALL_TASK_SIZES])
def test_handles_min_length_overlaps_and_document_boundaries(spark, sizes):
    at_threshold, below_threshold, split_text, self_repeated = (
        generate_text(seed, 80) for seed in range(4)
    )
    long_text = generate_text(4, 3000)
    texts = [
        *[
            f"1{at_threshold[:200]}2",
            f"3{at_threshold[:200]}4",
            at_threshold[:200],
            f"1{below_threshold[:199]}2",
            f"3{below_threshold[:199]}4",
        ],
        *[
            split_text[:150],
            split_text[150:300],
            split_text[:300],
            f"{self_repeated}|{self_repeated}",
        ],
        *[
            "a" * 200,
            "b" * 201,
            "\x00" * 900,
            "ab" * 2000,
            "é" * 100 + "è",
            "x" + "é" * 100 + "ê",
        ],
        *[long_text, replace_random_words(long_text, 0, 40)],
    ]
    duplicate_id_rows = [
        (None, generate_text(5, 90)),
        (None, generate_text(5, 90)),
        (0, generate_text(6, 90)),
        (None, generate_text(7, 90)),
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *duplicate_id_rows, *EDGE_CASE_ROWS], 200, **sizes
    )


def test_removes_passage_repeated_across_shards_with_varying_context(
    spark, no_broadcast
):
    passage = generate_text(0, 14)
    line = generate_text(1, 5)
    texts = [
        f"{generate_text(n, 9, 'a b')} {passage} {generate_text(-n, 9, 'c d')} {line} {generate_text(n, 12)}"
        for n in range(2, 300)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), 40, shard_bytes=600, windows_per_merge=40
    )


@pytest.mark.parametrize("rows", [[], [(1, generate_text(0, 40_000))]])
def test_input_without_repeated_passages_is_unchanged(spark, rows):
    assert_matches_brute_force(spark, rows, 200)


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    ]
    expected = []
    for doc_id, retained_bytes, removed_spans in remove_repeated_passages_brute_force(
        rows, 200
    ):
        n_removed = sum(stop - start for start, stop in removed_spans)
        digest = hashlib.sha256(retained_bytes).hexdigest()
        expected.append(
            (
                doc_id,
                len(retained_bytes) + n_removed,
                n_removed,
                len(removed_spans),
                digest,
            )
        )
    assert sorted(queries.repeated_passages(spark, small_dir).collect()) == sorted(
        expected
    )
