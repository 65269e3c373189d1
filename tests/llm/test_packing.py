import random
import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linesift.llm import queries
from linesift.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_sequences,
    pack_sum_of_squares,
)
from linesift.llm.tokenizing import tokenizer_path
from linesift.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    to_sorted_tuples,
    add_conflicting_columns,
)

TOKENIZER_FILE = "byte_bpe_50k.json"


def generate_expected_chunks(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, stop in enumerate(
            reversed(range(len(token_ids), 0, -capacity))
        ):
            start = max(0, stop - capacity)
            yield doc_id, chunk_index, start, stop - start, np.array(
                token_ids[start:stop], "<u4"
            ).tobytes()


def count_contiguous_sequences(chunks, capacity) -> int:
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def count_best_fit_bins(lengths, capacity) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(index) if index < len(free_space) else capacity) - length,
        )
    return len(free_space)


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_chunk_placement_minimizes_sum_of_squares(lengths):
    free_space = {}

    def score_placement(sequence_id, length):
        gap_counts = Counter(
            (free_space | {sequence_id: free_space[sequence_id] - length}).values()
        )
        return sum(count**2 for gap, count in gap_counts.items() if gap)

    for length, sequence_id, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths, int), 12)
    ):
        scores = [
            score_placement(candidate_id, length)
            for candidate_id, gap in free_space.items()
            if gap >= length
        ]
        assert (
            score_placement(sequence_id, length) == min(scores)
            if scores
            else sequence_id not in free_space
        )
        assert offset == 12 - free_space.get(sequence_id, 12) <= 12 - length
        free_space[sequence_id] = 12 - offset - length


def test_packs_each_token_exactly_once_for_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, " a" * 15),
        (2, " a" * 16),
        (3, " a" * 31),
        (4, generate_text(0, 3000)),
    ]
    chunks_df = tokenize_and_chunk(
        documents(spark, rows), tokenizer_path(TOKENIZER_FILE), end_id=0, capacity=16
    )
    packed_df = pack_sequences(chunks_df, capacity=16)
    actual = packed_df.collect()
    assert to_sorted_tuples(row[:5] for row in actual) == to_sorted_tuples(
        generate_expected_chunks(rows, 16)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert count_contiguous_sequences(actual, 16) == len(sequences)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in actual
    )


def test_multi_pool_packing_is_close_to_global_best_fit(spark):
    rng = random.Random(0)
    lengths = [rng.choice([37, *rng.sample(range(1, 100), 2)]) for _ in range(6000)]
    chunks_df = add_conflicting_columns(
        create_small_df(spark, zip(lengths), "length int")
    )
    actual = pack_sequences(chunks_df, capacity=128, pieces_per_pool=1000).collect()
    assert Counter((row.length, row.pool) for row in actual) == Counter(
        (n, "mine") for n in lengths
    )
    assert count_contiguous_sequences(actual, 128) <= 1.005 * count_best_fit_bins(
        lengths, 128
    )


def test_handles_invalid_lengths_and_empty_table(spark):
    unassigned_df = pack_sequences(
        create_small_df(spark, [(None,), (0,), (9,)], "length int"), capacity=8
    )
    assert [row[1:] for row in unassigned_df.collect()] == [(None, None)] * 3
    assert queries.build_packing_plan(documents(spark, [])).collect() == []


def test_query_sequence_count_is_near_optimal(spark, small_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    ]
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in generate_expected_chunks(rows, 2048)
    ]
    actual = queries.packed_sequences(spark, small_dir).collect()
    assert sorted(row[:5] for row in actual) == sorted(expected)
    assert (
        count_contiguous_sequences(actual, 2048)
        <= sum(row.length for row in actual) / 2048 + 2
    )
