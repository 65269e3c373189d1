import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from linesift.llm import queries
from linesift.llm.decontamination import (
    DEFAULT_MATCH_CONFIG,
    MatchConfig,
    drop_contaminated,
    mark_contaminated,
)
from linesift.llm.simhash import fingerprint_windows, join_within_hamming_radius
from linesift.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    get_python_execution_plans,
    read_sample_rows,
    to_sorted_tuples,
    add_conflicting_columns,
)

ITEM_LENGTHS = [5, 6, 9, 14, 20, 33, 45, 60, 80, 400]
BENCHMARK_ITEMS = [
    (item_id, generate_text(500 + item_id, length))
    for item_id, length in enumerate(ITEM_LENGTHS)
]


def benchmark(spark, rows):
    return add_conflicting_columns(
        create_small_df(spark, rows, "item_id bigint, text string")
    )


def shingles(text) -> set:
    words = re.findall(r"[^\W_]+", text.lower())
    return set(zip(*(words[offset:] for offset in range(5))))


def compute_max_similarities(texts, items) -> list[float]:
    item_shingles = list(map(shingles, items))
    shingle_counts = Counter(
        shingle for shingle_set in item_shingles for shingle in shingle_set
    )

    def sum_idf_weights(shingle_set):
        return sum(
            math.ceil(1000 * math.log1p(len(items) / shingle_counts[shingle]))
            for shingle in shingle_set
        )

    total_weights = list(map(sum_idf_weights, item_shingles))
    return [
        max(
            sum_idf_weights(shingle_set & doc_shingles) / total
            for shingle_set, total in zip(item_shingles, total_weights)
        )
        for doc_shingles in map(shingles, texts)
    ]


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_fingerprint_is_bitwise_majority_of_hashes(spark):
    rng = random.Random(0)
    hashes = [to_signed_int64(rng.getrandbits(64)) for _ in range(70)]
    rows = [(size, start, hashes) for size in (3, 11, 47, 63) for start in (0, 7)]
    windows_df = create_small_df(
        spark, rows, "size int, start int, hashes array<bigint>"
    )
    for size, start, fingerprint in fingerprint_windows(
        windows_df, largest=63
    ).collect():
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[start : start + size])
            for bit in range(64)
        ]
        assert fingerprint == to_signed_int64(
            sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > size)
        )


@pytest.mark.parametrize("widen_stored", [True, False])
@pytest.mark.parametrize("radius", [0, 3, 6, 7, 9])
def test_hamming_join_finds_all_pairs_within_radius(spark, radius, widen_stored):
    rng = random.Random(radius)

    def generate_pair(distance):
        fingerprint = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
        return to_signed_int64(fingerprint), to_signed_int64(fingerprint ^ flip_mask)

    matching_pairs = {generate_pair(radius) for _ in range(2000)}
    pairs = matching_pairs | {generate_pair(radius + 1) for _ in range(200)}
    schema = "size int, fingerprint bigint"
    windows_df = create_small_df(
        spark, [(size, left) for left, _ in pairs for size in (7, 11)], schema
    )
    index_df = create_small_df(spark, [(7, right) for _, right in pairs], schema)
    actual = join_within_hamming_radius(
        windows_df, index_df, radius, widen_stored
    ).collect()
    assert set(map(tuple, actual)) == {(7, *pair) for pair in matching_pairs}


def test_detects_items_of_any_length_at_any_offset(spark, either_lookup):
    rows, expected = [], []
    for item_id, item in BENCHMARK_ITEMS:
        for offset in range(0, 70, 3):
            formatted_item = item.upper().replace(" ", ",\n") if offset % 2 else item
            rows.append(
                (
                    len(rows),
                    f"{generate_text(offset, offset)} {formatted_item} {generate_text(99, offset % 4)}",
                )
            )
            expected.append((rows[-1][0], True, 1, item_id, 1.0))
    rows.append(
        (
            1000,
            f"{generate_text(0, 50_000)} {BENCHMARK_ITEMS[5][1]} {BENCHMARK_ITEMS[3][1]}",
        )
    )
    rows.append((1001, "昨天磁盘已满请清理日志了"))
    expected += [(1000, True, 2, 3, 1.0), (1001, True, 1, None, 1.0)]
    expected += [(doc_id, False, 0, None, 0.0) for doc_id, _ in EDGE_CASE_ROWS]
    edge_case_items = [
        (50, BENCHMARK_ITEMS[4][1]),
        (51, None),
        (52, ""),
        (53, "another text"),
        (None, "磁盘已满请清理"),
    ]
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS + edge_case_items)
    result_df = mark_contaminated(documents(spark, rows + EDGE_CASE_ROWS), benchmark_df)
    actual_df = result_df.select(
        "doc_id", "contaminated", "n_items", "best_item", "similarity"
    )
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(expected)


def test_scores_edited_items_exactly_and_ignores_reversed_items(spark):
    boilerplate = "which of the following statements is the most accurate one"
    items = [f"{boilerplate} {generate_text(seed, 70)}" for seed in range(20)]
    edited_items = [
        replace_random_words(item, seed, 1) for seed, item in enumerate(items)
    ]
    reversed_items = [" ".join(reversed(item.split())) for item in items]
    texts = [
        f"{generate_text(77, 30)} {text} {generate_text(78, 30)}"
        for text in [*edited_items, *reversed_items, boilerplate]
    ]
    result_df = mark_contaminated(
        documents(spark, enumerate(texts)),
        benchmark(spark, enumerate(items)),
        MatchConfig(radius=9),
    )
    similarities = [row.similarity for row in result_df.orderBy("doc_id").collect()]
    assert similarities == pytest.approx(
        compute_max_similarities(texts[:20], items) + [0] * 21
    )


@pytest.mark.parametrize(
    "matching", [DEFAULT_MATCH_CONFIG, MatchConfig(index_entries=60)]
)
def test_detects_all_edited_items_meeting_threshold(spark, matching):
    items, variants = [generate_text(length, length) for length in range(15, 61, 3)], []
    # Synthetic edits: substitute, insert or delete a word, or swap the head and tail.
    for words in map(str.split, items):
        for position in range(len(words)):
            head, tail = words[:position], words[position:]
            variants += [[*head, "new", *tail[1:]], [*head, "new", *tail]]
            variants += [head + tail[1:], tail + head]
    texts = [
        f"{generate_text(1000 + n, n % 200)} {' '.join(variant)} end"
        for n, variant in enumerate(variants)
    ]
    result_df = mark_contaminated(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items)), matching
    )
    expected = [
        score if score >= 0.8 else 0 for score in compute_max_similarities(texts, items)
    ]
    assert [
        row.similarity for row in result_df.orderBy("doc_id").collect()
    ] == pytest.approx(expected)


def test_split_item_shingles_count_only_within_one_window(spark):
    words = generate_text(1, 40).split()
    texts = [
        " ".join(["pad"] * offset + words[:20] + ["gap"] * gap + words[20:])
        for gap in (20, 21)
        for offset in range(130)
    ]
    benchmark_df = benchmark(spark, [(0, " ".join(words))])
    result_df = mark_contaminated(
        documents(spark, enumerate(texts)), benchmark_df
    ).orderBy("doc_id")
    expected = [32 / 36] * 130 + [31 / 36] * 130
    assert [row.similarity for row in result_df.collect()] == pytest.approx(expected)


@pytest.mark.parametrize("radius", [None, 7])
def test_partitioned_index_finds_same_items(spark, radius):
    rows = [
        (100 * item_id + offset, f"{generate_text(offset, offset)} {item}")
        for item_id, item in BENCHMARK_ITEMS
        for offset in range(0, 70, 3)
    ]
    partitioned_config = MatchConfig(radius=radius, index_entries=600)
    result_df = mark_contaminated(
        documents(spark, rows), benchmark(spark, BENCHMARK_ITEMS), partitioned_config
    )
    expected = {doc_id: doc_id // 100 for doc_id, _ in rows}
    assert dict(result_df.select("doc_id", "best_item").collect()) == expected


def test_drop_contaminated_preserves_clean_rows_without_python_udfs(spark):
    docs_df = documents(
        spark,
        [(905, BENCHMARK_ITEMS[4][1]), (None, BENCHMARK_ITEMS[5][1]), *EDGE_CASE_ROWS],
    )
    clean_rows = []
    benchmark_df = benchmark(spark, BENCHMARK_ITEMS)
    assert (
        get_python_execution_plans(
            spark,
            lambda: clean_rows.extend(
                drop_contaminated(docs_df, benchmark_df).collect()
            ),
        )
        == []
    )
    assert to_sorted_tuples(clean_rows) == to_sorted_tuples(
        documents(spark, EDGE_CASE_ROWS).collect()
    )


def test_empty_tables(spark):
    assert (
        mark_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert drop_contaminated(
        documents(spark, BENCHMARK_ITEMS), benchmark(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_query_matches_brute_force(spark, small_dir):
    rows = read_sample_rows(small_dir, "documents")
    items = [row["text"] for row in read_sample_rows(small_dir, "benchmark")]
    max_similarities = compute_max_similarities([row["text"] for row in rows], items)
    expected = {
        row["doc_id"]: similarity >= 0.8
        for row, similarity in zip(rows, max_similarities)
    }
    result_df = queries.benchmark_contamination(spark, small_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(result_df.collect()) == expected and any(expected.values())
