import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linesift.llm.chosen_path import Forest
from linesift.llm.near_duplicates import (
    _CandidateVerifier,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from linesift.llm.shingles import minhash_signature, shingle_sets
from linesift.llm.stars import assign_component_ids
from linesift.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    to_sorted_tuples,
)


def shingles(text) -> set:
    words = (text or "").encode().lower().split()
    return {
        hash(tuple(words[n : n + 5])) for n in range(max(len(words) - 4, bool(words)))
    }


def find_near_duplicates_brute_force(rows, threshold):
    doc_shingles = [(doc_id, shingles(text)) for doc_id, text in rows]
    neighbors = defaultdict(set)
    min_jaccard = Fraction(str(threshold))
    for (left_id, a), (right_id, b) in combinations(
        [row for row in doc_shingles if row[0] is not None], 2
    ):
        if (overlap := len(a & b)) and overlap >= min_jaccard * (
            len(a) + len(b) - overlap
        ):
            neighbors[left_id].add(right_id)
            neighbors[right_id].add(left_id)
    component_ids = {None: None}
    for root_id in sorted({doc_id for doc_id, _ in rows} - {None}):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component_ids:
                component_ids[doc_id] = root_id
                stack += neighbors[doc_id]
    return [
        (node, len(shingle_set), component_ids[node], component_ids[node] == node)
        for node, shingle_set in doc_shingles
    ]


def assert_matches_brute_force(spark, rows, threshold, **settings):
    actual = find_near_duplicate_groups(
        documents(spark, rows), threshold, **settings
    ).collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        find_near_duplicates_brute_force(rows, threshold)
    )


def test_handles_transitive_matches_short_texts_and_threshold_boundary(
    spark, either_lookup
):
    words = [f"w{number}" for number in range(400)]
    chain = [" ".join(words[start : start + 104]) for start in range(200, 290, 6)]
    long_text = generate_text(1, 60_000)
    texts = [
        *(" ".join(words[:count]) for count in (104, 89)),
        *(" ".join(words[100 : 100 + count]) for count in (104, 88)),
        *random.Random(0).sample(chain, len(chain)),
        *[
            "One two",
            " one\tTWO\n",
            "one two three",
            "É b",
            "é b",
            "one\N{NO-BREAK SPACE}two",
        ],
        *[
            "go " * 50,
            "go " * 5,
            "go " * 4,
            long_text,
            replace_random_words(long_text, 0, 50),
            long_text[:30_000],
        ],
    ]
    assert_matches_brute_force(
        spark, [*enumerate(texts), (907, "another text"), *EDGE_CASE_ROWS], 0.85
    )


@pytest.mark.parametrize("sizes", [{}, {"leaf_size": 8, "block_size": 32}])
def test_large_cluster_near_threshold_matches_brute_force(spark, sizes):
    base_text = generate_text(0, 200)
    passage = generate_text(1, 60)
    variants = [
        replace_random_words(base_text, seed, 1 + seed % 7) for seed in range(400)
    ]
    edited_variants = [
        replace_random_words(text, 1000 + seed, 2)
        for seed, text in enumerate(variants[:70])
    ]
    shared_passage_texts = [
        f"{generate_text(100 + seed // 2, 50)} {passage} end{seed}"
        for seed in range(200)
    ]
    texts = [
        *variants,
        *edited_variants,
        *shared_passage_texts,
        *[generate_text(2, 40)] * 300,
    ]
    random.Random(0).shuffle(texts)
    assert_matches_brute_force(spark, list(enumerate(texts)), 0.8, **sizes)


def test_candidates_dissimilar_to_anchor_are_compared_across_blocks(spark):
    anchor_text = generate_text(0, 200)
    variants = [replace_random_words(anchor_text, seed, 3) for seed in range(80)]
    rows = list(
        enumerate(
            [
                anchor_text,
                *variants,
                *(replace_random_words(variants[n], 100 + n, 3) for n in range(20)),
            ]
        )
    )
    docs_df = documents(spark, rows).select("doc_id", "text")
    single_group_df = docs_df.selectExpr("0L AS anchor", "doc_id")
    edges_df = _CandidateVerifier(
        docs_df, single_group_df, Fraction(4, 5), shingle_words=5, block_size=8
    ).links()
    assert sorted(assign_component_ids(edges_df).collect()) == [
        (n, 0) for n in range(1, len(rows))
    ]


def test_empty_table(spark):
    assert_matches_brute_force(spark, [], 0.8)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(0, 300)
    docs_df = documents(
        spark,
        [(3, text), (2, replace_random_words(text, 0, 1)), (4, text), *EDGE_CASE_ROWS],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples({(2, replace_random_words(text, 0, 1)), *EDGE_CASE_ROWS})


def test_assigns_component_ids_for_long_path_and_large_star_graphs(spark):
    ids = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(ids, ids[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (5000, 5000),
    ]
    result_df = assign_component_ids(
        create_small_df(spark, edges, "one bigint, other bigint")
    )
    expected = [(n, 0) for n in range(1, 200)] + [(n, 1000) for n in range(1001, 2001)]
    assert sorted(result_df.collect()) == expected


def test_minhash_estimates_jaccard_similarity():
    texts = [
        text
        for n in range(200)
        for text in (
            generate_text(n, 300),
            replace_random_words(generate_text(n, 300), n, 8),
        )
    ]
    signatures = np.array(
        [
            minhash_signature(shingle_set)
            for shingle_set in shingle_sets(pa.array(texts), 5)
        ]
    )
    doc_shingles = list(map(shingles, texts))
    jaccard = np.array(
        [len(a & b) / len(a | b) for a, b in zip(doc_shingles[::2], doc_shingles[1::2])]
    )
    errors = (signatures[::2] == signatures[1::2]).mean(axis=1) - jaccard
    assert abs(errors.mean()) < 0.01 and errors.std() < 0.045


@pytest.mark.parametrize("recall", [0.7, 0.9999])
def test_meets_target_recall_for_pairs_at_threshold(spark, recall):
    rows = [
        (
            2 * pair_id + is_shorter,
            " ".join(f"p{pair_id}w{n}" for n in range(104 - 15 * is_shorter)),
        )
        for pair_id in range(1000)
        for is_shorter in (0, 1)
    ]
    duplicates_df = find_near_duplicate_groups(
        documents(spark, rows), 0.85, recall=recall
    ).filter("not kept")
    assert duplicates_df.count() >= 1000 * recall


def test_higher_recall_requires_more_trees():
    assert Forest.for_recall(0.85, 0.9).trees < Forest.for_recall(0.85, 0.9999).trees
    with pytest.raises(ValueError, match="recall"):
        Forest.for_recall(0.8, 1)
