from collections import defaultdict
from random import Random

import numpy as np
import pytest

from linesift.operators import nearest_lines, word_similarity
from linesift.operators.components import connected_components
from linesift.operators.embedding import Embedder
from linesift.operators.lines import parse_valid_lines
from linesift.operators.nearest_lines import SearchConfig, find_nearest_examples
from linesift.plans import similarity as plans
from linesift.session import create_small_df
from linesift.sources.tables import Tables
from tests import brute_force
from tests.helpers import collect_ordered, tuples


@pytest.mark.parametrize("max_edges_per_task", [10, 1000])
def test_connected_components_of_chain_star_and_isolated_node(
    spark, max_edges_per_task
):
    chain = [f"c{n:02d}" for n in range(40)]
    star = [f"h{n}" for n in range(30)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        ("b", "a"),
        ("a", "b"),
    ]
    nodes_df = create_small_df(
        spark, zip([*chain, *star, "a", "b", "loner"]), "node string"
    )
    components_df = connected_components(
        nodes_df,
        create_small_df(spark, edges, "node string, other string"),
        max_edges_per_task,
    )
    groups = defaultdict(list)
    for node, component in tuples(components_df):
        groups[component].append(node)
    assert sorted(groups.values()) == [["a", "b"], chain, sorted(star), ["loner"]]


@pytest.fixture(scope="module")
def grid_words() -> dict[str, np.ndarray]:
    """Return word vectors on a coarse grid to produce many cosine ties and zero vectors."""
    rng = Random(2)
    words = ["", "🔥", "\N{FULLWIDTH TILDE}", *(f"w{i}" for i in range(57))]
    return {word: np.array(rng.choices([-1.0, 0.0, 0.0, 2.0], k=4)) for word in words}


def compute_pairwise_cosines(
    word_vectors: dict[str, np.ndarray],
) -> dict[str, dict[str, float]]:
    normalized = {
        word: v / np.linalg.norm(v) for word, v in word_vectors.items() if v.any()
    }
    return {
        a: {b: normalized[a] @ normalized[b] for b in normalized if b != a}
        for a in normalized
    }


@pytest.mark.parametrize("words_per_tile", [9, 1000])
def test_nearest_words_are_independent_of_tile_size(spark, grid_words, words_per_tile):
    expected = []
    for word, cosines in compute_pairwise_cosines(grid_words).items():
        ranked = sorted(
            (-round(cosine, 9), neighbor) for neighbor, cosine in cosines.items()
        )
        expected += [
            (word, rank, neighbor) for rank, (_, neighbor) in enumerate(ranked[:5], 1)
        ]
    vectors_df = create_small_df(
        spark, grid_words.items(), "word string, vector array<double>"
    )
    nearest_df = word_similarity.find_nearest_words(
        vectors_df, words_per_tile=words_per_tile
    )
    assert tuples(nearest_df, "word", "place", "neighbor") == sorted(expected)


def test_dissimilar_tile_pairs_are_pruned_without_losing_neighbors(spark):
    noise = np.random.default_rng(0).normal(0, 0.02, (120, 6))
    word_vectors = {f"w{i:03d}": np.eye(6)[i % 6] + noise[i] for i in range(120)}
    vectors_df = create_small_df(
        spark, word_vectors.items(), "word string, vector array<double>"
    )
    tile_pairs = word_similarity._group_tile_pairs(
        vectors_df, 10, lambda _: 0.8, both_ways=True
    )
    assert tile_pairs.count().count() < 12**2 / 2
    nearest_df = word_similarity.find_nearest_words(vectors_df, k=1, words_per_tile=10)
    expected = [
        (word, max(cosines, key=cosines.get))
        for word, cosines in compute_pairwise_cosines(word_vectors).items()
    ]
    assert tuples(nearest_df, "word", "neighbor") == expected


def test_similar_word_groups_are_merged_across_tiles(spark, grid_words):
    group_by_word = {word: {word} for word in grid_words}
    for word, cosines in compute_pairwise_cosines(grid_words).items():
        linked = [
            group_by_word[neighbor]
            for neighbor, cosine in cosines.items()
            if cosine >= 0.85
        ]
        merged = group_by_word[word].union(*linked)
        group_by_word.update(dict.fromkeys(merged, merged))
    vectors_df = create_small_df(
        spark, grid_words.items(), "word string, vector array<double>"
    )
    groups_df = word_similarity.group_similar_words(
        vectors_df, min_cosine=0.85, words_per_tile=9
    )
    assert tuples(groups_df) == sorted(
        (w, min(group), len(group)) for w, group in group_by_word.items()
    )


def compute_unit_vectors(
    model: brute_force.LatestModel, texts: dict[int, str]
) -> dict[int, np.ndarray]:
    vectors = {line_id: model.embed(text) for line_id, text in texts.items()}
    return {line_id: v / np.linalg.norm(v) for line_id, v in vectors.items() if v.any()}


def compute_similarity_gaps(
    data_dir: str, texts: dict[int, str], matches: list
) -> np.ndarray:
    """Validate each match and return its cosine similarity gap to the exact nearest neighbor."""
    model = brute_force.LatestModel(data_dir)
    labeled = brute_force.labeled(data_dir)
    line_vectors = compute_unit_vectors(model, texts)
    example_vectors = compute_unit_vectors(
        model, {line_id: text for line_id, (_, text) in labeled.items()}
    )
    assert sorted(match.line_id for match in matches) == sorted(line_vectors)
    for match in matches:
        assert match.example_label == labeled[match.example_id][0]
        expected_cosine = (
            line_vectors[match.line_id] @ example_vectors[match.example_id]
        )
        assert match.cosine == pytest.approx(expected_cosine, 1e-9)
    candidates = np.array(list(example_vectors.values()))
    return np.array(
        [(candidates @ line_vectors[m.line_id]).max() - m.cosine for m in matches]
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approx_nearest_labeled_meets_recall_target(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    flagged = brute_force.LatestModel(data_dir).flagged(data_dir)
    matches = plans.approx_nearest_labeled(spark, data_dir).collect()
    assert np.mean(compute_similarity_gaps(data_dir, flagged, matches) <= 0.05) >= 0.97


def test_search_increases_probes_to_meet_recall_target_with_many_cells(
    spark, small_dir
):
    tables = Tables(spark, small_dir)
    model = brute_force.LatestModel(small_dir)
    rng = Random(0)
    words = [word for (word,) in tuples(tables.newest_model().vectors, "word") if word][
        ::12
    ]
    texts = dict(enumerate(" ".join(rng.sample(words, 3)) for _ in range(42_000)))
    query_texts = {line_id: texts.pop(line_id) for line_id in range(1000)}
    labeled_df = create_small_df(spark, texts.items(), "line_id bigint, text string")
    matches_df = find_nearest_examples(
        create_small_df(spark, query_texts.items(), "line_id bigint, value string"),
        labeled_df.selectExpr("*", "'ham' AS label"),
        Embedder.of(tables.newest_model()),
        SearchConfig(probes=1, k_means_steps=1),
    )
    example_vectors = np.array(list(compute_unit_vectors(model, texts).values()))
    max_cosines = (
        np.array(list(compute_unit_vectors(model, query_texts).values()))
        @ example_vectors.T
    ).max(axis=1)
    assert np.mean(max_cosines - collect_ordered(matches_df, "cosine") <= 0.05) >= 0.97


def test_splitting_cells_preserves_all_examples(spark, small_dir):
    tables = Tables(spark, small_dir)
    texts = dict(
        list(brute_force.LatestModel(small_dir).flagged(small_dir).items())[:40]
    )
    matches_df = find_nearest_examples(
        create_small_df(spark, texts.items(), "line_id bigint, value string"),
        parse_valid_lines(tables.read("labeled_lines")),
        Embedder.of(tables.newest_model()),
        SearchConfig(probes=1000, rows_per_task=15),
    )
    assert compute_similarity_gaps(small_dir, texts, matches_df.collect()).max() < 1e-9


def compute_flagged_search_gaps(
    spark, data_dir: str, config: SearchConfig
) -> np.ndarray:
    """Find the nearest examples for up to 40 flagged lines and return their similarity gaps."""
    tables = Tables(spark, data_dir)
    texts = dict(list(brute_force.LatestModel(data_dir).flagged(data_dir).items())[:40])
    matches_df = find_nearest_examples(
        create_small_df(spark, texts.items(), "line_id bigint, value string"),
        parse_valid_lines(tables.read("labeled_lines")),
        Embedder.of(tables.newest_model()),
        config,
    )
    return compute_similarity_gaps(data_dir, texts, matches_df.collect())


def test_centroids_are_fit_on_a_sample_but_all_examples_are_searched(
    spark, small_dir, either_lookup, monkeypatch
):
    sample_sizes = []
    original_fit = nearest_lines.KMeans.fit

    def fit_spy(self, df):
        sample_sizes.append(df.count())
        return original_fit(self, df)

    monkeypatch.setattr(nearest_lines.KMeans, "fit", fit_spy)
    config = SearchConfig(probes=1000, sample_per_cell=3, min_sample=1)
    assert compute_flagged_search_gaps(spark, small_dir, config).max() < 1e-9
    assert 0 < sum(sample_sizes) < len(brute_force.labeled(small_dir)) / 4


def test_search_handles_identical_example_vectors(spark, odd):
    labeled_df = spark.range(30).selectExpr(
        "id line_id", "'ham' label", "'INFO #' || id text"
    )
    lines_df = create_small_df(spark, [(1, "INFO")], "line_id bigint, value string")
    matches_df = find_nearest_examples(
        lines_df, labeled_df, Embedder.of(odd.newest_model())
    )
    assert tuples(matches_df, "line_id", "cosine") == [(1, pytest.approx(1))]


def test_search_does_not_checkpoint_per_line_vectors(spark, small_dir, monkeypatch):
    checkpointed_types = set()
    original_checkpoint = nearest_lines.checkpoint

    def checkpoint_spy(df):
        if {"value", "example"} & set(df.columns):
            checkpointed_types.update(dtype for _, dtype in df.dtypes)
        return original_checkpoint(df)

    monkeypatch.setattr(nearest_lines, "checkpoint", checkpoint_spy)
    assert (
        np.mean(compute_flagged_search_gaps(spark, small_dir, SearchConfig()) <= 0.05)
        >= 0.97
    )
    assert "string" in checkpointed_types and "binary" not in checkpointed_types


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_clusters_are_compact_and_lines_are_assigned_to_nearest_centroid(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    model = brute_force.LatestModel(data_dir)
    flagged = model.flagged(data_dir)
    line_ids, clusters, distances = zip(
        *tuples(plans.cluster_flagged_lines(spark, data_dir))
    )
    assert list(line_ids) == sorted(flagged) and set(clusters) <= set(range(20))

    points = np.array([model.embed(flagged[line_id]) for line_id in line_ids])
    cluster_ids, assignments = np.unique(clusters, return_inverse=True)
    centroids = np.array(
        [points[assignments == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(points)), assignments], atol=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.97
    assert (
        np.square(distances).sum()
        <= 0.7 * np.square(points - points.mean(axis=0)).sum()
    )


@pytest.mark.parametrize(
    "query", [plans.approx_nearest_labeled, plans.cluster_flagged_lines]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
