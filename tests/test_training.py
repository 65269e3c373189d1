from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from linesift.model import LABELS, TrainingConfig
from linesift.operators import examples
from linesift.operators.embedding import Embedder
from linesift.operators.lines import pack_messages, parse_valid_lines
from linesift.plans.segmentation import segment_word_counts
from tests import brute_force
from tests.helpers import (
    collect_ordered,
    create_lines_df,
    get_physical_plan,
    settings,
    tuples,
)

TINY_TRAINING_CONFIG = TrainingConfig(
    vector_size=8, hidden_layers=(4,), max_iterations=3
)


@pytest.fixture
def fetched(spark, monkeypatch) -> list:
    """Record the Arrow tables collected to the driver during a test."""
    dataframe_cls = type(spark.range(0))
    tables = []
    original_to_arrow = dataframe_cls.toArrow

    def collect_and_record(df):
        tables.append(original_to_arrow(df))
        return tables[-1]

    monkeypatch.setattr(dataframe_cls, "toArrow", collect_and_record)
    return tables


def test_sharded_vectors_are_neither_shuffled_nor_sorted(
    odd, either_lookup, monkeypatch
):
    monkeypatch.setattr(examples, "LINES_PER_TASK", 1)
    lines_df = parse_valid_lines(odd.read("labeled_lines"))
    reference_model = brute_force.LatestModel(odd.data_dir)
    expected = [
        reference_model.embed(text)
        for _, text in brute_force.labeled(odd.data_dir).values()
    ]
    shard_size = len(expected) // 20
    sharded = examples.ShardedExamples(
        lines_df, Embedder.of(odd.newest_model()), LABELS, shard_size, 1
    )
    plan_after_embedding = get_physical_plan(sharded.rows).split("Arrow")[0]
    assert "Exchange" not in plan_after_embedding and "Sort" not in plan_after_embedding
    assert sharded.partition_count >= 20
    mean = sharded.mean_over_shards(lambda features, _: features.mean(axis=0))
    np.testing.assert_allclose(mean, np.mean(expected, axis=0), atol=1e-6)


def compute_mean_adjacent_cosine(vectors: list, messages: list[list[str]]) -> float:
    """Return the mean cosine similarity of adjacent frequent words, using mean-centered vectors."""
    frequent_vectors = {
        row.word: np.array(row.vector) for row in vectors if row.occurrences >= 20
    }
    centroid = np.mean(list(frequent_vectors.values()), axis=0)
    unit_vectors = {
        word: (v - centroid) / np.linalg.norm(v - centroid)
        for word, v in frequent_vectors.items()
    }
    pairs = [
        pair for message in messages for pair in pairwise(message) if pair[0] != pair[1]
    ]
    return np.mean(
        [
            unit_vectors[a] @ unit_vectors[b]
            for a, b in pairs
            if a in unit_vectors and b in unit_vectors
        ]
    )


def assert_valid_vectors(vectors: list, vector_size: int = 200) -> None:
    matrix = np.array([row.vector for row in vectors])
    assert (
        matrix.shape[1] == vector_size
        and np.isfinite(matrix).all()
        and matrix.any(axis=1).all()
    )


def test_packing_messages_as_text_preserves_tokens(spark, odd, either_lookup):
    messages = [
        ["a", "b"],
        ["", "数据", ""],
        [""],
        ["a b", "c"],
        ["a b", None],
        [],
        None,
    ]
    lines_df = create_lines_df(spark, messages, "message array<string>")
    assert (
        collect_ordered(pack_messages(lines_df), "message") == [[]] * 3 + messages[3:]
    )
    result_df = Embedder.of(odd.newest_model()).map_groups(
        lines_df,
        F.col("line_id"),
        2,
        lambda _, group: group.select(["line_id", "message"]).to_batches(),
        "line_id bigint, message array<string>",
    )
    assert collect_ordered(result_df, "message") == messages
    assert "packed" in get_physical_plan(result_df)
