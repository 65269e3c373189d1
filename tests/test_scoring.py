from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from linesift.functions.network import MultilayerPerceptron
from linesift.operators import dictionary
from linesift.operators.lines import tokenize
from linesift.operators.scoring import Scorer
from linesift.session import BROADCAST_LIMIT
from linesift.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    collect_ordered,
    create_lines_df,
    get_physical_plan,
    settings,
    tuples,
)
from tests.odd_tables import TEXTS


def test_scores_match_reference_forward_pass(spark, odd, either_lookup, monkeypatch):
    monkeypatch.setattr(dictionary, "BLOCK_ROWS", 3)
    expected = list(map(brute_force.LatestModel(odd.data_dir).score, TEXTS))
    assert min(expected) < 0.4 and max(expected) > 0.6

    scorer = Scorer(odd.newest_model())
    lines_df = tokenize(create_lines_df(spark, TEXTS))
    for column in ("value", "message"):
        assert collect_ordered(
            scorer.predict(lines_df, column), "score"
        ) == pytest.approx(expected, 1e-12)


def test_duplicate_texts_get_identical_scores_across_batches(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    scored_df = Scorer(tables.newest_model()).score(
        tables.read("log_lines").repartition(11)
    )
    assert scored_df.select("value", "score").distinct().count() == (
        scored_df.select("value").distinct().count()
    )


def test_ties_resolve_to_first_label(spark, odd):
    model = odd.newest_model()
    zero_weight_model = replace(
        model,
        network=MultilayerPerceptron(model.network.layers, model.network.weights * 0),
    )
    scored_df = Scorer(zero_weight_model).score(create_lines_df(spark, ["INFO ok"]))
    assert tuples(scored_df, "prediction", "predicted_label", "score") == [
        (0.0, "spam", 0.5)
    ]


def test_flag_label_is_configurable(spark, odd):
    scorer = Scorer(replace(odd.newest_model(), labels=("bad", "ok")), flag_label="bad")
    flagged_df = scorer.flagged(
        create_lines_df(spark, ["INFO ok", "ERROR disk full", None])
    )
    assert tuples(flagged_df, "line_id", "predicted_label") == [(1, "bad")]
    with pytest.raises(ValueError, match="no label 'spam'"):
        Scorer(*scorer.models).flagged(create_lines_df(spark, ["ERROR"]))


def test_empty_vocabulary_scores_all_lines_equally(spark, odd):
    model = odd.newest_model()
    scorer = Scorer(replace(model, vectors=model.vectors.limit(0)))
    scores = collect_ordered(
        scorer.score(create_lines_df(spark, ["INFO ok", "ERROR"])), "score"
    )
    assert np.allclose(scores, brute_force.LatestModel(odd.data_dir).score("unknown"))


def test_flagging_uses_single_udf_and_pruned_scan_without_shuffle(odd):
    lines_df = odd.read("log_lines").filter(F.col("job_id") == 1)
    plan = get_physical_plan(
        Scorer(odd.newest_model()).flagged(lines_df).select("score")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan
    assert "EqualTo(job_id,1)" in plan
    assert "ReadSchema: struct<job_id:bigint,value:string>" in plan


def test_scoring_falls_back_to_cogroup_when_broadcast_is_disabled(odd, no_broadcast):
    plan = get_physical_plan(Scorer(odd.newest_model()).score(odd.read("log_lines")))
    assert "FlatMapCoGroupsInArrow" in plan and "Broadcast" not in plan


def test_lines_are_not_materialized_or_shuffled_when_used_words_fit_broadcast(
    spark, odd
):
    model = odd.newest_model()
    unused_vectors_df = spark.range(2000).selectExpr(
        "'id' || id", "array_repeat(float(1), 200)"
    )
    large_model = replace(model, vectors=model.vectors.union(unused_vectors_df))
    with settings(spark, {BROADCAST_LIMIT: "100000"}):
        flagged_df = (
            Scorer(large_model).flagged(odd.read("log_lines")).select("job_id", "score")
        )
    plan = get_physical_plan(flagged_df)
    assert (
        "Exchange" not in plan
        and "ReadSchema: struct<job_id:bigint,value:string>" in plan
    )
    expected_df = Scorer(model).flagged(odd.read("log_lines")).select("job_id", "score")
    assert_same_rows(flagged_df.toArrow(), expected_df.toArrow())


def test_large_vocabulary_is_pruned_with_broadcast_join(spark, odd, monkeypatch):
    model = odd.newest_model()
    plans = []
    original_checkpoint = dictionary.checkpoint

    def checkpoint_spy(df):
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dictionary, "checkpoint", checkpoint_spy)
    unused_vectors_df = spark.range(2000).selectExpr(
        "'id' || id", "array_repeat(float(1), 200)"
    )
    large_model = replace(model, vectors=model.vectors.union(unused_vectors_df))
    lines_df = create_lines_df(spark, TEXTS)
    with settings(
        spark, {BROADCAST_LIMIT: "100000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        scores = collect_ordered(Scorer(large_model).score(lines_df), "score")
    assert scores == pytest.approx(
        collect_ordered(Scorer(model).score(lines_df), "score"), 1e-12
    )
    assert ["BroadcastHashJoin" in plan for plan in plans if "Join" in plan] == [True]


def test_only_lines_with_non_broadcast_words_are_shuffled(
    spark, medium_dir, monkeypatch
):
    tables = Tables(spark, medium_dir)
    shuffled_counts = []
    original_map_blocks = dictionary.Dictionary._map_blocks
    lines_df = tables.read("log_lines")

    def map_blocks_spy(self, df, *args):
        shuffled_counts.append(df.count())
        return original_map_blocks(self, df, *args)

    def compute_scores():
        return (
            Scorer(tables.newest_model())
            .score(lines_df)
            .select("line_id", "score")
            .toArrow()
        )

    expected = compute_scores()
    monkeypatch.setattr(dictionary.Dictionary, "_map_blocks", map_blocks_spy)
    with settings(spark, {BROADCAST_LIMIT: "1500000"}):
        assert_same_rows(compute_scores(), expected)
    assert 0 < sum(shuffled_counts) < lines_df.count() / 4
