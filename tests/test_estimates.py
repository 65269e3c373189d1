"""Compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict
from math import ceil, floor

import pytest
from pyspark.sql import functions as F

from linesift.operators.vocabulary import estimate_frequent_tokens
from linesift.plans import monitoring, vocabulary
from tests import brute_force
from tests.helpers import table_rows, tuples


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_growth(spark, data_dir):
    tokens_by_day = defaultdict(set)
    for row in brute_force.log_lines(data_dir).values():
        for token in brute_force.tokens(row["value"]) if row["logged_at"] else []:
            tokens_by_day[row["logged_at"].date()].add(token)
    expected, seen = [], set()
    for day, tokens in sorted(tokens_by_day.items()):
        seen |= tokens
        expected.append(
            (day, pytest.approx(len(tokens), 0.02), pytest.approx(len(seen), 0.02))
        )
    assert tuples(vocabulary.approx_vocabulary_growth(spark, data_dir)) == expected


def assert_frequency_estimates_within_bounds(
    estimates: list[tuple], counts: Counter
) -> None:
    exact_total = counts.total()
    reported = {token for token, _, _ in estimates}
    assert {
        token for token, count in counts.items() if count >= 0.001 * exact_total
    } <= reported
    for token, estimate, total_tokens in estimates:
        assert total_tokens == exact_total and counts[token] >= 0.0005 * exact_total
        assert abs(estimate - counts[token]) <= 0.0005 * exact_total


def test_frequent_tokens(spark, data_dir):
    rows = table_rows(data_dir, "log_lines")
    counts = Counter(
        token for row in rows for token in brute_force.tokens(row["value"])
    )
    assert_frequency_estimates_within_bounds(
        tuples(vocabulary.approx_frequent_tokens(spark, data_dir)), counts
    )


def test_frequent_tokens_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    token = (
        F.when(row_id % 1000 == 0, "just enough")
        .when(row_id % 2100 == 1, "too rare")
        .when(row_id % 3 == 0, "hot")
        .otherwise(row_id.cast("string"))
    )
    lines_df = spark.range(400_000).select(F.array(token).alias("message"))
    counts = Counter(
        lines_df.toArrow()["message"].combine_chunks().flatten().to_pylist()
    )
    assert_frequency_estimates_within_bounds(
        tuples(estimate_frequent_tokens(lines_df)), counts
    )


def test_score_quantiles(spark, data_dir):
    model = brute_force.LatestModel(data_dir)
    scores = defaultdict(list)
    for row in brute_force.log_lines(data_dir).values():
        scores[row["job_id"]].append(model.score(row["value"]))
    estimates = tuples(monitoring.approx_score_quantiles(spark, data_dir))
    assert [row[:3] for row in estimates] == [
        (job_id, pct, len(scores[job_id]))
        for job_id in sorted(scores)
        for pct in (50, 90, 99)
    ]
    for job_id, pct, count, estimate in estimates:
        min_rank = max(floor(count * (pct - 0.5) / 100), 1)
        max_rank = ceil(count * (pct + 0.5) / 100)
        assert (
            pytest.approx(estimate, 1e-9)
            in sorted(scores[job_id])[min_rank - 1 : max_rank]
        )
