from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from linesift.operators import sequences, skew
from linesift.session import create_small_df
from tests.helpers import get_physical_plan, settings, tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    return spark.range(60_000, numPartitions=8).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_when_right_side_is_aggregated(
    spark, hot_rows, no_broadcast, how
):
    key_counts_df = hot_rows.filter("key < 2500").groupBy("key").count()
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.shuffle.partitions": "64",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in get_physical_plan(
            skew.join_skewed(hot_rows, key_counts_df, ["key"], how)
        )


def test_top_k_applies_partial_limit_before_shuffle(hot_rows):
    top_k_df = skew.top_k_per_group(hot_rows, ["key"], [F.desc("id")], 2)
    assert tuples(top_k_df.filter("key = 0"), "place", "id") == [
        (1, 59_997),
        (2, 59_994),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_k_df)


def test_repeat_rows_distributes_large_counts_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "COPIES_PER_ROW", 10)
    counts = [("hot", 1001), ("once", 1), ("never", 0), ("negative", -3)]
    repeated_df = skew.repeat_rows(
        create_small_df(spark, counts, "text string, n bigint"), "n"
    )
    assert tuples(repeated_df) == [*(("hot", i) for i in range(1001)), ("once", 0)]
    partition_counts_df = (
        repeated_df.select("text", F.spark_partition_id())
        .distinct()
        .groupBy("text")
        .count()
    )
    assert tuples(partition_counts_df) == [("hot", 8), ("once", 1)]


def test_rows_are_numbered_across_partitions(spark, hot_rows):
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = skew.add_global_row_number(
            hot_rows, [F.asc("key"), F.desc("id")], "number"
        )
    sorted_rows = sorted(numbered_df.collect(), key=lambda row: (row.key, -row.id))
    assert [row.number for row in sorted_rows] == list(range(60_000))


def test_chunks_are_balanced_for_skewed_ids(spark):
    ids = [i**4 for i in range(3200)]
    bounds = sequences.compute_chunk_bounds(
        create_small_df(spark, zip(ids), "line_id bigint")
    )
    chunks = groupby(ids, key=lambda line_id: sum(bound <= line_id for bound in bounds))
    assert max(len(list(chunk)) for _, chunk in chunks) <= 2 * len(ids) / len(bounds)


@pytest.fixture(scope="module")
def jobs():
    """Return lines by job ID, with non-contiguous line IDs and flag rates from 0% to 100%."""
    rng = Random(5)
    lines_by_job = {job_id: [] for job_id in range(6)}
    for line_id in sorted(rng.sample(range(-50, 2000), 900)):
        job_id = rng.randrange(6)
        lines_by_job[job_id].append(
            (line_id, job_id, f"v{line_id}", rng.random() < job_id / 5, rng.random())
        )
    return lines_by_job | {9: [(3000, 9, "alone", True, 0.7)]}


@pytest.fixture(scope="module")
def scored(spark, jobs):
    rows = [line for lines in jobs.values() for line in lines]
    schema = (
        "line_id bigint, job_id bigint, value string, flagged boolean, score double"
    )
    return create_small_df(spark, rows + rows[::7], schema)


@pytest.mark.parametrize("chunk_width", [1, 17, 90, 10_000])
def test_flagged_runs_are_merged_across_chunks(jobs, scored, chunk_width):
    expected = []
    for job_id, lines in jobs.items():
        for is_flagged, group in groupby(lines, key=lambda line: line[3]):
            run = list(group)
            if is_flagged:
                expected.append(
                    (job_id, run[0][0], run[-1][0], len(run), max(r[4] for r in run))
                )
    assert (
        tuples(sequences.find_flagged_runs(scored, list(range(0, 2000, chunk_width))))
        == expected
    )


@pytest.mark.parametrize(
    ("chunk_width", "reach"), [(1, 2), (17, 2), (90, 3), (10_000, 1)]
)
def test_context_window_spans_chunk_boundaries(jobs, scored, chunk_width, reach):
    expected = []
    for lines in jobs.values():
        values = [line[2] for line in lines]
        for index, line in enumerate(lines):
            if line[3]:
                expected.append(
                    (*line[:3], values[:index][-reach:], values[index + 1 :][:reach])
                )
    bounds = list(range(0, 2000, chunk_width))
    assert tuples(sequences.get_flagged_with_context(scored, bounds, reach)) == sorted(
        expected
    )
