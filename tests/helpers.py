"""Helpers for building small test inputs and comparing results."""

import re
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from linesift.session import BROADCAST_LIMIT, create_small_df
from linesift.sources.folders import Folder
from linesift.sources.model_store import ModelStore
from linesift.sources.tables import SCHEMAS

# Disables broadcasting for all word lists, vector tables and joins.
NO_BROADCASTS = {BROADCAST_LIMIT: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}


@contextmanager
def settings(spark, values: dict[str, str]):
    """Temporarily override the session configuration within a ``with`` block."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def create_lines_df(spark, values, column_ddl: str = "value string") -> DataFrame:
    """Create a DataFrame with one row per value, using its index as ``line_id``."""
    return create_small_df(spark, enumerate(values), f"line_id bigint, {column_ddl}")


def create_words_df(spark, words) -> DataFrame:
    return create_small_df(spark, [(word,) for word in words], "word string")


def collect_ordered(rows: DataFrame, column) -> list:
    """Collect the values of ``column`` in ascending ``line_id`` order."""
    return [value for _, value in sorted(rows.select("line_id", column).collect())]


def load_single_model_version(spark, workspace):
    """Load the only model version that a query saved in its workspace."""
    [name] = Folder(spark, workspace.path("versions")).names()
    return ModelStore(spark, workspace.path(f"versions/{name}")).load()


def tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as sorted tuples with timestamps in UTC."""
    table = rows.select(*columns or rows.columns).toArrow()
    normalized_rows = [
        tuple(map(_normalize_value, row.values())) for row in table.to_pylist()
    ]
    return sorted(
        normalized_rows, key=lambda row: [(value is not None, value) for value in row]
    )


@cache
def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def get_physical_plan(rows: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    rows.collect()
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables contain the same rows, ignoring order.

    The relative tolerance is 1e-9 for doubles and 1e-6 for floats. Other types must match exactly.
    """
    assert sorted(actual.column_names) == sorted(expected.column_names)
    float_columns = [
        field.name
        for field in actual.schema
        if re.search("double|float", str(field.type))
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]

    def get_exact_values(row: dict) -> list:
        return [_normalize_value(row[name]) for name in exact_columns]

    actual_rows, expected_rows = (
        sorted(table.to_pylist(), key=lambda row: repr(get_exact_values(row)))
        for table in (actual, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert get_exact_values(left) == get_exact_values(
            right
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}"
    for name in float_columns:
        left, right = (
            [row[name] for row in rows] for rows in (actual_rows, expected_rows)
        )
        assert [value is None for value in left] == [
            value is None for value in right
        ], name
        rtol = 1e-6 if "float" in str(actual[name].type) else 1e-9
        np.testing.assert_allclose(
            np.array(left, float),
            np.array(right, float),
            rtol=rtol,
            atol=1e-12,
            err_msg=name,
        )


def assert_beats_baseline(predictions: list) -> None:
    """Assert accuracy above both the all-ham baseline and 95%, and spam recall of at least 75%."""
    correct = [row for row in predictions if row.label == row.predicted_label]
    label_counts, correct_counts = (
        Counter(row.label for row in rows) for rows in (predictions, correct)
    )
    assert len(correct) > max(label_counts["ham"], 0.95 * len(predictions))
    assert correct_counts["spam"] >= 0.75 * label_counts["spam"]


def assert_complete_and_consistent(
    predictions: list, lines: dict[int, tuple[str, str]]
) -> None:
    """Assert one row per line with its true label, and identical predictions for identical text."""
    assert sorted((row.line_id, row.label) for row in predictions) == sorted(
        (line_id, label) for line_id, (label, _) in lines.items()
    )
    text_prediction_pairs = {
        (lines[row.line_id][1], row.predicted_label) for row in predictions
    }
    assert len(text_prediction_pairs) == len(dict(text_prediction_pairs))


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value
