"""Shared query inputs built from the log line and labeled line tables."""

from pyspark.sql import DataFrame

from linesift.operators.lines import (
    drop_duplicate_deliveries,
    parse_valid_lines,
    drop_nulls,
    tokenize,
)
from linesift.operators.scoring import Scorer
from linesift.sources.tables import Tables


def read_valid_labeled_lines(tables: Tables) -> DataFrame:
    """Read labeled lines valid for binary training and evaluation, partitioned across all cores."""
    return parse_valid_lines(tables.read_spread("labeled_lines"))


def read_log_messages(tables: Tables, *required_cols: str) -> DataFrame:
    """Read deduplicated log lines with a tokenized ``message`` and non-null ``required_cols``."""
    lines = tables.read("log_lines").select(
        *dict.fromkeys(["line_id", "value", *required_cols])
    )
    return tokenize(drop_duplicate_deliveries(drop_nulls(lines, *required_cols))).drop(
        "value"
    )


def score_log_lines(tables: Tables, *required_cols: str) -> DataFrame:
    """Score log lines with non-null ``required_cols`` using the latest model; keep duplicates."""
    lines = drop_nulls(tables.read_spread("log_lines"), *required_cols)
    return Scorer(tables.newest_model()).score(lines)


def get_flagged_log_lines(tables: Tables) -> DataFrame:
    """Return the log lines that the latest model classifies as abnormal, including duplicates."""
    return score_log_lines(tables).filter("flagged")
