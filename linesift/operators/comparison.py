"""Compare models, or predictions on raw and normalized text, before rolling out a change."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.functions.text import has_fullwidth, to_halfwidth
from linesift.model import LineModel
from linesift.operators.lines import drop_duplicate_deliveries, drop_nulls
from linesift.operators.scoring import Scorer
from linesift.session import create_small_df


def _with_prediction(
    lines: DataFrame, scorer: Scorer, prefix: str, text: str = "value"
) -> DataFrame:
    return scorer.score(lines, text).select(
        *lines.columns,
        F.col("predicted_label").alias(f"{prefix}_label"),
        F.col("score").alias(f"{prefix}_score"),
    )


def compare_models(lines: DataFrame, old: Scorer, new: Scorer) -> DataFrame:
    """Return the lines that two models label differently, with both labels and both scores."""
    scored = _with_prediction(_with_prediction(lines, old, "old"), new, "new")
    return drop_duplicate_deliveries(
        scored.filter(F.col("old_label") != F.col("new_label")).drop("value")
    )


def compare_width_normalized(lines: DataFrame, scorer: Scorer) -> DataFrame:
    """Score the lines containing full-width characters before and after width normalization."""
    value = F.col("value")
    fullwidth_lines = drop_duplicate_deliveries(lines.filter(has_fullwidth(value)))
    scored = _with_prediction(
        fullwidth_lines.withColumn("folded", to_halfwidth(value)), scorer, "raw"
    )
    return _with_prediction(scored, scorer, "folded", text="folded").drop(
        "value", "folded"
    )


def describe_models(models: Sequence[LineModel], lines: DataFrame) -> DataFrame:
    """Return one row per saved model with its version tag, shape, size and flagged line count."""
    scorer = Scorer(*models)
    flagged_counts = (
        scorer.predict_with_each(drop_nulls(lines, "value"), "value")
        .groupBy("model_id")
        .agg(
            F.count_if(F.col("predicted_label") == scorer.flag_label).alias(
                "flagged_rows"
            )
        )
    )
    metadata = [
        (
            model.model_id,
            model.version_tag,
            model.labels,
            model.network.layers,
            model.vectors.count(),
            len(model.network.weights),
        )
        for model in models
    ]
    schema = (
        "model_id bigint, version_tag string, labels array<string>, layers array<int>, "
        "word_count bigint, weight_count bigint"
    )
    return (
        create_small_df(lines.sparkSession, metadata, schema)
        .join(flagged_counts, "model_id", "left")
        .fillna(0)
    )
