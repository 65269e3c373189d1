"""Multinomial naive Bayes stored as two DataFrames, to scale to any vocabulary or model count."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.functions.measures import total
from linesift.model import ABNORMAL, NORMAL
from linesift.operators.skew import join_skewed
from linesift.session import checkpoint


@dataclass(frozen=True)
class NaiveBayes:
    """Binary classifiers with add-one smoothing: one per ``keys`` group, or one if no keys.

    ``weights`` holds each ``token`` with the log ratio of its smoothed counts. ``summaries`` has
    one row per model: its ``spam_lines`` and ``ham_lines``, its ``prior`` log odds, and the
    ``offset`` that converts a token's log count ratio into a log-likelihood ratio.
    """

    keys: list[str]
    weights: DataFrame
    summaries: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame, keys: Sequence[str] = ()) -> Self:
        """Count tokens and lines by ``label`` in one pass, using a null sentinel token per line."""
        keys = list(keys)
        token = F.col("token")
        is_abnormal = F.col("label") == ABNORMAL
        spam, ham = F.col("spam"), F.col("ham")
        tokens_with_sentinel = F.array_append("message", F.lit(None).cast("string"))
        counts_df = checkpoint(
            lines.withColumn("token", F.explode(tokens_with_sentinel))
            .groupBy(*keys, "token")
            .agg(
                F.count_if(is_abnormal).alias("spam"),
                F.count_if(~is_abnormal).alias("ham"),
            )
        )
        spam_lines, ham_lines = (
            total(F.when(token.isNull(), count)) for count in (spam, ham)
        )
        spam_total, ham_total = (
            F.sum(F.when(token.isNotNull(), count + 1)) for count in (spam, ham)
        )
        summaries_df = counts_df.groupBy(*keys).agg(
            spam_lines.alias("spam_lines"),
            ham_lines.alias("ham_lines"),
            F.ln((spam_lines + 1) / (ham_lines + 1)).alias("prior"),
            F.coalesce(F.ln(ham_total / spam_total), F.lit(0.0)).alias("offset"),
        )
        weight = F.ln((spam + 1) / (ham + 1)).alias("weight")
        return cls(
            keys,
            counts_df.filter(token.isNotNull()).select(*keys, "token", weight),
            summaries_df,
        )

    def predict(self, lines: DataFrame) -> DataFrame:
        """Return ``log_odds`` and ``predicted_label`` for each labeled line with a matching model.

        Tokens unseen in training are ignored. Weights are summed as decimals, so identical texts
        get identical results regardless of token order after the shuffle.
        """
        group_cols = ["line_id", *self.keys, "label"]
        tokens_df = lines.select(*group_cols, F.explode_outer("message").alias("token"))
        scores_df = (
            join_skewed(tokens_df, self.weights, [*self.keys, "token"], "left")
            .groupBy(*group_cols)
            .agg(
                total(F.col("weight").cast("decimal(18,15)"))
                .cast("double")
                .alias("evidence"),
                F.count("weight").alias("known"),
            )
        )
        if self.keys:
            scores_df = join_skewed(scores_df, self.summaries, self.keys, "inner")
        else:
            global_model = self.summaries.select(F.struct("prior", "offset")).scalar()
            scores_df = scores_df.withColumn("model", global_model).select(
                "*", "model.*"
            )
        log_odds = F.col("prior") + F.col("evidence") + F.col("known") * F.col("offset")
        predicted_label = F.when(log_odds > 0, ABNORMAL).otherwise(NORMAL)
        return scores_df.select(
            *group_cols,
            log_odds.alias("log_odds"),
            predicted_label.alias("predicted_label")
        )
