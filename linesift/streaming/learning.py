"""Incrementally train a classifier on a stream of labeled lines."""

from math import isqrt

import numpy as np
from pyspark.sql import DataFrame

from linesift.model import LABELS, LineModel
from linesift.operators.discriminant import LinearDiscriminant
from linesift.operators.embedding import Embedder
from linesift.operators.examples import Examples
from linesift.operators.lines import parse_valid_lines, split_train_test
from linesift.session import create_small_df
from linesift.sources.stored_table import StoredTable
from linesift.streaming.run import StreamRun

_SAVED_SCHEMA = "moments array<double>"


class OnlineClassifier:
    """A linear classifier over fixed word vectors, saved under ``path`` after every batch.

    Saves are versioned by batch ID, so updates are idempotent when Spark replays a batch after a
    restart. Held-out lines are also stored for evaluation.
    """

    def __init__(self, embedder: Embedder, path: str):
        self.spark = embedder.vectors.sparkSession
        self.embedder = embedder
        self.held_out = StoredTable(
            self.spark,
            f"{path}/held_out",
            "line_id bigint, label string, message array<string>",
        )
        self._saved = StoredTable(self.spark, f"{path}/classifier", _SAVED_SCHEMA)

    def learn_from(self, run: StreamRun, raw_lines: DataFrame) -> None:
        """Train on a stream of ``line_id`` and raw ``label<TAB>text`` values."""
        run.start(
            "learning",
            parse_valid_lines(raw_lines).writeStream.foreachBatch(self.learn_batch),
        )

    def learn_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Update the classifier with a batch of parsed lines, unless it was already committed."""
        train_df, test_df = split_train_test(lines)
        self.held_out.merge(test_df, batch_id)
        updated_classifier = self._load().updated(
            Examples(train_df, self.embedder, LABELS)
        )
        state_df = create_small_df(
            self.spark, [(updated_classifier.moments.ravel(),)], _SAVED_SCHEMA
        )
        self._saved.replace(state_df, batch_id)

    def model(self) -> LineModel:
        """Return the model as of the last saved batch."""
        return LineModel(LABELS, self._load().network(), self.embedder.vectors)

    def _load(self) -> LinearDiscriminant:
        state = self._saved.read().first()
        if state is None:
            return LinearDiscriminant.empty(len(LABELS), self.embedder.vector_size)
        return LinearDiscriminant(
            len(LABELS), np.reshape(state.moments, (isqrt(len(state.moments)), -1))
        )
