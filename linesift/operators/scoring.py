"""Label lines with saved models."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesift.functions.network import MultilayerPerceptron
from linesift.functions.vectors import WordMatrix, to_matrix
from linesift.model import ABNORMAL, LineModel
from linesift.operators.dictionary import Dictionary
from linesift.operators.labels import decode_label
from linesift.operators.lines import drop_nulls, get_tokens

_PREDICTION_FIELDS = ("prediction", "score", "confidence")
_PREDICTION_TYPE = "struct<prediction: double, score: double, confidence: double>"


class _BatchClassifier:
    """One model inside a task.

    The first layer is applied to the vocabulary once rather than to every line, which leaves a
    line with a sum of short rows and the small later layers.
    """

    def __init__(
        self, network: MultilayerPerceptron, is_flag: np.ndarray, entries: pa.Table
    ):
        projected = network.project(to_matrix(entries["vector"], network.layers[0]))
        self.words = WordMatrix(entries["word"].to_pylist(), projected)
        self.network = network
        self.is_flag = is_flag

    def verdicts(self, messages: pa.Array) -> list[np.ndarray]:
        """One array per verdict field. Logs repeat themselves, so equal texts are scored once."""
        if pa.types.is_list(messages.type):
            return self._compute(messages)
        texts = messages.dictionary_encode(null_encoding="encode")
        return [
            values[texts.indices.to_numpy()]
            for values in self._compute(texts.dictionary)
        ]

    def _compute(self, messages: pa.Array) -> list[np.ndarray]:
        chances = self.network.probabilities(
            self.words.means(*self.words.locate(messages))
        )
        return [
            chances.argmax(axis=1),
            chances[:, self.is_flag].sum(axis=1),
            chances.max(axis=1),
        ]


def _classify(
    classifiers: list[_BatchClassifier], messages: pa.Array, slots: pa.Array
) -> pa.Array:
    """Each message's verdict by the classifier in its slot, or null where the slot is null."""
    verdicts = np.zeros((len(_PREDICTION_FIELDS), len(messages)))
    chosen_slots = slots.fill_null(-1).to_numpy()
    for slot in slots.drop_null().unique().to_pylist():
        chosen = chosen_slots == slot
        verdicts[:, chosen] = classifiers[slot].verdicts(messages.filter(chosen))
    return pa.StructArray.from_arrays(
        list(verdicts), _PREDICTION_FIELDS, mask=slots.is_null()
    )


class Scorer:
    """Applies one or more models to lines, in a single pass over a batch or a stream.

    Every method adds a verdict: ``model_id``; ``prediction``, the number of the likeliest class
    (the lower on a tie); ``predicted_label``; ``confidence``, the probability of that label; and
    ``score``, the probability of ``flag_label``. Methods that apply one model take the last.
    Keep one instance for several inputs and the models are measured and broadcast only once.
    """

    def __init__(self, *models: LineModel, flag_label: str = ABNORMAL):
        if not models:
            raise ValueError("There is no model to score with")
        self.models = models
        self.flag_label = flag_label
        heads = [
            (model.network, np.array(model.labels) == flag_label) for model in models
        ]

        def prepare(entries: pa.Table) -> list[_BatchClassifier]:
            return [
                _BatchClassifier(*head, entries.filter(pc.equal(entries["slot"], slot)))
                for slot, head in enumerate(heads)
            ]

        vectors = [
            model.vectors.select(F.lit(slot).alias("slot"), "word", "vector")
            for slot, model in enumerate(models)
        ]
        value_bytes = max(
            max(4 * m.vector_size, 8 * m.network.layers[1]) for m in models
        )
        self._dictionary = Dictionary(
            reduce(DataFrame.union, vectors), prepare, value_bytes
        )

    def predict(self, lines: DataFrame, column: str = "message") -> DataFrame:
        """Add a verdict on ``column``, which holds either texts or lists of tokens."""
        return self._predict_by_slot(lines, column, F.lit(len(self.models) - 1))

    def predict_with_each(self, lines: DataFrame, column: str = "message") -> DataFrame:
        """One row per input row and model, with that model's verdict on ``column``."""
        slots = F.sequence(F.lit(0), F.lit(len(self.models) - 1))
        return self._predict_by_slot(lines, column, F.explode(slots))

    def predict_as_of(
        self, lines: DataFrame, time: Column, column: str = "message"
    ) -> DataFrame:
        """Add the verdict of the model saved last at ``time``; nulls if there was none yet.

        Of models saved at the same moment, the one given last counts.
        """
        in_force = [
            F.when(time >= F.lit(model.saved_at), slot)
            for slot, model in sorted(
                enumerate(self.models), key=lambda item: item[1].saved_at
            )
        ]
        return self._predict_by_slot(lines, column, F.coalesce(*reversed(in_force)))

    def score(self, lines: DataFrame, text: str = "value") -> DataFrame:
        """Add a verdict and ``flagged`` to raw lines, dropping those whose ``text`` is null."""
        if self.flag_label not in self.models[-1].labels:
            raise ValueError(
                f"The model has no label {self.flag_label!r}, so it can flag nothing"
            )
        predicted = self.predict(drop_nulls(lines, text), text)
        return predicted.withColumn(
            "flagged", F.col("predicted_label") == self.flag_label
        )

    def flagged(self, lines: DataFrame) -> DataFrame:
        """The raw lines predicted abnormal, with their verdicts."""
        return self.score(lines).filter("flagged").drop("flagged")

    def _predict_by_slot(
        self, lines: DataFrame, column: str, slot: Column
    ) -> DataFrame:
        def by_slot(choices: Sequence[Column]) -> Column:
            return F.get(F.array(*choices), F.col("_slot"))

        prediction = F.col("_verdict.prediction")
        classified = self._dictionary.with_column(
            lines.withColumn("_slot", slot),
            "_verdict",
            _classify,
            _PREDICTION_TYPE,
            arguments=[F.col(column), F.col("_slot")],
            words=get_tokens(lines, column),
        )
        verdict = {
            "model_id": by_slot(
                [F.lit(model.model_id).cast("bigint") for model in self.models]
            ),
            "predicted_label": by_slot(
                [decode_label(prediction, m.labels) for m in self.models]
            ),
            **{field: F.col(f"_verdict.{field}") for field in _PREDICTION_FIELDS},
        }
        return classified.withColumns(verdict).drop("_slot", "_verdict")
