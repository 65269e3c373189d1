"""Embed messages as the mean of their word vectors."""

from collections.abc import Callable, Iterator
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesift.functions.vectors import (
    UNKNOWN,
    WordMatrix,
    from_bytes,
    owners,
    to_bytes,
    to_lists,
    to_matrix,
)
from linesift.model import LineModel
from linesift.operators.dictionary import Dictionary
from linesift.operators.lines import pack_messages, get_tokens, unpack_messages

VectorReader = Callable[[pa.Array], np.ndarray]


class Embedder:
    """Computes message vectors from a table of ``word`` and ``vector``.

    A message vector is the sum of the known tokens' vectors divided by the total token count, so
    out-of-vocabulary tokens shrink it and a message with no known tokens yields a zero vector.
    Reuse one instance across inputs so the vectors are sized and broadcast only once.
    """

    def __init__(self, vectors: DataFrame, vector_size: int):
        def build_word_matrix(entries: pa.Table) -> WordMatrix:
            matrix = to_matrix(entries["vector"], vector_size)
            return WordMatrix(entries["word"].to_pylist(), matrix)

        self.vectors = vectors.select("word", "vector")
        self.vector_size = vector_size
        self._dictionary = Dictionary(
            self.vectors, build_word_matrix, value_bytes=4 * vector_size
        )

    @classmethod
    def of(cls, model: LineModel) -> Self:
        return cls(model.vectors, model.vector_size)

    @property
    def keeps_partitions(self) -> bool:
        """Whether embedding preserves the input partitioning, without a shuffle."""
        return self._dictionary.can_broadcast

    def embed(self, lines: DataFrame) -> DataFrame:
        """Add ``features`` and ``known_count``, the in-vocabulary token count of ``message``."""

        def embed_batch(vectors: WordMatrix, messages: pa.ListArray) -> pa.Array:
            indices, lengths = vectors.locate(messages)
            known_counts = np.bincount(
                owners(lengths)[indices != UNKNOWN], minlength=len(lengths)
            )
            fields = [
                known_counts.astype(np.int32),
                to_lists(vectors.means(indices, lengths)),
            ]
            return pa.StructArray.from_arrays(fields, ["known_count", "features"])

        result_type = "struct<known_count: int, features: array<double>>"
        embedded = self.map_messages(lines, "_embedding", embed_batch, result_type)
        return embedded.select(*lines.columns, "_embedding.*")

    def portable(self, lines: DataFrame) -> DataFrame:
        """Convert ``message`` to the most compact format from which any task can get its vector.

        This is the text or its tokens if the word vectors are broadcast, and otherwise the
        serialized vector. Shuffle or store lines in this format; read it with :meth:`vector_reader`.
        """
        if self.keeps_partitions:
            return lines
        return self.map_vectors(lines, "message", to_bytes, "binary")

    def vector_reader(self) -> VectorReader:
        """Return an executor-side function that decodes :meth:`portable` messages into vectors."""
        if not self.keeps_partitions:
            return from_bytes
        return self._dictionary.bind(
            lambda vectors, messages: vectors.means(*vectors.locate(messages))
        )

    def map_vectors(
        self,
        lines: DataFrame,
        name: str,
        func: Callable[[np.ndarray], pa.Array],
        return_type: str,
    ) -> DataFrame:
        """Add the column ``name``, computed from each batch's matrix of message vectors.

        The vectors are never materialized as Spark rows, as they are far larger than the text.
        """

        def apply_to_vectors(vectors: WordMatrix, messages: pa.ListArray) -> pa.Array:
            return func(vectors.means(*vectors.locate(messages)))

        return self.map_messages(lines, name, apply_to_vectors, return_type)

    def map_messages(
        self,
        lines: DataFrame,
        name: str,
        func: Callable[..., pa.Array],
        return_type: str,
        *extra_cols: Column,
    ) -> DataFrame:
        """Add the column ``name``, computed as ``func(word vectors, messages, *extra_cols)``."""
        arguments = [F.col("message"), *extra_cols]
        words = get_tokens(lines, "message")
        return self._dictionary.with_column(
            lines, name, func, return_type, arguments, words
        )

    def map_groups(
        self,
        lines: DataFrame,
        key: Column,
        num_groups: int,
        func: Callable[[WordMatrix, pa.Table], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Partition lines by ``key`` and apply ``func(word vectors, group)`` to each group."""

        def unpack_and_apply(
            vectors: WordMatrix, group: pa.Table
        ) -> Iterator[pa.RecordBatch]:
            return func(vectors, unpack_messages(group))

        words = get_tokens(lines, "message")
        return self._dictionary.map_groups(
            lines, key, num_groups, unpack_and_apply, schema, words, pack_messages
        )
