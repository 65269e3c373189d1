"""Lexicon-based word segmentation for unspaced Han text.

Longest-match segmentation runs in the JVM, with the lexicon compiled into a trie-structured regex.
Minimum-cost segmentation uses dynamic programming in NumPy over the distinct Han runs of a batch.
Neither shuffles the text unless the lexicon is too large to broadcast.
"""

from functools import cached_property
from math import log
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linesift.functions.cheapest_cut import WordCostTrie
from linesift.functions.measures import total
from linesift.functions.text import extract_han_runs, empty_word_array, to_halfwidth
from linesift.functions.vectors import list_lengths, split_by_lengths
from linesift.functions.word_pattern import longest_word_pattern
from linesift.operators.dictionary import Dictionary
from linesift.operators.skew import repartition_small_scan
from linesift.session import get_broadcast_limit, checkpoint

# Size limits for compiling a lexicon into a regex.
MAX_PATTERN_BYTES = 2**20
MAX_PATTERN_WORD_LENGTH = 64

COST_PER_NAT = 1000

# Outside Han text, a token is a run of Latin letters or of digits, or one other visible character.
_NON_HAN_TOKEN_PATTERN = r"\p{IsLatin}++|[0-9]++|[^ \t\r\n]"


class _LexiconStats(NamedTuple):
    word_bytes: int
    word_lengths: list[int]


def _filter_han_entries(lexicon: DataFrame) -> DataFrame:
    """Keep the all-Han entries, since no others can match inside a Han run."""
    return lexicon.filter(F.col("word").rlike(r"\A\p{IsHan}++\z"))


def _compute_lexicon_stats(entries: DataFrame) -> _LexiconStats:
    stats = entries.agg(total(F.octet_length("word")), F.collect_set(F.length("word")))
    return _LexiconStats(*stats.first())


class LongestMatchSegmenter:
    """Segments Han runs by forward maximum matching, falling back to single characters."""

    def __init__(self, lexicon: DataFrame):
        self._entries = _filter_han_entries(lexicon).select("word")

    def segment(self, lines: DataFrame, text_col: str = "value") -> DataFrame:
        """Add ``words``: all words of ``text_col``, in order, after half-width normalization."""
        return self.cut(lines, to_halfwidth(F.col(text_col)), "words")

    def cut(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Segment ``text`` into ``output_col`` without normalizing. Null yields an empty array."""
        if self._pattern is not None:
            words = F.regexp_extract_all(text, F.lit(self._pattern), 0)
            return df.withColumn(output_col, F.coalesce(words, empty_word_array()))
        # With all costs at zero, tie-breaking makes minimum-cost segmentation equal longest match.
        segmenter = MinCostSegmenter(
            self._entries.withColumn("cost", F.lit(0)), unknown_cost=0
        )
        return segmenter.cut_text(df, text, output_col).withColumn(
            output_col, F.col(f"{output_col}.words")
        )

    @cached_property
    def _pattern(self) -> str | None:
        stats = _compute_lexicon_stats(self._entries)
        if (
            stats.word_bytes
            > min(MAX_PATTERN_BYTES, get_broadcast_limit(self._entries.sparkSession))
            or max(stats.word_lengths, default=0) > MAX_PATTERN_WORD_LENGTH
        ):
            return None
        words = self._entries.toArrow()["word"].to_pylist()
        return (
            f"{longest_word_pattern(words)}|{_NON_HAN_TOKEN_PATTERN}"
            if words
            else _NON_HAN_TOKEN_PATTERN
        )


def _segment_batch(
    costs: WordCostTrie, han_parts: pa.Array, other_parts: pa.Array
) -> pa.Array:
    """Segment the Han runs of each line, passing non-Han tokens through unchanged."""
    runs = han_parts.flatten().dictionary_encode()
    other_tokens = other_parts.flatten()
    run_words, run_costs = costs.cut(runs.dictionary)
    choices = pa.concat_arrays(
        [
            run_words,
            split_by_lengths(
                other_tokens.cast(pa.string()), np.ones(len(other_tokens))
            ),
        ]
    )
    run_indices = runs.indices.to_numpy()
    is_han_run = pc.binary_length(other_tokens).to_numpy() == 0
    parts = choices.take(
        np.where(is_han_run, run_indices, len(run_words) + np.arange(len(other_tokens)))
    )
    line_offsets = np.append(0, np.cumsum(list_lengths(han_parts)))
    word_counts, total_costs = (
        np.diff(np.append(0, np.cumsum(part_values))[line_offsets])
        for part_values in (list_lengths(parts), run_costs[run_indices])
    )
    fields = [split_by_lengths(parts.flatten(), word_counts), total_costs]
    return pa.StructArray.from_arrays(fields, ["words", "total_cost"])


class MinCostSegmenter:
    """Finds the minimum-cost segmentation of each Han run.

    A segment is either a ``word`` from ``costs``, at its ``cost``, or any single character, at
    ``unknown_cost``. Results are structs of ``words`` and ``total_cost``.
    """

    def __init__(self, costs: DataFrame, unknown_cost: int):
        self.unknown_cost = unknown_cost
        self._dictionary = Dictionary(
            _filter_han_entries(costs).select("word", "cost"),
            lambda entries: WordCostTrie(entries, unknown_cost),
            value_bytes=128,
        )

    @classmethod
    def from_frequencies(cls, frequencies: DataFrame) -> Self:
        """Build a maximum-probability unigram segmenter from one ``frequency`` per ``word``.

        Costs are integer thousandths of a nat, so ties are exact and reproducible across machines.
        """
        total_frequency = frequencies.agg(total("frequency")).first()[0]
        neg_log_prob = F.ln(F.lit(total_frequency + 1) / (F.col("frequency") + 1))
        costs = frequencies.withColumn(
            "cost", F.round(COST_PER_NAT * neg_log_prob).cast("bigint")
        )
        return cls(costs, unknown_cost=round(COST_PER_NAT * log(total_frequency + 1)))

    def cut_han(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Segment the Han runs of ``text`` into ``output_col``, discarding non-Han text."""
        return self._cut(df, text, output_col, r"(\p{IsHan}++)()")

    def cut_text(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Segment like :meth:`cut_han`, but keep non-Han tokens in their original positions."""
        return self._cut(
            df, text, output_col, rf"(\p{{IsHan}}++)|({_NON_HAN_TOKEN_PATTERN})"
        )

    def _cut(
        self, df: DataFrame, text: Column, output_col: str, pattern: str
    ) -> DataFrame:
        """Segment the Han runs in group 1 of ``pattern`` and keep the tokens in group 2 as is."""
        parts = [F.regexp_extract_all(text, F.lit(pattern), group) for group in (1, 2)]
        result_type = "struct<words: array<string>, total_cost: bigint>"
        candidates = (
            empty_word_array()
            if self._dictionary.can_broadcast
            else self._possible_pieces(text)
        )
        return self._dictionary.with_column(
            df, output_col, _segment_batch, result_type, parts, candidates
        )

    def _possible_pieces(self, text: Column) -> Column:
        """Extract every Han n-gram of ``text`` whose length is 1 or that of a lexicon entry."""
        lengths = {1, *_compute_lexicon_stats(self._dictionary.entries).word_lengths}
        ngram_patterns = (
            rf"(?=(\p{{IsHan}}{{{length}}}))" for length in sorted(lengths)
        )
        return F.concat(
            *(
                F.regexp_extract_all(text, F.lit(pattern), 1)
                for pattern in ngram_patterns
            )
        )


def count_han_runs(lines: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``han_run`` in the ``value`` column.

    The result is checkpointed and, if small, repartitioned, because segmenting the runs costs far
    more than their size suggests.
    """
    runs = lines.select(F.explode(extract_han_runs(F.col("value"))).alias("han_run"))
    return repartition_small_scan(
        checkpoint(runs.groupBy("han_run").agg(F.count("*").alias("occurrences")))
    )


def find_ambiguous_runs(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the Han runs on which forward and backward maximum matching disagree.

    Backward matching is implemented as forward matching with the text and lexicon words reversed.
    """
    run = F.col("han_run")
    reverse_segmenter = LongestMatchSegmenter(
        lexicon.select(F.reverse("word").alias("word"))
    )
    forward_df = LongestMatchSegmenter(lexicon).cut(
        count_han_runs(lines), run, "forward_words"
    )
    bidirectional_df = reverse_segmenter.cut(
        forward_df, F.reverse(run), "mirrored_words"
    )
    backward_words = F.reverse(F.transform("mirrored_words", F.reverse)).alias(
        "backward_words"
    )
    # Catalyst would inline both segmentations into a plain filter and evaluate them twice.
    segmentations = F.array(F.struct("forward_words", backward_words))
    mismatches = F.filter(
        segmentations, lambda pair: pair.forward_words != pair.backward_words
    )
    return bidirectional_df.select("han_run", "occurrences", F.inline(mismatches))
