"""Segment a corpus as its files arrive."""

from functools import partial

from pyspark.sql import DataFrame

from linesift.jobs.segment import clean_lines
from linesift.streaming.run import StreamRun


def store_clean_lines(
    run: StreamRun,
    lines: DataFrame,
    lexicon: DataFrame,
    stop_words: DataFrame,
    path: str,
) -> None:
    """Normalize and segment each line, remove stop words, and append to ``path`` as Parquet."""
    clean_batch = partial(clean_lines, lexicon=lexicon, stop_words=stop_words)
    run.append("clean-lines", run.apply("cleaning", lines, clean_batch), path)
