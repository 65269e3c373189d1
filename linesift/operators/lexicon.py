"""Update lexicon frequencies and discover out-of-vocabulary words from a corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.functions.text import join_tokens, to_halfwidth
from linesift.operators.segmentation import (
    COST_PER_NAT,
    MinCostSegmenter,
    LongestMatchSegmenter,
    count_han_runs,
)
from linesift.operators.stopwords import remove_words
from linesift.operators.vocabulary import count_words
from linesift.session import checkpoint

NEW_WORD_LENGTHS = range(2, 5)
MIN_NEW_WORD_COUNT = 3

# A new word must occur at least e^3 (about 20) times as often as its tokens co-occur by chance.
_MIN_COHESION_NATS = 3


def sum_word_frequencies(lexicon: DataFrame) -> DataFrame:
    """Sum the positive ``frequency`` values for each ``word``."""
    clipped_frequency = F.greatest("frequency", F.lit(0))
    return lexicon.groupBy("word").agg(F.sum(clipped_frequency).alias("frequency"))


def count_corpus_words(segmented_df: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the counts, ``line_share`` and ``in_lexicon`` flag for each word in ``words``."""
    known_words_df = lexicon.select("word", F.lit(True).alias("in_lexicon")).distinct()
    total_lines = segmented_df.agg(F.count("*")).scalar()
    counts_df = count_words(segmented_df, "words")
    shares_df = counts_df.withColumn("line_share", F.col("line_count") / total_lines)
    return shares_df.join(known_words_df, "word", "left").fillna({"in_lexicon": False})


def find_new_word_candidates(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Find short Han spans that longest-match segmentation often splits into single characters."""
    # Whitespace produces no token, so replace it with a delimiter to keep adjacent runs separate.
    han_runs = F.regexp_replace("value", r"\P{IsHan}++", "|")
    single_chars = F.transform(
        "words", lambda word: F.when(F.length(word) == 1, word).otherwise("|")
    )
    spans = F.split(join_tokens(single_chars, ""), r"\|+")
    short_spans = F.filter(spans, lambda span: F.length(span).isin(*NEW_WORD_LENGTHS))
    spans_df = (
        LongestMatchSegmenter(lexicon)
        .cut(lines, han_runs, "words")
        .select(short_spans.alias("stretches"))
    )
    counts_df = count_words(spans_df, "stretches").withColumnRenamed(
        "word", "candidate"
    )
    return counts_df.filter(F.col("occurrences") >= MIN_NEW_WORD_COUNT)


def _count_pieces(runs_df: DataFrame, freq_df: DataFrame) -> DataFrame:
    """Run one hard expectation-maximization step: segment using ``freq_df`` and count tokens."""
    segmented_df = MinCostSegmenter.from_frequencies(freq_df).cut_han(
        runs_df, F.col("han_run"), "cut"
    )
    tokens_df = segmented_df.select("occurrences", F.explode("cut.words").alias("word"))
    return checkpoint(
        tokens_df.groupBy("word").agg(F.sum("occurrences").alias("frequency"))
    )


def relearn_frequencies(
    lines: DataFrame, lexicon: DataFrame, num_passes: int = 3
) -> DataFrame:
    """Segment ``num_passes`` times and return the final tokens with old and new frequencies.

    A lexicon word that is unused in one pass remains available to the next, with frequency 0.
    """
    if num_passes < 1:
        raise ValueError("At least one pass is needed")
    runs_df = count_han_runs(lines)
    lexicon_freq_df = sum_word_frequencies(lexicon)
    zero_counts_df = lexicon.select("word", F.lit(0).alias("frequency"))
    freq_df = lexicon_freq_df
    for _ in range(num_passes):
        token_counts_df = _count_pieces(runs_df, freq_df)
        freq_df = sum_word_frequencies(token_counts_df.union(zero_counts_df))
    return (
        token_counts_df.withColumnRenamed("frequency", "new_frequency")
        .join(lexicon_freq_df, "word", "left")
        .select(
            "word",
            F.coalesce("frequency", F.lit(0)).alias("old_frequency"),
            "new_frequency",
        )
    )


def _find_frequent_ngrams(segmented_df: DataFrame) -> DataFrame:
    """Count short, frequent token n-grams that contain at least one single-character token."""
    ngram_arrays = [
        F.regexp_extract_all(
            "spaced", F.lit(rf"(?<!\S)(?=(\S+(?: \S+){{{n - 1}}}))"), 1
        )
        for n in NEW_WORD_LENGTHS
    ]
    word = F.replace("sequence", F.lit(" "))
    return (
        segmented_df.select(join_tokens(F.col("cut.words")).alias("spaced"))
        .select(F.explode(F.concat(*ngram_arrays)).alias("sequence"))
        .filter(
            F.length(word).isin(*NEW_WORD_LENGTHS)
            & F.col("sequence").rlike(r"(^| )\S( |$)")
        )
        .groupBy(word.alias("word"))
        .agg(F.count("*").alias("frequency"))
        .filter(F.col("frequency") >= MIN_NEW_WORD_COUNT)
    )


def _find_collocations(runs_df: DataFrame, freq_df: DataFrame) -> DataFrame:
    """Find token n-grams that occur far more often than expected by chance.

    An n-gram's cost under the model is the negative log of its chance probability. This is also
    the description length of adding the word to a lexicon, which the total savings across its
    occurrences must cover. Each distinct run counts once, so duplicate lines cannot create words.
    """
    model = MinCostSegmenter.from_frequencies(freq_df)
    ngrams_df = _find_frequent_ngrams(model.cut_han(runs_df, F.col("han_run"), "cut"))
    frequency = F.col("frequency")
    ngram_cost_nats = F.col("cut.total_cost") / COST_PER_NAT
    word_cost_nats = model.unknown_cost / COST_PER_NAT - F.ln(frequency)
    cohesion = ngram_cost_nats - word_cost_nats
    is_word = (cohesion >= _MIN_COHESION_NATS) & (
        frequency * cohesion >= ngram_cost_nats
    )
    return model.cut_han(ngrams_df, F.col("word"), "cut").filter(is_word).drop("cut")


def fit_language_model(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Fit a unigram model (``word``, ``frequency``) that includes out-of-vocabulary words.

    Lexicon frequencies are first replaced with corpus frequencies. A second segmentation pass then
    selects among candidate collocations, favoring a full name over its fragments.
    Lexicon words get add-one smoothing, so they are retained even when the corpus is small.
    """
    runs_df = count_han_runs(lines)
    pseudocounts_df = lexicon.select("word", F.lit(1).alias("frequency")).distinct()

    def smooth_counts(counts_df: DataFrame) -> DataFrame:
        return sum_word_frequencies(counts_df.union(pseudocounts_df))

    corpus_freq_df = _count_pieces(runs_df, sum_word_frequencies(lexicon))
    candidates_df = checkpoint(
        _find_collocations(runs_df, smooth_counts(corpus_freq_df))
    )
    token_counts_df = _count_pieces(
        runs_df, smooth_counts(corpus_freq_df.union(candidates_df))
    )
    rare_df = token_counts_df.filter(F.col("frequency") < MIN_NEW_WORD_COUNT)
    return smooth_counts(
        token_counts_df.join(
            rare_df.join(candidates_df, "word", "left_semi"), "word", "left_anti"
        )
    )


def segment_statistically(lines: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``words``, the most probable segmentation of each line under :func:`fit_language_model`.

    ``new_words`` lists the Han words in that segmentation that are missing from the lexicon.
    """
    model = MinCostSegmenter.from_frequencies(
        checkpoint(fit_language_model(lines, lexicon))
    )
    words = F.col("cut.words")
    long_han_words = F.filter(words, lambda word: word.rlike(r"\A\p{IsHan}{2}"))
    segmented_df = model.cut_text(lines, to_halfwidth(F.col("value")), "cut").select(
        *lines.columns,
        words.alias("words"),
        F.array_distinct(long_han_words).alias("new_words"),
    )
    return remove_words(segmented_df, "new_words", lexicon)
