import re
from collections import Counter
from random import Random

import pytest
from hypothesis import settings
from pyspark.sql import functions as F
from linesift.operators.lexicon import segment_statistically
from linesift.operators.segmentation import MinCostSegmenter, LongestMatchSegmenter
from linesift.plans import segmentation as plans
from linesift.session import create_small_df
from linesift.sources.tables import Tables
from tests import brute_force
from tests.helpers import (
    collect_ordered,
    create_lines_df,
    get_physical_plan,
    table_rows,
    tuples,
    create_words_df,
)

# Characters on both sides of the surrogate range, where UTF-16 and code point order differ.
CHARACTERS = [
    chr(code)
    for start in (0x4E00, 0xF900, 0x20000)
    for code in range(start, start + 30)
]


def generate_random_strings(
    rng: Random, count: int, max_length: int, characters=CHARACTERS
) -> list[str]:
    weights = [1 / (1 + index % 30) ** 2 for index in range(len(characters))]
    lengths = (rng.randint(1, max_length) for _ in range(count))
    return ["".join(rng.choices(characters, weights, k=length)) for length in lengths]


def test_mixed_text_is_normalized_and_segmented(spark, either_lookup):
    segmenter = LongestMatchSegmenter(
        create_words_df(spark, ["数据库", "数据", "连接", "失败", "接ok", ""])
    )
    lines_df = create_lines_df(
        spark, ["数据库连接失败了", "数据 库连接ｏｋ４２é!?\tж", " ", None]
    )
    assert collect_ordered(segmenter.segment(lines_df), "words") == [
        ["数据库", "连接", "失败", "了"],
        ["数据", "库", "连接", "ok", "42", "é", "!", "?", "ж"],
        [],
        [],
    ]


def test_longest_match_on_a_dense_random_lexicon(spark, either_lookup):
    rng = Random(3)
    words = generate_random_strings(rng, 2000, 5)
    runs = generate_random_strings(rng, 200, 25)
    segmented_df = LongestMatchSegmenter(create_words_df(spark, words)).segment(
        create_lines_df(spark, runs)
    )
    assert collect_ordered(segmented_df, "words") == [
        brute_force.segment_longest_match(run, words) for run in runs
    ]


@pytest.mark.parametrize("length", [64, 3000])
def test_words_of_any_length_match(spark, length):
    segmenter = LongestMatchSegmenter(create_words_df(spark, ["长" * length, "长长"]))
    segmented_df = segmenter.segment(create_lines_df(spark, ["长" * (length + 3)]))
    assert collect_ordered(segmented_df, "words") == [["长" * length, "长长", "长"]]


def test_longest_match_uses_no_python_udf_or_shuffle(odd):
    plan = get_physical_plan(
        LongestMatchSegmenter(odd.read("lexicon")).segment(odd.read("corpus_lines"))
    )
    assert "Python" not in plan and "Exchange" not in plan


def test_min_cost_segmentation_matches_exhaustive_search(spark, either_lookup):
    rng = Random(4)
    costs = {
        word: rng.randint(1, 4)
        for word in generate_random_strings(rng, 40, 4, CHARACTERS[:3])
    }
    runs = generate_random_strings(rng, 150, 9, CHARACTERS[:4])

    def list_segmentations(run: str) -> list[list[str]]:
        ends = [end for end in range(1, len(run) + 1) if end == 1 or run[:end] in costs]
        return [
            [run[:end], *rest] for end in ends for rest in list_segmentations(run[end:])
        ] or [[]]

    def sort_key(words: list[str]) -> tuple:
        return sum(costs.get(word, 3) for word in words), [-len(word) for word in words]

    segmenter = MinCostSegmenter(
        create_small_df(spark, costs.items(), "word string, cost bigint"), 3
    )
    actual = collect_ordered(
        segmenter.cut_han(create_lines_df(spark, runs), F.col("value"), "cut"), "cut"
    )
    expected = [min(list_segmentations(run), key=sort_key) for run in runs]
    assert actual == [(words, sort_key(words)[0]) for words in expected]


@pytest.fixture(params=["small_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_corpus(data_dir: str) -> dict[int, str | None]:
    return {
        row["line_id"]: row["value"] for row in table_rows(data_dir, "corpus_lines")
    }


def test_best_path(spark, data_dir):
    segmenter = brute_force.CheapestCut(brute_force.read_lexicon_frequencies(data_dir))
    expected = []
    for line_id, value in read_corpus(data_dir).items():
        words = [
            word for run in brute_force.find_han_runs(value) for word in segmenter(run)
        ]
        expected.append((line_id, words, sum(map(segmenter.cost, words))))
    assert tuples(plans.segment_best_path(spark, data_dir)) == sorted(expected)


def test_relearned_frequencies(spark, data_dir):
    runs = [
        run
        for value in read_corpus(data_dir).values()
        for run in brute_force.find_han_runs(value)
    ]
    frequencies = lexicon = brute_force.read_lexicon_frequencies(data_dir)
    for _ in range(3):
        segmenter = brute_force.CheapestCut(frequencies)
        word_counts = Counter(word for run in runs for word in segmenter(run))
        frequencies = dict.fromkeys(lexicon, 0) | dict(word_counts)
    expected = sorted(
        (word, lexicon.get(word, 0), count) for word, count in word_counts.items()
    )
    assert tuples(plans.relearn_lexicon_frequencies(spark, data_dir)) == expected


def test_statistical_segmentation_preserves_normalized_text(spark, data_dir):
    lexicon = brute_force.read_lexicon_frequencies(data_dir)
    segmented = plans.segment_statistical(spark, data_dir).collect()
    assert {row.line_id: "".join(row.words) for row in segmented} == {
        line_id: brute_force.to_halfwidth(value or "")
        .replace(" ", "")
        .replace("\t", "")
        for line_id, value in read_corpus(data_dir).items()
    }
    for row in segmented:
        multichar_han_words = {
            w for w in row.words if len(w) > 1 and brute_force.find_han_runs(w)
        }
        assert set(row.new_words) == multichar_han_words - set(lexicon)


def test_statistical_segmentation_recovers_held_out_words(spark, medium_dir):
    tables = Tables(spark, medium_dir)
    best_path = plans.segment_best_path(spark, medium_dir).collect()
    baseline_counts = Counter(
        word for row in best_path for word in row.words if 2 <= len(word) <= 4
    )
    held_out = set(
        sorted(word for word, count in baseline_counts.items() if count >= 5)[::10]
    )

    lexicon_df = tables.read("lexicon").filter(~F.col("word").isin(*held_out))
    segmented = segment_statistically(tables.read("corpus_lines"), lexicon_df).collect()
    counts = Counter(word for row in segmented for word in row.words)
    retained = [word for word in baseline_counts if word not in held_out]
    assert len(held_out) > 50
    assert sum(
        counts[word] >= baseline_counts[word] / 2 for word in held_out
    ) >= 0.8 * len(held_out)
    assert sum(min(counts[w], baseline_counts[w]) for w in retained) >= 0.95 * sum(
        baseline_counts[w] for w in retained
    )
