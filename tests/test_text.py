from datetime import UTC, date, datetime
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linesift.functions import measures, text
from linesift.functions.vectors import as_token_lists
from linesift.session import create_small_df
from tests import brute_force
from tests.helpers import collect_ordered, create_lines_df

SHORT_TEXTS = [
    "".join(characters) for n in range(6) for characters in product("a1 \t", repeat=n)
]


def apply(spark, column_func, values) -> list:
    return collect_ordered(create_lines_df(spark, values), column_func(F.col("value")))


def test_tokenization_preserves_leading_and_inner_empty_tokens(spark):
    texts = [" a  b ", "", "   ", None]
    assert apply(spark, text.tokens, texts) == [["", "a", "", "b"], [""], [], []]


def test_tokenization_matches_brute_force_on_all_short_texts(spark):
    assert apply(spark, text.tokens, SHORT_TEXTS) == list(
        map(brute_force.tokens, SHORT_TEXTS)
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text("ab \t\N{IDEOGRAPHIC SPACE}\N{NO-BREAK SPACE}🔥", max_size=8)
    )
)
def test_arrow_tokenization_matches_brute_force(texts):
    token_lists = as_token_lists(pa.array(texts, pa.string())).to_pylist()
    assert [tokens or [] for tokens in token_lists] == list(
        map(brute_force.tokens, texts)
    )


def test_alert_text_is_bracketed_token_list(spark):
    expected = [f"[{', '.join(brute_force.tokens(value))}]" for value in SHORT_TEXTS]
    assert apply(spark, text.alert_text, SHORT_TEXTS) == expected


def test_masking_replaces_whole_tokens_containing_digits(spark):
    expected = [
        " ".join("*" if "1" in token else token for token in value.split(" ") if token)
        for value in SHORT_TEXTS
    ]
    assert apply(spark, text.masked_text, SHORT_TEXTS) == expected


@pytest.mark.parametrize("convert", [text.to_halfwidth, text.to_fullwidth])
def test_width_conversion_changes_95_characters_and_is_idempotent(spark, convert):
    all_chars = "".join(
        chr(code) for code in range(0x10100) if not 0xD800 <= code <= 0xDFFF
    )
    [converted] = apply(spark, convert, [all_chars])
    assert (
        sum(before != after for before, after in zip(all_chars, converted, strict=True))
        == 95
    )
    assert apply(spark, convert, [converted, "", None]) == [converted, "", None]


def test_width_conversions_round_trip(spark):
    fullwidth = "ＥＲＲ\N{IDEOGRAPHIC SPACE}５００！～①ｶ￥。£"
    assert apply(spark, text.to_halfwidth, [fullwidth]) == ["ERR 500!~①ｶ￥。£"]
    assert apply(spark, text.to_fullwidth, ["ERR 500!~①ｶ￥。£"]) == [fullwidth]


def test_format_percent_rounds_half_up(spark):
    rows = [(0, 2, 3), (1, 1, 128), (2, 0, 5), (3, 2**62, 2**62), (4, 0, 0)]
    counts_df = create_small_df(
        spark, rows, "line_id bigint, part bigint, whole bigint"
    )
    percentages = collect_ordered(
        counts_df, measures.format_percent(F.col("part"), F.col("whole"))
    )
    assert percentages == ["66.6667%", "0.7813%", "0.0000%", "100.0000%", None]


def test_hours_and_days_use_utc_for_pre_epoch_timestamps(spark):
    time_col = F.col("time")
    times_df = create_lines_df(
        spark, [datetime(1969, 12, 31, 23, 59, 59, 999999, UTC)], "time timestamp"
    )
    hour_index = measures.period_index(time_col, measures.SECONDS_PER_HOUR)
    assert collect_ordered(times_df, hour_index) == [-1]
    assert collect_ordered(times_df, measures.utc_day(time_col)) == [date(1969, 12, 31)]
