from pyspark.sql import functions as F

from linesift.operators import labels, lines
from tests.helpers import collect_ordered, create_lines_df, tuples


def test_parse_labeled_reads_two_fields_and_treats_quotes_as_literals(spark):
    values = [
        "ham\ta\tb",
        "ham\t\tb",
        "\thi",
        'ham\t"open quote',
        "ham",
        "ham\t",
        "",
        None,
    ]
    assert tuples(lines.parse_labeled(create_lines_df(spark, values))) == [
        (0, "ham", "a", ["a"]),
        (1, "ham", "", [""]),
        (2, "", "hi", ["hi"]),
        (3, "ham", '"open quote', ['"open', "quote"]),
    ]


def test_invalid_lines_report_first_failed_check(spark):
    values = [None, "", "ham", "oops\t\t", "Ham\tok", "ham\t ", "spam\ta\tb"]
    reasons = collect_ordered(
        lines.find_invalid_lines(create_lines_df(spark, values)), "reason"
    )
    assert reasons == ["null_line", "empty_line", "no_tab", "no_text", "unknown_label"]


def test_line_ids_are_order_independent_and_unique_for_duplicates(spark):
    values = ["same"] * 50 + ["other", "", None]
    forward_df = lines.assign_line_ids(create_lines_df(spark, values).select("value"))
    reversed_df = lines.assign_line_ids(
        create_lines_df(spark, values[::-1]).select("value").repartition(3)
    )
    assert tuples(forward_df) == tuples(reversed_df)
    assert forward_df.select("line_id").distinct().count() == len(values)


def test_train_test_split_is_disjoint_complete_and_independent_of_partitioning(spark):
    df = spark.range(5000).toDF("line_id")
    train, test = map(tuples, lines.split_train_test(df))
    assert sorted(train + test) == tuples(df)
    assert 430 < len(test) < 570
    assert tuples(lines.split_train_test(df.repartition(7))[1]) == test


def test_labels_are_ordered_by_count_and_then_by_code_point(spark):
    df = create_lines_df(spark, "bbaaccc", "label string")
    assert tuples(labels.index_labels(df)) == [
        ("a", 2, 1.0),
        ("b", 2, 2.0),
        ("c", 3, 0.0),
    ]
    assert labels.order_labels(df, ["absent", "b", "c"]) == ("c", "b", "absent")
    assert labels.find_common_labels(df) == ("c", "a", "b")
    assert labels.find_common_labels(df, min_percent=30) == ("c",)


def test_label_encoding_round_trip(spark):
    df = create_lines_df(spark, ["b", "a", "unknown", None], "label string")
    encoded = labels.encode_label(F.col("label"), ["b", "a"])
    assert collect_ordered(df, encoded) == [0.0, 1.0, None, None]
    assert collect_ordered(df, labels.decode_label(encoded, ["b", "a"])) == [
        "b",
        "a",
        None,
        None,
    ]
