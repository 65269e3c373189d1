import random
from string import ascii_lowercase, ascii_uppercase

from linesift.llm.line_dedup import dedup_lines, build_keep_bitmaps
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    get_python_execution_plans,
    to_sorted_tuples,
)

ASCII_LOWERCASE_TABLE = str.maketrans(ascii_uppercase, ascii_lowercase)


def deduplicate_lines_brute_force(rows):
    def normalize(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWERCASE_TABLE)

    min_doc_ids = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n") if doc_id is not None else []:
            min_doc_ids[normalize(line)] = min(
                doc_id, min_doc_ids.get(normalize(line), doc_id)
            )
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if doc_id is None
            or len(normalize(line)) < 10
            or min_doc_ids[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        ), "mine"


def assert_matches_brute_force(spark, rows):
    result_df = dedup_lines(documents(spark, rows))
    actual_df = result_df.select("doc_id", "text", "n_lines", "n_dropped", "keep")
    assert to_sorted_tuples(actual_df.collect()) == to_sorted_tuples(
        deduplicate_lines_brute_force(rows)
    )


def test_keys_ignore_only_ascii_case_and_ascii_padding(spark, either_lookup):
    lines = [
        "Shared Line One",
        "ÉCOLE ÉCOLE",
        "nine char",
        "ten chars!",
        "😀" * 9,
        "😀" * 10,
    ]
    rows = [
        (5, "\n".join([*lines, "shared line one"])),
        (
            7,
            "\n".join(
                ["\t SHARED LINE ONE\r", "école école", "École École", *lines, ""]
            ),
        ),
        (8, "\N{NO-BREAK SPACE}shared line one\nshared  line one"),
        (9, "ten chars!"),
        (None, "Shared Line One"),
        (907, "a text that has lost its id somewhere"),
    ]
    assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS)


def test_handles_skewed_line_key_and_long_document(spark):
    rng = random.Random(0)
    shared_lines = [generate_text(seed, 4) for seed in range(300)]
    rows = [
        (
            doc_id,
            "\n".join(["the line that is everywhere", *rng.choices(shared_lines, k=3)]),
        )
        for doc_id in range(3000, 0, -1)
    ]
    long_doc_lines = [f"line number {number}" for number in range(20_000)]
    for position in (0, 63, 64, 127, 5000, 19_999):
        long_doc_lines[position] = shared_lines[position % 300]
    assert_matches_brute_force(spark, [*rows, (4000, "\n".join(long_doc_lines))])


def test_empty_table(spark):
    assert_matches_brute_force(spark, [])


def test_bitmaps_omit_words_with_no_dropped_lines(spark):
    lines = [f"line number {number}" for number in range(1000)]
    bitmaps_df = build_keep_bitmaps(
        documents(spark, [(1, lines[641]), (2, "\n".join(lines))])
    )
    assert [(row.id, row.keep) for row in bitmaps_df.collect()] == [(2, [(10, ~2)])]
    assert "rangepartitioning" in get_physical_plan(bitmaps_df)


def test_runs_without_python_udfs(spark):
    assert (
        get_python_execution_plans(
            spark, lambda: dedup_lines(documents(spark, EDGE_CASE_ROWS)).collect()
        )
        == []
    )
