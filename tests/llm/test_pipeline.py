import pytest

import corpus_pipeline
from linesift.llm.frames import stage
from linesift.llm.queries import read_table
from linesift.session import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    generate_text,
    add_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Syllables used to generate text in each synthetic language.
SYLLABLES = {"ka": "ka lo mi ne su ta ri po an el", "zu": "zu brø sch ig dt vw üx ek"}
ITEM = generate_text(700, 30)
FOOTER = generate_text(701, 8)


def write_tables(spark, data_dir, rows, item=ITEM) -> str:
    doc_rows = [
        (doc_id, text, lang, None, len(text or "")) for doc_id, text, lang in rows
    ]
    docs_df = add_conflicting_columns(create_small_df(spark, doc_rows, SCHEMA))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    benchmark_df = create_small_df(spark, [(0, item)], "item_id bigint, text string")
    benchmark_df.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    languages = ["ka", "zu"] * 20
    clean_rows = [
        (n, generate_text(n, 150, SYLLABLES[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    injected_rows = [
        (100, "Это совсем другой язык. " * 9, None),
        (101, f"{generate_text(101, 90)}\n{FOOTER}", "ka"),
        (102, f"{generate_text(102, 90)}\n{FOOTER}", "ka"),
        (103, replace_random_words(clean_rows[0][1], 0, 1), "ka"),
        (104, f"{generate_text(104, 90)} {ITEM}", "ka"),
        clean_rows[2],
        (None, generate_text(105, 90), None),
    ]
    edge_case_rows = [(doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS[:4]]
    data_dir = write_tables(
        spark, tmp_path, clean_rows + injected_rows + edge_case_rows
    )
    docs_df = original_df = read_table(spark, data_dir, "documents")
    remaining_ids = {row.doc_id for row in docs_df.collect()}
    dropped_by_stage = {}
    for name, transform in corpus_pipeline.STAGES[:-1]:
        docs_df = stage(transform(spark, docs_df, data_dir))
        assert docs_df.dtypes == original_df.dtypes
        dropped_by_stage[name] = remaining_ids - {
            row.doc_id for row in docs_df.collect()
        }
        remaining_ids -= dropped_by_stage[name]
    assert dropped_by_stage == {
        "language_id": {100, 900, 901, 902, 903},
        "line_dedup": set(),
        "near_dedup": {103},
        "decontamination": {104},
    }
    remaining_rows = docs_df.collect()
    texts_by_id = {row.doc_id: row.text for row in remaining_rows}
    assert len(remaining_rows) == len(texts_by_id)
    assert (texts_by_id[101], texts_by_id[102]) == (
        injected_rows[1][1],
        generate_text(102, 90),
    )
    assert all(
        (row.n_chars, row.score) == (len(row.text), "mine") for row in remaining_rows
    )
    _, pack = corpus_pipeline.STAGES[-1]
    assert {
        row.doc_id for row in pack(spark, docs_df, data_dir).collect()
    } == remaining_ids


def test_detects_partial_benchmark_leaks_after_line_dedup(spark, tmp_path):
    item_lines = [
        generate_text(710 + n, word_count)
        for n, word_count in enumerate([28, 12, 8, 8])
    ]
    doc_lines = [
        [generate_text(0, 60), item_lines[1]],
        [generate_text(1, 60), *item_lines],
        [generate_text(2, 60), f"see {item_lines[2]}", f"{item_lines[3]} too"],
        [generate_text(3, 60), f"only {item_lines[3]}"],
    ]
    rows = [(doc_id, "\n".join(lines), "ka") for doc_id, lines in enumerate(doc_lines)]
    data_dir = write_tables(spark, tmp_path, rows, item="\n".join(item_lines))
    docs_df = read_table(spark, data_dir, "documents")
    docs_df = stage(corpus_pipeline.drop_repeated_lines(spark, docs_df, data_dir))
    assert item_lines[1] not in docs_df.filter("doc_id = 1").first().text
    clean_df = corpus_pipeline.drop_benchmark_leaks(spark, docs_df, data_dir)
    assert {row.doc_id for row in clean_df.collect()} == {0, 3}


@pytest.mark.parametrize(
    "rows", [[], [(doc_id, text, "en") for doc_id, text in EDGE_CASE_ROWS]]
)
def test_end_to_end_with_empty_table_and_edge_case_rows(spark, tmp_path, rows):
    packed_rows = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows)
    ).collect()
    ids_with_letters = {
        doc_id for doc_id, text, _ in rows if any(map(str.isalpha, text or ""))
    }
    assert {row.doc_id for row in packed_rows} == ids_with_letters
