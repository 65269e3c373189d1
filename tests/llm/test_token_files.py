import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from linesift.llm import queries
from linesift.llm.elias_fano import EliasFano
from linesift.llm.token_files import TokenShard, read_token_files, write_token_files
from linesift.llm.tokenizing import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_sample_rows,
    to_sorted_tuples,
)

TOKENIZER_FILE = "word_bpe_49k.json"


def encode_texts(texts, end_id=2):
    tokenizer = Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 50) | st.integers(0, 2**64 - 1), max_size=700))
def test_elias_fano_round_trips_sorted_integers(values):
    encoded = EliasFano.encode(np.array(sorted(values), np.uint64))
    reversed_indices = np.arange(len(values))[::-1]
    decoded = EliasFano.from_bytes(encoded.to_bytes()).select(reversed_indices)
    assert decoded.tolist() == sorted(values, reverse=True)


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 100_000))
    encoded = EliasFano.encode(offsets)
    assert 8 * len(encoded.to_bytes()) / len(offsets) < 2.3 + math.log2(1000)
    assert (encoded.select(np.arange(len(offsets))) == offsets).all()


def test_elias_fano_rejects_unsorted_input_and_out_of_range_indices():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).select(np.array([2]))


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_edge_case_rows_round_trip_in_order_across_shards(spark, tmp_path, end_id):
    rows = (
        [(n * 7 % 200, generate_text(n, n)) for n in range(200)]
        + EDGE_CASE_ROWS
        + [(500, generate_text(0, 30_000))]
    )
    path = str(tmp_path / "corpus")
    write_token_files(
        documents(spark, rows), path, tokenizer_path(TOKENIZER_FILE), end_id, 4000
    )
    actual = read_token_files(spark, path).orderBy("start").collect()
    doc_ids, texts = zip(*rows)
    assert len(list((tmp_path / "corpus" / "shards").iterdir())) > 5
    assert to_sorted_tuples(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ) == (to_sorted_tuples(zip(doc_ids, encode_texts(texts, end_id))))
    assert [row.doc_id for row in actual] == sorted(
        doc_ids, key=lambda doc_id: (doc_id is None, doc_id or 0)
    )
    assert [row.start for row in actual] == [
        0,
        *(row.start + row.n_tokens for row in actual[:-1]),
    ]


def test_shard_supports_random_access_and_rejects_truncated_file(spark, tmp_path):
    texts = [generate_text(seed, 5) for seed in range(3)]
    docs_df = documents(spark, enumerate(texts))
    write_token_files(
        docs_df, str(tmp_path / "corpus"), tokenizer_path(TOKENIZER_FILE), end_id=2
    )
    [shard_path] = (tmp_path / "corpus" / "shards").iterdir()
    shard = TokenShard(pa.memory_map(str(shard_path)))
    assert (len(shard), shard[1].tolist()) == (3, encode_texts(texts)[1])
    with pytest.raises(ValueError, match="complete"):
        TokenShard(pa.BufferReader(shard_path.read_bytes()[:-1]))


def test_empty_corpus_ignores_orphan_files_and_rejects_overwrite(spark, tmp_path):
    path = str(tmp_path / "corpus")
    write_token_files(
        documents(spark, []), path, tokenizer_path(TOKENIZER_FILE), end_id=2
    )
    (tmp_path / "corpus" / "shards" / "left-by-a-failed-task.tokens").write_bytes(b"xx")
    assert read_token_files(spark, path).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, []), path, tokenizer_path(TOKENIZER_FILE), end_id=2
        )


def test_query_matches_reference_tokenizer(spark, small_dir):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_sample_rows(small_dir, "documents")
    )
    expected, start = [], 0
    for (doc_id, _), token_ids in zip(rows, encode_texts(text for _, text in rows)):
        expected.append(
            (doc_id, start, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        )
        start += len(token_ids)
    assert sorted(queries.token_files(spark, small_dir).collect()) == expected
