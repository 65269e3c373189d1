"""Store a corpus as binary token files with Elias-Fano encoded document offsets.

A corpus is a directory with shard files under ``shards`` and a Parquet ``manifest`` listing them.
Spark commits the manifest last, so files from failed task attempts are never read. Each shard has
the following little-endian layout:

1. the concatenated token ids of its documents, 2 or 4 bytes each, suitable for memory mapping;
2. the document offsets into those token ids, Elias-Fano encoded;
3. each ``doc_id`` minus the first, also Elias-Fano encoded. Documents with a null id come last;
4. a fixed-size footer.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linesift.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    slices_by_size,
    split_batches,
)
from linesift.llm.elias_fano import EliasFano
from linesift.llm.frames import select_id_and_text, stage
from linesift.llm.tokenizing import BATCH_BYTES, BroadcastEncoder
from linesift.session import get_shuffle_partitions
from linesift.sources.folders import Folder, resolve_arrow_filesystem

SHARD_TOKENS = 2**25

_MAGIC = b"LSTOKEF1"
# Bytes per token id, byte sizes of sections 1-3, first doc_id, magic bytes.
_FOOTER_FORMAT = "<BQIIq8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_TOKENS_PER_READ = 2**20
_DOCUMENTS_PER_READ = 2**15
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    tokens_per_shard: int = SHARD_TOKENS,
    specials_as_text: bool = False,
) -> None:
    """Tokenize documents and write them to the new directory ``path`` in ``doc_id`` order.

    Each document is terminated by ``end_id``, and null text is treated as empty. Rows with a
    duplicate ``doc_id`` are all written in a deterministic order, and null ids sort last. Other
    columns are ignored. A shard is closed once it has at least ``tokens_per_shard`` tokens, and
    documents never span shards. An empty DataFrame produces no shards.
    """
    spark = documents.sparkSession
    if Folder(spark, path).exists():
        raise FileExistsError(f"{path} exists already")
    shards_dir = Folder(spark, path) / "shards"
    shards_dir.create()
    shards_uri = shards_dir.uri()
    encoder = BroadcastEncoder(spark, tokenizer_file, specials_as_text)
    dtype = np.dtype(
        "<u2" if max(encoder.vocabulary_size - 1, end_id) < 2**16 else "<u4"
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_filesystem(shards_uri)
        partition_id = TaskContext.get().partitionId()
        offset = 0
        encoded = (
            (batch["doc_id"], *encoder.encode(batch["text"], end_id))
            for batch in split_batches(
                batches, "text", min(BATCH_BYTES, tokens_per_shard)
            )
        )
        for shard_index, first in enumerate(encoded):
            filename = f"{partition_id:06d}-{shard_index:04d}-{uuid4().hex}.tokens"
            with file_system.open_output_stream(f"{base_path}/{filename}") as stream:
                n_tokens = _write_shard(
                    stream, chain([first], encoded), dtype, tokens_per_shard
                )
            entry = {
                "task": partition_id,
                "offset": offset,
                "file": filename,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])
            offset += n_tokens

    order = [F.col("doc_id").asc_nulls_last(), F.col("tiebreak")]
    shards = stage(
        select_id_and_text(documents)
        .withColumn("tiebreak", F.xxhash64("text"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInArrow(
            write_shards, "task bigint, offset bigint, file string, n_tokens bigint"
        )
    )
    # An unpartitioned window is safe here because there is only one row per task.
    running_total = F.sum("task_tokens").over(Window.orderBy("task"))
    task_totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("task_tokens"))
    starts = task_totals.select(
        "task", (running_total - F.col("task_tokens")).alias("task_start")
    )
    start = F.col("task_start") + F.col("offset")
    manifest = shards.join(F.broadcast(starts), "task").withColumn("start", start)
    manifest.select("file", "start", "n_tokens").write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus as one row per document with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the global token offset. ``ids`` is a binary column of little-endian uint32 values.
    """
    shards_uri = (Folder(spark, path) / "shards").uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = resolve_arrow_filesystem(shards_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with file_system.open_input_file(f"{base_path}/{entry['file']}") as file:
                yield from TokenShard(file).batches(entry["start"])

    return (
        spark.read.parquet(f"{path}/manifest")
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(
            read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )
    )


class TokenShard:
    """Random-access reader for an open shard file. Only the encoded index is held in memory."""

    def __init__(self, file: pa.NativeFile):
        footer = file.read_at(_FOOTER_BYTES, max(0, file.size() - _FOOTER_BYTES))
        if len(footer) < _FOOTER_BYTES or not footer.endswith(_MAGIC):
            raise ValueError("This is not a complete token shard")
        fields = struct.unpack(_FOOTER_FORMAT, footer)
        width, token_bytes, offset_bytes, doc_id_bytes, self._first_id, _ = fields
        self._file = file
        self._id_type = np.dtype(f"<u{width}")
        self._bounds = EliasFano.from_bytes(file.read_at(offset_bytes, token_bytes))
        self._doc_ids = EliasFano.from_bytes(
            file.read_at(doc_id_bytes, token_bytes + offset_bytes)
        )

    def __len__(self) -> int:
        return self._bounds.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at position ``index`` in the shard."""
        return self._read_ids(
            *self._bounds.select(np.array([index, index + 1])).tolist()
        )

    def batches(self, shard_start: int) -> Iterator[pa.RecordBatch]:
        """Yield all documents in batches of a few megabytes, in the ``read_token_files`` schema."""
        for start in range(0, len(self), _DOCUMENTS_PER_READ):
            indices = np.arange(start, min(start + _DOCUMENTS_PER_READ, len(self)) + 1)
            chunk_offsets = self._bounds.select(indices).astype(np.int64)
            for rows in slices_by_size(np.diff(chunk_offsets), _TOKENS_PER_READ):
                offsets = chunk_offsets[rows.start : rows.stop + 1]
                token_ids = self._read_ids(offsets[0], offsets[-1]).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": self._read_doc_ids(indices[rows]),
                        "start": shard_start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": binary_array(token_ids, offsets - offsets[0]),
                    }
                )

    def _read_ids(self, start: int, stop: int) -> np.ndarray:
        width = self._id_type.itemsize
        data = self._file.read_at((stop - start) * width, start * width)
        return np.frombuffer(data, self._id_type)

    def _read_doc_ids(self, indices: np.ndarray) -> pa.Array:
        deltas = self._doc_ids.select(indices[indices < self._doc_ids.count])
        doc_ids = pa.array(deltas.view(np.int64) + self._first_id)
        return pa.concat_arrays(
            [doc_ids, pa.nulls(len(indices) - len(doc_ids), pa.int64())]
        )


def _write_shard(
    stream: pa.NativeFile,
    batches: Iterable[_EncodedBatch],
    dtype: np.dtype,
    tokens_per_shard: int,
) -> int:
    """Write batches until the shard is full or the input is exhausted. Return the token count."""
    doc_ids, lengths, n_tokens = [], [], 0
    for batch_doc_ids, token_ids, offsets in batches:
        stream.write(token_ids.astype(dtype))
        doc_ids.append(batch_doc_ids.drop_null().to_numpy().copy())
        lengths.append(np.diff(offsets))
        n_tokens += len(token_ids)
        if n_tokens >= tokens_per_shard:
            break
    non_null_ids = np.concatenate(doc_ids)
    first_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    index = [
        EliasFano.encode(values).to_bytes()
        for values in (
            lengths_to_offsets(np.concatenate(lengths)),
            non_null_ids - first_id,
        )
    ]
    width = dtype.itemsize
    footer = struct.pack(
        _FOOTER_FORMAT, width, width * n_tokens, *map(len, index), first_id, _MAGIC
    )
    stream.write(b"".join([*index, footer]))
    return n_tokens
