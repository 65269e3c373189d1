"""Write one directory of text files per job, directly from Spark tasks.

``partitionBy`` does not support custom directory names, and its commit moves directories serially,
which takes longer than the write itself with thousands of jobs. Instead, each task writes temporary
files and renames them into place. Writes are therefore idempotent: a retried task or restarted job
overwrites the earlier attempt rather than appending to it.

Large files can have a hidden index of split offsets, so they can be read in parallel even if their
records contain line breaks.
"""

import os
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import attrgetter
from urllib.parse import urlsplit
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linesift.session import checkpoint, get_core_count
from linesift.sources.folders import Folder, resolve_arrow_filesystem

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
BLOCK_BYTES = 2**22


def concat_texts_by_job(df: DataFrame) -> DataFrame:
    """Concatenate ``text`` by ``job_id`` within each batch to pre-aggregate before a shuffle."""

    def concat_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from map(_concat_batch_texts, batches)

    return df.mapInPandas(concat_texts, "job_id bigint, text string")


def write_job_files(
    df: DataFrame,
    root: str,
    dir_template: str,
    file_template: str,
    block_bytes: int | None = None,
) -> DataFrame:
    """Write each job's ``text`` values, which must include line terminators, under ``root``.

    Each partition of ``df`` must be sorted by ``job_id``. ``dir_template`` may contain ``%s`` for
    the job ID. One file is written per job and partition, so ``file_template`` must contain
    ``{partition}`` if a job spans multiple partitions. If ``block_bytes`` is set, files are
    indexed at record boundaries for :func:`read_blocks`. Returns each file's ``job_id`` after all
    writes complete.
    """
    root_dir = Folder(df.sparkSession, root)
    root_dir.create()
    root_uri = root_dir.uri()

    def write_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_system, base_path = resolve_arrow_filesystem(root_uri)
        if file_system.type_name == "local" and not os.path.isdir(base_path):
            raise FileNotFoundError(
                f"{root} is not shared: this executor cannot see it"
            )
        file_name = file_template.format(partition=TaskContext.get().partitionId())
        job_ids = []
        frames = batches if block_bytes else map(_concat_batch_texts, batches)
        rows = (row for frame in frames for row in frame.itertuples())
        for job_id, job_rows in groupby(rows, key=attrgetter("job_id")):
            job_dir = f"{base_path}/{dir_template.replace('%s', str(job_id))}".rstrip(
                "/"
            )
            _write_file(
                file_system, job_dir, file_name, (r.text for r in job_rows), block_bytes
            )
            job_ids.append(job_id)
        yield pd.DataFrame({"job_id": job_ids}, dtype="int64")

    return checkpoint(df.mapInPandas(write_partition, "job_id bigint"))


def read_blocks(df: DataFrame, file_name: str) -> DataFrame:
    """Read ``file_name`` from each row's ``folder``, returning one row per block with its ``text``.

    Files are accessed only on executors, and the blocks of a large file are distributed across
    tasks. An empty file yields one empty block, and a missing file fails the job.
    """
    spark = df.sparkSession
    cwd, root = (Folder(spark, path).uri().removesuffix("/") for path in (".", "/"))

    def resolve_path(path: str) -> tuple[fs.FileSystem, str]:
        if not urlsplit(path).scheme:
            path = f"{root}{path}" if path.startswith("/") else f"{cwd}/{path}"
        return resolve_arrow_filesystem(path)

    @F.arrow_udf("array<struct<_start: bigint, _stop: bigint>>")
    def list_blocks(paths: pa.Array) -> pa.Array:
        bounds = (
            _read_block_bounds(*resolve_path(path), file_name)
            for path in paths.to_pylist()
        )
        block_type = pa.struct({"_start": pa.int64(), "_stop": pa.int64()})
        return pa.array(
            [list(pairwise(offsets)) for offsets in bounds], pa.list_(block_type)
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_sizes = batch["_stop"].to_numpy() - batch["_start"].to_numpy()
            _, chunk_starts = np.unique(
                np.cumsum(block_sizes) // BLOCK_BYTES, return_index=True
            )
            for start, stop in pairwise([*chunk_starts, len(batch)]):
                texts = [read_block(block) for block in batch[start:stop].to_pylist()]
                yield batch[start:stop].append_column("text", pa.array(texts))

    def read_block(block: dict) -> str:
        file_system, dir_path = resolve_path(block["folder"])
        with file_system.open_input_file(f"{dir_path}/{file_name}") as file:
            return file.read_at(
                block["_stop"] - block["_start"], block["_start"]
            ).decode()

    blocks_df = df.select("*", F.inline(list_blocks("folder"))).repartition(
        get_core_count(spark)
    )
    schema = blocks_df.withColumn("text", F.lit("")).schema
    return blocks_df.mapInArrow(read_partition, schema).drop("_start", "_stop")


def require_no_job_folders(jobs_df: DataFrame, root: str, dir_template: str) -> None:
    """Raise ``FileExistsError`` if any ``job_id`` in ``jobs_df`` has a directory under ``root``."""
    root_dir = Folder(jobs_df.sparkSession, root)
    if not root_dir.exists():
        return
    root_uri = root_dir.uri()

    @F.arrow_udf("boolean")
    def job_dir_exists(job_ids: pa.Array) -> pa.Array:
        file_system, base_path = resolve_arrow_filesystem(root_uri)
        paths = [
            f"{base_path}/{dir_template % job_id}" for job_id in job_ids.to_pylist()
        ]
        file_infos = file_system.get_file_info(paths)
        return pa.array(
            [info.type != fs.FileType.NotFound for info in file_infos], pa.bool_()
        )

    conflicting_job = jobs_df.where(job_dir_exists("job_id")).first()
    if conflicting_job is not None:
        raise FileExistsError(
            f"{root}/{dir_template % conflicting_job.job_id} exists already"
        )


def _concat_batch_texts(batch: pd.DataFrame) -> pd.DataFrame:
    return batch.groupby("job_id", as_index=False)["text"].agg("".join)


def _write_file(
    file_system: fs.FileSystem,
    dir_path: str,
    name: str,
    texts: Iterator[str],
    block_bytes: int | None = None,
) -> None:
    temp_path = f"{dir_path}/.{uuid4().hex}"
    offsets = [0]
    file_system.create_dir(dir_path)
    with file_system.open_output_stream(temp_path) as stream:
        for text in filter(None, texts):
            # Readers strip a leading BOM, so write an extra one if the data itself starts with one.
            if stream.tell() == 0 and text.startswith(BYTE_ORDER_MARK):
                stream.write(BYTE_ORDER_MARK.encode())
            elif block_bytes and stream.tell() >= offsets[-1] + block_bytes:
                offsets.append(stream.tell())
            stream.write(text.encode())
        offsets.append(stream.tell())
    if block_bytes and offsets[-1] > block_bytes:
        _write_file(
            file_system,
            dir_path,
            f".{name}.blocks",
            (f"{offset}\n" for offset in offsets),
        )
    file_system.move(temp_path, f"{dir_path}/{name}")


def _read_block_bounds(
    file_system: fs.FileSystem, dir_path: str, name: str
) -> list[int]:
    """Return a file's block offsets, or ``[0, size]`` if its index is missing or stale."""
    file, index = file_system.get_file_info(
        [f"{dir_path}/{name}", f"{dir_path}/.{name}.blocks"]
    )
    if not file.is_file:
        raise FileNotFoundError(f"The output {file.path} is missing")
    if index.is_file:
        with file_system.open_input_stream(index.path) as stream:
            offsets = list(map(int, stream.read().split()))
        if offsets[-1] == file.size:
            return offsets
    return [0, file.size]
