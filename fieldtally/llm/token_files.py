"""Read and write binary files of token ids with random access to individual documents.

A folder holds ``tokens-*.zst`` files in Zstandard's seekable format and ``manifest.parquet``. Each document is one
frame of little-endian token ids: uint16 if the vocabulary fits, otherwise uint32. A file's JSON metadata records
the dtype and its document ids. The manifest lists each file with its id range and token offset.

Executors write the files, using unique names for each task attempt. Only files from attempts that Spark commits
are listed in the manifest, so readers never see orphaned files from lost executors or speculative tasks.
"""

import json
import uuid
from collections.abc import Collection, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldtally.llm.arrays import to_list_array, run_starts
from fieldtally.llm.execution import (
    BATCH_BYTES,
    Batches,
    select_id_and_text,
    map_batches,
    store_step,
)
from fieldtally.llm.seekable import FrameReader, FrameWriter
from fieldtally.llm.tokenizing import encoder_for, pack_ids, broadcast_tokenizer
from fieldtally.session import task_count
from fieldtally.sources import files

_MANIFEST_SCHEMA = "task long, piece long, file string, first_doc_id long, last_doc_id long, documents long, tokens long"
_BUFFER_BYTES = 2**20

Document = tuple[int | None, np.ndarray]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return (
        (LocalFileSystem(), uri.removeprefix("file:"))
        if uri.startswith("file:")
        else FileSystem.from_uri(uri)
    )


def _write_file(
    folder: str,
    file_name: str,
    documents: Iterator[Document],
    dtype: str,
    file_bytes: int,
) -> dict:
    """Write documents until the iterator is exhausted or the file reaches ``file_bytes``; return its manifest entry."""
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    doc_ids, n_tokens = [], 0
    with fs.open_output_stream(
        f"{path}/{file_name}", compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        writer = FrameWriter(stream)
        for doc_id, token_ids in documents:
            writer.append(token_ids.astype(dtype).tobytes())
            doc_ids.append(doc_id)
            n_tokens += len(token_ids)
            if stream.tell() >= file_bytes:
                break
        writer.finish(json.dumps({"dtype": dtype, "doc_ids": doc_ids}).encode())
    last_id = next((doc_id for doc_id in reversed(doc_ids) if doc_id is not None), None)
    stats = {
        "first_doc_id": doc_ids[0],
        "last_doc_id": last_id,
        "documents": len(doc_ids),
        "tokens": n_tokens,
    }
    return {"file": [file_name]} | {
        column: pa.array([value], pa.int64()) for column, value in stats.items()
    }


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_bytes: int = 128 * 2**20,
    file_documents: int = 250_000,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the documents to a new folder in ascending ``doc_id``.

    Null or empty texts produce only ``end_id``. Null ids sort last, ties are broken by a hash of the text, and
    duplicate rows are all written. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    files.require_not_exists(spark, folder)
    uri = files.qualify_path(spark, folder)
    tokenizer_definition = broadcast_tokenizer(spark, tokenizer_file)

    def write_partition(batches: Batches) -> Batches:
        encoder = encoder_for(tokenizer_definition.value)
        partition_id = TaskContext.get().partitionId()
        dtype = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
        documents = (
            (doc_id, np.append(token_ids.values.to_numpy(), end_id))
            for batch in batches
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            )
        )
        for file_idx, first_doc in enumerate(documents):
            file_name = f"tokens-{partition_id:06}-{file_idx:04}-{uuid.uuid4().hex}.zst"
            entry = _write_file(
                uri,
                file_name,
                chain([first_doc], islice(documents, file_documents - 1)),
                dtype,
                file_bytes,
            )
            yield pa.record_batch({"task": [partition_id], "piece": [file_idx]} | entry)

    sort_keys = [F.asc_nulls_last("doc_id"), "version"]
    texts = select_id_and_text(docs).withColumn("version", F.xxhash64("text"))
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("version")
    )
    manifest = store_step(
        map_batches(sorted_texts, write_partition, _MANIFEST_SCHEMA), "token-files"
    )
    # The manifest only has a row per task and per full file, so it is small enough for an unpartitioned window.
    token_offset = F.sum("tokens").over(Window.orderBy("task", "piece")) - F.col(
        "tokens"
    )
    manifest.withColumn("start", token_offset).write.parquet(
        f"{folder}/manifest.parquet"
    )


def _read_file(
    folder: str,
    file_name: str,
    token_offset: int,
    requested_ids: frozenset[int] | None,
    packed: bool,
) -> Batches:
    fs, path = _resolve_filesystem(folder)
    with fs.open_input_file(f"{path}/{file_name}") as stream:
        reader = FrameReader(stream)
        metadata = json.loads(reader.metadata)
        dtype = np.dtype(metadata["dtype"])
        doc_ids = pa.array(metadata["doc_ids"], pa.int64())
        lengths = reader.payload_sizes // dtype.itemsize
        doc_offsets = token_offset + np.cumsum(lengths) - lengths
        frames = np.flatnonzero(
            [
                requested_ids is None or doc_id in requested_ids
                for doc_id in metadata["doc_ids"]
            ]
        )
        batch_ids = np.cumsum(reader.payload_sizes[frames]) // BATCH_BYTES
        for batch_frames in np.split(frames, np.flatnonzero(run_starts(batch_ids)))[1:]:
            token_ids = np.frombuffer(
                b"".join(map(reader.payload, batch_frames.tolist())), dtype
            ).astype(np.int32)
            token_lists = to_list_array(token_ids, lengths[batch_frames])
            columns = [
                doc_ids.take(batch_frames),
                doc_offsets[batch_frames],
                pack_ids(token_lists) if packed else token_lists,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "ids"])


def read_token_files(
    spark: SparkSession,
    folder: str,
    doc_ids: Collection[int] | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read ``doc_id``, ``start`` (the global token offset) and ``ids`` for all documents, or only for ``doc_ids``.

    ``ids`` is an array of token ids or, if ``packed``, binary with four little-endian bytes per id.
    Only files whose id range includes a requested id are opened, and only the requested frames are decompressed.
    Unknown ids produce no rows. A frame checksum mismatch raises ``CorruptFileError``.
    """
    uri = files.qualify_path(spark, folder)
    requested_ids = None if doc_ids is None else frozenset(doc_ids)

    def read_partition(batches: Batches) -> Batches:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(
                    uri, entry["file"], entry["start"], requested_ids, packed
                )

    manifest = spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest.parquet"
    )
    if requested_ids is not None:
        requested_ids_col = F.from_json(
            F.lit(json.dumps(sorted(requested_ids))), "array<long>"
        )
        first_id = F.col("first_doc_id")
        last_id = F.col("last_doc_id")
        manifest = manifest.filter(
            F.exists(
                requested_ids_col, lambda doc_id: doc_id.between(first_id, last_id)
            )
        )
    entries = manifest.select("file", "start").repartition(task_count(spark))
    return map_batches(
        entries,
        read_partition,
        f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
    )
