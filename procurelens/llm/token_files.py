"""Token ids stored as Arrow stream files of fixed-length sequences, which a trainer can memory-map.

A folder holds `*.arrows` files and `manifest.parquet`, which lists them in order. Each row of a file is one sequence:

- `input_ids`: a fixed-size list of 16-bit ids, or 32-bit ids if the vocabulary needs them;
- `attention_mask`: a fixed-size list of booleans, false only for the padding at the end of a file;
- `doc_ids` and `doc_offsets`: the ids and start offsets of the documents that begin in this sequence.

Documents can span sequences but not files. Each task attempt writes to unique file names and only successful
attempts are recorded in the manifest, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright, spark_partition_id
from tokenizers import Tokenizer

from procurelens.llm.arrays import split_text_batches, to_blobs
from procurelens.llm.documents import key_columns, key_order
from procurelens.llm.tokens import (
    BATCH_BYTES,
    ID_TYPE,
    make_encoder,
    read_tokenizer_definition,
)
from procurelens.operators.ordering import add_running_totals
from procurelens.sources import files
from procurelens.sources.checkpoints import materialize_as_parquet

_WRITTEN_FILES_SCHEMA = "task long, part long, file string, n_documents long, n_tokens long, n_sequences long"


class _TokenChunk(NamedTuple):
    """Contiguous token ids, with the ids and start offsets of the documents that begin in the chunk."""

    ids: np.ndarray
    doc_ids: pa.Array
    starts: np.ndarray

    def followed_by(self, other: _TokenChunk) -> _TokenChunk:
        starts = np.concatenate([self.starts, other.starts + len(self.ids)])
        return _TokenChunk(
            np.concatenate([self.ids, other.ids]),
            pa.concat_arrays([self.doc_ids, other.doc_ids]),
            starts,
        )

    def split(self, offset: int) -> tuple[_TokenChunk, _TokenChunk]:
        n_documents = np.searchsorted(self.starts, offset)
        head = _TokenChunk(
            self.ids[:offset], self.doc_ids[:n_documents], self.starts[:n_documents]
        )
        return head, _TokenChunk(
            self.ids[offset:],
            self.doc_ids[n_documents:],
            self.starts[n_documents:] - offset,
        )


_EMPTY_CHUNK = _TokenChunk(
    np.empty(0, ID_TYPE), pa.array([], pa.int64()), np.empty(0, np.int64)
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    sequence_length: int = 4096,
    end_id: int = 1,
    file_tokens: int = 1 << 27,
) -> DataFrame:
    """Write each document's token ids followed by `end_id`, in ascending `doc_id` order, and return the manifest.

    The manifest lists each `file` with its `first_token`, `first_sequence`, `n_tokens`, `n_sequences` and
    `n_documents`. A task rolls over to a new file after about `file_tokens` tokens. `folder` must be accessible to
    PyArrow on every executor and must not already contain a manifest.

    A null or empty text is encoded as just `end_id`. Duplicate rows are kept; null ids sort last, and rows that
    share an id are ordered by a hash of their text. Other columns are ignored. Empty input writes no token files.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    spark = docs.sparkSession
    definition = read_tokenizer_definition(tokenizer_path)
    if files.exists(spark, _manifest_path(folder)):
        raise FileExistsError(f"{folder} already holds token files")
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    id_type = pa.uint16() if max_token_id < 1 << 16 else pa.uint32()
    writer = _TokenFileWriter(
        files.qualify_path(spark, folder),
        definition,
        end_id,
        sequence_length,
        id_type,
        file_tokens,
    )

    # Duplicate rows are interchangeable, so break ties by source partition to spread them across tasks.
    texts = docs.select(*key_columns(), "text", spark_partition_id().alias("origin"))
    sorted_texts = texts.orderBy(*key_order(), "origin").drop("origin")
    written_files = materialize_as_parquet(
        sorted_texts.mapInArrow(writer.write_partition, _WRITTEN_FILES_SCHEMA)
    )
    count_columns = {"tokens": col("n_tokens"), "sequences": col("n_sequences")}
    add_running_totals(
        written_files, count_columns, ["task", "part"], slice_by=shiftright("task", 12)
    ).selectExpr(
        "file",
        "tokens - n_tokens AS first_token",
        "sequences - n_sequences AS first_sequence",
        "n_tokens",
        "n_sequences",
        "n_documents",
    ).write.parquet(
        _manifest_path(folder)
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest that lists a folder's token files."""
    return spark.read.parquet(_manifest_path(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document: `doc_id`, `start` (global token offset), `n_tokens` and the token `ids`."""
    manifest = read_manifest(spark, folder).select("file", "first_token")
    read_partition = partial(_read_documents, folder=files.qualify_path(spark, folder))
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def memory_map_sequences(path: str) -> pa.Table:
    """Memory-map a local token file as a zero-copy table with one row per sequence."""
    return pa.ipc.open_stream(pa.memory_map(path)).read_all()


class _TokenFileWriter(NamedTuple):
    folder: str
    definition: str
    end_id: int
    sequence_length: int
    id_type: pa.DataType
    file_tokens: int

    def write_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Write a partition's documents and yield one metadata row per file."""
        partition_id = TaskContext.get().partitionId()
        chunks = self._encode(batches)
        for part, first_chunk in enumerate(chunks):
            file_name = (
                f"tokens-{partition_id:06d}-{part:04d}-{uuid.uuid4().hex}.arrows"
            )
            counts = self._write_file(file_name, chain([first_chunk], chunks))
            yield pa.RecordBatch.from_pylist(
                [{"task": partition_id, "part": part, "file": file_name, **counts}]
            )

    def _encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenChunk]:
        encoder = None
        for batch in split_text_batches(batches, min(BATCH_BYTES, self.file_tokens)):
            encoder = encoder or make_encoder(self.definition, self.end_id)
            ids, bounds = encoder.encode(batch["text"])
            yield _TokenChunk(ids, batch["doc_id"], bounds[:-1])

    def _write_file(
        self, file_name: str, chunks: Iterable[_TokenChunk]
    ) -> dict[str, int]:
        """Write chunks until the file reaches `file_tokens` or the input ends, and return the file's counts."""
        file_system, folder = _resolve_filesystem(self.folder)
        file_system.create_dir(folder)
        pending = _EMPTY_CHUNK
        n_documents = 0
        n_tokens = 0
        schema = self._sequences(pending).schema
        with file_system.open_output_stream(
            f"{folder}/{file_name}"
        ) as sink, pa.ipc.new_stream(sink, schema) as stream:
            for chunk in chunks:
                pending = pending.followed_by(chunk)
                complete, pending = pending.split(
                    len(pending.ids) // self.sequence_length * self.sequence_length
                )
                if len(complete.ids):
                    stream.write_batch(self._sequences(complete))
                n_documents, n_tokens = n_documents + len(chunk.starts), n_tokens + len(
                    chunk.ids
                )
                if n_tokens >= self.file_tokens:
                    break
            if len(pending.ids):
                stream.write_batch(self._sequences(pending))
        return {
            "n_documents": n_documents,
            "n_tokens": n_tokens,
            "n_sequences": -(-n_tokens // self.sequence_length),
        }

    def _sequences(self, chunk: _TokenChunk) -> pa.RecordBatch:
        length = self.sequence_length
        padding = (0, -len(chunk.ids) % length)
        ids = np.pad(chunk.ids, padding)
        mask = np.pad(np.ones(len(chunk.ids), bool), padding)
        bounds = pa.array(
            np.searchsorted(chunk.starts, np.arange(0, len(ids) + 1, length)),
            pa.int32(),
        )
        return pa.record_batch(
            {
                "input_ids": pa.FixedSizeListArray.from_arrays(
                    pa.array(ids, self.id_type), length
                ),
                "attention_mask": pa.FixedSizeListArray.from_arrays(
                    pa.array(mask), length
                ),
                "doc_ids": pa.ListArray.from_arrays(bounds, chunk.doc_ids),
                "doc_offsets": pa.ListArray.from_arrays(
                    bounds, pa.array(chunk.starts % length, pa.int32())
                ),
            }
        )


def _read_documents(
    manifest: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    file_system, path = _resolve_filesystem(folder)
    for entry in (entry for batch in manifest for entry in batch.to_pylist()):
        first_token = entry["first_token"]
        with file_system.open_input_stream(f"{path}/{entry['file']}") as source:
            for ids, doc_ids, starts in _iter_document_chunks(
                pa.ipc.open_stream(source)
            ):
                bounds = np.append(starts, len(ids))
                columns = [
                    doc_ids,
                    first_token + starts,
                    np.diff(bounds),
                    to_blobs(ids, bounds),
                ]
                yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
                first_token += len(ids)


def _iter_document_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenChunk]:
    """Yield a file's token ids without padding, in chunks aligned to document boundaries."""
    pending = _EMPTY_CHUNK
    for batch in batches:
        ids = batch["input_ids"]
        offsets = batch["doc_offsets"]
        starts = (
            offsets.value_parent_indices().to_numpy() * ids.type.list_size
            + offsets.flatten().to_numpy()
        )
        unpadded = ids.flatten().filter(batch["attention_mask"].flatten()).to_numpy()
        pending = pending.followed_by(
            _TokenChunk(unpadded, batch["doc_ids"].flatten(), starts)
        )
        if len(pending.starts) > 1:
            complete, pending = pending.split(pending.starts[-1])
            yield complete
    yield pending


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), safe="/:@")
    )


def _manifest_path(folder: str) -> str:
    return f"{folder}/manifest.parquet"
