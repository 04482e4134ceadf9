"""Test encoding, packing and token files against the tokenizers library and a naive best-fit implementation."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from procurelens.llm import queries
from procurelens.llm.packing import BestFitBins, assemble_sequences, pack_documents
from procurelens.llm.token_files import (
    memory_map_sequences,
    read_token_files,
    write_token_files,
)
from procurelens.llm.tokens import (
    Encoder,
    WordEncoder,
    make_encoder,
    read_tokenizer_definition,
    resolve_tokenizer_path,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_ROWS, random_words, read_sample_rows

EDGE_CASE_FRAGMENTS = [
    *" \n\x1c\x85\xa0,.'<1ßÉΣİe\u0301\u0338",
    "J\u030c",
    "'s",
    "'LL",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]
TEXTS = st.lists(
    st.none()
    | st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=20
    ).map("".join)
)


@cache
def library(name: str = queries.TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def encoder(name: str) -> Encoder:
    return make_encoder(
        read_tokenizer_definition(resolve_tokenizer_path(name)), end_id=1
    )


def reference_token_ids(text: str | None, name: str = queries.TOKENIZER) -> list[int]:
    return [*library(name).encode(text or "", add_special_tokens=False).ids, 1]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def sequence_lengths(chunks: list, capacity: int) -> list[int]:
    """Return the length of each packed sequence, asserting that none has gaps or exceeds the capacity."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    assert all(length <= capacity for length in lengths.values())
    return list(lengths.values())


@pytest.mark.parametrize(
    "name, kind", [(queries.TOKENIZER, WordEncoder), ("byte_bpe_50k.json", Encoder)]
)
@settings(deadline=None, database=None, max_examples=300)
@given(texts=TEXTS.filter(len))
def test_encoders_match_reference_tokenizer(name, kind, texts):
    ids, bounds = encoder(name).encode(pa.array(texts, pa.string()))
    assert type(encoder(name)) is kind
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.integers(1, 33).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_segment_tree_finds_best_fit_bin(case):
    capacity, lengths = case
    bins, free_space = BestFitBins(capacity), []
    for length in lengths:
        if not any(space >= length for space in free_space):
            free_space.append(capacity)
        bin_index, offset = bins.place(length)
        assert (
            capacity - offset
            == free_space[bin_index]
            == min(space for space in free_space if space >= length)
        )
        free_space[bin_index] -= length


def test_packing_splits_only_long_documents_and_handles_edge_case_rows(spark, corpus):
    docs = [
        *EDGE_CASE_ROWS,
        (1, "a " * 4095),
        (2, "a " * 4096),
        (3, " ".join(random_words(random.Random(6), 9000))),
    ]
    chunks = queries.best_fit_packing(spark, corpus(docs)).collect()
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            crc(ids[start : start + 4096]),
        )
        for doc_id, ids in (
            (doc_id, reference_token_ids(text)) for doc_id, text in docs
        )
        for start in range(0, len(ids), 4096)
    ]
    assert_same_rows([chunk[:5] for chunk in chunks], expected)
    sequence_lengths(chunks, 4096)


def test_packing_is_space_efficient_and_independent_of_partitioning(
    documents, as_on_a_cluster
):
    rng = random.Random(7)
    path = resolve_tokenizer_path(queries.TOKENIZER)
    docs = [(n, "a " * int(rng.expovariate(1 / 20))) for n in range(1500)]
    packed_dfs = [
        pack_documents(
            documents(docs, files=num_files), path, capacity=64, pool_bytes=40_000
        )
        for num_files in (1, 3)
    ]
    chunks = packed_dfs[0].collect()
    lengths = sequence_lengths(chunks, 64)
    assert len(lengths) <= sum(lengths) / 64 + 4
    assert sorted(chunks) == sorted(packed_dfs[1].collect())
    assembled = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_dfs[0]).collect()
    }
    assert all(
        assembled[chunk.sequence_id][4 * chunk.offset :].startswith(chunk.ids)
        for chunk in chunks
    )


def test_duplicates_exceeding_pool_size_are_distributed_evenly_across_pools(documents):
    docs_df = documents([(1, "a " * 999)] * 2500)
    chunks = (
        pack_documents(
            docs_df, resolve_tokenizer_path(queries.TOKENIZER), pool_bytes=1 << 20
        )
        .drop("ids")
        .collect()
    )
    assert len(chunks) == 2500 and len(sequence_lengths(chunks, 4096)) in (625, 626)
    assert (
        sorted(Counter(chunk.sequence_id >> 32 for chunk in chunks).values())
        == [500] * 5
    )


def test_oversized_pool_is_packed_in_batches_and_preserves_duplicates(documents):
    docs = [
        *EDGE_CASE_ROWS,
        (0, "a " * 1_500_000),
        *[(1, "b " * 499)] * 1201,
        *((n, "c " * n) for n in range(2, 40)),
    ]
    chunks = pack_documents(
        documents(docs), resolve_tokenizer_path(queries.TOKENIZER), pool_bytes=1 << 20
    ).collect()
    token_count = sum(
        len(reference_token_ids(text)) for _, text in EDGE_CASE_ROWS
    ) + sum(len(text) // 2 + 1 for _, text in docs[-1240:])
    assert sum(sequence_lengths(chunks, 4096)) == token_count
    assert Counter(chunk.doc_id for chunk in chunks if chunk.piece == 0) == Counter(
        doc_id for doc_id, _ in docs
    )


def test_heavily_duplicated_row_is_written_by_multiple_tasks(
    spark, documents, configure, tmp_path
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs = [(0, "first"), *[(1, "a a")] * 900, (2, "last")]
    folder = str(tmp_path / "tokens")
    manifest_df = write_token_files(
        documents(docs), folder, resolve_tokenizer_path(queries.TOKENIZER)
    )
    assert max(entry.n_documents for entry in manifest_df.collect()) < 700
    rows = read_token_files(spark, folder).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in docs]


def test_token_files_store_fixed_length_sequences_with_zero_copy_reads(
    spark, documents, tmp_path, as_on_a_cluster
):
    rng = random.Random(8)
    folder = str(tmp_path / "token files")
    docs = [
        (n, " ".join(random_words(rng, rng.choice([0, 3, 10, 150]))))
        for n in range(120)
    ] + [(None, "last"), (-1, None)]
    docs_df = documents(docs)
    path = resolve_tokenizer_path(queries.TOKENIZER)
    manifest_df = write_token_files(
        docs_df, folder, path, sequence_length=32, file_tokens=2000
    ).orderBy("first_token")
    expected = [
        (doc_id, reference_token_ids(text)) for doc_id, text in [docs[-1], *docs[:-1]]
    ]

    allocated_before = pa.total_allocated_bytes()
    mapped_tables = [
        memory_map_sequences(f"{folder}/{entry.file}")
        for entry in manifest_df.collect()
    ]
    assert len(mapped_tables) > 3 and pa.total_allocated_bytes() <= allocated_before
    sequences = pa.concat_tables(mapped_tables).combine_chunks().to_batches()[0]
    assert sequences.schema.types[:2] == [
        pa.list_(pa.uint16(), 32),
        pa.list_(pa.bool_(), 32),
    ]
    stored_ids = (
        sequences["input_ids"].flatten().filter(sequences["attention_mask"].flatten())
    )
    assert stored_ids.to_pylist() == [token for _, ids in expected for token in ids]

    (tmp_path / "token files" / "tokens-000000-0000-lost.arrows").write_bytes(
        b"left by a lost attempt"
    )
    rows = read_token_files(spark, folder).orderBy("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ] == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(len(ids) for _, ids in expected)
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, folder, path)


def test_round_trip_preserves_edge_case_rows_and_ids_above_uint16(
    spark, documents, tmp_path
):
    docs = [*EDGE_CASE_ROWS, (1, "a " * 100_000)]
    write_token_files(
        documents(docs),
        str(tmp_path),
        resolve_tokenizer_path(queries.TOKENIZER),
        end_id=70_000,
    )
    actual_df = read_token_files(spark, str(tmp_path)).selectExpr(
        "doc_id", "crc32(ids)"
    )
    assert_same_rows(
        actual_df,
        [
            (doc_id, crc([*reference_token_ids(text)[:-1], 70_000]))
            for doc_id, text in docs
        ],
    )


@pytest.mark.parametrize("query", [queries.best_fit_packing, queries.token_output])
def test_empty_corpus_returns_no_rows(spark, corpus, query):
    assert query(spark, corpus()).collect() == []


def test_sample_corpus_matches_reference_tokens_and_packs_efficiently(
    spark, sample_folder
):
    folder = sample_folder("sf0.001")
    docs = [
        (doc_id, reference_token_ids(text))
        for doc_id, text in sorted(
            read_sample_rows(folder, "documents", "doc_id", "text")
        )
    ]
    starts = [0, *accumulate(len(ids) for _, ids in docs)]
    expected = [
        (doc_id, start, len(ids), crc(ids))
        for start, (doc_id, ids) in zip(starts, docs)
    ]
    assert_same_rows(queries.token_output(spark, folder), expected)
    assert (
        len(sequence_lengths(queries.best_fit_packing(spark, folder).collect(), 4096))
        <= starts[-1] // 4096 + 2
    )
