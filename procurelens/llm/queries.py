"""Queries that run each operator with production settings on a full table in a corpus folder.

The results are intended for auditing and comparing runs, so they report counts and digests instead of text and token ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    coalesce,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    split,
    trim,
)

from procurelens.llm.decontamination import mark_contaminated
from procurelens.llm.documents import read_table
from procurelens.llm.exact_dedup import find_exact_duplicates
from procurelens.llm.html_extraction import extract_main_text
from procurelens.llm.languages import identify_languages, train_language_model
from procurelens.llm.license_templates import BASE_PHRASES, TEMPLATES
from procurelens.llm.licenses import find_licenses
from procurelens.llm.line_dedup import remove_repeated_lines
from procurelens.llm.near_dedup import SimilarityConfig, find_near_duplicates
from procurelens.llm.packing import pack_documents
from procurelens.llm.substring_dedup import remove_repeated_passages
from procurelens.llm.token_files import read_token_files, write_token_files
from procurelens.llm.tokens import resolve_tokenizer_path
from procurelens.sources.checkpoints import new_working_folder

TOKENIZER = "word_bpe_49k.json"
_WHITE_SPACE = r"[\x20\x09-\x0D]+"


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents that differ only in white space. The longest stays, then the one with the smallest id."""
    docs = read_table(spark, folder, "documents")
    return find_exact_duplicates(
        docs, compare=regexp_replace("text", _WHITE_SPACE, ""), merit=length("text")
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the duplicate line ranges removed from each document, and the length and digest of the remaining text."""
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    with_line_counts = docs.withColumn(
        "n_lines", size(split("text", "\n")).cast("long")
    )
    return remove_repeated_lines(
        with_line_counts, runs_column="removed_runs"
    ).selectExpr(
        "doc_id",
        "n_lines",
        "aggregate(removed_runs, 0L, (lines, run) -> lines + run.last_line - run.first_line + 1) AS n_removed",
        "bigint(length(text)) AS kept_chars",
        "sha2(text, 256) AS kept_sha256",
        "removed_runs",
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in 13-word passages seen in earlier documents, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        read_table(spark, folder, "documents"), min_words=13
    )
    normalized_text = trim(regexp_replace(coalesce("text", lit("")), _WHITE_SPACE, " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match positions for the four common licences, all matched labels and the highest score."""

    def format_labels(matches_col: str) -> Column:
        return array_join(array_sort(array_distinct(f"{matches_col}.label")), ",")

    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    license_matches = find_licenses(read_table(spark, folder, "documents"), TEMPLATES)
    return license_matches.withColumn(
        "base",
        F.filter("matches", lambda match: match["template"].isin(base_template_ids)),
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.first_word").alias("first_word"),
        array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def best_fit_packing(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens and return each piece's sequence and offset."""
    pieces = pack_documents(
        read_table(spark, folder, "documents"),
        tokenizer_path or resolve_tokenizer_path(TOKENIZER),
    )
    return pieces.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using a model trained without the 25% `held_out` split."""
    is_held_out = expr("crc32(string(doc_id)) % 4 <=> 2 AS held_out")
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", "lang", is_held_out
    )
    model = train_language_model(docs.filter("NOT held_out"))
    predictions = identify_languages(docs, model)
    return predictions.selectExpr(
        "doc_id", "held_out", "language.lang AS lang_pred", "language.score"
    )


def token_output(
    spark: SparkSession, folder: str, tokenizer_path: str | None = None
) -> DataFrame:
    """Write all documents to token files in the shared folder, then read them back and summarise each document."""
    output_dir = new_working_folder(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_dir,
        tokenizer_path or resolve_tokenizer_path(TOKENIZER),
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main text of each page and its length in characters."""
    return extract_main_text(read_table(spark, folder, "pages")).withColumn(
        "n_chars", length("text").cast("long")
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and maximum containment score."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return mark_contaminated(docs, read_table(spark, folder, "benchmark")).selectExpr(
        "doc_id",
        "size(matches) > 0 AS contaminated",
        "bigint(size(matches)) AS n_items",
        "coalesce(array_max(matches.containment), 0D) AS containment",
        "array_join(CAST(matches.item_id AS array<string>), ',') AS items",
    )


def near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents connected by a Jaccard similarity of at least 0.85 on five-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"),
        SimilarityConfig(threshold=0.85, shingle_words=5),
    )
