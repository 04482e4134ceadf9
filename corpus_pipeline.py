"""Convert a folder's `documents` table into packed training sequences in five stages.

Each stage consumes the previous stage's output, and all but the last preserve the input columns. See the operator
docstrings for how nulls, duplicate rows and ties are handled. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length

from procurelens.llm.decontamination import drop_contaminated
from procurelens.llm.documents import read_table
from procurelens.llm.languages import filter_by_language_score, train_language_model
from procurelens.llm.line_dedup import remove_repeated_lines
from procurelens.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from procurelens.llm.packing import pack_documents
from procurelens.llm.queries import TOKENIZER
from procurelens.llm.tokens import resolve_tokenizer_path
from procurelens.session import get_session
from procurelens.sources.checkpoints import materialize_as_parquet


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language ID model on the labelled documents and drop texts that match none of its languages.

    Null texts and texts with no letters are always dropped. With no labelled documents, only these are dropped.
    """
    model = train_language_model(docs)
    return (
        filter_by_language_score(docs, model)
        if model.languages
        else docs.filter(col("text").rlike(r"\p{L}"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each repeated line sequence, update `n_chars`, and drop blank documents."""
    deduplicated = remove_repeated_lines(docs).filter(col("text").rlike(r"\S"))
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id of each group of copies and near copies."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the folder's `benchmark` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack the documents, returning one row per chunk with its token ids, checksum and position."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", filter_languages),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result as Parquet in the shared checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.corpus).write.parquet(arguments.output)
