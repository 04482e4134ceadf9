"""Detect licence text by k-gram diagonal voting, using only Spark SQL functions.

Each sliding word k-gram is hashed and joined to the template k-grams. A hit votes for a *diagonal*: its text offset
minus its template offset, which is where the template would start. An exact match puts all its votes on one
diagonal, while insertions and deletions shift later votes to a nearby one. Nearby diagonals are therefore merged
into bands, and each band with enough votes is verified by the word-level edit distance from its span to the template.

The scan emits only the hits and their context words, so the full texts are read once and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    get,
    greatest,
    inline,
    lag,
    levenshtein,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from procurelens.llm.license_templates import TEMPLATES, Template
from procurelens.sources.checkpoints import materialize_as_parquet

# Upper bound on the total word count of all templates, because they are broadcast.
MAX_TEMPLATE_WORDS = 50_000

_GRAM_WIDTHS = (4, 2, 1)
_SEPARATOR_CHARS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_NORMALIZATION_MAP = (
    ascii_uppercase + _SEPARATOR_CHARS,
    ascii_lowercase + " " * len(_SEPARATOR_CHARS),
)
_MATCHES_SCHEMA = "array<struct<first_word: long, n_words: long, template: int, label: string, score: double>>"


class _Pattern(NamedTuple):
    """A compiled template. A match needs at most `edits` word edits and at least `min_votes` k-grams of `width`."""

    template: int
    label: str
    wording: str
    edits: int
    width: int
    min_votes: int


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, min_score: float = 0.8
) -> DataFrame:
    """Return `doc_id`, `n_words` and the licence `matches` ordered by position, one row per input row.

    Text is tokenised on non-alphanumeric ASCII characters, with A-Z lowercased. Each match has a zero-based
    `first_word`, `n_words`, the `template` index and `label`, and a `score` of at least `min_score`, computed as
    1 - word edits / template words. With the default threshold, templates of up to four words must match exactly.

    Null text has no words. Rows are processed independently, so null and duplicate ids are allowed. Other columns
    are ignored, and empty input yields empty output.
    """
    patterns = _compile_patterns(templates, min_score)
    words = array_remove(
        split(translate(coalesce("text", lit("")), *_NORMALIZATION_MAP), " "), ""
    )
    texts = docs.select(
        monotonically_increasing_id().alias("row"), "doc_id", words.alias("words")
    )
    patterns_df = _patterns_to_dataframe(docs.sparkSession, patterns)
    # Materialise the hits so both downstream branches see the same non-deterministic row ids.
    hits = materialize_as_parquet(
        _find_kgram_hits(
            texts, patterns_df, sorted({pattern.width for pattern in patterns})
        )
    )
    matches = _verify_bands(
        _merge_diagonal_bands(hits.filter("template IS NOT NULL")), patterns_df
    )
    matches_by_row = matches.groupBy("row").agg(
        sort_array(collect_list("match")).alias("matches")
    )
    return (
        hits.filter("is_first")
        .select("row", "doc_id", "n_words")
        .distinct()
        .join(matches_by_row, "row", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("matches", array()).cast(_MATCHES_SCHEMA).alias("matches"),
        )
    )


def _find_kgram_hits(
    texts: DataFrame, patterns_df: DataFrame, widths: list[int]
) -> DataFrame:
    """Return each k-gram hit with its context words, keeping at least one `is_first` row per text."""
    kgram_index = (
        _hash_kgrams(patterns_df, widths)
        .filter("gram_width = width AND place + width <= size(words)")
        .selectExpr(
            "gram",
            "template",
            "place AS template_place",
            "size(words) AS length",
            "edits",
        )
    )
    return (
        _hash_kgrams(texts, widths)
        .join(broadcast(kgram_index), "gram", "left")
        .withColumns(
            {
                "is_first": expr("coalesce(place, 0) = 0"),
                "diagonal": expr("place - template_place"),
            }
        )
        .filter("is_first OR template IS NOT NULL")
        .withColumn("nearby_from", expr("greatest(diagonal - edits, 0)"))
        .selectExpr(
            *("row", "doc_id", "bigint(size(words)) AS n_words", "is_first"),
            *("template", "edits", "diagonal", "template_place", "nearby_from"),
            "slice(words, nearby_from + 1, diagonal + length + edits - nearby_from) AS nearby",
        )
    )


def _hash_kgrams(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Hash the k-gram of each width at each word offset (`place`). Texts without words are preserved."""

    def hash_kgram(width: int) -> Column:
        next_words = [get("words", col("place") + offset) for offset in range(1, width)]
        return when(
            col("gram_width") == width, xxhash64(lit(width), "word", *next_words)
        )

    return (
        texts.select("*", posexplode_outer("words").alias("place", "word"))
        .withColumn("gram_width", explode(lit(widths)))
        .withColumn("gram", coalesce(*map(hash_kgram, widths)))
    )


def _merge_diagonal_bands(hits: DataFrame) -> DataFrame:
    """Count votes per diagonal and merge diagonals into bands where the gap is within the edit budget.

    A band's span starts on the diagonal of the earliest template k-gram and ends on that of the latest.
    """
    diagonals = hits.groupBy(
        "row", "template", "edits", "diagonal", "nearby_from", "nearby"
    ).agg(
        count("*").alias("votes"),
        F.min("template_place").alias("earliest"),
        F.max("template_place").alias("latest"),
    )
    diagonal_window = Window.partitionBy("row", "template").orderBy("diagonal")
    starts_new_band = col("diagonal") - lag("diagonal").over(diagonal_window) > col(
        "edits"
    )
    return (
        diagonals.withColumn("is_apart", starts_new_band)
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy("row", "template", "band")
        .agg(
            F.sum("votes").alias("votes"),
            expr("min_by(diagonal, (earliest, -votes, diagonal)) AS head_diagonal"),
            expr("max_by(diagonal, (latest, votes, -diagonal)) AS tail_diagonal"),
            expr(
                "max_by(struct(nearby_from, nearby), (votes, -diagonal)) AS strongest"
            ),
        )
        .select(
            "row", "template", "votes", "head_diagonal", "tail_diagonal", "strongest.*"
        )
    )


def _verify_bands(bands: DataFrame, patterns_df: DataFrame) -> DataFrame:
    """Return a `match` for each band whose span is within the allowed edit distance of its template."""

    def encode_words(words_col: str) -> Column:
        """Encode each word as one character for word-level Levenshtein. Words not in the template share a code."""
        code = "lpad(hex(array_position(words, word)), 4, '0')"
        return expr(
            f"decode(unhex(array_join(transform({words_col}, word -> {code}), '')), 'UTF-16BE')"
        )

    match = "struct(first_word, size(span) AS n_words, template, label, 1 - distance / size(words) AS score) AS match"
    return (
        bands.join(broadcast(patterns_df), "template")
        .filter("votes >= min_votes")
        .withColumn("first_word", greatest("head_diagonal", "nearby_from"))
        .withColumn(
            "span_words", expr("greatest(tail_diagonal + size(words) - first_word, 0)")
        )
        .withColumn(
            "span", expr("slice(nearby, first_word - nearby_from + 1, span_words)")
        )
        .withColumn(
            "distance", levenshtein(encode_words("span"), encode_words("words"))
        )
        .filter("distance <= edits")
        .selectExpr("row", match)
    )


def _compile_patterns(
    templates: Sequence[Template], min_score: float
) -> list[_Pattern]:
    """Compile each template with the largest k that guarantees a hit, given that an edit breaks at most k k-grams."""
    word_lists = [
        template.wording.translate(str.maketrans(*_NORMALIZATION_MAP)).split(" ")
        for template in templates
    ]
    word_lists = [[word for word in words if word] for words in word_lists]
    if (
        not word_lists
        or not all(word_lists)
        or sum(map(len, word_lists)) > MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"there must be templates, each with a word and all with at most {MAX_TEMPLATE_WORDS}"
        )
    if not 0 < min_score <= 1:
        raise ValueError("min_score must be above 0 and at most 1")
    patterns = []
    for index, (template, words) in enumerate(zip(templates, word_lists)):
        max_edits = len(words) - math.ceil(round(len(words) * min_score, 9))
        min_votes_by_width = {
            width: len(words) - width + 1 - width * max_edits for width in _GRAM_WIDTHS
        }
        width = max(
            width for width, min_votes in min_votes_by_width.items() if min_votes > 0
        )
        patterns.append(
            _Pattern(
                index,
                template.label,
                " ".join(words),
                max_edits,
                width,
                min_votes_by_width[width],
            )
        )
    return patterns


def _patterns_to_dataframe(spark: SparkSession, patterns: list[_Pattern]) -> DataFrame:
    """Build the patterns DataFrame from literals, since `createDataFrame` would need Python on the executors."""
    columns = [
        lit(list(values)).alias(name)
        for name, values in zip(_Pattern._fields, zip(*patterns))
    ]
    patterns_df = (
        spark.range(1, numPartitions=1)
        .select(inline(arrays_zip(*columns)))
        .toDF(*_Pattern._fields)
    )
    return patterns_df.withColumn("words", split("wording", " ")).drop("wording")
