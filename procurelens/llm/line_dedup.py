"""Deduplicate runs of lines with a suffix array, keeping the first occurrence and using only Spark SQL functions.

Every line that occurs more than once gets an id. Unique lines cannot be part of a duplicate run, so each document
reduces to a few *segments* of ids. Only the first of any identical segments is indexed, since the rest are exact
duplicates. This removes boilerplate and duplicate documents, however frequent, before suffix sorting.

In the suffix array of the segments, the occurrences of an n-line run form an interval of adjacent suffixes whose
longest common prefix (LCP) is at least n. All but the earliest in each interval are removed, and overlapping
duplicates are merged into maximal repeated runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    flatten,
    lit,
    md5,
    monotonically_increasing_id,
    posexplode,
    row_number,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from procurelens.llm.documents import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    key_columns,
    key_order,
    join_results,
)
from procurelens.llm.suffix_arrays import build_suffix_array
from procurelens.operators.keyed import join_null_safe, keep_first, union_by_name
from procurelens.operators.ordering import add_running_totals
from procurelens.sources.checkpoints import materialize_as_parquet

# Punctuation-only runs, such as `}`, need this many characters to be removed independently of the surrounding lines.
_PUNCTUATION_CHARS = 50


def remove_repeated_lines(
    docs: DataFrame,
    min_lines: int = 1,
    min_chars: int | None = None,
    runs_column: str | None = None,
) -> DataFrame:
    """Remove from `text` each run of lines that occurs earlier in the input, preserving all rows and columns.

    A run of at least `min_lines` lines qualifies at any length if it contains a letter or digit. Punctuation-only
    runs need 50 characters, so a line such as `}` is removed only as part of a longer duplicate. If `min_chars` is
    set, it applies to every run instead, which also preserves short source code lines such as `else:`.

    Lines are split on line feeds and compared with surrounding whitespace trimmed.
    Blank lines neither count towards nor break a run, and are removed only between two removed lines. Occurrences
    are ordered by document id (nulls last), then by a hash for texts sharing an id, then by position in the text.

    Duplicate rows are treated as one document and get the same text. Null text stays null, a fully duplicated text
    keeps only its leading and trailing blank lines, and empty input yields empty output. If `runs_column` is set,
    that column lists the removed runs with their zero-based `first_line` and `last_line`.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    alnum_length_floor = _PUNCTUATION_CHARS if min_chars is None else 0
    min_chars = _PUNCTUATION_CHARS if min_chars is None else min_chars
    segments = materialize_as_parquet(
        _find_repeated_segments(docs, alnum_length_floor)
        .filter(
            f"size(symbols) >= {min_lines} AND element_at(chars_before, -1) - chars_before[0] >= {min_chars}"
        )
        .withColumn("sequence", monotonically_increasing_id())
    )
    unique_segments = materialize_as_parquet(
        keep_first(segments, ["symbols"], [*key_order(), col("lines")[0]])
    )
    duplicate_segments = segments.join(
        unique_segments, "sequence", "left_anti"
    ).selectExpr(
        *DOCUMENT_KEY,
        "place",
        "size(lines) AS depth",
        "lines[0] AS first_line",
        "element_at(lines, -1) AS last_line",
    )
    duplicate_runs = _find_duplicate_runs(
        _find_minimal_runs(unique_segments, min_lines, min_chars),
        build_suffix_array(unique_segments),
    )

    docs_with_runs = join_results(
        docs, _merge_overlapping_runs(union_by_name(duplicate_segments, duplicate_runs))
    )
    row = col("row").withField("text", _remove_runs(col("row.text"), col("runs")))
    if runs_column:
        row = row.withField(runs_column, coalesce("runs", array()))
    return docs_with_runs.select(row.alias("row")).select("row.*")


def _find_repeated_segments(docs: DataFrame, alnum_length_floor: int) -> DataFrame:
    """Find maximal segments of repeated lines, with their ids (`symbols`), line numbers and cumulative lengths.

    `place` is an offset in non-blank lines. A line with a letter or digit counts as at least `alnum_length_floor`.
    """

    def effective_length(line: Column) -> Column:
        is_short_alnum = (F.length(line) < alnum_length_floor) & line.rlike(
            r"[\p{L}\p{N}]"
        )
        return when(is_short_alnum, alnum_length_floor).otherwise(F.length(line))

    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(WHITE_SPACE)))
    line_structs = transform(
        trimmed,
        lambda line, index: struct(
            index.alias("line"),
            effective_length(line).alias("chars"),
            unhex(md5(line)).alias("digest"),
        ),
    )
    hashed_docs = docs.select(
        *key_columns(),
        F.filter(line_structs, lambda line: line["chars"] > 0).alias("lines"),
    )
    lines = (
        materialize_as_parquet(keep_first(hashed_docs, DOCUMENT_KEY, DOCUMENT_KEY))
        .select(*DOCUMENT_KEY, posexplode("lines").alias("place", "described"))
        .select(*DOCUMENT_KEY, "place", "described.*")
    )
    duplicate_digests = lines.groupBy("digest").count().filter("count > 1")
    line_ids = materialize_as_parquet(
        duplicate_digests.select(
            "digest", monotonically_increasing_id().alias("symbol")
        )
    )

    doc_window = (
        Window.partitionBy(*DOCUMENT_KEY)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        join_null_safe(lines, line_ids, ["digest"], "inner")
        .withColumn("stretch", col("place") - row_number().over(doc_window))
        .withColumn("chars_through", F.sum("chars").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "stretch")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, line, symbol, chars, chars_through))) AS members"
            )
        )
        .selectExpr(
            *DOCUMENT_KEY,
            "members[0].place AS place",
            "members.symbol AS symbols",
            "members.line AS lines",
            "concat(array(members[0].chars_through - members[0].chars), members.chars_through) AS chars_before",
        )
    )


def _find_minimal_runs(
    segments: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Find runs that meet the thresholds but would not without their first line, or without their last.

    Each qualifying run is covered by its minimal runs, and there are at most two per line. `depth` is the line count.
    """

    def meets_thresholds(start: str, length: str) -> str:
        char_count = f"chars_before[{start} + {length}] - chars_before[{start}]"
        return f"({length} >= {min_lines} AND {char_count} >= {min_chars})"

    lengths = f"sequence(1, least(size(lines) - position, {max(min_lines, min_chars)}))"
    is_reducible = f"{meets_thresholds('position', 'n - 1')} AND {meets_thresholds('position + 1', 'n - 1')}"
    is_minimal = f"{meets_thresholds('position', 'n')} AND NOT ({is_reducible})"
    run = (
        "struct(position, n AS depth, first_line, lines[position + n - 1] AS last_line)"
    )
    runs = f"transform(lines, (first_line, position) -> transform(filter({lengths}, n -> {is_minimal}), n -> {run}))"
    return segments.selectExpr(
        *DOCUMENT_KEY, "sequence", "place", f"inline(flatten({runs}))"
    )


def _find_duplicate_runs(runs: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Return all runs except the earliest in each LCP interval of the suffix array.

    Minimality depends only on a run's lines, so every suffix in an interval has a minimal run of that depth.
    """
    runs = materialize_as_parquet(runs.join(suffixes, ["sequence", "position"]))
    starts_interval = {"interval": expr("int(lcp < depth)")}
    intervals = add_running_totals(
        runs,
        starts_interval,
        ["rank"],
        within=["depth"],
        slice_by=shiftright("rank", 14),
    )
    first_occurrences = keep_first(
        intervals, ["depth", "interval"], [*key_order(), "first_line"]
    )
    duplicates = runs.join(first_occurrences, ["rank", "depth"], "left_anti")
    return duplicates.selectExpr(
        *DOCUMENT_KEY, "place + position AS place", "depth", "first_line", "last_line"
    )


def _merge_overlapping_runs(duplicates: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent runs into a sorted `runs` array per document."""
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("place", "depth")
    prev_max_end = F.max(col("place") + col("depth")).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        duplicates.withColumn("is_apart", col("place") > prev_max_end)
        .withColumn("run", count_if("is_apart").over(doc_window))
        .groupBy(*DOCUMENT_KEY, "run")
        .agg(
            expr(
                "struct(min(first_line) AS first_line, max(last_line) AS last_line) AS lines"
            )
        )
        .groupBy(*DOCUMENT_KEY)
        .agg(sort_array(collect_list("lines")).alias("runs"))
    )


def _remove_runs(text: Column, runs: Column) -> Column:
    def drop_run_lines(lines: Column) -> Column:
        run_ends = concat(array(lit(-1)), runs["last_line"])
        run_starts = concat(runs["first_line"], array(size(lines)))
        return flatten(
            zip_with(
                run_ends,
                run_starts,
                lambda end, start: F.slice(lines, end + 2, start - end - 1),
            )
        )

    # Bind the lines to a lambda variable so the text is split once rather than once per run.
    remaining_lines = transform(array(split(text, "\n")), drop_run_lines)[0]
    return when(runs.isNull(), text).otherwise(array_join(remaining_lines, "\n"))
