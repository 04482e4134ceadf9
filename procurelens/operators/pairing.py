"""One-to-one matching of open invoices to open filings from the same supplier, by amount and date.

The result is equivalent to greedy matching: sort candidate pairs by (amount gap, day gap, invoice id,
invoice number) and accept each pair whose two sides are still unmatched. Candidate pairs are never
enumerated, since many invoices with the same amount would make their number quadratic. Instead, items on
one side with the same supplier, amount and day form a *cell*, a queue sorted by id, and only cells are compared.

Items are matched in independent *blocks* (the `lot` column) that no candidate pair spans. The initial blocking
key is the supplier. Small blocks are split wherever the amount or day gap exceeds the tolerance; blocks with one
invoice and one filing are then matched natively in Spark, and only those with multiple candidates go through
Python. Large blocks are split into the connected components of their cells. Components that are still too large
are reduced by a distributed pass that accepts the pairs no higher-priority candidate can displace, and are then
split again.
"""

from __future__ import annotations

import heapq
import logging
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import count, groupby, islice, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    lag,
    lead,
    least,
    lit,
    md5,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from procurelens.operators.filings import OpenItems
from procurelens.operators.keyed import join_dimension, union_by_name
from procurelens.operators.linkage import connected_components
from procurelens.operators.ordering import add_row_number
from procurelens.sources.checkpoints import materialize, materialize_as_parquet

log = logging.getLogger(__name__)

_CELL_KEY = ("lot", "is_invoice", "paise", "day")
_PAIR_SCHEMA = pa.schema(
    {
        "invoice_id": pa.string(),
        "invoice_number": pa.string(),
        "vendor_id": pa.string(),
        "paise_gap": pa.int64(),
        "day_gap": pa.int64(),
    }
)
_PAIRS_PER_BATCH = 10_000
# For tied chains with up to this many cells, a task takes two items per cell even if that exceeds `max_task_items`.
_MAX_CHAIN_CELLS = 50_000
_TASK_COLUMNS = (*_CELL_KEY, "id", "vendor_id", "is_cut", "only_gaps")


class _MatchTolerance(NamedTuple):
    """Maximum amount and day gaps allowed for a candidate pair."""

    paise: int
    day: int


def pair_open_items(
    items: OpenItems,
    max_amount_gap: float = 1,
    max_day_gap: int = 7,
    max_task_items: int = 100_000,
) -> DataFrame:
    """Return matched pairs with their `amount_gap` and `day_gap`. `max_task_items` does not affect the result."""
    reach = _MatchTolerance(round(max_amount_gap * 100), max_day_gap)
    key_exprs = (
        "gstin AS lot",
        "bigint(gst_amount * 100) AS paise",
        "bigint(unix_date(invoice_date)) AS day",
    )
    unmatched = union_by_name(
        items.invoices.selectExpr(
            *key_exprs, "true AS is_invoice", "invoice_id AS id", "vendor_id"
        ),
        items.filings.selectExpr(
            *key_exprs, "false AS is_invoice", "invoice_number AS id"
        ),
    ).dropna(subset=["lot", "paise", "day"])

    pair_dfs = []
    for pass_number in count(1):
        block_stats = unmatched.groupBy("lot").agg(
            (F.count("*") > max_task_items).alias("is_large"),
            expr("any(is_invoice) AND any(NOT is_invoice)").alias("has_both"),
        )
        unmatched = materialize_as_parquet(
            join_dimension(
                unmatched,
                block_stats.where("has_both").drop("has_both"),
                "lot",
                how="inner",
            )
        )
        pair_dfs.append(_pair_small_blocks(unmatched.where("NOT is_large"), reach))
        unmatched = unmatched.where("is_large").drop("is_large")
        if unmatched.isEmpty():
            break
        if pass_number > 1:
            pairs, unmatched = _run_pairing_pass(unmatched, reach, max_task_items)
            pair_dfs.append(pairs)
        unmatched = _split_into_components(unmatched, reach)
    log.info("paired open items in %d passes", pass_number)
    return union_by_name(*pair_dfs).selectExpr(
        "invoice_id",
        "invoice_number",
        "vendor_id",
        "paise_gap * 0.01 AS amount_gap",
        "int(day_gap) AS day_gap",
    )


def _pair_small_blocks(items: DataFrame, reach: _MatchTolerance) -> DataFrame:
    """Split blocks at gaps that exceed the tolerance, by amount and then by day, and match each sub-block."""
    partition_cols = ["lot"]
    for axis, max_gap in reach._asdict().items():
        axis_window = Window.partitionBy(*partition_cols).orderBy(axis)
        items = items.withColumn(
            "is_apart", col(axis) - lag(axis).over(axis_window) > max_gap
        )
        partition_cols.append(f"{axis}_piece")
        items = items.withColumn(
            partition_cols[-1], count_if("is_apart").over(axis_window)
        )
    block_window = Window.partitionBy(*partition_cols)
    is_filing = ~col("is_invoice")
    items = items.withColumns(
        {
            "candidates": count_if("is_invoice").over(block_window)
            * count_if(is_filing).over(block_window),
            "filed": F.max(when(is_filing, struct("id", "paise", "day"))).over(
                block_window
            ),
        }
    )
    gap_exprs = (
        "abs(paise - filed.paise) AS paise_gap",
        "abs(day - filed.day) AS day_gap",
    )
    unambiguous_pairs = (
        items.where("candidates = 1 AND is_invoice")
        .selectExpr(
            "id AS invoice_id", "filed.id AS invoice_number", "vendor_id", *gap_exprs
        )
        .where(col("paise_gap") <= reach.paise)
    )
    task_cols = {
        "lot": concat_ws(" ", *partition_cols),
        "is_cut": lit(False),
        "only_gaps": lit(None),
    }
    ambiguous_items = items.where("candidates > 1").withColumns(task_cols)
    return union_by_name(unambiguous_pairs, _pair_in_tasks(ambiguous_items, reach))


def _split_into_components(items: DataFrame, reach: _MatchTolerance) -> DataFrame:
    """Reassign items so that each connected component of cells is its own block."""
    return _assign_component_ids(
        items.withColumn("cell", struct(*_CELL_KEY)),
        _build_candidate_links(items, reach),
    ).select(*items.columns)


def _assign_component_ids(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Set each row's `lot` to the id of the connected component that contains its `cell`."""
    vertex_ids = _hash_cell("cell"), _hash_cell("partner")
    edges = links.where("cell.is_invoice").select(
        greatest(*vertex_ids).alias("high"), least(*vertex_ids).alias("low")
    )
    labeled = join_dimension(
        rows.withColumn("high", _hash_cell("cell")), connected_components(edges), "high"
    )
    return labeled.withColumn("lot", coalesce("low", "high")).drop("high", "low")


def _hash_cell(cell: Column | str) -> Column:
    return md5(to_json(cell))


def _pair_in_tasks(items: DataFrame, reach: _MatchTolerance) -> DataFrame:
    """Greedily match each block in a single task, using a heap of each invoice cell's best candidate.

    An `is_cut` item is a sentinel for the truncated remainder of its queue; matching in the block stops when
    it is reached. An invoice with `only_gaps` set is restricted to candidates with exactly those gaps.
    Most blocks have only a few items, so they are streamed through Python in shared Arrow batches.
    """
    paise_bin_size = reach.paise + 1
    day_bin_size = reach.day + 1

    def pair_block(sorted_items: Iterable[dict]) -> Iterator[tuple]:
        invoices = defaultdict(deque)
        filing_grid = defaultdict(lambda: defaultdict(deque))
        for item in sorted_items:
            paise, day = item["paise"], item["day"]
            cells = (
                invoices
                if item["is_invoice"]
                else filing_grid[paise // paise_bin_size, day // day_bin_size]
            )
            cells[paise, day].append(item)

        def push_best_candidate(paise: int, day: int) -> None:
            candidates = [
                (
                    abs(paise - filing_cell[0]),
                    abs(day - filing_cell[1]),
                    invoices[paise, day][0]["id"],
                    filings[0]["id"],
                    filings,
                )
                for paise_offset, day_offset in product((-1, 0, 1), repeat=2)
                for filing_cell, filings in filing_grid.get(
                    (
                        paise // paise_bin_size + paise_offset,
                        day // day_bin_size + day_offset,
                    ),
                    {},
                ).items()
                if filings
                and abs(paise - filing_cell[0]) < paise_bin_size
                and abs(day - filing_cell[1]) < day_bin_size
            ]
            if required_gaps := invoices[paise, day][0]["only_gaps"]:
                candidates = [
                    candidate
                    for candidate in candidates
                    if candidate[:2] == tuple(required_gaps.values())
                ]
            if candidates:
                heapq.heappush(heap, (*min(candidates), (paise, day)))

        heap = []
        for cell in invoices:
            push_best_candidate(*cell)
        while heap:
            paise_gap, day_gap, invoice_id, invoice_number, filings, cell = (
                heapq.heappop(heap)
            )
            if filings and filings[0]["id"] == invoice_number:
                invoice = invoices[cell].popleft()
                filing = filings.popleft()
                if invoice["is_cut"] or filing["is_cut"]:
                    break
                yield invoice_id, invoice_number, invoice[
                    "vendor_id"
                ], paise_gap, day_gap
            if invoices[cell]:
                push_best_candidate(*cell)

    def pair_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = groupby(
            (item for batch in batches for item in batch.to_pylist()),
            lambda item: item["lot"],
        )
        pairs = (pair for _, block in blocks for pair in pair_block(block))
        while chunk := list(islice(pairs, _PAIRS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_PAIR_SCHEMA)

    partitioned = items.select(*_TASK_COLUMNS).repartition("lot")
    return partitioned.sortWithinPartitions("lot", "id").mapInArrow(
        pair_partition, from_arrow_schema(_PAIR_SCHEMA)
    )


def _run_pairing_pass(
    items: DataFrame, reach: _MatchTolerance, max_task_items: int
) -> tuple[DataFrame, DataFrame]:
    """Run one pass over large blocks and return the confirmed pairs and the items that may still be matched.

    Cells that are mutual best matches are paired by joining their queues on position. The join stalls
    where ids interleave across tied cells, so the longest queue prefixes that fit in one task are also
    matched there: per block if it has few cells, otherwise per tied chain. Items whose queue position
    exceeds the total item count of their partner cells can never match and are dropped.
    """
    links = materialize_as_parquet(_build_candidate_links(items, reach))
    cells = materialize(_select_best_partners(links))
    depths = cells.groupBy("lot").agg(
        floor(max_task_items / F.count("*")).alias("depth")
    )
    cells = join_dimension(cells, depths, "lot")
    ranked_items = add_row_number(
        join_dimension(items, cells, *_CELL_KEY, how="inner"),
        "turn",
        ["id"],
        within=_CELL_KEY,
    )
    ranked_items = materialize(ranked_items.where("turn <= partner_items"))

    mutual_items = ranked_items.where(
        "is_mutual AND (rival_head IS NULL OR id < rival_head)"
    )
    filings = mutual_items.where("NOT is_invoice").selectExpr(
        "partner.*", "turn", "id AS invoice_number"
    )
    mutual_pairs = mutual_items.join(filings, [*_CELL_KEY, "turn"]).selectExpr(
        "id AS invoice_id", "invoice_number", "vendor_id", "gaps.*"
    )
    queue_prefixes = ranked_items.where("turn <= depth AND depth > 1").withColumn(
        "is_cut", expr("turn = depth")
    )
    oversized_block_links = join_dimension(
        links.select("*", "cell.lot"),
        depths.where("depth <= 1"),
        "lot",
        how="left_semi",
    )
    chains = _extract_tied_chains(oversized_block_links, ranked_items, max_task_items)
    pairs = materialize(
        union_by_name(
            mutual_pairs, _pair_in_tasks(union_by_name(queue_prefixes, chains), reach)
        ).distinct()
    )

    matched_ids = pairs.selectExpr(
        "stack(2, true, invoice_id, false, invoice_number) AS (is_invoice, id)"
    )
    return pairs, ranked_items.select(*items.columns).join(
        matched_ids, ["is_invoice", "id"], "left_anti"
    )


def _extract_tied_chains(
    links: DataFrame, ranked_items: DataFrame, max_task_items: int
) -> DataFrame:
    """Return the queue prefixes of each chain of mutually nearest cells (ties included) as a separate block.

    No candidate with smaller gaps involves a chain's cells, so candidates with its gaps can be resolved now.
    A neighbour with a closer partner may already be matched by then, so it is included as an `is_cut` sentinel.
    """
    nearest_links = links.withColumn(
        "only_gaps", F.min("gaps").over(Window.partitionBy("cell"))
    ).where("gaps = only_gaps")
    reverse_links = nearest_links.selectExpr(
        "partner AS cell", "cell AS partner", "true AS is_returned"
    )
    nearest_links = materialize_as_parquet(
        nearest_links.join(reverse_links, ["cell", "partner"], "left")
    )
    mutual_links = nearest_links.where("is_returned")
    chain_cells = materialize_as_parquet(
        _assign_component_ids(
            mutual_links.select("cell", "only_gaps").distinct(), mutual_links
        )
    )
    chain_sizes = (
        chain_cells.groupBy("lot").count().where(col("count") <= _MAX_CHAIN_CELLS)
    )
    chain_cells = join_dimension(
        chain_cells,
        chain_sizes.selectExpr(
            "lot", f"greatest({max_task_items} div count, 2) AS depth"
        ),
        "lot",
    )

    chain_items = join_dimension(
        ranked_items.select(
            _hash_cell(struct(*_CELL_KEY)).alias("name"),
            *_CELL_KEY[1:],
            "id",
            "vendor_id",
            "turn",
        ),
        chain_cells.withColumn("name", _hash_cell("cell")),
        "name",
        how="inner",
    )
    neighbours = (
        nearest_links.where("is_returned IS NULL")
        .select("cell", "partner", "partner_head")
        .join(chain_cells, "cell")
    )
    partner_key_cols = (f"partner.{name}" for name in _CELL_KEY[1:])
    return union_by_name(
        chain_items.where("turn <= depth").withColumn("is_cut", expr("turn = depth")),
        neighbours.dropna().selectExpr(
            "lot",
            *partner_key_cols,
            "partner_head AS id",
            "true AS is_cut",
            "only_gaps",
        ),
    ).select(*_TASK_COLUMNS)


def _select_best_partners(links: DataFrame) -> DataFrame:
    """Return each linked cell's best match (`partner`, `gaps`) and its partners' total size (`partner_items`).

    If the match `is_mutual`, the partner is paired with this cell's items whose ids are below `rival_head`:
    the lowest id in any other cell equally close to the partner, or null if there is no tie.
    """
    cell_window = Window.partitionBy("cell")
    rank_window = cell_window.orderBy("gaps", "partner_head")
    is_tied = lead("gaps").over(rank_window) == col("gaps")
    ranking_cols = {
        "choice": row_number().over(rank_window),
        "tied_head": when(is_tied, lead("partner_head").over(rank_window)),
        "partner_items": F.sum("partner_size").over(cell_window),
    }
    best_links = links.withColumns(ranking_cols).where("choice = 1")
    reverse_links = best_links.selectExpr(
        "partner AS cell",
        "cell AS partner",
        "tied_head AS rival_head",
        "true AS is_mutual",
    )
    return best_links.join(reverse_links, ["cell", "partner"], "left").select(
        "cell.*", "partner", "gaps", "partner_items", "is_mutual", "rival_head"
    )


def _build_candidate_links(items: DataFrame, reach: _MatchTolerance) -> DataFrame:
    """Link invoice and filing cells within tolerance, in both directions, with the partner's lowest id and size.

    The range join is binned by the tolerance, so each cell is compared with a bounded number of others.
    """
    cells = items.groupBy(*_CELL_KEY).agg(
        struct(F.min("id").alias("head"), F.count("*").alias("size")).alias("queue")
    )
    cells = cells.select("lot", struct(*_CELL_KEY).alias("cell"), "queue")
    invoice_cells = cells.where("cell.is_invoice").toDF("lot", "booked", "invoices")
    filing_cells = cells.where("NOT cell.is_invoice").toDF("lot", "filed", "filings")
    for axis, max_gap in reach._asdict().items():
        bin_size = 2 * max_gap + 1
        bins_expr = f"sequence((booked.{axis} - {max_gap}) div {bin_size}, (booked.{axis} + {max_gap}) div {bin_size})"
        invoice_cells = invoice_cells.withColumn(axis, explode(expr(bins_expr)))
        filing_cells = filing_cells.withColumn(
            axis, expr(f"filed.{axis} div {bin_size}")
        )
    gaps_expr = "struct(abs(booked.paise - filed.paise) AS paise_gap, abs(booked.day - filed.day) AS day_gap)"
    bidirectional_expr = """stack(2, booked, filed, filings.head, filings.size, filed, booked, invoices.head, invoices.size)
                   AS (cell, partner, partner_head, partner_size)"""
    return (
        invoice_cells.join(filing_cells, ["lot", "paise", "day"])
        .withColumn("gaps", expr(gaps_expr))
        .where(
            (col("gaps.paise_gap") <= reach.paise) & (col("gaps.day_gap") <= reach.day)
        )
        .selectExpr(bidirectional_expr, "gaps")
    )
