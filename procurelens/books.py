"""One buyer's books: the four clean tables and those derived from them, as DataFrames."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from procurelens.operators import cleaning, flags, reconciliation, scoring
from procurelens.operators.spend import spend_measure, compute_vendor_spend
from procurelens.policy import DEFAULT_POLICY, YEAR_END, Policy
from procurelens.sources import feeds, tables
from procurelens.sources.checkpoints import materialize
from procurelens.sources.exports import read_export
from procurelens.sources.policies import read_policy
from procurelens.sources.store import AS_OF, TableStore


class Books:
    """Books computed from a folder of raw exports. Each DataFrame is built lazily on first access.

    `scores`, `itc_summary`, `spend`, `billed` and `delivered` each aggregate a feed by vendor. Call `shared`
    first to compute several of them with a single scan of each feed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        as_of: date = YEAR_END,
        policy: Policy = DEFAULT_POLICY,
    ):
        self.spark = spark
        self.folder = folder
        self.as_of = as_of
        self.policy = policy
        self._ledger: DataFrame | None = None

    def shared(self) -> Books:
        """Materialize the vendor master joined with all per-vendor aggregates to avoid rescanning the feeds."""
        if self._ledger is None:
            vendor_columns = (
                "vendor_id",
                "category",
                "state",
                *reconciliation.VENDOR_COLUMNS,
            )
            self._ledger = materialize(
                self.vendors.selectExpr(*vendor_columns, "true AS is_in_master")
                .join(self._vendor_totals, "vendor_id", "full")
                .join(
                    scoring.compute_delivery_dimensions(self.deliveries),
                    "vendor_id",
                    "full",
                )
            )
        return self

    @cached_property
    def vendors(self) -> DataFrame:
        """The cleaned vendor master."""
        return self._clean_table(feeds.VENDORS)

    @cached_property
    def invoices(self) -> DataFrame:
        """The cleaned purchase invoices."""
        return self._clean_table(feeds.INVOICES)

    @cached_property
    def gstr2a(self) -> DataFrame:
        """The cleaned supplier filings."""
        return self._clean_table(feeds.GSTR2A)

    @cached_property
    def deliveries(self) -> DataFrame:
        """The cleaned goods receipts."""
        return self._clean_table(feeds.DELIVERIES)

    @cached_property
    def dimensions(self) -> DataFrame:
        """Each vendor's four dimension scores, before defaults and rounding."""
        if self._ledger is not None:
            return self._ledger.filter("is_in_master").select(
                *scoring.VENDOR_LABELS, *scoring.DIMENSIONS
            )
        delivery_dimensions = scoring.compute_delivery_dimensions(self.deliveries)
        return scoring.join_vendor_dimensions(
            self.vendors, self._vendor_totals, delivery_dimensions
        )

    @cached_property
    def scores(self) -> DataFrame:
        """The scorecard without the rank column, avoiding the sort that ranking requires."""
        return scoring.add_score_and_tier(self.dimensions, self.policy)

    @cached_property
    def scorecard(self) -> DataFrame:
        """The score, tier and rank of every vendor."""
        return scoring.rank_vendors(self.scores)

    @cached_property
    def gst_recon(self) -> DataFrame:
        """All invoices reconciled against the supplier filings."""
        return reconciliation.reconcile(
            self.invoices, self._sorted_filings, self.vendors, self.policy
        )

    def recon_subtotals(self, *date_columns: str) -> DataFrame:
        """Return the cheapest-to-compute subtotals of `gst_recon` by vendor, status and month of `date_columns`."""
        inputs = (self.invoices, self._sorted_filings, self.vendors)
        return reconciliation.reconcile_subtotals(*inputs, date_columns, self.policy)

    @cached_property
    def itc_summary(self) -> DataFrame:
        """The input tax credit (ITC) claimed and at risk per vendor."""
        if self._ledger is not None:
            return reconciliation.itc_summary_from_totals(
                self._ledger.filter("invoice_count IS NOT NULL")
            )
        vendors = self.vendors.select("vendor_id", *reconciliation.VENDOR_COLUMNS)
        return reconciliation.itc_summary_from_totals(
            self._vendor_totals.join(vendors, "vendor_id", "left")
        )

    @cached_property
    def spend(self) -> DataFrame:
        """The total spend per vendor."""
        if self._ledger is not None:
            return self._ledger.select("vendor_id", "spend").dropna()
        return compute_vendor_spend(self.invoices)

    @cached_property
    def billed(self) -> DataFrame:
        """Per-invoice or per-vendor rows whose `total_amount` sums to the total invoiced amount."""
        return (
            self.invoices
            if self._ledger is None
            else self._ledger.selectExpr("spend AS total_amount")
        )

    @cached_property
    def delivered(self) -> DataFrame:
        """Per-delivery or per-vendor rows whose `delivery_count` and `on_time_count` sum to the overall counts."""
        if self._ledger is not None:
            return self._ledger.select("delivery_count", "on_time_count")
        return self.deliveries.selectExpr(
            "1 AS delivery_count", "int(on_time) AS on_time_count"
        )

    @cached_property
    def risk_flags(self) -> DataFrame:
        """The flags raised by all six risk rules."""
        vendors = self.shared()._ledger.filter("is_in_master")
        return flags.risk_flags(
            self.scores, vendors, self.itc_summary, self.spend, self.policy
        )

    @cached_property
    def _sorted_filings(self) -> DataFrame:
        # Deduplicated filings and invoices are co-partitioned and sorted, so a merge join adds no shuffle or sort.
        return self.gstr2a.hint("merge")

    @cached_property
    def _vendor_totals(self) -> DataFrame:
        return (
            reconciliation.with_filing(self.invoices, self._sorted_filings)
            .groupBy("vendor_id")
            .agg(
                *scoring.payment_measures(self.policy),
                *scoring.gst_measures(self.policy),
                *reconciliation.credit_measures(self.policy),
                spend_measure(),
            )
        )

    def _clean_table(self, feed: feeds.Feed) -> DataFrame:
        return cleaning.clean_feed(
            feed, read_export(self.spark, self.folder, feed), self.as_of, self.policy
        )


class RecomputedBooks(Books):
    """Books for a processed folder as of any date. Date-dependent values are recomputed from the stored tables."""

    @cached_property
    def invoices(self) -> DataFrame:
        return self._read(tables.INVOICES).withColumn(
            "is_overdue", cleaning.is_overdue(self.as_of)
        )

    @cached_property
    def gst_recon(self) -> DataFrame:
        return self._read(tables.GST_RECON)

    @cached_property
    def itc_summary(self) -> DataFrame:
        return self._read(tables.ITC_SUMMARY)

    def recon_subtotals(self, *date_columns: str) -> DataFrame:
        return self.gst_recon

    def _clean_table(self, feed: feeds.Feed) -> DataFrame:
        return self._read(tables.get_clean_table(feed))

    def _read(self, table: tables.Table) -> DataFrame:
        return TableStore(self.spark, self.folder).read(table)


class StoredBooks(RecomputedBooks):
    """Books for a processed folder at its stored as-of date, so scores and flags are also read from storage."""

    @cached_property
    def invoices(self) -> DataFrame:
        return self._read(tables.INVOICES)

    @cached_property
    def scores(self) -> DataFrame:
        return self.scorecard.drop("rank")

    @cached_property
    def scorecard(self) -> DataFrame:
        return self._read(tables.SCORECARD)

    @cached_property
    def risk_flags(self) -> DataFrame:
        return self._read(tables.RISK_FLAGS)

    def shared(self) -> Books:
        return self


def open_books(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    **policy_overrides: object,
) -> Books:
    """Open the books in a processed folder or a folder of raw exports, using the folder's policy.

    `as_of` defaults to the last job's as-of date for a processed folder and to `YEAR_END` for raw exports.
    `policy_overrides` replace individual policy fields. Stored tables still reflect the policy they were written with.
    """
    store = TableStore(spark, folder)
    policy = read_policy(spark, folder).amended(**policy_overrides)
    if not store.exists(tables.INVOICES):
        return Books(spark, folder, as_of or YEAR_END, policy)
    stored_as_of = store.noted(tables.INVOICES, AS_OF)
    if as_of is None or as_of.isoformat() == stored_as_of:
        return StoredBooks(
            spark,
            folder,
            date.fromisoformat(stored_as_of) if stored_as_of else YEAR_END,
            policy,
        )
    return RecomputedBooks(spark, folder, as_of, policy)
