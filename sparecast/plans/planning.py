"""Transform the input tables into the item-level tables shared by jobs and reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from sparecast.config import ClusterLabel, Settings
from sparecast.frames import run_concurrently, join_by_item
from sparecast.operators import (
    catalogue,
    demand,
    master,
    parameters,
    policy,
    purchasing,
    sales,
)
from sparecast.operators.behaviour import BEHAVIOUR_CLASSES, with_behaviour_classes
from sparecast.operators.cluster_model import fit_cluster_model
from sparecast.operators.demand_types import resolve_cluster_labels
from sparecast.operators.eligibility import with_eligibility
from sparecast.operators.features import with_demand_features
from sparecast.operators.labels import with_cluster_labels
from sparecast.operators.ledger import (
    PURCHASES,
    SALES,
    TradeDocTypes,
    build_signed_ledger,
)
from sparecast.periods import Calendar
from sparecast.scratch import materialize
from sparecast.sources.buckets import BucketedTable, Bucketing
from sparecast.sources.erp import ErpSource


@dataclass(frozen=True)
class Planning:
    """Builds the planning tables for one run date. All are lazily evaluated unless documented otherwise.

    Document lines are by far the largest input, so each table aggregates them to one row per item
    before any other join, and runs only the scans that its own columns require.
    """

    erp: ErpSource
    settings: Settings

    @property
    def calendar(self) -> Calendar:
        return self.settings.calendar

    @cached_property
    def documents(self) -> DataFrame:
        return self.erp.table("erp_documents")

    @cached_property
    def lines(self) -> DataFrame:
        return self.erp.table("erp_lines")

    def ledger(
        self, doc_types: TradeDocTypes = SALES, start: date | None = None
    ) -> DataFrame:
        """Return the signed ledger since `start`, which defaults to the start of history."""
        start = start or self.calendar.history_start
        return build_signed_ledger(
            self.documents, self.lines, doc_types, start, self.calendar.run_date
        )

    def recent_ledger(self, doc_types: TradeDocTypes = SALES) -> DataFrame:
        """Return the signed ledger for the full last 24 months, even if history starts later."""
        return self.ledger(doc_types, self.calendar.window_start)

    def ordered(self) -> DataFrame:
        return purchasing.ordered(self.documents, self.lines)

    def deliveries(self, purchase_orders: DataFrame | None = None) -> DataFrame:
        """Return the receipt lines of the last 24 months, with the lead time from order to receipt in `days`."""
        order_lines = purchasing.select_order_lines(
            self.ordered() if purchase_orders is None else purchase_orders
        )
        return purchasing.deliveries(self.recent_receipts(), order_lines)

    def recent_receipts(self) -> DataFrame:
        return purchasing.get_receipt_lines(
            self.documents, self.lines, *self.calendar.window
        )

    def lead_times(self, purchase_orders: DataFrame | None = None) -> DataFrame:
        return purchasing.lead_times(self.deliveries(purchase_orders))

    def order_sizes(self) -> DataFrame:
        return purchasing.compute_mean_order_sizes(
            self.ordered(), *self.calendar.window
        )

    def branded_articles(self) -> DataFrame:
        """Return all catalogue articles with their `brand`, which is null if unknown."""
        return self.erp.table("articles").join(
            self.erp.table("brands"), "brand_id", "left"
        )

    def with_history(self, items: DataFrame, count_invoices: bool = False) -> DataFrame:
        """Add the demand `series` and `units_24m` to `items` (see `demand.build_demand_history`).

        Setting `count_invoices` computes `sales_buckets` eagerly.
        """
        ledger = self.ledger(start=self.calendar.first_day)
        item_bucketing = self.sales_buckets() if count_invoices else None
        return demand.build_demand_history(
            items, ledger, self.calendar, count_invoices, item_bucketing
        )

    def catalogue_history(self) -> DataFrame:
        """Return every article with its demand `series`."""
        return self.with_history(self.erp.table("articles"))

    def catalogue_features(self) -> DataFrame:
        """Return every article with its demand features."""
        self.calendar.require_full_window()
        return with_demand_features(self.catalogue_history())

    def planned_items(self) -> DataFrame:
        return catalogue.planned_items(
            self.erp.table("articles"),
            self.erp.table("brands"),
            parameters.get_stocked_brands(self.erp.table("brand_params")),
            self.erp.table("warehouse_stock"),
            self.settings.scope,
        )

    def planned_sales(self) -> DataFrame:
        """Return the planned items with `units_24m`, which is null for items with no sales."""
        return join_by_item(
            self.planned_items(), sales.sum_units_sold(self.recent_ledger())
        )

    def planned_history(self, metrics: Sequence[str] = ()) -> DataFrame:
        """Return the planned items with `series` and `units_24m`.

        `net_invoices` and `customers` each need an extra aggregation, so they are added only if listed in `metrics`.
        """
        self.calendar.require_full_window()
        history = self.with_history(
            self.planned_items(), count_invoices="net_invoices" in metrics
        )
        if "customers" not in metrics:
            return history
        customer_counts = sales.count_distinct_customers(
            self.recent_ledger(), self.sales_buckets()
        )
        return join_by_item(history, customer_counts).fillna({"customers": 0})

    def with_buying_terms(self, items: DataFrame) -> DataFrame:
        """Add `lead_days` and `target_months`, which the stock policy requires in addition to stock and sales."""
        items_with_targets = parameters.with_coverage_targets(
            items, self.erp.table("brand_params")
        )
        return join_by_item(
            items_with_targets, self.lead_times().select("item_id", "lead_days")
        )

    def stock_advice(self) -> DataFrame:
        """Return the planned items with their reorder point, purchase decision and supply risk."""
        return policy.with_advice(
            self.with_buying_terms(self.planned_sales()), self.settings.policy
        )

    def item_master(self) -> DataFrame:
        """Build the item master with demand `series`. Sales and supply facts are computed eagerly and concurrently."""
        sales_facts, supply_facts = run_concurrently(
            self.erp.spark, [self._sales_facts, self._supply_facts]
        )
        items = master.item_master(
            supply_facts, sales_facts, self.erp.table("sellers"), self.calendar.months
        )
        return items.select("*", *demand.year_columns(self.calendar.months))

    def sales_buckets(self) -> Bucketing:
        """Return the bucketing of sales lines by item. The first call counts the lines to bound the bucket size."""
        return self._sales_buckets

    @cached_property
    def _sales_buckets(self) -> Bucketing:
        return Bucketing.of(self.lines.where(col("doc_type").isin(*SALES)), "item_id")

    def sales_by_item(self) -> BucketedTable:
        """Eagerly write the document totals of all sales, with seller and customer, bucketed by item."""
        return self.sales_buckets().store(
            self.ledger(start=self.calendar.first_day),
            spread_by="doc_id",
            reduce=lambda lines, salt_col: sales.compute_document_totals(
                lines, salt_col, *sales.SELLER_KEY, *sales.CUSTOMER_KEY
            ),
        )

    def _sales_facts(self) -> DataFrame:
        return self.sales_by_item().per_key(
            lambda totals: master.build_sales_facts(totals, self.calendar)
        )

    def _supply_facts(self) -> DataFrame:
        purchase_orders = materialize(self.ordered())
        facts = master.build_supply_facts(
            catalogue.with_group_names(
                self.planned_items(), self.erp.table("article_groups")
            ),
            prices=catalogue.pivot_prices(
                self.erp.table("list_prices"), self.settings.scope.price_lists
            ),
            purchases=purchasing.compute_purchase_metrics(
                self.recent_ledger(PURCHASES)
            ),
            lead_times=self.lead_times(purchase_orders),
            order_sizes=purchasing.compute_mean_order_sizes(
                purchase_orders, *self.calendar.window
            ),
        )
        return materialize(facts)

    def eligibility(self, metrics: Sequence[str] = ()) -> DataFrame:
        """Return `planned_history` with the `eligible` and `reason` columns."""
        return with_eligibility(
            self.planned_history(metrics), self.settings.eligibility
        )

    def forecastable(self, metrics: Sequence[str] = ()) -> DataFrame:
        return self.eligibility(metrics).where("eligible")

    def identified_forecastable(self, metrics: Sequence[str] = ()) -> DataFrame:
        """Return the `forecastable` items with `group_name`, the only attribute not stored in the catalogue."""
        return catalogue.with_group_names(
            self.forecastable(metrics), self.erp.table("article_groups")
        )

    def forecastable_features(self, columns: Sequence[str]) -> DataFrame:
        """Materialize the requested demand features, behaviour classes or other columns for the eligible items."""
        class_cols = [name for name in columns if name in BEHAVIOUR_CLASSES]
        features_df = with_behaviour_classes(
            with_demand_features(self.forecastable(columns)), class_cols
        )
        return materialize(features_df.select("item_id", *columns))

    def clustered_items(
        self, columns: Sequence[str]
    ) -> tuple[DataFrame, tuple[ClusterLabel, ...]]:
        """Eagerly cluster the eligible items. Return the labelled items with unscaled `columns`, and the labels."""
        options = self.settings.clustering
        unscaled_cols = list(dict.fromkeys([*columns, "series"]))
        items = self.forecastable_features(
            list(dict.fromkeys([*options.features, *unscaled_cols]))
        )
        model, _ = fit_cluster_model(
            items, options.features, options.count, options.seed
        )
        clustered_df = model.assign(
            items.withColumn("unscaled", struct(*unscaled_cols))
        ).select("item_id", "unscaled.*", "cluster")
        labels = resolve_cluster_labels(clustered_df, options)
        return (
            with_cluster_labels(
                clustered_df.select("item_id", *columns, "cluster"), labels
            ),
            labels,
        )

    def at_end_of_training(self) -> Planning:
        """Return a copy with the run date set to the last day of the training period. Stock levels remain current."""
        calendar = replace(self.calendar, run_date=self.settings.split.train_months[-1])
        return replace(self, settings=replace(self.settings, calendar=calendar))
