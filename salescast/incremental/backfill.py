"""Resumable backfills and partial reprocessing of the fact table, partitioned by purchase month."""

import logging
from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    to_date,
)

from salescast.functions.dates import month_label
from salescast.functions.money import cast_totals_to_double
from salescast.operators.facts import (
    delivered_orders,
    filter_tables_by_orders,
    item_facts,
    with_revenue,
)
from salescast.sources.files import mark, list_dirs_with_marker
from salescast.sources.tables import ShopTables

WRITTEN_MARKER = "_WRITTEN"
COMPLETE_MARKER = "_COMPLETE"
UNDATED_PARTITION = "undated"
MONTHS_PER_STEP = 12

log = logging.getLogger(__name__)


class MonthlyMaster:
    """Item facts stored in the partitions ``month_label=yyyy-MM`` and ``month_label=undated``.

    A partition is readable once it has a ``_WRITTEN`` marker. Closed months also get ``_COMPLETE``, so backfills skip
    them. The latest month and the undated partition stay open, as they may grow. Overwriting clears both markers.
    """

    def __init__(self, tables: ShopTables, path: str):
        self.spark = tables.shop_orders.sparkSession
        self.tables = tables
        self.path = path

    def complete_months(self) -> list[str]:
        """Return the months that are fully written and closed."""
        return self._marked(COMPLETE_MARKER)

    def backfill(
        self, redo: Collection[str] = (), months_per_step: int = MONTHS_PER_STEP
    ) -> None:
        """Write incomplete months, oldest first. With ``redo``, write only those months and any never written.

        Items and payments have no date column, so each step scans them fully but shuffles only the rows for its orders.
        A smaller ``months_per_step`` loses less work on interruption; a larger one needs fewer scans.
        """
        month_rows = (
            delivered_orders(self.tables.shop_orders)
            .select(_purchase_month())
            .distinct()
            .collect()
        )
        months = {month for (month,) in month_rows}
        latest_month = max(months - {UNDATED_PARTITION}, default="")
        pending = sorted(
            months.difference(
                self._marked(WRITTEN_MARKER if redo else COMPLETE_MARKER)
            ).union(redo)
        )
        for start in range(0, len(pending), months_per_step):
            self.write_months(
                pending[start : start + months_per_step], open_from=latest_month
            )

    def orders_of(self, months: Sequence[str]) -> DataFrame:
        """Return the delivered orders for ``months``, using purchase time ranges to allow predicate pushdown."""
        purchased_at = col("order_purchase_timestamp")

        def is_in_month(month: str) -> Column:
            first_day = lit(f"{month}-01").cast("date")
            return (purchased_at >= first_day) & (
                purchased_at < add_months(first_day, 1)
            )

        predicates = [
            purchased_at.isNull() if month == UNDATED_PARTITION else is_in_month(month)
            for month in months
        ]
        return delivered_orders(self.tables.shop_orders).filter(reduce(or_, predicates))

    def write_months(
        self, months: Sequence[str], open_from: str = UNDATED_PARTITION
    ) -> None:
        """Overwrite the partitions for ``months`` from a single join and mark those before ``open_from`` complete."""
        facts = _build_facts_with_month(
            filter_tables_by_orders(self.tables, self.orders_of(months))
        )
        writer = facts.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, partitionBy="month_label")
        # A reprocessed month that still has its marker no longer has any rows, so dynamic overwrite skipped it.
        for empty_month in set(months).intersection(self._marked(WRITTEN_MARKER)):
            facts.drop("month_label").filter("false").write.mode("overwrite").parquet(
                self._folder(empty_month)
            )
        for month in months:
            mark(self.spark, self._folder(month), WRITTEN_MARKER)
            if month < open_from:
                mark(self.spark, self._folder(month), COMPLETE_MARKER)
        log.info("wrote %s", ", ".join(months))

    def read(self) -> DataFrame:
        """Read all written partitions, including open ones."""
        paths = [self._folder(month) for month in self._marked(WRITTEN_MARKER)]
        reader = self.spark.read.schema(_build_facts_with_month(self.tables).schema)
        return (
            reader.option("basePath", self.path).parquet(*paths)
            if paths
            else reader.parquet()
        )

    def _marked(self, marker: str) -> list[str]:
        return [
            name.removeprefix("month_label=")
            for name in list_dirs_with_marker(self.spark, self.path, marker)
        ]

    def _folder(self, month: str) -> str:
        return f"{self.path}/month_label={month}"


def summarize_months(facts: DataFrame) -> DataFrame:
    """Return the row count, distinct order count and exact revenue for each stored month."""
    return (
        with_revenue(facts)
        .groupBy("month_label")
        .agg(
            count("*").alias("item_rows"),
            count_distinct("order_id").alias("order_count"),
            F.sum("revenue").alias("revenue"),
        )
    )


def _purchase_month() -> Column:
    return coalesce(
        month_label(to_date("order_purchase_timestamp")), lit(UNDATED_PARTITION)
    )


def _build_facts_with_month(tables: ShopTables) -> DataFrame:
    return cast_totals_to_double(item_facts(tables)).withColumn(
        "month_label", _purchase_month()
    )
