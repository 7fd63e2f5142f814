"""Approximate aggregates from mergeable sketches. Every row is read, but only the sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    collect_list,
    count,
    element_at,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    struct,
    xxhash64,
)

from salescast.functions.columns import ColumnOrName, as_double
from salescast.functions.dates import month_label, month_start
from salescast.operators.distributions import QUARTILES
from salescast.operators.facts import filter_not_null
from salescast.operators.joins import join_group_summary
from salescast.operators.ranking import quartile_edges
from salescast.operators.rfm import apply_cut_points

# 2**15 registers give distinct counts a standard error of about 0.6%, in at most 32 KB.
HLL_LG_CONFIG_K = 15
COUNTED_IDS = ("order", "customer", "product")

# Maximum rank error of approximate quantiles, as a fraction of the row count.
RANK_ERROR = 0.001


def monthly_sketches(item_facts: DataFrame) -> DataFrame:
    """Aggregate item facts by month into a row count and HyperLogLog sketches of orders, customers and products."""
    sketches = [
        hll_sketch_agg(xxhash64(f"{name}_id"), HLL_LG_CONFIG_K).alias(f"{name}_sketch")
        for name in COUNTED_IDS
    ]
    by_month = filter_not_null(item_facts, "date").groupBy(
        month_start("date").alias("month_start")
    )
    return by_month.agg(count("*").alias("item_rows"), *sketches)


def merge_sketches(sketches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Estimate distinct counts over any selection or grouping of months; an id present in several counts once."""
    return sketches.groupBy(*keys).agg(
        F.sum("item_rows").alias("item_rows"),
        *(
            hll_sketch_estimate(hll_union_agg(f"{name}_sketch")).alias(
                f"{name}_estimate"
            )
            for name in COUNTED_IDS
        ),
    )


def estimate_monthly_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, plus a grand total labeled ``all``."""
    labels = array(month_label("month_start"), lit("all"))
    return merge_sketches(
        sketches.withColumn("month_label", explode(labels)), ["month_label"]
    )


def estimate_quartiles(
    df: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return each group's exact count, minimum and maximum, and its approximate quartiles within ``RANK_ERROR``."""
    value = as_double(value_col)
    quartiles = _approx_quartiles(value, RANK_ERROR)
    return (
        filter_not_null(df, *keys, value_col)
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            F.min(value).alias("min_value"),
            *(
                element_at(quartiles, edge).alias(name)
                for name, edge in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )


def score_customers_approximately(
    measures: DataFrame, rank_error: float = RANK_ERROR
) -> DataFrame:
    """Compute RFM scores from approximate cut points, without shuffling the customer rows."""
    frequencies = measures.select(col("frequency").alias("value"), "customer_id")
    edges = quartile_edges(
        build_quantile_summary(frequencies, rank_error), tiebreak=["customer_id"]
    )
    frequency_cuts = edges.filter("edge BETWEEN 1 AND 3").agg(
        collect_list("cut").alias("frequency_cuts")
    )
    value_cuts = measures.agg(
        _approx_quartiles("recency", rank_error).alias("recency_cuts"),
        _approx_quartiles(as_double("monetary"), rank_error).alias("monetary_cuts"),
    )
    return apply_cut_points(measures, join_group_summary(value_cuts, frequency_cuts))


def build_quantile_summary(df: DataFrame, rank_error: float = RANK_ERROR) -> DataFrame:
    """Build a quantile summary ordered by all columns, for types ``percentile_approx`` does not support, like strings.

    Each partition is sorted locally and split into runs. A run is represented by its last row, with its length as
    ``weight``. The rank error is less than one run per partition, so the total stays within ``rank_error``.
    """
    run_length = max(
        1, int(rank_error * df.count() / max(1, df.rdd.getNumPartitions()))
    )
    return (
        df.sortWithinPartitions(*df.columns)
        .withColumn(
            "run", call_function("div", monotonically_increasing_id(), lit(run_length))
        )
        .groupBy("run")
        .agg(F.max(struct(*df.columns)).alias("last"), count("*").alias("weight"))
        .select("last.*", "weight")
    )


def _approx_quartiles(value_col: ColumnOrName, rank_error: float) -> Column:
    return percentile_approx(value_col, [0.25, 0.5, 0.75], round(1 / rank_error))
