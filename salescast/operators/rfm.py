"""Customer scoring and segmentation by recency, frequency and monetary value (RFM).

Each score compares a measure with three cut points. Once those are computed, customers are scored row by row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    get,
    lag,
    lit,
    struct,
    unix_date,
    when,
)

from salescast.functions.columns import sum_columns
from salescast.functions.money import TOTAL_TYPE, sum_amount
from salescast.operators.facts import filter_not_null, with_revenue
from salescast.operators.joins import join_group_summary
from salescast.operators.ranking import quartile_edges, rank_rows, value_counts
from salescast.runtime import checkpoint

MEASURES = ("recency", "frequency", "monetary")


def aggregate_customer_totals(
    facts: DataFrame, keys: Sequence[str] = (), further: Sequence[Column] = ()
) -> DataFrame:
    """Return each customer's first and last purchase date, distinct order count, exact spend and ``further`` aggregates."""
    return (
        filter_not_null(with_revenue(facts), "customer_id")
        .groupBy(*keys, "customer_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count_distinct("order_id").alias("frequency"),
            sum_amount("revenue").alias("monetary"),
            *further,
        )
    )


def add_recency(totals: DataFrame) -> DataFrame:
    """Add ``recency``: the days from a customer's last purchase to the day after the latest purchase overall.

    Customers without a dated purchase have no recency and are dropped. The totals are read twice, so they
    should come from a checkpoint or a stored table.
    """
    (latest_day,) = totals.agg(unix_date(F.max("last_date"))).first()
    return filter_not_null(totals, "last_date").withColumn(
        "recency", lit(latest_day) + 1 - unix_date("last_date")
    )


def compute_rfm_measures(facts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute RFM measures per customer. Undated purchases count toward frequency and monetary value only."""
    totals = checkpoint(aggregate_customer_totals(facts, keys).drop("first_date"))
    return filter_not_null(add_recency(totals), *keys).select(
        *keys, "customer_id", *MEASURES
    )


def compute_score_edges(measures: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute quartile edges 0 (minimum) to 4 (maximum) of recency and monetary value, flagging duplicate edges."""
    edges = quartile_edges(
        _count_measure_values(measures, keys), [*keys, "measure"], few_groups=not keys
    )
    return _flag_duplicate_edges(edges.drop("cut"), keys)


def rank_by_frequency(customers: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add a unique ``frequency_rank`` and its quartile, ``f_score``.

    Most customers buy once, so quartiles of the raw frequency would coincide. Ties are broken by customer id.
    """
    scaled_cuts = array(*((col("group_size") - 1) * edge for edge in (1, 2, 3)))
    f_score = _bucket((col("rank") - 1) * 4, scaled_cuts)
    ranked = rank_rows(customers, ["frequency", "customer_id"], keys)
    return ranked.select(
        *customers.columns,
        col("rank").alias("frequency_rank"),
        f_score.alias("f_score"),
    )


def score_customers(
    measures: DataFrame, keys: Sequence[str] = (), allow_equal_edges: bool = False
) -> DataFrame:
    """Score customers from 1 to 4 by exact quartile within their group, and assign their segments.

    Duplicate edges would leave a score bucket empty, so they raise ``ValueError`` unless ``allow_equal_edges`` is set.
    """
    frequencies = measures.select(
        *keys,
        lit("frequency").alias("measure"),
        col("frequency").cast(TOTAL_TYPE).alias("value"),
        lit(1).alias("weight"),
        "customer_id",
    )
    counts = _count_measure_values(measures, keys).unionByName(
        frequencies, allowMissingColumns=True
    )
    edges = checkpoint(
        quartile_edges(
            counts, [*keys, "measure"], tiebreak=["customer_id"], few_groups=not keys
        )
    )
    if not allow_equal_edges:
        _require_distinct_edges(edges.filter(col("measure") != "frequency"), keys)
    cut_cols = {
        "recency": col("cut.value"),
        "frequency": col("cut"),
        "monetary": col("cut.value"),
    }
    cut_aggs = [
        collect_list(when(col("measure") == name, cut_cols[name])).alias(f"{name}_cuts")
        for name in MEASURES
    ]
    return apply_cut_points(
        measures,
        edges.filter("edge BETWEEN 1 AND 3").groupBy(*keys).agg(*cut_aggs),
        keys,
    )


def apply_cut_points(
    measures: DataFrame, cuts: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Add scores and segments, given each group's ``recency_cuts``, ``frequency_cuts`` and ``monetary_cuts``.

    Each is an array of three cut points; frequency cut points are structs of ``value`` and ``customer_id``.
    """
    frequency_sort_key = struct(col("frequency").alias("value"), "customer_id")
    frequency_type = cuts.schema["frequency_cuts"].dataType.elementType
    scores = join_group_summary(measures, cuts, keys).select(
        *measures.columns,
        (5 - _bucket(col("recency"), col("recency_cuts"))).alias("r_score"),
        _bucket(
            frequency_sort_key.cast(frequency_type.simpleString()),
            col("frequency_cuts"),
        ).alias("f_score"),
        _bucket(col("monetary"), col("monetary_cuts")).alias("m_score"),
    )
    return assign_segments(scores)


def assign_segments(scores: DataFrame) -> DataFrame:
    """Add the sum of the three scores, and the first segment whose condition the customer meets."""
    r = col("r_score")
    f = col("f_score")
    m = col("m_score")
    # Map the scores to one of six segments.
    segment = (
        when((r >= 3) & (f >= 3) & (m >= 3), "Champions")
        .when((r >= 3) & (f >= 2), "Loyal")
        .when(r >= 3, "Recent")
        .when(f >= 3, "At Risk")
        .when((r == 1) & (f == 1), "Lost")
        .otherwise("Needs Attention")
    )
    return scores.withColumns({"rfm_total": r + f + m, "segment": segment})


def rfm_table(
    facts: DataFrame, keys: Sequence[str] = (), allow_equal_edges: bool = False
) -> DataFrame:
    """Compute each customer's RFM measures, scores and segment from facts."""
    return score_customers(compute_rfm_measures(facts, keys), keys, allow_equal_edges)


def _count_measure_values(measures: DataFrame, keys: Sequence[str]) -> DataFrame:
    amounts = measures.select(
        *keys, col("recency").cast(TOTAL_TYPE), col("monetary").cast(TOTAL_TYPE)
    )
    return value_counts(
        amounts.unpivot(list(keys), None, "measure", "value"),
        "value",
        [*keys, "measure"],
    )


def _bucket(value: Column, cuts: Column) -> Column:
    """Return the bucket number (1 to 4): 1 plus the number of ``cuts`` strictly below ``value``."""
    return (
        sum_columns([(get(cuts, index) < value).cast("int") for index in range(3)]) + 1
    )


def _flag_duplicate_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    previous = lag("edge_value").over(
        Window.partitionBy(*keys, "measure").orderBy("edge")
    )
    return edges.withColumn("repeats_previous", col("edge_value").eqNullSafe(previous))


def _require_distinct_edges(edges: DataFrame, keys: Sequence[str]) -> None:
    duplicate = _flag_duplicate_edges(edges, keys).filter("repeats_previous").first()
    if duplicate:
        raise ValueError(
            f"Cannot score customers by quartile: edges {duplicate.edge - 1} and {duplicate.edge} of "
            f"{duplicate.measure} coincide at {duplicate.edge_value}."
        )
