"""Query plan tests for the properties needed to scale to large and skewed data."""

import re

import pytest
from pyspark.sql.functions import lit

from salescast.forecasting.splits import holdout
from salescast.operators import facts
from salescast.operators.joins import join_group_summary, apply_bloom_filter
from salescast.plans import (
    customers,
    features,
    forecasts,
    ingest,
    linear_models,
    revenue,
)
from salescast.plans.inputs import (
    read_features_by_series,
    load_shop_tables,
    read_features,
    read_item_facts,
    read_reusable_features,
)
from salescast.sources.outputs import OutputFolder
from salescast.sources.schemas import SHOP_COLUMNS
from tests import shops

# The JVM does not JIT-compile methods above this bytecode size, and interpreting them is about ten times slower.
HUGE_METHOD_LIMIT = 8000

N_ROWS = 6000


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def skewed_shop(tmp_path, as_if_large, configure):
    """Return a function that writes a shop dataset where a third of the given table's rows share one key."""
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )

    def write_skewed_shop(table, column):
        ids = range(N_ROWS)
        rows_by_table = {
            "shop_orders": [
                shops.make_order(f"o{n}", f"c{n}", f"2018-01-{n % 28 + 1:02d}")
                for n in ids
            ],
            "order_items": [(f"o{n}", f"p{n}", n, 0) for n in ids],
            "order_payments": [(f"o{n}", n) for n in ids],
            "products": [(f"p{n}", f"category {n}") for n in ids],
            "shop_customers": [(f"c{n}", "vila", "AA") for n in ids],
        }
        uniform_rows = rows_by_table.pop(table)
        key_index = list(SHOP_COLUMNS[table]).index(column)
        skewed_rows = [
            (
                row
                if n % 3
                else (
                    *row[:key_index],
                    uniform_rows[0][key_index],
                    *row[key_index + 1 :],
                )
            )
            for n, row in enumerate(uniform_rows)
        ]
        for part in range(4):
            shops.add_parquet_file(tmp_path, table, skewed_rows[part::4])
        return shops.write_shop(tmp_path, rows_by_table)

    return write_skewed_shop


@pytest.mark.parametrize(
    ("job", "table", "column"),
    [
        (read_item_facts, "order_items", "product_id"),
        (read_item_facts, "order_items", "order_id"),
        (read_item_facts, "shop_orders", "customer_id"),
        (read_item_facts, "shop_orders", "order_id"),
        (customers.customer_cohorts, "shop_orders", "order_id"),
        (revenue.category_revenue_order_grain, "order_items", "order_id"),
    ],
)
def test_hot_key_triggers_skew_join(spark, skewed_shop, plan_of, job, table, column):
    result_df = job(spark, skewed_shop(table, column))
    assert result_df.toArrow().num_rows == N_ROWS
    assert re.search(rf"Join\(skew=true\) \[{column}#", plan_of(result_df))


@pytest.mark.parametrize("table", ["order_items", "shop_orders"])
def test_hot_order_id_triggers_skew_join_for_items_and_payments(
    spark, skewed_shop, plan_of, table
):
    result_df = read_item_facts(spark, skewed_shop(table, "order_id"))
    assert result_df.toArrow().num_rows == N_ROWS
    assert len(re.findall(r"Join\(skew=true\) \[order_id#", plan_of(result_df))) == 2


def test_item_and_payment_joins_share_one_shuffle_stage(
    spark, small_shop, plan_of, as_if_large
):
    last_stage = plan_of(read_item_facts(spark, small_shop)).partition("Exchange")[0]
    assert last_stage.count("Join [order_id#") == 2


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_shop, plan_of):
    plan = plan_of(revenue.monthly_revenue(spark, sample_shop), "formatted")
    assert "EqualTo(order_status,delivered)" in plan
    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*)>", plan))
    assert "payment_value" in read_schemas
    assert not re.search(
        "product_description|price|customer_city|order_approved_at", read_schemas
    )


@pytest.mark.parametrize(
    "job",
    [
        revenue.payment_describe,
        customers.segment_retention,
        features.correlation_matrix,
        linear_models.standardize_features,
        forecasts.forecast_horizon_backtest,
    ],
)
def test_summary_joins_avoid_cross_joins_and_row_wise_python_udfs(
    spark, sample_shop, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", plan_of(job(spark, sample_shop))
    )


def test_summary_is_broadcast_only_within_size_limit(
    spark, plan_of, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("salescast.operators.joins.BROADCAST_LIMIT_BYTES", 1000)
    df = spark.range(1000)
    assert "BroadcastHashJoin" in plan_of(
        join_group_summary(df, spark.range(10).withColumn("x", lit(1)), ["id"])
    )
    assert "Broadcast" not in plan_of(
        join_group_summary(df, spark.range(1000).withColumn("x", lit(1)), ["id"])
    )


def test_small_batch_filters_large_tables_before_shuffle(spark, small_shop, plan_of):
    tables = load_shop_tables(spark, small_shop)
    filtered = facts.filter_tables_by_orders(
        tables, tables.shop_orders.where("order_id = 'o1'")
    )
    assert (
        filtered.order_items.count(),
        filtered.order_payments.count(),
        filtered.shop_customers.count(),
    ) == (2, 2, 1)
    assert "hashpartitioning" not in plan_of(filtered.order_items)


def test_large_batch_filters_large_tables_before_shuffle(
    spark, small_shop, plan_of, as_if_large
):
    tables = load_shop_tables(spark, small_shop)
    filtered = facts.filter_tables_by_items(
        tables, tables.order_items.where("order_id = 'o1'")
    )
    assert (
        filtered.shop_orders.count(),
        filtered.order_payments.count(),
        filtered.products.count(),
    ) == (1, 2, 2)
    assert "Exchange" not in plan_of(filtered.shop_orders).partition("FileScan")[0]
    assert (
        facts.filter_tables_by_items(tables, tables.order_items).shop_orders
        is tables.shop_orders
    )


@pytest.mark.parametrize("key_type", ["string", "int", "bigint"])
@pytest.mark.parametrize(("max_buckets", "most_others"), [(1000, 180), (1, 18_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, key_type, max_buckets, most_others
):
    monkeypatch.setattr("salescast.operators.joins.MAX_SIEVE_BUCKETS", max_buckets)
    df = spark.range(20_000).selectExpr(
        "id", f"CAST(nullif(id, 0) AS {key_type}) AS key"
    )
    matched_ids = (
        apply_bloom_filter(
            df.union(df.where("id = 10")), df.where("id % 10 = 0"), "key", 2000
        )
        .toPandas()
        .id
    )
    assert sorted(matched_ids[(matched_ids % 10 == 0) & (matched_ids > 0)]) == [
        10,
        *range(10, 20_000, 10),
    ]
    assert (matched_ids % 10 != 0).sum() <= most_others


@pytest.mark.parametrize(
    ("own", "wanted"),
    [("7", "7L"), ("'a' COLLATE UTF8_LCASE", "'A' COLLATE UTF8_LCASE")],
)
def test_bloom_filter_keeps_equal_keys_with_different_hashes(spark, own, wanted):
    assert (
        apply_bloom_filter(
            spark.sql(f"SELECT {own} AS key"),
            spark.sql(f"SELECT {wanted} AS key"),
            "key",
            1,
        ).count()
        == 1
    )


def test_small_key_lookup_filters_stored_rows_before_shuffle(spark, plan_of, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = OutputFolder(spark).keyed_table("numbers", "id")
    for version in range(2):
        table.upsert(version, spark.range(100).withColumn("x", lit(version)))
    plan = plan_of(table.read(keys_of=spark.range(3)))
    join_to_scan_match = re.search(
        r"BroadcastHashJoin[^\n]*LeftSemi(.*?)FileScan", plan, re.DOTALL
    )
    assert "Exchange" not in join_to_scan_match[1]


def test_daily_product_rows_are_not_shuffled(spark, sample_shop, plan_of):
    assert "Exchange" not in plan_of(
        read_reusable_features(spark, sample_shop, "product_id")
    )
    split = holdout(
        read_features_by_series(spark, sample_shop, "product_id", min_days=10),
        5,
        ["product_id"],
    )
    assert "Exchange" not in plan_of(split.rows).partition("Generate explode")[0]


@pytest.mark.parametrize(
    "job",
    [
        pytest.param(
            lambda spark, data_dir: read_features(spark, data_dir, "product_id"),
            id="feature_matrix",
        ),
        features.pooled_target_correlations,
        linear_models.pooled_ridge_backtest,
        ingest.load_csv_orders,
    ],
)
def test_codegen_methods_stay_below_jit_size_limit(
    spark, sample_shop, plan_of, configure, job
):
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(job(spark, sample_shop), "codegen")
    )
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT
