"""Tests for the shared checkpoint directory, concurrent actions, study outputs and the CLI."""

import logging
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from salescast import cli, runtime
from salescast.forecasting.forest import RandomForest
from salescast.operators.features import History
from salescast.plans import customers, customers_sql, facts, studies
from salescast.sources.outputs import OutputFolder
from salescast.sources.tables import read_table
from tests.brute_force import compute_error_metrics, fit_ridge, iter_folds
from tests.comparison import assert_same_table, to_sorted_rows, run_sql
from tests.faults import simulate_executor_loss

README = Path(__file__).resolve().parents[1] / "README.md"


def make_session_without_shared_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf={})


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    lineage = runtime.checkpoint(spark.range(3)).rdd.toDebugString().decode()
    assert "ReliableCheckpointRDD" in lineage
    assert shared_dir in spark.sparkContext.getCheckpointDir()
    assert OutputFolder(spark).path.startswith(shared_dir)


def test_ranking_tolerates_losing_all_executors_after_each_checkpoint(
    spark, messy_shop, as_if_large, monkeypatch
):
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    actual_df = customers.segment_customer_lists(spark, messy_shop)
    assert_same_table(
        actual_df, run_sql(messy_shop, customers_sql.SEGMENT_CUSTOMER_LISTS)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_session_without_shared_dir(master))


def test_concurrent_actions_preserve_result_order_and_inherit_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("salescast.test", "inherited")
    actions = [lambda: context.getLocalProperty("salescast.test"), lambda: 2]
    assert runtime.run_concurrently(spark, actions) == ["inherited", 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, [lambda: 1, lambda: 1 / 0])


def test_study_rerun_overwrites_only_its_own_reports(
    spark, messy_shop, small_shop, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    studies.revenue_report_job(spark, messy_shop, tmp_path)
    studies.revenue_report_job(spark, small_shop, tmp_path)
    top_categories_df = read_table(spark, tmp_path, "top_categories")
    assert to_sorted_rows(top_categories_df, "category_en", "revenue") == [
        ("beauty", 130),
        ("jogos", 100),
    ]
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_study_does_not_rewrite_input_fact_table(spark, small_shop, tmp_path):
    facts.master_table(spark, small_shop, tmp_path)
    original_files = set(tmp_path.glob("master_table.parquet/*"))
    assert ("overview", "rows", 4) in to_sorted_rows(
        studies.revenue_report_job(spark, str(tmp_path), tmp_path)
    )
    assert set(tmp_path.glob("master_table.parquet/*")) == original_files


def test_feature_study_writes_all_tables(spark, small_shop, tmp_path):
    studies.feature_report_job(spark, small_shop, tmp_path)
    assert {path.stem: pq.read_table(path).num_rows for path in tmp_path.iterdir()} == {
        "feature_matrix": 0,
        "feature_summary": 1,
        "autocorrelation": 5,
        "lag_correlation": 3,
        "month_of_year_average": 1,
        "weekend_average": 2,
        "holiday_uplift": 1,
        "target_correlations": 19,
        "correlation_matrix": 190,
        "rfm_table": 3,
        "segment_points": 3,
        "segment_summary": 2,
    }


def test_job_parameters_are_exposed_as_cli_options():
    options = cli.build_parser().parse_args(
        ["feature_matrix", "data", "--lags", "1", "28"]
    )
    assert (options.data_dir, options.lags, options.windows) == (
        "data",
        [1, 28],
        (7, 14, 30),
    )


def test_model_hyperparameters_are_exposed_as_cli_options():
    forest = cli.parse_arguments(
        ["holdout_forecast", "data", "--trees", "50", "--max-depth", "3"]
    )["model"]
    assert forest == RandomForest(trees=50, max_depth=3)
    study_args = cli.parse_arguments(
        [
            "model_evaluation_job",
            "data",
            "--ridge-alpha",
            "9",
            "--lags",
            "1",
            "--windows",
            "3",
        ]
    )
    assert study_args["ridge"].alpha == 9
    assert study_args["boosting"].features[:4] == (
        "lag_1",
        "rolling_mean_3",
        "rolling_std_3",
        "month_sin",
    )


def test_models_use_custom_lags_with_derived_or_stored_features(
    spark, messy_shop, tmp_path
):
    history_args = ["--lags", "1", "45", "--windows", "3"]
    cli.main(
        [
            "feature_matrix",
            messy_shop,
            *history_args,
            "--output-dir",
            f"{tmp_path}/matrix",
        ]
    )
    for name, data_dir in {
        "derived": messy_shop,
        "stored": f"{tmp_path}/matrix",
    }.items():
        cli.main(
            [
                "ridge_backtest",
                data_dir,
                *history_args,
                "--alpha",
                "30",
                "--output-dir",
                f"{tmp_path}/{name}",
            ]
        )
    matrix = pq.read_table(tmp_path / "matrix/feature_matrix.parquet").to_pandas()
    feature_cols = list(History([1, 45], [3]).model_features())
    expected = [
        compute_error_metrics(test.revenue, fit_ridge(train, 30, feature_cols)(test))[
            "mae"
        ]
        for _, train, test in iter_folds(matrix)
    ]
    for name in ("derived", "stored"):
        actual_rows = to_sorted_rows(
            read_table(spark, tmp_path / name, "fold_scores"), "fold", "mae"
        )
        assert [mae for _, mae in actual_rows] == pytest.approx(expected)


def test_every_job_is_documented_in_help_and_readme():
    help_text = cli.build_parser().format_help()
    readme = README.read_text()
    assert [
        name
        for name in cli.discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_readme_example_runs(spark, sample_shop, capsys):
    example, *_ = re.findall(r"```python\n(.*?)```", README.read_text(), re.DOTALL)
    exec(example, {"data_dir": sample_shop})
    assert capsys.readouterr().out.count("fold_mean") == 3


def test_cli_writes_and_prints_results(spark, small_shop, tmp_path, capsys, caplog):
    caplog.set_level(logging.INFO, "salescast")
    cli.main(
        ["payment_histogram", small_shop, "--bins", "2", "--output-dir", str(tmp_path)]
    )
    cli.main(["daily_series", small_shop, "--output-dir", str(tmp_path)])
    assert to_sorted_rows(read_table(spark, tmp_path, "payment_histogram")) == [
        (1, 30, 65, 2),
        (2, 65, 100, 2),
    ]
    assert "2017-11-26" in capsys.readouterr().out
    assert "zero_days" in caplog.text
