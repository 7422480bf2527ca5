"""Tests for the physical plan properties that jobs rely on when the data is large or skewed."""

import contextlib
import io
import uuid

import pytest
from pyspark.sql import functions as F

from ienami.cli import discover_jobs
from ienami.datasets import Datasets
from ienami.operators import proximity
from ienami.operators.joins import skew_aware_join
from ienami.sources.folders import Folder, materialize, materialized
from tests.support import assert_same_rows


def get_explain_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def capture_executed_plans(spark, job, data_dir):
    """Run a job and return every physical plan it executes, including those of intermediate steps."""
    job_description = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setJobDescription(job_description)
    try:
        materialize(job(spark, data_dir))
    finally:
        sc.setJobDescription(None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    jvm_executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = (jvm_executions.apply(i) for i in range(jvm_executions.size()))
    return [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == job_description
    ]


def make_skewed_join_inputs(spark):
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 10 != 1, F.col("id") % 500)
    lookup_df = spark.range(400).select(
        F.nullif("id", F.lit(0)).alias("key"), F.col("id").alias("found")
    )
    return spark.range(9000).withColumn("key", key), lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("nulls_match", [False, True])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, nulls_match):
    facts_df, lookup_df = make_skewed_join_inputs(spark)
    join_condition = (
        facts_df.key.eqNullSafe(lookup_df.key)
        if nulls_match
        else facts_df.key == lookup_df.key
    )
    salted_df = skew_aware_join(
        facts_df, lookup_df, ["key"], how, spread_by=["id"], nulls_match=nulls_match
    )
    assert_same_rows(
        salted_df, facts_df.join(lookup_df, join_condition, how).drop(lookup_df.key)
    )


def test_hot_key_is_distributed_across_partitions(spark, as_if_large):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = skew_aware_join(
            *make_skewed_join_inputs(spark), ["key"], "left", spread_by=["id"]
        )
        max_partition_rows = (
            joined_df.groupBy(F.spark_partition_id())
            .count()
            .agg(F.max("count"))
            .first()[0]
        )
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert max_partition_rows < 9000 / 5


def test_versions_are_deduplicated_before_shuffle_and_unused_columns_are_pruned(
    spark, small_dir
):
    plan = get_explain_plan(Datasets(spark, small_dir).inquiries.select("office_id"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "memo" not in plan


def test_prefecture_filter_is_pushed_down_to_scan(spark, small_dir):
    assert "In(pref_code" in get_explain_plan(Datasets(spark, small_dir).stations)


def test_metric_query_without_hazard_dimensions_skips_hazard_ratings(spark, small_dir):
    datasets = Datasets(spark, small_dir)
    datasets.metric_view("sales_summary").query(["office_id"])
    assert "ratings" not in vars(datasets)


@pytest.mark.parametrize(
    "name",
    [
        "geocode_addresses",
        "nearest_land_prices",
        "office_monthly_ranking",
        "property_zone_matches",
        "trade_area_demand",
        "vector_search",
        "zoning_hazard_overlaps",
    ],
)
def test_job_avoids_cartesian_joins_and_row_wise_python_udfs(
    spark, small_dir, as_if_large, name
):
    plans = capture_executed_plans(spark, discover_jobs()[name], small_dir)
    assert plans
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in "".join(plans)
    ]


def test_sales_metrics_scan_large_contracts_table_at_most_twice(
    spark, rough_dir, as_if_large
):
    plans = capture_executed_plans(
        spark, discover_jobs()["metric_sales_summary"], rough_dir
    )
    contract_scan_plans = [plan for plan in plans if "raw_contracts" in plan]
    assert len(contract_scan_plans) == 2 and "_salt" in contract_scan_plans[-1]
    assert (
        get_explain_plan(
            discover_jobs()["metric_sales_summary"](spark, rough_dir)
        ).count("raw_contracts")
        == 1
    )


def test_land_price_estimate_uses_native_join_without_collecting_sites(
    spark, small_dir
):
    plans = "".join(
        capture_executed_plans(spark, discover_jobs()["land_price_estimate"], small_dir)
    )
    assert (
        "InArrow" not in plans and str(proximity.MAX_BROADCAST_SITES + 1) not in plans
    )


def test_poi_nearby_counts_uses_one_python_worker_per_task(spark, small_dir):
    plans = capture_executed_plans(
        spark, discover_jobs()["poi_nearby_counts"], small_dir
    )
    plan_trees = (
        plan.partition("\n\n")[0].partition("== Initial Plan ==")[0] for plan in plans
    )
    assert max(tree.count("MapInArrow") for tree in plan_trees) == 1


def test_exploded_lookup_is_not_broadcast_based_on_input_size(spark):
    lookup_df = spark.range(10).select(
        F.explode(F.sequence("id", F.lit(10**6))).alias("id")
    )
    joined_df = skew_aware_join(spark.range(10), lookup_df, ["id"], spread_by=["id"])
    assert "broadcast" not in joined_df._jdf.queryExecution().analyzed().toString()


def test_materialized_cleans_up_scratch_folder_on_exit(spark):
    with materialized(spark.range(3)) as df:
        folder = Folder(spark, df.inputFiles()[0].rpartition("/")[0])
        assert folder.names()
    assert not folder.names()


def test_intermediate_results_are_written_to_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
