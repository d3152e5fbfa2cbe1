"""Tests for the physical plan properties that jobs rely on to scale to large inputs."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.catalog import JOBS
from tiffinhouse.model.views import DerivedModel
from tiffinhouse.operators.joins import lookup_join
from tiffinhouse.operators.running import compute_running_aggregates
from tiffinhouse.runtime.scratch import new_scratch_path
from tiffinhouse.sources.extracts import Sources
from tiffinhouse.storage.scope import Scope
from tiffinhouse.storage.spec import TableSpec


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def explain_final_plan(df: DataFrame) -> str:
    df.collect()
    return explain_plan(df, "simple").split("== Initial Plan ==")[0]


@pytest.fixture
def folder(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture
def without_broadcasts(spark):
    """Disable auto-broadcast and lower the AQE skew threshold so small tables plan like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "32",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def test_lookup_join_uses_skew_join_with_aggregated_parent(spark, without_broadcasts):
    child_df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) as k"
    )
    parent_df = spark.range(90_000).groupBy(F.expr("id div 2").alias("k")).count()
    assert "skew=true" in explain_final_plan(lookup_join(child_df, parent_df, "k"))


@pytest.mark.parametrize("mart", ["settlement", "ledger"])
def test_mart_plans_avoid_python_udfs_and_stay_distributed(
    spark, folder, without_broadcasts, mart
):
    plan = explain_final_plan(
        getattr(DerivedModel(Sources.in_folder(spark, folder)), mart)
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )
    assert "ReusedExchange" in plan


def test_json_is_parsed_once_when_filtering_on_multiple_fields(spark, folder):
    assert explain_plan(JOBS["courier_shifts"](spark, folder)).count("parseJson") == 1


def test_running_aggregates_scan_input_once(spark, folder, without_broadcasts):
    events_df = Sources.in_folder(spark, folder)["bonus_outbox"]
    totals_df = compute_running_aggregates(
        events_df, ["event_type"], "event_ts", {"id": F.sum}
    )
    assert explain_final_plan(totals_df).count("FileScan") == 1


def test_unsettled_revenue_scans_order_log_once(spark, folder, without_broadcasts):
    plan = explain_final_plan(JOBS["unsettled_revenue"](spark, folder))
    assert len(re.findall("FileScan .*(?:final_status|order_items)", plan)) == 1


def test_scan_prunes_unused_nested_fields(spark, folder):
    (read_schema,) = re.findall(
        "ReadSchema: (.*)", explain_plan(JOBS["order_outcomes"](spark, folder))
    )
    assert "order_items:array<struct<price:decimal(14,2),quantity:int>>" in read_schema
    assert "remark" not in read_schema and "dttm" not in read_schema


@pytest.mark.parametrize(
    ("job", "column"),
    [("scan_by_id_cursor", "id"), ("scan_by_time_cursor", "update_ts")],
)
def test_both_batch_bounds_are_pushed_down(spark, folder, job, column):
    (pushed_filters,) = re.findall(
        "PushedFilters: (.*)", explain_plan(JOBS[job](spark, folder))
    )
    assert (
        f"GreaterThan({column}," in pushed_filters
        and f"LessThanOrEqual({column}," in pushed_filters
    )


def test_scope_filter_is_pushed_down_and_applied_before_removing_superseded_rows(
    spark, warehouse, monkeypatch
):
    table = warehouse.table(
        TableSpec("test", "wide", {"id": "bigint", "body": "string"}, ("id",))
    )
    for version in ("old", "new"):
        table.upsert(spark.range(1000).withColumn("body", F.lit(version)))
    scope = Scope.store(spark.range(990, 995), ["id"], new_scratch_path(spark, "test"))
    in_list_df = table.snapshot().accepted(scope.matching("id"))
    assert explain_plan(in_list_df).count("In(id, [990,991,992,993,994])") == 2

    monkeypatch.setattr("tiffinhouse.storage.scope.LISTED_BATCH_ROWS", 4)
    semi_joined_df = table.snapshot().accepted(scope.matching("id"))
    assert (
        explain_plan(semi_joined_df).count(
            "And(GreaterThanOrEqual(id,990),LessThanOrEqual(id,994))"
        )
        == 2
    )
    join_types = re.findall(
        r"BroadcastHashJoin .* (Left\w+)", explain_plan(semi_joined_df, "simple")
    )
    assert join_types == ["LeftAnti", "LeftSemi", "LeftSemi"]
