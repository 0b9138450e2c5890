"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest
from pyspark.sql.functions import col, format_string, sha2, spark_partition_id, when

from tablon.jobs import JOBS
from tablon.plans.crawl.planning import request_plan
from tablon.plans.customers.retention import match_unrecorded_assets
from tablon.sinks.excel_csv import build_file_lines
from tests.support.rows import make_request, create_df


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job: str) -> str:
        JOBS[job](spark, sample_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_unskewed_crawls_are_shuffled_and_sorted_once(plan_of):
    operators = extract_operators(plan_of("failure_runs"))
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


def test_line_deduplication_reuses_file_partitioning_shuffle(spark, capsys):
    records_df = spark.range(6).selectExpr(
        "id DIV 6 AS run", "0 AS portion", "id % 3 AS line", "string(id % 3) AS record"
    )
    lines_df = build_file_lines(records_df, ["heading"], ["run"], ["line"])
    lines_df.explain("formatted")
    operators = extract_operators(capsys.readouterr().out)
    # The other shuffle contains one header row per file.
    assert (operators.count("Exchange"), operators.count("Sort")) == (2, 1)
    assert [line.record for line in lines_df.collect()] == ["heading", "0", "1", "2"]


def test_unused_columns_are_pruned(plan_of):
    assert (
        "ReadSchema: struct<advert_id:bigint,seen_at:timestamp,address:string>"
        in plan_of("street_types")
    )


def test_status_filter_is_pushed_down_to_response_body_scan(plan_of):
    assert re.search(r"PushedFilters: .*\(status,200\)", plan_of("loose_key_conflicts"))


def test_response_body_is_parsed_in_one_jvm_operator(plan_of):
    plan = plan_of("crawl_capture_ratio")
    assert sum("from_json" in operator for operator in plan.split("\n\n")) == 1
    assert "Python" not in plan


def test_rank_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("review_top_terms"))


@pytest.mark.usefixtures("as_if_huge")
def test_hot_phone_key_triggers_skew_join(spark, capsys):
    contact = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    adverts_df = spark.range(20_000, numPartitions=8).select(
        format_string("%09d", contact).alias("contact"),
        sha2(col("id").cast("string"), 256).alias("asset_ref"),
    )
    # This phone number is fake.
    matches_df = match_unrecorded_assets(
        adverts_df,
        create_df(spark, "crm_customers", [{"customer_id": 1, "phone": "000 000 000"}]),
    )
    assert len(matches_df.collect()) == 10_000
    matches_df.explain()
    assert "skew=true" in capsys.readouterr().out


def count_rows_per_partition(df) -> list[int]:
    return [count for _, count in df.groupBy(spark_partition_id()).count().collect()]


@pytest.mark.usefixtures("as_if_huge")
def test_many_to_many_phone_join_is_spread_across_partitions(spark):
    # This phone number is fake.
    customers_df = create_df(
        spark,
        "crm_customers",
        [{"customer_id": i, "phone": "000 000 000"} for i in range(2000)],
    )
    adverts_df = spark.range(500, numPartitions=1).selectExpr(
        "'000000000' AS contact", "string(id) AS asset_ref"
    )
    partition_sizes = count_rows_per_partition(
        match_unrecorded_assets(adverts_df, customers_df)
    )
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 300_000


def test_pages_for_outlier_item_total_are_spread_across_partitions(spark):
    places_df = create_df(spark, "places", [{"line_no": 1, "line": "Sol"}])
    partition_sizes = count_rows_per_partition(
        request_plan(
            places_df,
            create_df(spark, "request_log", [make_request(1, total_items=50_000_000)]),
        )
    )
    assert sum(partition_sizes) == 1_000_000
    assert max(partition_sizes) < 200_000


@pytest.mark.parametrize(
    "job",
    [
        "nearest_comparables",
        "place_overlap",
        "approx_portal_overlap",
        "launch_price_check",
    ],
)
def test_pair_generation_uses_equi_joins(plan_of, job):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan_of(job))
    )
