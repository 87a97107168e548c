"""Tests for physical plan properties that only affect performance at scale."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from kerbwatt.operators.atomize import reported_dates
from kerbwatt.operators.joins import join_skewed, filter_by_keys
from kerbwatt.operators.sheets import Sheets
from kerbwatt.plans.dashboard.density import nearest_ancestor_rates
from kerbwatt.plans.dashboard.provision import rank_regions
from kerbwatt.plans.dashboard.totals import roll_up_vehicles
from kerbwatt.plans.dashboard.trends import rollout_stalls
from kerbwatt.plans.hierarchy.models import compute_lookup_closure
from kerbwatt.plans.loading import layouts
from kerbwatt.plans.loading.facts import chargers, check_cells
from kerbwatt.plans.loading.intake import ValidatedWorkbooks
from kerbwatt.plans.releases.discovery import extract_links
from kerbwatt.sources.lookup_files import parse_lookup
from kerbwatt.sources.tables import read_table
from kerbwatt.sources.workbook_files import read_workbook_files
from kerbwatt.streaming.workbooks import deduplicate_files_by_path
from tests.examples import CHARGER_PATH, VEHICLE_PATH, charger_sheets, vehicle_sheets
from tests.support import (
    make_cells,
    make_dataframe,
    largest_task_share,
    ods_from_sheets,
    collect_rows,
)

NO_BROADCAST_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
AGGRESSIVE_SKEW_JOIN_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_html_and_csv_are_parsed_in_jvm_without_shuffle(spark, sample_dir, plan_of):
    lookup_df = parse_lookup(read_table(spark, sample_dir, "lookup_files"))
    for plan in map(plan_of, [extract_links(spark, sample_dir), lookup_df]):
        assert "Python" not in plan and "Exchange" not in plan


def test_filters_and_projections_are_pushed_down(spark, sample_dir, plan_of):
    stalls_plan = plan_of(rollout_stalls(spark, sample_dir))
    assert "GreaterThanOrEqual(all_chargers,0)" in stalls_plan
    assert (
        "ReadSchema: struct<region_ons:string,quarter:date,all_chargers:bigint>"
        in stalls_plan
    )

    rows_df = Sheets.from_cells(read_table(spark, sample_dir, "sheet_cells")).rows
    headers_plan = plan_of(rows_df.filter(layouts.VEHICLES.is_header()))
    assert "EqualTo(sheet,VEH0142), EqualTo(row_no,5)" in headers_plan


@pytest.mark.parametrize("vehicles_are_dealt_out", [False, True])
def test_fact_table_scan_prunes_unrelated_sheet_partitions(
    spark, plan_of, monkeypatch, vehicles_are_dealt_out
):
    if vehicles_are_dealt_out:
        monkeypatch.setattr("kerbwatt.sources.workbook_files.CELLS_PER_TASK", 100)
    files = [
        (CHARGER_PATH, ods_from_sheets(charger_sheets())),
        (VEHICLE_PATH, ods_from_sheets(vehicle_sheets())),
    ]
    workbooks = ValidatedWorkbooks(
        make_dataframe(spark, "path string, content binary", files)
    )

    chargers_df = workbooks.facts("chargers")
    vehicles_df = workbooks.facts("ev_registrations")

    assert (chargers_df.count(), vehicles_df.count()) == (14, 6)
    assert ("ExistingRDD" in plan_of(vehicles_df)) == vehicles_are_dealt_out
    assert "ExistingRDD" not in plan_of(chargers_df)
    scanned_partitions = re.findall(
        r"PartitionFilters: .*\(sheet#\d+ = (\w+)\)", plan_of(chargers_df)
    )
    assert sorted(scanned_partitions) == ["1a", "1b"]


def test_rank_regions_applies_window_group_limit_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(rank_regions(spark, sample_dir))
    assert "WindowGroupLimit" in plan and ", 10, Partial" in plan
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_large_sheet_is_distributed_across_partitions(spark, settings, monkeypatch):
    settings(NO_BROADCAST_SETTINGS)
    monkeypatch.setattr("kerbwatt.operators.sheets.MAX_BROADCAST_CELLS", 0)
    sheets = vehicle_sheets()
    sheets["VEH0142"] += sheets["VEH0142"][5:] * 1000
    validated_sheets = check_cells(
        make_dataframe(spark, "sheet_cells", make_cells(VEHICLE_PATH, sheets)),
        "ev_registrations",
    )

    partition_counts_df = (
        validated_sheets.records(layouts.VEHICLES).groupBy(spark_partition_id()).count()
    )

    counts = [row["count"] for row in partition_counts_df.collect()]
    assert sum(counts) == 9009 and max(counts) < 9009 / 3


def test_join_fan_out_from_blank_rows_is_distributed_across_tasks(spark):
    sheets = charger_sheets()
    for name in ("1a", "1b"):
        sheets[name] += [[]] * 1500
    cells_df = make_dataframe(spark, "sheet_cells", make_cells(CHARGER_PATH, sheets))

    chargers_df = chargers(check_cells(cells_df, "chargers"))

    assert chargers_df.agg(count("*"), F.sum("fast_chargers")).first() == (
        14 + 2 * 1500**2,
        142,
    )
    assert largest_task_share(chargers_df) < 1 / 3


def test_nearest_ancestor_rates_splits_skewed_root_key_in_both_joins(
    spark, settings, plan_of
):
    settings(NO_BROADCAST_SETTINGS | AGGRESSIVE_SKEW_JOIN_SETTINGS)
    closure_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "stack(2, 'root', 1, string(id), 0) AS (ancestor_ons, distance)",
        "string(id) AS descendant_ons",
    )
    rate_rows = [("root", date(2024, 1, 1), 5.0)]
    rates_df = make_dataframe(
        spark, "region_ons string, quarter date, rate double", rate_rows
    )

    inherited_df = nearest_ancestor_rates(rates_df, closure_df)

    assert len(inherited_df.collect()) == 20_000
    assert plan_of(inherited_df).split("== Initial Plan ==")[0].count("skew=true") == 2


def test_filter_by_keys_pushes_down_small_key_sets_and_joins_large_ones(
    spark, sample_dir, plan_of, monkeypatch
):
    cells_df = read_table(spark, sample_dir, "sheet_cells")
    keys_df = read_table(spark, sample_dir, "workbooks").filter("month(landed_at) = 1")
    filtered_df = filter_by_keys(cells_df, keys_df, "path")
    assert "PushedFilters: [In(path" in plan_of(filtered_df)

    monkeypatch.setattr("kerbwatt.operators.joins.MAX_LISTED_KEYS", 1)
    assert filter_by_keys(cells_df, keys_df, "path").count() == filtered_df.count() > 0


def test_files_excluded_by_path_filter_are_not_opened(spark, tmp_path):
    for name in ("a+b %.ods", "gone.ods"):
        (tmp_path / name).write_bytes(b"x")
    files_df = read_workbook_files(spark, "", str(tmp_path))
    (tmp_path / "gone.ods").unlink()
    keys_df = make_dataframe(spark, "path string", [("a+b %.ods",)])
    assert collect_rows(filter_by_keys(files_df, keys_df, "path")) == [
        ("a+b %.ods", b"x")
    ]


def test_deduplication_skips_sort_and_shuffle_for_unique_paths(
    spark, sample_dir, plan_of
):
    files_df = read_table(spark, sample_dir, "ods_files")
    plan = plan_of(
        deduplicate_files_by_path(files_df, files_df.groupBy("path").count())
    )
    assert "Sort" not in plan and "Exchange" not in plan


def test_headers_of_very_long_sheets_are_not_broadcast(spark, plan_of):
    cells = [
        (path, sheet, 2_000_000_000 if row_no == 6 else row_no, *cell)
        for release in range(30)
        for path, sheet, row_no, *cell in make_cells(
            f"{release}/{VEHICLE_PATH}", vehicle_sheets()
        )
    ]
    validated_sheets = check_cells(
        make_dataframe(spark, "sheet_cells", cells), "ev_registrations"
    )

    records_df = validated_sheets.records(layouts.VEHICLES)

    assert records_df.count() == 30 * 9
    assert "Broadcast" not in plan_of(records_df)


def test_join_skewed_splits_hot_key_between_aggregations_on_join_key(
    spark, settings, plan_of
):
    settings(NO_BROADCAST_SETTINGS | AGGRESSIVE_SKEW_JOIN_SETTINGS)
    skewed_df = spark.range(0, 20_000, 1, 8).selectExpr(
        "if(id % 9 > 0, 1, nullif(id, 0)) AS key", "id"
    )
    joined_df = join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    aggregated_df = joined_df.groupBy("key").agg(F.sum("id"), F.max("count"))

    assert len(aggregated_df.collect()) == 1 + 20_000 // 9
    assert "skew=true" in plan_of(aggregated_df)


def test_vehicle_rollup_avoids_sort_and_scales_partitions_with_closure_size(
    spark, sample_dir, settings, plan_of, monkeypatch
):
    settings(NO_BROADCAST_SETTINGS)
    closure_df = compute_lookup_closure(spark, sample_dir)
    monkeypatch.setattr(
        "kerbwatt.operators.atomize.PAIRS_PER_TASK", closure_df.count() // 20 + 1
    )

    totals_df = roll_up_vehicles(
        read_table(spark, sample_dir, "vehicle_counts"), closure_df
    )

    assert totals_df.collect()
    plan = plan_of(totals_df)
    assert not re.search(r"\) Sort.*\nInput .*fuel_type", plan)
    assert re.search(r"hashpartitioning\(region_ons#\d+, 20\)", plan)
    assert plan.split("== Initial Plan ==")[0].count("ShuffledHashJoin LeftOuter") == 1


def test_reported_dates_packs_five_years_of_quarters_into_two_bitmasks(spark):
    quarters = [
        ("a", date(year, month, 1))
        for year in range(2020, 2025)
        for month in (1, 4, 7, 10)
    ]
    bitmask_rows = reported_dates(
        make_dataframe(spark, "region_ons string, quarter date", quarters)
    ).collect()
    assert len(bitmask_rows) == 2
    assert sum((row.dates % 2**64).bit_count() for row in bitmask_rows) == len(quarters)
