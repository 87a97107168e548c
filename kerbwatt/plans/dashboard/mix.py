"""Breakdowns of the totals by fuel type, body type, charging speed and urban/rural class."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    first,
    grouping_id,
    lit,
    map_from_arrays,
    when,
)

from kerbwatt.functions.numbers import proportion, ratio
from kerbwatt.operators.atomize import finest_regions
from kerbwatt.operators.joins import join_skewed
from kerbwatt.plans.dashboard.figures import REGION_QUARTER
from kerbwatt.plans.hierarchy.models import compute_lookup_closure
from kerbwatt.plans.history.current import (
    newest_per_page,
    newest_sheets,
    newest_vehicle_sheets,
)
from kerbwatt.plans.loading.facts import (
    LOCATION_KINDS,
    VEHICLE_DIMENSIONS,
    extract_area_classes,
    area_counts,
    check_archive,
    location_counts,
    speed_counts,
    extract_vehicle_details,
    unpivot_vehicle_details,
)
from kerbwatt.registry import job
from kerbwatt.runtime import checkpoint, run_concurrently, stage
from kerbwatt.sources.tables import read_table

RAPID_BANDS = ("Rapid", "Ultra rapid")
COMPANY = "Company"


def add_fuel_shares(vehicles: DataFrame) -> DataFrame:
    """Add fuel shares per region and quarter. Each window partition has one row per fuel type."""
    region_quarter_window = Window.partitionBy(*REGION_QUARTER)
    return (
        vehicles.withColumn(
            "total_vehicles", F.sum("vehicles").over(region_quarter_window)
        )
        .withColumn("most", F.max("vehicles").over(region_quarter_window))
        .withColumn("proportion", proportion("vehicles", "total_vehicles"))
        .withColumn("is_leading", expr("vehicles > 0 AND vehicles = most"))
        .drop("most")
    )


def compute_rapid_share_change(speeds: DataFrame) -> DataFrame:
    """Compare the rapid charger count and share between each workbook's first and latest dates."""
    charger_count = coalesce("chargers", lit(0.0))
    rapid_count = when(col("speed").isin(*RAPID_BANDS), charger_count).otherwise(0.0)
    return (
        speeds.groupBy("path", "date")
        .agg(F.sum(charger_count).alias("total"), F.sum(rapid_count).alias("rapid"))
        .filter("total > 0")
        .groupBy("path")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS latest_date"),
            expr("min_by(rapid, date) AS first_rapid"),
            expr("max_by(rapid, date) AS latest_rapid"),
            expr("min_by(rapid / total, date) AS first_share"),
            expr("max_by(rapid / total, date) AS latest_share"),
        )
        .withColumn("volume_factor", ratio("latest_rapid", "first_rapid"))
        .withColumn("share_change", expr("latest_share - first_share"))
    )


def compute_location_share_change(locations: DataFrame) -> DataFrame:
    """Compare each location type's share between each workbook's first and latest dates.

    A suppressed count would inflate the other shares, so only dates with complete counts are
    used. The sheet's total and notes are excluded.
    """
    location_types = list(LOCATION_KINDS)
    sum_exprs = [
        F.sum(when(col("location") == location, col("chargers")))
        for location in location_types
    ]
    return (
        locations.filter(col("location").isin(location_types))
        .groupBy("path", "date")
        .agg(
            expr("every(chargers IS NOT NULL) AS is_complete"),
            F.sum("chargers").alias("total"),
            map_from_arrays(lit(location_types), array(*sum_exprs)).alias("counts"),
        )
        .filter("is_complete AND total > 0")
        .selectExpr("path", "date", "total", "explode(counts) AS (location, chargers)")
        .groupBy("path", "location")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS latest_date"),
            expr("min_by(chargers / total, date) AS first_share"),
            expr("max_by(chargers / total, date) AS latest_share"),
        )
        .withColumn("share_change", expr("latest_share - first_share"))
    )


def compute_rural_shares(
    area_class_counts: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Compute the rural share of chargers for each date in each page's latest workbook.

    Only the top-level Rural and Urban classes are summed, to avoid double counting their
    subclasses and subtotals.
    """
    class_totals = checkpoint(
        area_class_counts.groupBy("path", "date").agg(
            expr("sum(chargers) FILTER (WHERE area_type = 'Rural') AS rural_chargers"),
            expr("sum(chargers) FILTER (WHERE area_type = 'Urban') AS urban_chargers"),
        )
    )
    latest_workbooks = newest_per_page(catalogue, class_totals)
    baseline_share = first("rural_share", ignorenulls=True).over(
        Window.partitionBy("url").orderBy("date")
    )
    return (
        class_totals.join(latest_workbooks, "path")
        .withColumn("both", expr("rural_chargers + urban_chargers"))
        .withColumn("rural_share", ratio("rural_chargers", "both"))
        .select("url", "date", "rural_chargers", "urban_chargers", "rural_share")
        .withColumn("share_change", col("rural_share") - baseline_share)
    )


def compute_company_shares(details: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Compute the company share of each region's vehicles from each page's latest workbook.

    Leased vehicles are registered at the company's address rather than where they are charged,
    so a high share can make a region wrongly appear short of chargers.
    """
    company_vehicles = when(col("keepership") == COMPANY, col("vehicles")).otherwise(
        0.0
    )
    region_totals = stage(
        unpivot_vehicle_details(details)
        .groupBy("path", *REGION_QUARTER)
        .agg(
            F.sum("vehicles").alias("vehicles"),
            F.sum(company_vehicles).alias("company_vehicles"),
        )
    )
    return join_skewed(
        region_totals, newest_per_page(catalogue, region_totals), ["path"]
    ).select(
        "url",
        *REGION_QUARTER,
        "vehicles",
        "company_vehicles",
        ratio("company_vehicles", "vehicles").alias("company_share"),
    )


def build_vehicle_cube(details: DataFrame, closure: DataFrame) -> DataFrame:
    """Build a body type, fuel and keepership cube from each workbook's finest-grained regions.

    ``summed_over`` is a bitmask of the rolled-up dimensions: 4 for body type, 2 for fuel and
    1 for keepership.
    """
    release_keys = ["path", "quarter"]
    # Pre-aggregate across regions so the grouping sets expand fewer rows.
    pre_aggregated = (
        unpivot_vehicle_details(finest_regions(details, closure, within=["path"]))
        .groupBy(*release_keys, *VEHICLE_DIMENSIONS)
        .agg(F.sum("vehicles").alias("vehicles"))
    )
    grouping_sets = [
        [*release_keys, *subset]
        for size in range(len(VEHICLE_DIMENSIONS) + 1)
        for subset in combinations(VEHICLE_DIMENSIONS, size)
    ]
    return (
        pre_aggregated.groupingSets(grouping_sets, *release_keys, *VEHICLE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("summed_over"),
            F.sum("vehicles").alias("vehicles"),
        )
        .select(*release_keys, "summed_over", *VEHICLE_DIMENSIONS, "vehicles")
    )


@job
def fuel_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each fuel type's share of a region's plug-in vehicles and flag the largest."""
    return add_fuel_shares(read_table(spark, data_dir, "vehicle_counts"))


@job
def rapid_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the growth in rapid and ultra rapid chargers with the change in their share."""
    return compute_rapid_share_change(
        speed_counts(check_archive(spark, data_dir, "devices_speeds"))
    )


@job
def location_mix_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in the share of on-street, destination and en-route chargers."""
    return compute_location_share_change(
        location_counts(check_archive(spark, data_dir, "devices_locations"))
    )


@job
def urban_rural_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the rural share of chargers over time in each area's latest release."""
    validated = check_archive(spark, data_dir, "urban_rural")
    catalogue = read_table(spark, data_dir, "workbooks")
    latest_sheets = newest_sheets(validated, extract_area_classes(validated), catalogue)
    return compute_rural_shares(area_counts(latest_sheets), catalogue)


@job
def company_fleet_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where company fleets inflate vehicle counts, and therefore vehicles per charger."""
    catalogue = read_table(spark, data_dir, "workbooks")
    latest_sheets = newest_vehicle_sheets(
        check_archive(spark, data_dir, "ev_registrations"), catalogue
    )
    return compute_company_shares(extract_vehicle_details(latest_sheets), catalogue)


@job
def vehicle_breakdown_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each release's vehicles by body type, fuel and keepership, with all subtotals."""
    validated, closure = run_concurrently(
        spark,
        lambda: check_archive(spark, data_dir, "ev_registrations"),
        lambda: compute_lookup_closure(spark, data_dir),
    )
    return build_vehicle_cube(extract_vehicle_details(validated), closure)
