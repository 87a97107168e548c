"""Check the manually maintained region lookup for errors and missing codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, when

from kerbwatt.functions.text import normalize_text
from kerbwatt.operators.joins import join_skewed, with_group_aggregates
from kerbwatt.registry import job
from kerbwatt.sources.lookup_files import LOOKUP_COLUMNS
from kerbwatt.sources.tables import read_table
from kerbwatt.sources.warehouse import Warehouse

# Maps each problem name to the SQL predicate that matches the affected lookup rows.
LOOKUP_CHECKS = {
    "null_code": "region_ons IS NULL",
    "null_name": "region_name IS NULL",
    "repeated_row": "copies > 1",
    "several_parents": "region_ons IS NOT NULL AND parents_differ",
    "self_parent": "parent_ons = region_ons",
    "unknown_parent": "parent_ons IS NOT NULL AND parent_known IS NULL",
    "half_parent": "(parent IS NULL) <> (parent_ons IS NULL)",
    "parent_name_differs": "parent IS NOT NULL AND parent_known AND parent_named IS NULL",
    "named_like_parent": "region_name = parent",
    "shared_name": "codes_differ",
}


def lookup_problems(lookup: DataFrame) -> DataFrame:
    """Count the lookup rows that fail each check, per region code."""
    rows = lookup.groupBy(*LOOKUP_COLUMNS).agg(count("*").alias("copies"))
    name_flags = lookup.groupBy("region_name").agg(
        expr("min(region_ons) < max(region_ons) AS codes_differ")
    )
    parent_codes = lookup.selectExpr("region_ons AS parent_ons", "true AS parent_known")
    parent_names = lookup.selectExpr(
        "region_ons AS parent_ons", "region_name AS parent", "true AS parent_named"
    )
    rows = with_group_aggregates(
        rows,
        ["region_ons"],
        expr("min(parent_ons) < max(parent_ons) AS parents_differ"),
    )
    rows = join_skewed(rows, name_flags, ["region_name"], "left")
    rows = join_skewed(rows, parent_codes.distinct(), ["parent_ons"], "left")
    rows = join_skewed(rows, parent_names.distinct(), ["parent_ons", "parent"], "left")
    checks = [
        when(expr(condition), problem) for problem, condition in LOOKUP_CHECKS.items()
    ]
    return (
        rows.withColumn("problem", explode(array(*checks)))
        .filter("problem IS NOT NULL")
        .groupBy("region_ons", "problem")
        .agg(F.sum("copies").alias("row_count"))
    )


def find_unknown_codes(
    chargers: DataFrame, vehicles: DataFrame, lookup: DataFrame
) -> DataFrame:
    """Find region codes in the fact tables that are missing from the lookup, and suggest matches.

    A suggestion is made only if exactly one lookup code matches, first by code (ignoring case and
    surrounding whitespace) and then by region name.
    """
    references = chargers.selectExpr(
        "region_ons", "region_name", "true AS of_chargers"
    ).union(vehicles.selectExpr("region_ons", "NULL", "false"))
    reference_counts = (
        references.filter("region_ons IS NOT NULL")
        .groupBy("region_ons", "region_name")
        .agg(
            expr("count_if(of_chargers) AS chargers"),
            expr("count_if(NOT of_chargers) AS vehicles"),
        )
    )
    known_codes = lookup.select("region_ons").distinct()
    unmatched = join_skewed(reference_counts, known_codes, ["region_ons"], "left_anti")
    for column, join_key in (("region_ons", "code"), ("region_name", "name")):
        candidates = lookup.groupBy(normalize_text(column).alias(join_key)).agg(
            F.min("region_ons").alias(f"first_by_{join_key}"),
            F.max("region_ons").alias(f"last_by_{join_key}"),
        )
        unmatched = join_skewed(
            unmatched.withColumn(join_key, normalize_text(column)),
            candidates,
            [join_key],
            "left",
        )
    return (
        unmatched.groupBy("region_ons")
        .agg(
            F.sum("chargers").alias("charger_rows"),
            F.sum("vehicles").alias("vehicle_rows"),
            _unique_match("code"),
            _unique_match("name"),
        )
        .selectExpr(
            "region_ons",
            "charger_rows",
            "vehicle_rows",
            "coalesce(by_code, by_name) AS suggested_ons",
            "nvl2(by_code, 'code', nvl2(by_name, 'name', NULL)) AS matched_by",
        )
    )


def _unique_match(join_key: str) -> Column:
    min_code = F.min(f"first_by_{join_key}")
    max_code = F.max(f"last_by_{join_key}")
    return when(min_code == max_code, max_code).alias(f"by_{join_key}")


@job
def validate_region_lookup(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write errors that would corrupt the closure or the level table to ``lookup_problems``."""
    problems = lookup_problems(read_table(spark, data_dir, "region_lookup"))
    return Warehouse(spark, target).replace("lookup_problems", problems)


@job
def unmapped_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List codes that are missing from the lookup and so are not atomized, and suggest fixes."""
    table_names = ("charger_counts", "vehicle_counts", "region_lookup")
    return find_unknown_codes(
        *[read_table(spark, data_dir, name) for name in table_names]
    )
