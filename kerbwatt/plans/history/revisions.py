"""Track revisions to each page's charger figures across releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    max_by,
    min_by,
    struct,
)

from kerbwatt.functions.numbers import ratio
from kerbwatt.operators.joins import join_skewed
from kerbwatt.operators.ranking import with_neighbours
from kerbwatt.operators.sheets import ValidatedSheets, unpivot
from kerbwatt.plans.dashboard.figures import REGION_QUARTER
from kerbwatt.plans.history.current import RELEASE_ORDER, newest_sheets
from kerbwatt.plans.loading import layouts
from kerbwatt.plans.loading.facts import check_archive
from kerbwatt.registry import job
from kerbwatt.runtime import stage
from kerbwatt.sources.tables import read_table
from kerbwatt.sources.warehouse import Warehouse


def _get_records_with_region_code(sheets: ValidatedSheets) -> DataFrame:
    return sheets.records(layouts.ALL_CHARGERS).filter("region_ons IS NOT NULL")


def extract_release_figures(sheets: ValidatedSheets) -> DataFrame:
    """Return one ``all_chargers`` value per accepted workbook, region and quarter.

    The fast-charger sheet is part of workbook validation, but its rows are not needed here.
    """
    return stage(
        unpivot(_get_records_with_region_code(sheets))
        .groupBy("path", "region_ons", col("period").alias("quarter"))
        .agg(F.max("figure").alias("all_chargers"))
    )


def compare_consecutive_releases(figures: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Diff consecutive releases of each page, up to the earlier release's last quarter."""
    last_quarters = figures.groupBy("path").agg(F.max("quarter").alias("horizon"))
    release_pairs = stage(
        with_neighbours(catalogue.join(last_quarters, "path"), ["url"], RELEASE_ORDER)
        .selectExpr("path AS previous_path", "horizon", "following.path AS path")
        .filter("path IS NOT NULL")
    )

    def get_comparable_figures(join_key: str, is_new: bool) -> DataFrame:
        joined = join_skewed(
            figures.withColumnRenamed("path", join_key), release_pairs, [join_key]
        )
        return joined.filter("quarter <= horizon").withColumn("is_new", lit(is_new))

    return (
        get_comparable_figures("previous_path", False)
        .unionByName(get_comparable_figures("path", True))
        .groupBy("path", *REGION_QUARTER, "previous_path")
        .agg(
            expr(
                "if(count(*) = 2, 'revised', if(any(is_new), 'added', 'removed')) AS change"
            ),
            expr("max(all_chargers) FILTER (WHERE NOT is_new) AS old_chargers"),
            expr("max(all_chargers) FILTER (WHERE is_new) AS new_chargers"),
        )
        .filter("change <> 'revised' OR NOT old_chargers <=> new_chargers")
    )


def build_version_history(figures: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per run of consecutive releases with equal values.

    If releases of a page share a publication time, only the reissue (greatest path) is kept. Each
    window partition holds the published values for a single page, region and quarter.
    """
    deduplicated = (
        catalogue.join(figures.select("path").distinct(), "path")
        .groupBy("url", "published_at")
        .agg(F.max("path").alias("path"))
    )
    releases = with_neighbours(deduplicated, ["url"], ["published_at"]).selectExpr(
        *deduplicated.columns, "following.published_at AS superseded_at"
    )
    window = Window.partitionBy("url", *REGION_QUARTER).orderBy("published_at")
    is_consecutive = lag("superseded_at").over(window).eqNullSafe(col("published_at"))
    is_unchanged = lag("all_chargers").over(window).eqNullSafe(col("all_chargers"))
    return (
        join_skewed(figures, stage(releases), ["path"])
        .withColumn("starts_run", ~(is_consecutive & is_unchanged))
        .withColumn("run", count_if("starts_run").over(window))
        .groupBy("url", *REGION_QUARTER, "run")
        .agg(
            F.min("published_at").alias("valid_from"),
            max_by("superseded_at", "published_at").alias("valid_to"),
            F.max("all_chargers").alias("all_chargers"),
        )
        .drop("run")
    )


def summarize_revisions(figures: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Aggregate revisions by quarter for figures that a page published more than once.

    In ``net_revision``, increases and decreases cancel out, so it measures bias.
    ``gross_revision`` uses absolute changes. Both are relative to the sum of the original values.
    """
    release_order = struct(*RELEASE_ORDER)
    return (
        join_skewed(figures.filter("all_chargers IS NOT NULL"), catalogue, ["path"])
        .groupBy("url", *REGION_QUARTER)
        .agg(
            min_by("all_chargers", release_order).alias("original"),
            max_by("all_chargers", release_order).alias("latest"),
            count("*").alias("statements"),
        )
        .filter("statements > 1")
        .groupBy("quarter")
        .agg(
            expr("count(*) AS figures"),
            expr("count_if(latest > original) AS raised"),
            expr("count_if(latest < original) AS lowered"),
            expr("sum(original) AS base"),
            expr("sum(latest - original) AS net"),
            expr("sum(abs(latest - original)) AS gross"),
        )
        .withColumns(
            {
                "net_revision": ratio("net", "base"),
                "gross_revision": ratio("gross", "base"),
            }
        )
        .drop("base", "net", "gross")
    )


def find_page_conflicts(latest_figures: DataFrame) -> DataFrame:
    """Find figures that conflict across pages, given the latest release of each page.

    Ties are broken by path: the smallest for the lowest value and the greatest for the highest.
    """
    value_with_path = struct("all_chargers", "path")
    return (
        latest_figures.filter("all_chargers IS NOT NULL")
        .groupBy(*REGION_QUARTER)
        .agg(
            count("*").alias("pages"),
            F.min(value_with_path).alias("low"),
            F.max(value_with_path).alias("high"),
        )
        .filter("low.all_chargers < high.all_chargers")
        .selectExpr(
            *REGION_QUARTER,
            "pages",
            "low.all_chargers AS lowest",
            "low.path AS lowest_path",
            "high.all_chargers AS highest",
            "high.path AS highest_path",
        )
    )


@job
def overlapping_release_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the charger figures that differ between the current national and local workbooks."""
    sheets = check_archive(spark, data_dir, "chargers")
    catalogue = read_table(spark, data_dir, "workbooks")
    latest_sheets = newest_sheets(
        sheets, _get_records_with_region_code(sheets), catalogue
    )
    return find_page_conflicts(extract_release_figures(latest_sheets))


@job
def revision_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and direction of revisions to the original charger figures by quarter."""
    figures = extract_release_figures(check_archive(spark, data_dir, "chargers"))
    return summarize_revisions(figures, read_table(spark, data_dir, "workbooks"))


@job
def release_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which historical charger figures each release revised, added or removed."""
    figures = extract_release_figures(check_archive(spark, data_dir, "chargers"))
    return compare_consecutive_releases(
        figures, read_table(spark, data_dir, "workbooks")
    )


@job
def charger_figure_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store every published version of each charger figure with its validity period."""
    figures = extract_release_figures(check_archive(spark, data_dir, "chargers"))
    history = build_version_history(figures, read_table(spark, data_dir, "workbooks"))
    return Warehouse(spark, target).replace("charger_figure_history", history)
