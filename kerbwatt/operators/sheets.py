"""Validate sheets from any number of workbooks against layouts and unpivot them to long format.

The unit of work is the sheet row. No task has to hold a whole sheet or workbook, so one large
national workbook parallelizes as well as many local ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cache, cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    expr,
    flatten,
    inline,
    lit,
    map_from_arrays,
    sequence,
    struct,
    transform,
    when,
)

from kerbwatt.functions.numbers import coerce_number
from kerbwatt.operators.joins import join_many_to_many
from kerbwatt.runtime import repartition_across_cores, stage

SHEET_KEYS = ["path", "sheet"]
# Runs of this many rows go round-robin to salt buckets (bands), each with a copy of the header.
ROWS_PER_RUN = 256
MAX_BANDS = 4096
# Limit for broadcasting headers, in cells across all replicas (roughly 50 bytes per cell).
MAX_BROADCAST_CELLS = 1_000_000


@dataclass(frozen=True)
class Sheets:
    """Sheet contents and dimensions as two DataFrames.

    ``rows`` has ``path, sheet, row_no``, a ``values`` map from column number to text, and
    ``date_columns``, the columns whose cells are dates. ``extents`` lists the sheets to process as
    ``path, sheet, last_row, last_column``.
    """

    rows: DataFrame
    extents: DataFrame

    @classmethod
    def from_cells(cls, cells: DataFrame) -> Sheets:
        """Build a lazy view of a cell table. Sheet and row number filters are still pushed down."""
        rows = cells.groupBy(*SHEET_KEYS, "row_no").agg(
            expr("map_from_entries(collect_list(struct(col_no, value))) AS values"),
            expr("collect_list(col_no) FILTER (WHERE kind = 'date') AS date_columns"),
        )
        return cls(rows, _extents(cells, col("col_no")))

    @classmethod
    def gather(cls, cells: DataFrame) -> Sheets:
        """Scan a cell table once and materialize its rows. Use when reading more than headers."""
        rows = stage(cls.from_cells(cells).rows)
        return cls(rows, _extents(rows, expr("array_max(map_keys(values))")))


def _extents(df: DataFrame, col_no: Column) -> DataFrame:
    aggregates = F.max("row_no").alias("last_row"), F.max(col_no).alias("last_column")
    return df.groupBy(*SHEET_KEYS).agg(*aggregates)


@dataclass(frozen=True, kw_only=True, eq=False)
class Layout:
    """The expected structure of a sheet.

    The sheet is required in every workbook whose path contains ``workbook``. ``labels`` maps each
    label column's name to its header text, which must appear within ``label_columns`` if that is
    set. The first ``skip_rows`` rows after the header are ignored.
    """

    workbook: str
    sheet: str
    header_row: int
    labels: Mapping[str, str]
    label_columns: range | None = None
    min_columns: int = 1
    skip_rows: int = 0
    clean_header: Callable[[Column], Column] = lambda header: header

    def is_header(self) -> Column:
        """Return a predicate matching this sheet's header row."""
        return (col("sheet") == self.sheet) & (col("row_no") == self.header_row)

    def is_body(self) -> Column:
        """Return a predicate matching this sheet's data rows."""
        return (col("sheet") == self.sheet) & (
            col("row_no") > self.header_row + self.skip_rows
        )


@dataclass(frozen=True, kw_only=True, eq=False)
class PeriodColumns(Layout):
    """A layout with one period per non-label column, parsed by ``period(header, is_date)``."""

    period: Callable[[Column, Column], Column]


@dataclass(frozen=True, kw_only=True, eq=False)
class PeriodRows(Layout):
    """A layout with one period per row, parsed by ``period(month, year)``.

    The first two columns hold month and year in either order. ``labels`` must include ``month``.
    """

    period: Callable[[Column, Column], Column]

    def row_period(self, month_column: Column | int) -> Column:
        """Parse a row's period, given which of its first two columns holds the month."""
        values = col("values")
        return self.period(values[month_column], values[3 - month_column])


def per_sheet(
    layouts: Sequence[Layout], build_expr: Callable[[Layout], Column]
) -> Column:
    """Return a column that evaluates ``build_expr(layout)`` for the layout of each row's sheet."""
    cases = [
        when(col("sheet") == layout.sheet, build_expr(layout)) for layout in layouts
    ]
    return coalesce(*cases, lit(None))


class ValidatedSheets:
    """Sheets validated against layouts. A workbook with any validation error yields no records.

    ``report`` has one row per workbook and expected sheet. Its ``status`` is ``missing_sheet``,
    ``bad_header``, ``bad_period`` or ``ok``, and ``accepted`` is true if the whole workbook passed.
    """

    def __init__(self, sheets: Sheets, layouts: Sequence[Layout]):
        self._rows = sheets.rows
        self._layouts = layouts
        self.report = stage(
            _validate_sheets(_summarize_sheets(sheets, layouts), layouts)
        )

    def only(self, workbooks: DataFrame) -> ValidatedSheets:
        """Return a copy filtered to the ``path`` values in ``workbooks``, before any unpivoting."""
        filtered = copy(self)
        filtered.report = stage(self.report.join(workbooks, "path", "left_semi"))
        return filtered

    def faults(self) -> DataFrame:
        """Return ``path, sheet, reason`` for each sheet that failed validation."""
        return self.report.filter("status <> 'ok'").selectExpr(
            *SHEET_KEYS, "status AS reason"
        )

    def absences(self, cells: DataFrame) -> DataFrame:
        """Return ``faults`` rows for the workbooks in ``cells`` that have no sheet to validate."""
        matches_layout = reduce(
            or_, [col("path").contains(layout.workbook) for layout in self._layouts]
        )
        paths = cells.filter(matches_layout).select("path").distinct()
        expected = _with_expected_sheet(
            paths.join(self.report, "path", "left_anti"), self._layouts
        )
        return expected.withColumn("reason", lit("missing_sheet"))

    def records(self, layout: Layout) -> DataFrame:
        """Return a sheet's data rows, with their labels as columns.

        Each row also has ``row_no``, ``values``, its sheet's ``header`` and ``last_column``, and,
        depending on the layout, either the sheet's ``periods`` or its own ``period``.
        """
        return self._under_header(layout, self._accepted(layout))

    def paired_records(
        self, layout: Layout, right_layout: Layout, join_key: str
    ) -> DataFrame:
        """Left join a sheet's records to those of ``right_layout`` on the label ``join_key``.

        The right sheet's labels and values are prefixed with ``twin_``, and each ``periods`` entry
        gets ``twin_col_no``, the right sheet's column for the same date. Unpivoting the result is
        equivalent to left joining the two long tables on label and period, but this shuffles one
        row per sheet row instead of one per cell.
        """
        right_periods = self._accepted(right_layout).selectExpr(
            "path", "periods AS twin_periods"
        )
        # Split off unmatched periods so that duplicate right-side rows don't duplicate them.
        sheet_metadata = (
            repartition_across_cores(
                self._accepted(layout).join(right_periods, "path"), "path"
            )
            .select("path", "last_row", "label_columns", _split_shared_periods())
            .filter("size(periods) > 0")
        )
        right_cols = [
            col(name).alias(f"twin_{name}") for name in [*right_layout.labels, "values"]
        ]
        right = self.records(right_layout).select(
            "path", join_key, lit(True).alias("shared"), *right_cols
        )
        left = self._under_header(layout, sheet_metadata)
        # Likewise, duplicate right-side columns must not duplicate the values of an unmatched row.
        periods = expr(
            "nvl2(twin_values, periods, filter(periods, column -> column.repeat = 0))"
        )
        joined = join_many_to_many(
            left, right, [join_key, "path", "shared"], "row_no", "left"
        )
        return joined.withColumn("periods", periods)

    def _accepted(self, layout: Layout) -> DataFrame:
        return self.report.filter(
            col("accepted") & (col("sheet") == layout.sheet)
        ).drop("sheet")

    def _under_header(self, layout: Layout, sheet_metadata: DataFrame) -> DataFrame:
        columns = {
            name: expr(f"values[label_columns['{name}']]") for name in layout.labels
        }
        if isinstance(layout, PeriodRows):
            columns["period"] = layout.row_period(expr("label_columns['month']"))
        # Salt the header join by band so that a long sheet's path doesn't become a hot key.
        salt = expr(f"(row_no DIV {ROWS_PER_RUN}) % {MAX_BANDS}")
        data_rows = self._rows.filter(layout.is_body()).withColumn("band", salt)
        headers = sheet_metadata.withColumn(
            "band", explode(sequence(lit(0), _band_count() - 1))
        )
        return data_rows.join(
            headers.hint(self._header_join), ["path", "band"]
        ).withColumns(columns)

    @cached_property
    def _header_join(self) -> str:
        """Choose the join hint by cell count; Spark would use the much smaller compressed size."""
        num_cells = self.report.agg(F.sum(_band_count() * col("last_column"))).first()[
            0
        ]
        return "broadcast" if (num_cells or 0) <= MAX_BROADCAST_CELLS else "merge"


def unpivot(records: DataFrame, columns: Column | str = "periods") -> DataFrame:
    """Return one row per record and ``columns`` entry, with the cell's numeric value as ``figure``.

    ``columns`` is an array of structs with a ``col_no``; their fields become columns. Empty and
    non-numeric cells are kept, with a null ``figure``.
    """
    numeric_value = coerce_number(expr("values[col_no]"))
    return records.select("*", inline(columns)).withColumn("figure", numeric_value)


def _band_count() -> Column:
    return expr(f"least(last_row DIV {ROWS_PER_RUN} + 1, {MAX_BANDS})")


def _split_shared_periods() -> Column:
    """Explode a row into two: the ``periods`` ``shared`` with ``twin_periods``, and the rest."""

    def with_match_fields(
        entry: Column, right_col_no: Column, match_index: Column
    ) -> Column:
        return entry.withField("twin_col_no", right_col_no.cast("int")).withField(
            "repeat", match_index
        )

    def find_matches(entry: Column) -> Column:
        matches = F.filter(
            "twin_periods", lambda right: right["period"] == entry["period"]
        )
        return transform(
            matches,
            lambda right, index: with_match_fields(entry, right["col_no"], index),
        )

    left_only = expr(
        "filter(periods, own -> NOT array_contains(twin_periods.period, own.period))"
    )
    matched = flatten(transform("periods", find_matches))
    unmatched = transform(
        left_only, lambda entry: with_match_fields(entry, lit(None), lit(0))
    )
    periods_by_match = create_map(lit(True), matched, lit(False), unmatched)
    return explode(periods_by_match).alias("shared", "periods")


def _with_expected_sheet(df: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Explode each row into one row per ``sheet`` expected for its path."""
    expected = [
        when(col("path").contains(layout.workbook), layout.sheet) for layout in layouts
    ]
    return df.withColumn("sheet", explode(array(*expected))).filter("sheet IS NOT NULL")


def _summarize_sheets(sheets: Sheets, layouts: Sequence[Layout]) -> DataFrame:
    """Compute the metadata needed to validate each expected sheet."""
    extents = (
        _with_expected_sheet(
            sheets.extents.withColumnRenamed("sheet", "present"), layouts
        )
        .groupBy(*SHEET_KEYS)
        .agg(
            expr("max(if(present = sheet, last_row, 0)) AS last_row"),
            expr("max(if(present = sheet, last_column, 0)) AS last_column"),
        )
    )
    headers = sheets.rows.filter(
        reduce(or_, [layout.is_header() for layout in layouts])
    )
    summary = extents.join(headers.drop("row_no"), SHEET_KEYS, "left")

    row_layouts = [layout for layout in layouts if isinstance(layout, PeriodRows)]
    if not row_layouts:
        return summary.withColumn("month_columns", lit(None).cast("array<int>"))
    # Record which month/year column order parses for each row, to avoid a join with the header.
    month_column = per_sheet(row_layouts, _find_month_column)
    data_rows = sheets.rows.filter(
        reduce(or_, [layout.is_body() for layout in row_layouts])
    )
    month_positions = data_rows.groupBy(*SHEET_KEYS).agg(
        collect_set(month_column).alias("month_columns")
    )
    return summary.join(month_positions, SHEET_KEYS, "left")


def _validate_sheets(summary: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Locate each sheet's labels and periods, and add ``status`` and ``accepted``."""
    wide_layouts = [layout for layout in layouts if isinstance(layout, PeriodColumns)]
    header = expr(
        "transform(sequence(1, greatest(last_column, 1)), col_no -> values[col_no])"
    )
    periods = per_sheet(wide_layouts, _find_periods).cast(
        "array<struct<col_no: int, period: date>>"
    )
    too_few_columns = col("last_column") < per_sheet(
        layouts, lambda layout: lit(layout.min_columns)
    )
    status = (
        when(expr("last_row = 0"), "missing_sheet")
        .when(
            too_few_columns | expr("array_contains(map_values(label_columns), 0)"),
            "bad_header",
        )
        .when(expr("exists(periods, column -> column.period IS NULL)"), "bad_period")
        .when(
            expr("exists(month_columns, found -> found <> label_columns['month'])"),
            "bad_period",
        )
        .otherwise("ok")
    )
    return (
        repartition_across_cores(summary, "path")
        .withColumn("header", header)
        .withColumn("label_columns", per_sheet(layouts, _find_labels))
        .withColumn("periods", periods)
        .withColumn("status", status)
        .drop("values", "date_columns", "month_columns")
        .withColumn(
            "accepted", expr("every(status = 'ok')").over(Window.partitionBy("path"))
        )
    )


@cache
def _find_labels(layout: Layout) -> Column:
    """Map each label to the first column with a matching header, or to 0 if there is none."""

    def clean_candidate(header: Column, index: Column) -> Column:
        cleaned = layout.clean_header(header)
        allowed = layout.label_columns
        return (
            when((index + 1).between(allowed[0], allowed[-1]), cleaned)
            if allowed
            else cleaned
        )

    candidates = transform("header", clean_candidate)
    positions = array(
        *[array_position(candidates, header) for header in layout.labels.values()]
    )
    return map_from_arrays(lit(list(layout.labels)), positions.cast("array<int>"))


@cache
def _find_periods(layout: PeriodColumns) -> Column:
    """Return an array of ``(col_no, period)`` for all non-label columns."""

    def parse_period(col_no: Column) -> Column:
        period = layout.period(
            col("values")[col_no], array_contains("date_columns", col_no)
        )
        return struct(col_no.alias("col_no"), period.alias("period"))

    period_columns = expr(
        "array_except(sequence(1, size(header)), map_values(label_columns))"
    )
    return transform(period_columns, parse_period)


@cache
def _find_month_column(layout: PeriodRows) -> Column:
    """Return the month column (1 or 2) for which a row's period parses, or 0 if neither does."""
    is_parseable = {column: layout.row_period(column).isNotNull() for column in (1, 2)}
    return when(is_parseable[2], 2).when(is_parseable[1], 1).otherwise(0)
