from datetime import date
from random import Random

import pytest

from kerbwatt.operators.atomize import atomize, roll_up
from kerbwatt.operators.closure import transitive_closure
from kerbwatt.plans.dashboard.totals import roll_up_vehicles
from kerbwatt.plans.hierarchy.editions import (
    StoredClosure,
    closure_update,
    lookup_changes,
)
from kerbwatt.plans.hierarchy.models import (
    build_models,
    build_drilldown_paths,
    build_level_table,
)
from kerbwatt.plans.hierarchy.structure import find_cycles
from kerbwatt.sources.tables import SourceError, table_path
from kerbwatt.sources.warehouse import Warehouse
from tests import brute_force
from tests.examples import LOOKUP
from tests.support import (
    assert_same_rows,
    make_dataframe,
    read_rows,
    collect_rows,
    write_tables,
)


def make_lookup(links) -> list[tuple]:
    """Build lookup rows from ``(code, parent)`` edges, using each code as the region name."""
    return [(code, code, parent, parent) for code, parent in links]


def make_chain(length: int) -> list[tuple]:
    return make_lookup(
        (f"n{index}", f"n{index - 1}" if index else None) for index in range(length)
    )


def make_random_graph(seed: int, codes: int, links: int) -> list[tuple]:
    rng = Random(seed)
    return make_lookup(
        (f"n{rng.randrange(codes)}", f"n{rng.randrange(codes)}") for _ in range(links)
    )


GRAPHS = {
    "empty": [],
    "tree": LOOKUP,
    "diamond": make_lookup(
        [("a", None), ("b", "a"), ("c", "a"), ("d", "b"), ("d", "c")]
    ),
    "orphan_and_loops": make_lookup(
        [("a", "gone"), ("b", "c"), ("c", "b"), ("d", "d")]
    ),
    "deep": make_chain(110),
    "dense": make_random_graph(1, codes=25, links=400),
}


@pytest.fixture(params=["broadcast", "too_large_to_broadcast"])
def either_size(request, monkeypatch):
    if request.param == "too_large_to_broadcast":
        monkeypatch.setattr("kerbwatt.operators.closure.MAX_BROADCAST_BYTES", 0)


@pytest.mark.parametrize("graph", GRAPHS)
def test_closure_returns_all_pairs_with_shortest_distance(spark, graph, either_size):
    expected = [
        (*pair, distance)
        for pair, distance in brute_force.compute_distances(GRAPHS[graph]).items()
    ]
    assert_same_rows(
        transitive_closure(make_dataframe(spark, "region_lookup", GRAPHS[graph])),
        expected,
    )


def test_null_code_has_ancestors_but_no_descendants(spark, either_size):
    lookup = make_lookup([("a", None), ("b", "a"), (None, "b")])
    pairs_df = transitive_closure(make_dataframe(spark, "region_lookup", lookup)).drop(
        "distance"
    )
    assert_same_rows(
        pairs_df,
        [("a", "a"), ("a", "b"), ("b", "b"), ("a", None), ("b", None), (None, None)],
    )


def test_level_table_caps_depth_at_six_and_fans_out_on_duplicate_names(spark):
    extra_rows = [
        ("twin", "n1", "n0", "n0"),
        ("like_parent", "n2", "n2", "n2"),
        ("orphan", "x", "gone", "n0"),
    ]
    levels = collect_rows(
        build_level_table(
            make_dataframe(spark, "region_lookup", make_chain(7) + extra_rows)
        )
    )
    assert sorted(row[0] for row in levels) == [
        "n0",
        "n1",
        *sorted(["n2", "n3", "n4", "n5"] * 2),
        "twin",
    ]
    assert ("n3", "n3", "n2", 4, "n0", "n1", "n2", "n3", None, None) in levels


def test_duplicate_paths_are_counted_without_being_materialized(spark):
    paths_df = build_drilldown_paths(
        make_dataframe(spark, "region_lookup", make_chain(7) * 1000)
    )
    expected = [(f"n{index}", 1000 ** (index + 1)) for index in range(6)]
    assert_same_rows(paths_df.select("region_ons", "copies"), expected)


def test_finds_long_cycle_and_excludes_nodes_outside_it(spark):
    cycle = make_lookup(
        (f"n{index:02}", f"n{(index + 1) % 30:02}") for index in range(30)
    )
    lookup_df = make_dataframe(
        spark, "region_lookup", cycle + make_lookup([("tail", "n05"), ("end", "tail")])
    )
    assert_same_rows(
        find_cycles(lookup_df), [(code, "n00", 30, 30) for code, *_ in cycle]
    )


@pytest.mark.parametrize("seed", range(2))
def test_atomic_rows_of_complete_forest_roll_up_to_published_totals(spark, seed):
    rng = Random(seed)
    lookup = make_lookup(
        (f"n{i}", f"n{rng.randrange(i)}" if i > 2 else None) for i in range(60)
    )
    leaf_counts = {
        row[0]: rng.randrange(100)
        for row in lookup
        if row[0] not in {r[3] for r in lookup}
    }
    pairs = brute_force.compute_distances(lookup)
    published_totals = [
        (
            code,
            date(2024, 1, 1),
            sum(n for leaf, n in leaf_counts.items() if (code, leaf) in pairs),
        )
        for code, *_ in lookup
    ]
    closure_df = transitive_closure(make_dataframe(spark, "region_lookup", lookup))

    atomic_df = atomize(
        make_dataframe(
            spark, "region_ons string, quarter date, n bigint", published_totals
        ),
        closure_df,
    )

    assert_same_rows(
        atomic_df, [row for row in published_totals if row[0] in leaf_counts]
    )
    assert_same_rows(atomize(atomic_df, closure_df), atomic_df)
    assert_same_rows(roll_up(atomic_df, closure_df, ["quarter"]), published_totals)


@pytest.mark.parametrize("graph", ["empty", "tree", "diamond", "orphan_and_loops"])
def test_vehicle_totals_match_generic_roll_up_with_nulls_and_duplicates(spark, graph):
    rng = Random(0)
    lookup = GRAPHS[graph] * 2 + make_lookup(
        (None, code) for code, *_ in GRAPHS[graph][:1]
    )
    codes = [None, "unknown", *(code for code, *_ in GRAPHS[graph])]
    quarters = [None, *(date(year, 3, 31) for year in range(2015, 2025))]
    rows = [(code, None, "Battery", 1) for code in codes] + [
        tuple(
            map(
                rng.choice,
                (codes, quarters, ["Battery", "battery ", None], [0, 7, None]),
            )
        )
        for _ in range(60)
    ]
    vehicles_df = make_dataframe(spark, "vehicle_counts", rows + rows[::2])
    closure_df = transitive_closure(make_dataframe(spark, "region_lookup", lookup))

    atomic_df = atomize(vehicles_df, closure_df).selectExpr("*", "1 AS atomic_rows")
    expected_df = roll_up(atomic_df, closure_df, ["quarter", "fuel_type"])

    assert_same_rows(roll_up_vehicles(vehicles_df, closure_df), expected_df)
    empty_df = roll_up_vehicles(make_dataframe(spark, "vehicle_counts", []), closure_df)
    assert (empty_df.dtypes, empty_df.collect()) == (expected_df.dtypes, [])


def expected_closure_changes(
    old_lookup: list[tuple], new_lookup: list[tuple]
) -> list[tuple]:
    old_pairs = brute_force.compute_distances(old_lookup).keys()
    new_pairs = brute_force.compute_distances(new_lookup).keys()
    return [(*pair, "inserted") for pair in new_pairs - old_pairs] + [
        (*pair, "deleted") for pair in old_pairs - new_pairs
    ]


def test_closure_update_returns_inserted_and_deleted_pairs(
    spark, data_dir, either_size
):
    new_lookup = brute_force.parse_lookup_rows(read_rows(data_dir, "lookup_files"))
    expected = expected_closure_changes(
        read_rows(data_dir, "region_lookup"), new_lookup
    )
    assert_same_rows(closure_update(spark, data_dir), expected)


def test_stored_closure_updates_across_lookup_versions(spark, tmp_path):
    stored_closure = StoredClosure(Warehouse(spark, tmp_path))
    old_lookup = []
    base_lookup = make_random_graph(2, codes=40, links=55)
    for new_lookup in (
        base_lookup,
        base_lookup[4:] + make_random_graph(3, codes=45, links=5),
        base_lookup,
        [],
    ):
        changes_df = stored_closure.follow(
            make_dataframe(spark, "region_lookup", new_lookup)
        )
        assert_same_rows(changes_df, expected_closure_changes(old_lookup, new_lookup))
        assert_same_rows(
            stored_closure.table.read(), brute_force.compute_distances(new_lookup)
        )
        old_lookup = new_lookup


def test_lookup_changes_compare_sets_of_names_and_parents(spark, data_dir):
    def concat_distinct(rows: list[tuple], code: str, column: int) -> str | None:
        values = sorted({row[column] for row in rows if row[0] == code} - {None})
        return "|".join(values) if values else None

    old_lookup = read_rows(data_dir, "region_lookup")
    new_lookup = brute_force.parse_lookup_rows(read_rows(data_dir, "lookup_files"))
    old_codes, new_codes = (
        {row[0] for row in rows} - {None} for rows in (old_lookup, new_lookup)
    )
    expected = [
        (code, "added", None, concat_distinct(new_lookup, code, 1))
        for code in new_codes - old_codes
    ]
    expected += [
        (code, "abolished", concat_distinct(old_lookup, code, 1), None)
        for code in old_codes - new_codes
    ]
    expected += [
        (
            code,
            change,
            concat_distinct(old_lookup, code, column),
            concat_distinct(new_lookup, code, column),
        )
        for code in old_codes & new_codes
        for change, column in (("renamed", 1), ("moved", 3))
        if concat_distinct(old_lookup, code, column)
        != concat_distinct(new_lookup, code, column)
    ]
    assert_same_rows(lookup_changes(spark, data_dir), expected)


@pytest.mark.parametrize("job", [lookup_changes, closure_update])
def test_returns_no_changes_without_lookup_files(spark, tmp_path, job):
    assert job(
        spark, write_tables(tmp_path, region_lookup=LOOKUP, lookup_files=[])
    ).isEmpty()


def test_build_models_rejects_missing_tables_and_columns(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", region_lookup=LOOKUP)
    make_dataframe(spark, "region_ons string, quarter date", []).write.parquet(
        table_path(input_dir, "vehicle_counts")
    )
    with pytest.raises(
        SourceError, match="charger_counts is missing; vehicle_counts lacks fuel_type"
    ):
        build_models(spark, input_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()
