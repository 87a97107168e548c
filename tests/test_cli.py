import pyarrow.parquet as pq
import pytest

from kerbwatt.cli import main
from kerbwatt.registry import all_jobs
from tests.examples import LOOKUP, VEHICLE_PATH, vehicle_sheets
from tests.support import ods_from_sheets, read_rows, write_tables


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) < set(capsys.readouterr().out.split())


def test_job_writes_target_table_and_output(spark, tmp_path):
    input_dir = write_tables(tmp_path / "data", region_lookup=LOOKUP)
    options = [
        "--target",
        str(tmp_path / "tables"),
        "--output",
        str(tmp_path / "result"),
    ]
    assert main(["region_closure", input_dir, *options]) == 0
    assert len(read_rows(tmp_path / "tables", "region_closure")) == 19
    assert len(pq.read_table(tmp_path / "result")) == 19


def test_stored_tables_can_be_queried_by_name(spark, tmp_path, capsys):
    input_dir = write_tables(tmp_path / "data", region_lookup=LOOKUP)
    target_dir = str(tmp_path / "tables")
    assert main(["filtered_hierarchy", input_dir, "--target", target_dir]) == 0
    capsys.readouterr()
    assert (
        main(["sql", target_dir, "SELECT sum(depth) AS all FROM filtered_hierarchy"])
        == 0
    )
    assert "|19 |" in capsys.readouterr().out


def test_failed_job_returns_nonzero_exit_code(spark, tmp_path):
    assert main(["build_models", str(tmp_path)]) == 1


def test_watch_loads_files_from_landing_directory(spark, tmp_path, capsys):
    workbook_path = tmp_path / "landing" / VEHICLE_PATH
    workbook_path.parent.mkdir(parents=True)
    workbook_path.write_bytes(ods_from_sheets(vehicle_sheets()))
    for _ in range(2):
        assert main(["watch", str(tmp_path / "landing"), str(tmp_path / "tables")]) == 0
        assert f"|{VEHICLE_PATH}|loaded|6 " in capsys.readouterr().out
