import json
from dataclasses import asdict

import pytest

from tests.trips import (
    to_arrow_table,
    write_monthly_upload,
    edge_case_trips,
    trip,
    write,
)
from tripmill import Lakehouse, Settings, TableNames
from tripmill.cli import main
from tripmill.menu import REPORTS
from tripmill.plans.full_run import run_all


def tripmill(lake: Lakehouse, *args: str) -> int:
    root = lake.settings.upload_path.removesuffix("/uploads")
    table_options = [
        f"--table={role}={name}" for role, name in asdict(lake.settings.tables).items()
    ]
    return main([*map(str, args), "--root", root, *table_options], lake.spark)


@pytest.fixture(scope="module")
def stocked(spark, tmp_path_factory, odd_dir) -> Lakehouse:
    root = tmp_path_factory.mktemp("stocked")
    lake = Lakehouse(
        spark,
        Settings.under(str(root), tables=TableNames().with_schema_suffix("stocked")),
    )
    write_monthly_upload(root / "uploads", "2023-01", edge_case_trips()[:60])
    run_all(lake)
    tripmill(lake, "load-zones", f"{odd_dir}/taxi_zones.parquet")
    return lake


def test_stages_run_individually_and_load_new_and_revised_months(lake, uploads, capsys):
    write_monthly_upload(
        uploads, "2023-01", [trip("2023-01-05 08:00"), trip("2023-01-06 08:00", 0)]
    )
    for stage in ("ingest", "curate", "publish"):
        assert tripmill(lake, stage) == 0
    assert '"retention_percentage": 50.0' in capsys.readouterr().out

    tripmill(
        lake,
        "add",
        write_monthly_upload(uploads, "2023-05", [trip("2023-05-05 08:00")]),
    )
    assert "inserted" in capsys.readouterr().out
    tripmill(
        lake,
        "revise",
        write_monthly_upload(
            uploads, "2023-05", [trip("2023-05-05 09:00", total_amount=33.5)]
        ),
    )
    assert "33.5" in capsys.readouterr().out
    assert [row.pickup_hour for row in lake.hourly_passengers.read().collect()] == [9]


def test_check_exits_with_1_when_expectation_fails(stocked, tmp_path):
    lenient_config = tmp_path / "lenient.json"
    lenient_config.write_text(
        json.dumps(
            [{"name": "paid", "fails_when": "total_amount < 0", "allowed_share": 0.5}]
        )
    )
    assert (
        tripmill(stocked, "check"),
        tripmill(stocked, "check", "--expectations", lenient_config),
    ) == (1, 0)


@pytest.mark.parametrize(
    "name", [name for name in REPORTS if name not in ("handled_files", "late_trips")]
)
def test_reports_run_on_stored_tables(stocked, capsys, name):
    assert tripmill(stocked, "report", name) == 0
    assert capsys.readouterr().out.startswith("+-")


@pytest.mark.parametrize(
    "job", ["cube", "quarantine", "summarize", "refresh-outliers", "backfill", "verify"]
)
def test_auxiliary_jobs_run_on_stored_tables(spark, stocked, tmp_path, job):
    assert tripmill(stocked, job, "--output", tmp_path / "result") == 0
    assert not spark.read.parquet(str(tmp_path / "result")).isEmpty()


def test_gate_migrate_and_compact_commands_succeed(lake, uploads, capsys):
    write_monthly_upload(
        uploads, "2023-05", [trip("2023-05-05 08:00", total_amount=-1.0)]
    )
    for command in (
        ["ingest", "--verify"],
        ["gate", "--limit=negative_amount=1"],
        ["migrate", "--table-format=ORC"],
    ):
        assert tripmill(lake, *command) == 0
    assert tripmill(lake, "compact", "silver", "--target-mib=1") == 0
    assert "/silver" in capsys.readouterr().out.splitlines()[-1]
    assert (lake.silver.read().count(), lake.silver.published().file_format) == (
        1,
        "orc",
    )


def test_reports_show_file_ledger_and_late_trips(lake, uploads, tmp_path, capsys):
    (uploads / "yellow_tripdata_2023-01.parquet").touch()
    tripmill(lake, "load-new")
    tripmill(
        lake,
        "stream",
        "late_trips",
        write(tmp_path / "feed.parquet", to_arrow_table([trip()])),
    )
    capsys.readouterr()
    tripmill(lake, "report", "handled_files")
    tripmill(lake, "report", "late_trips")
    output = capsys.readouterr().out
    assert "quarantined" in output
    assert "2023-02-02 06:00:00" in output


@pytest.mark.parametrize(
    "option", ["--table=platinum=gold.trips", "--period=2023-06-01/2023-01-01"]
)
def test_invalid_option_exits_with_usage_error(lake, option):
    with pytest.raises(SystemExit, match="2"):
        tripmill(lake, "curate", option)


def test_empty_upload_directory_logs_one_line_error(lake, uploads, caplog):
    assert tripmill(lake, "ingest") == 1
    assert caplog.messages[-1].endswith("holds no .parquet file")


def test_reads_options_from_args_file(stocked, tmp_path, capsys):
    (tmp_path / "quiet.args").write_text("--rows=1\n--period=2023-01\n")
    assert tripmill(stocked, "report", "rule_impact", f"@{tmp_path}/quiet.args") == 0
    assert "only showing top 1 row" in capsys.readouterr().out
