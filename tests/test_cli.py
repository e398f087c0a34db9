"""Tests for the CLI and parameter file parsing."""

import json
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tallyhouse.catalog import jobs
from tallyhouse.cli import main
from tallyhouse.plans.totals.jobs import ledger_reconcile_to_totals
from tallyhouse.settings import Settings, read_parameter_file
from tests.support import assert_matches_job_sql

ROOT = Path(__file__).parents[1]


def test_every_job_appears_in_list_output_and_readme(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )
    readme = (ROOT / "README.md").read_text(encoding="utf-8")
    assert not [name for name in jobs() if f"`{name}`" not in readme]


def test_run_compact_and_export_with_parameter_file(
    spark, sample_dir, tmp_path, caplog
):
    params_path = tmp_path / "parameters.json"
    export_dir = str(tmp_path / "export")
    values = {
        "input_dir": sample_dir,
        "warehouse_dir": str(tmp_path),
        "load_period": "9 days",
    }
    params_path.write_text(json.dumps(values))
    overrides = ["--run-time", "2021-02-07", "--set", "load_period=2 hours"]
    assert (
        main(
            [
                "run",
                "ledger_reconcile_to_totals",
                "--params",
                str(params_path),
                *overrides,
            ]
        )
        == 0
    )
    assert "clean rows added to the store" in caplog.text
    table_dir = str(tmp_path / "agg" / "tb_operations_agg")
    assert main(["compact", table_dir]) == 0
    assert main(["read", table_dir, "--output", export_dir]) == 0
    assert_matches_job_sql(
        spark.read.parquet(export_dir), ledger_reconcile_to_totals, sample_dir
    )


def test_generate_run_and_query(spark, input_dir, tmp_path, capsys):
    assert (
        main(
            ["generate", "--input", input_dir, "--users", "20", "--ledger-rows", "321"]
        )
        == 0
    )
    assert main(["run", "reconcile_summary", "--input", input_dir]) == 0
    assert "321|" in capsys.readouterr().out
    assert (
        main(["run", "sat_users", "--input", input_dir, "--warehouse", str(tmp_path)])
        == 0
    )
    assert (
        main(["sql", str(tmp_path), "SELECT count(*) || ' users' FROM vault_s_users"])
        == 0
    )
    assert "20 users|" in capsys.readouterr().out
    assert spark.catalog.dropTempView("vault_s_users")


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ("run no_such_job --input nowhere", "no job called"),
        ("run hub_users", "--input"),
        ("run hub_users --input nowhere", "PATH_NOT_FOUND"),
        ("run stream_daily_close --input nowhere", "no input table"),
        ("run hub_users --params nowhere.json", "nowhere.json"),
        (
            "run hub_users --input nowhere --set tolerence=1",
            "unknown parameters: tolerence",
        ),
        ("read nowhere", "no table"),
    ],
)
def test_invalid_arguments_print_error_and_exit_nonzero(
    spark, capsys, arguments, complaint
):
    assert main(arguments.split()) == 1
    assert complaint in capsys.readouterr().err


def test_example_parameter_file_matches_defaults():
    values = read_parameter_file(ROOT / "conf" / "example.json")
    del values["input_dir"], values["warehouse_dir"]
    assert Settings.parse(values) == Settings()


def test_parses_parameters_from_strings():
    values = {
        "run_time": "2021-02-07T03:00:00+02:00",
        "tolerance": "0.1",
        "nulls_differ": "true",
        "period_types": "DAY,YEAR",
        "load_period": "90 minutes",
        "seed": "7",
    }
    assert Settings.parse(values) == Settings(
        run_time=datetime(2021, 2, 7, 1),
        tolerance=Decimal("0.1"),
        nulls_differ=True,
        period_types=("DAY", "YEAR"),
        load_period=timedelta(minutes=90),
        seed=7,
    )


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("period_types", ["DAY", "DAY"]),
        ("period_types", ["FORTNIGHT"]),
        ("compared_fields", []),
        ("refresh_scope", "all"),
        ("load_period", "soon"),
        ("load_period", 2),
        ("load_period", "0 hours"),
        ("tolerance", "much"),
        ("tolerance", 0),
        ("nulls_differ", "perhaps"),
        ("max_partitions", 0),
        ("catch_up_runs", -1),
    ],
)
def test_invalid_value_raises_error_with_parameter_name(name, value):
    with pytest.raises(ValueError, match=name):
        Settings.parse({name: value})
