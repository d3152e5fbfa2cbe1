from datetime import date

import pytest

from tests.support import rows, user
from tiffinhouse import cli
from tiffinhouse.operators.constraints import ConstraintViolation


def test_incremental_job_resumes_from_previous_run(spark, extracts, tmp_path, capsys):
    users = [user("a", "2022-02-01"), user("b", "2022-02-02"), user("c", "2022-02-03")]
    command = ["load_order_system", extracts(user_docs=users), "--limit", "2"]
    command += ["--warehouse-dir", str(tmp_path / "warehouse")]

    cli.main(command)
    assert "stg_users" in capsys.readouterr().out
    cli.main([*command, "--output", str(tmp_path / "report")])
    assert rows(spark.read.parquet(str(tmp_path / "report")))[-1][:3] == (
        "stg_users",
        1,
        3,
    )


def test_strict_refresh_fails_on_invalid_row(spark, extracts):
    with pytest.raises(ConstraintViolation, match="stg_bonus_users"):
        cli.main(["refresh_warehouse", extracts(bonus_users=[{"id": 1}]), "--strict"])


def test_report_fails_on_missing_warehouse_dir(spark, empty_dir, tmp_path):
    with pytest.raises(FileNotFoundError):
        cli.main(
            [
                "platform_margin",
                empty_dir,
                "--warehouse-dir",
                str(tmp_path / "mistyped"),
            ]
        )


def test_options_use_types_and_defaults_from_job_signature():
    command = ["backfill_settlement_month", "extracts", "--month", "2022-02-01"]
    options = cli.build_parser().parse_args(command)
    assert (options.month, options.close) == (date(2022, 2, 1), date(2022, 4, 1))


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "courier_ledger" in capsys.readouterr().out
