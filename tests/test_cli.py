"""Test the command-line interface."""

import pandas as pd
import pytest

from wagebasket.cli import main
from wagebasket.jobs import find_jobs


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(find_jobs()) <= set(capsys.readouterr().out.split())


def test_prints_job_result(spark, awkward_dir, capsys):
    main(["payroll_code_audit", awkward_dir])
    assert "swapped" in capsys.readouterr().out


@pytest.mark.parametrize(
    "prefix, problem", [("", "cannot be read"), ("marts:", "No finished")]
)
def test_invalid_source_path_exits_with_error_message(spark, tmp_path, prefix, problem):
    with pytest.raises(SystemExit, match=problem):
        main(["wage_declines", f"{prefix}{tmp_path}"])


def test_streaming_job_writes_table_and_exports_result(spark, awkward_dir, tmp_path):
    export_args = ["--export", f"{tmp_path}/export", "--format", "csv"]
    main(["stream_wage_declines", awkward_dir, f"{tmp_path}/tables", *export_args])
    declines = pd.concat(map(pd.read_csv, tmp_path.glob("export/*.csv")))
    assert len(declines) > 0 and (declines.salary_diff < 0).all()
    assert any(tmp_path.glob("tables/**/wage_declines/*/_SUCCESS"))
