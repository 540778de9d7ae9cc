"""Tests for the CLI and job output handling."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fundlake import cli
from fundlake.sinks.output import JobOutput
from fundlake.storage import make_unique_path
from tests.support import read_dicts


def make_fake_session(conf: dict, master: str) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_cli_passes_options_as_job_keyword_arguments(spark, small_dir, out_dir):
    cli.main(["top_holdings", small_dir, "--result", out_dir, "--count", "2"])
    assert {row["position"] for row in read_dicts(out_dir)} == {1, 2}


def test_cli_prints_result_and_logs_output_paths(
    spark, small_dir, out_dir, capsys, caplog
):
    cli.main(["audit_completeness", small_dir, "--out", out_dir, "--years", "2025"])
    assert {row["year"] for row in read_dicts(f"{out_dir}/tables/completeness")} == {
        2025
    }
    assert "completeness_pct" in capsys.readouterr().out
    assert f"Wrote {out_dir}/reports/completeness" in caplog.text


def test_cli_exits_with_error_message_on_invalid_arguments(spark, small_dir, capsys):
    with pytest.raises(SystemExit, match="2"):
        cli.main(["audit_coverage", small_dir, "--years", "2025", "2024"])
    assert "reversed" in capsys.readouterr().err


def test_cli_current_month_defaults_to_system_date():
    assert (
        cli.build_parser().parse_args(["audit_coverage", "data"]).current_month
        == f"{date.today():%Y%m}"
    )


def test_help_describes_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.jobs())


def test_cluster_requires_shared_checkpoint_dir():
    configured_session = make_fake_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}, "yarn"
    )
    assert make_unique_path(configured_session, "x").startswith("hdfs:///shared/f")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        make_unique_path(make_fake_session({}, "yarn"), "x")


def test_side_output_failure_fails_job_and_cleans_up_staged_files(spark, out_dir):
    with pytest.raises(Exception, match="broken report"), JobOutput(
        spark, out_dir
    ) as output:
        staged_df = output.stage(spark.range(1))
        output.report(
            "broken", staged_df.select(F.raise_error("broken report").cast("string"))
        )
    assert not Path(staged_df.inputFiles()[0].removeprefix("file:")).exists()
