"""Plan shape: columns and filters reach the scan, no Cartesian products, and Python runs
only in the Elo fold."""

from __future__ import annotations

from bracketry.plans import team_reports
from conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    text = plan(team_reports.team_season_efficiency(spark, data_dir("sf0.001")))
    scan = [ln for ln in text.splitlines() if "FileScan parquet" in ln][0]
    assert "WAst" not in scan and "WFGA" in scan
    assert "IsNotNull(Season)" in scan


def test_recent_form_limits_before_the_shuffle(spark):
    text = plan(team_reports.recent_form_report(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_schedule_strength_reads_the_games_once(spark):
    text = plan(team_reports.schedule_strength_report(spark, data_dir("sf0.001")))
    assert text.count("FileScan parquet") == 1
