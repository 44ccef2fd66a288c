"""Per-league competition CSV files convert to the same tables and the same results."""

from __future__ import annotations

import glob
import os
import shutil

import pytest

from bracketry.operators.elo import elo_ratings
from bracketry.plans.team_reports import team_season_record
from bracketry.sources.competition import LEAGUE_FILES, SHARED_FILES, convert_competition_folder
from bracketry.sources.tables import load_games, read_table
from conftest import assert_same_rows, data_dir


def write_csv(df, path, scratch):
    tmp = os.path.join(scratch, "tmp-" + os.path.basename(path))
    df.coalesce(1).write.option("header", True).csv(tmp)
    shutil.copy(glob.glob(os.path.join(tmp, "*.csv"))[0], path)


@pytest.fixture(scope="module")
def converted(spark, tmp_path_factory):
    scratch = str(tmp_path_factory.mktemp("competition"))
    src = data_dir("sf0.001")
    csv_dir = os.path.join(scratch, "csv")
    os.makedirs(csv_dir)
    for name, pattern in LEAGUE_FILES.items():
        table = read_table(spark, src, name)
        for league in ("M", "W"):
            rows = table.filter(table.League == league).drop("League")
            if "GameSeq" in rows.columns:
                rows = rows.orderBy("GameSeq").drop("GameSeq")
            # Columns in reverse order: files are read by column name.
            rows = rows.select(*reversed(rows.columns))
            write_csv(rows, os.path.join(csv_dir, pattern.format(league=league)), scratch)
    for name, file in SHARED_FILES.items():
        write_csv(read_table(spark, src, name), os.path.join(csv_dir, file), scratch)
    out = os.path.join(scratch, "tables")
    written = convert_competition_folder(spark, csv_dir, out)
    return src, out, written, csv_dir


def test_all_tables_written(converted):
    _, _, written, _ = converted
    assert sorted(written) == sorted(list(LEAGUE_FILES) + list(SHARED_FILES))


def test_same_reports_after_conversion(spark, converted):
    src, out, _, _ = converted
    a = team_season_record(spark, src).filter("League IN ('M', 'W')")
    b = team_season_record(spark, out)
    assert_same_rows(b.collect(), a.collect())


def test_file_order_gives_the_same_ratings(spark, converted):
    src, out, _, _ = converted
    a = elo_ratings(load_games(spark, src, "regular_compact").filter("League IN ('M', 'W')"))
    b = elo_ratings(load_games(spark, out, "regular_compact"))
    assert_same_rows(b.collect(), a.collect(), tol=1e-9)


def test_a_missing_file_stops_the_import(spark, converted, scratch_dir):
    _, _, _, csv_dir = converted
    partial = os.path.join(scratch_dir, "csv")
    shutil.copytree(csv_dir, partial, ignore=shutil.ignore_patterns("WTeams.csv"))
    out = os.path.join(scratch_dir, "out")
    with pytest.raises(FileNotFoundError, match="WTeams.csv"):
        convert_competition_folder(spark, partial, out)
    assert not os.path.exists(out)
    assert convert_competition_folder(spark, partial, out, leagues=("M",))
