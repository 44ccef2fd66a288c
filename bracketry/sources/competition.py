"""Read a folder of per-league competition CSV files into the library's tables.

The files are the usual tournament-forecast download: one file per league and table, men's
prefixed ``M`` and women's ``W``, plus the men's ranking file and the submission template.
Columns are matched by name. Each game gets ``League`` from its file and a ``GameSeq`` that
follows the order of the rows in the file (the tie-breaker for games on the same day).
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.sources.tables import SCHEMAS, conform, read_table, table_path

# Files of each table per league prefix, in the download's naming.
LEAGUE_FILES = {
    "regular_compact": "{league}RegularSeasonCompactResults.csv",
    "regular_detailed": "{league}RegularSeasonDetailedResults.csv",
    "tourney_compact": "{league}NCAATourneyCompactResults.csv",
    "teams": "{league}Teams.csv",
}
# Files shared by all leagues.
SHARED_FILES = {
    "ordinal_ranks": "MMasseyOrdinals.csv",
    "matchup_requests": "SampleSubmissionStage2.csv",
}
LEAGUES = ("M", "W")
GAME_TABLES = ("regular_compact", "regular_detailed", "tourney_compact")


def _csv(spark: SparkSession, path: str) -> DataFrame:
    # Text first, cast by name later: a declared CSV schema would bind by position.
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def _absent(err: AnalysisException, path: str) -> Exception:
    """The error to raise for ``err``: only an absent path becomes FileNotFoundError."""
    return FileNotFoundError(f"missing file: {path}") if err.getCondition() == "PATH_NOT_FOUND" \
        else err


def _with_missing(df: DataFrame, name: str) -> DataFrame:
    """Add declared columns the file lacks (for example the women's teams file has no season
    range) as NULL, so that :func:`conform` can select every declared column."""
    present = set(df.columns)
    return df.withColumns({c: F.lit(None).cast(t) for c, t in SCHEMAS[name] if c not in present})


def read_competition_table(spark: SparkSession, csv_dir: str, name: str,
                           leagues=LEAGUES) -> DataFrame:
    """Table ``name`` from the CSV files in ``csv_dir``, in the library's schema.

    Raises FileNotFoundError, naming the file, if one of the ``leagues`` or a shared file is
    absent."""
    if name in SHARED_FILES:
        try:
            raw = _csv(spark, os.path.join(csv_dir, SHARED_FILES[name]))
        except AnalysisException as err:
            raise _absent(err, os.path.join(csv_dir, SHARED_FILES[name])) from err
        return conform(_with_missing(raw, name), name)
    parts = []
    for i, league in enumerate(leagues):
        path = os.path.join(csv_dir, LEAGUE_FILES[name].format(league=league))
        try:
            raw = _csv(spark, path).withColumn("League", F.lit(league))
        except AnalysisException as err:
            raise _absent(err, path) from err
        if name in GAME_TABLES:
            # Row ids grow with the file offset (splits of one file are read in order), so
            # they keep the file's row order; interleaving the leagues keeps ids unique.
            raw = raw.withColumn(
                "GameSeq", F.monotonically_increasing_id() * len(leagues) + i)
        parts.append(conform(_with_missing(raw, name), name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def convert_competition_folder(spark: SparkSession, csv_dir: str, out_dir: str,
                               leagues=LEAGUES) -> list[str]:
    """Write every table of ``csv_dir`` as ``{out_dir}/{table}.parquet``; returns the tables
    written. Every job of the library can then read ``out_dir``. All files are looked up first:
    if one is absent, nothing is written."""
    tables = {name: read_competition_table(spark, csv_dir, name, leagues)
              for name in [*LEAGUE_FILES, *SHARED_FILES]}
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(table_path(out_dir, name))
    return list(tables)


def import_games(spark: SparkSession, csv_dir: str, out_dir: str, leagues=LEAGUES) -> DataFrame:
    """Convert the folder as :func:`convert_competition_folder` does and return the rows of all game
    tables in one, repeats kept, with ``SourceTable`` in front. Box counts are NULL in tables that
    have none."""
    convert_competition_folder(spark, csv_dir, out_dir, leagues)
    columns = ["League", *[c for c, _ in SCHEMAS["regular_detailed"] if c != "League"]]
    parts = [_with_missing(read_table(spark, out_dir, name), "regular_detailed").select(
        F.lit(name).alias("SourceTable"), *columns) for name in GAME_TABLES]
    return reduce(DataFrame.union, parts)
