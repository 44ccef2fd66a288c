"""Input tables: declared schemas, readers that bind columns by name, and validity rules.

Every reader selects and casts columns **by name**, never by position, so a file whose
columns come in another order (or carry extra columns) yields the same table. Parquet is
the native format; CSV with a header is read as text first and cast by name afterwards.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Box-score counts kept per side of a detailed game: field goals made/attempted (threes
# included), three-pointers, free throws, offensive/defensive rebounds, assists, turnovers,
# steals, blocks, personal fouls.
BOX_STATS = ["FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR",
             "Ast", "TO", "Stl", "Blk", "PF"]

_GAME_COLUMNS = [
    ("GameSeq", "bigint"), ("League", "string"), ("Season", "int"), ("DayNum", "int"),
    ("WTeamID", "bigint"), ("WScore", "int"), ("LTeamID", "bigint"), ("LScore", "int"),
    ("WLoc", "string"), ("NumOT", "int"),
]

SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "regular_compact": _GAME_COLUMNS,
    "tourney_compact": _GAME_COLUMNS,
    "regular_detailed": _GAME_COLUMNS
    + [(f"W{s}", "int") for s in BOX_STATS] + [(f"L{s}", "int") for s in BOX_STATS],
    "ordinal_ranks": [("Season", "int"), ("RankingDayNum", "int"), ("SystemName", "string"),
                      ("TeamID", "bigint"), ("OrdinalRank", "int")],
    "teams": [("TeamID", "bigint"), ("League", "string"), ("TeamName", "string"),
              ("FirstD1Season", "int"), ("LastD1Season", "int")],
    "team_conferences": [("League", "string"), ("Season", "int"), ("TeamID", "bigint"),
                         ("ConfAbbrev", "string")],
    "matchup_requests": [("ID", "string"), ("Pred", "double")],
}

# Columns a game row cannot do without: the row is set aside (quarantined) if any is NULL.
REQUIRED_GAME_COLUMNS = ["League", "Season", "DayNum", "WTeamID", "LTeamID", "WScore", "LScore"]

# Columns that must never be NULL for a table to be usable at all.
KEY_COLUMNS: dict[str, list[str]] = {
    "regular_compact": ["GameSeq", "League"],
    "regular_detailed": ["GameSeq", "League"],
    "tourney_compact": ["GameSeq", "League"],
    "ordinal_ranks": ["Season", "RankingDayNum", "TeamID"],
    "teams": ["TeamID", "League"],
    "matchup_requests": ["ID"],
}


def ddl(name: str) -> str:
    """The declared schema of table ``name`` as a DDL string."""
    return ", ".join(f"`{c}` {t}" for c, t in SCHEMAS[name])


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` by name and cast them to the declared types."""
    return df.select([F.col(f"`{c}`").cast(t).alias(c) for c, t in SCHEMAS[name]])


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}")


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from ``folder`` (``{folder}/{name}.{fmt}``) with its declared types."""
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        raw = spark.read.parquet(path)
    elif fmt == "csv":
        # Strings first: an explicit schema on CSV binds by position, not by header name.
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return conform(raw, name)


def read_tables(spark: SparkSession, folder: str, *names: str,
                fmt: str = "parquet") -> dict[str, DataFrame]:
    """:func:`read_table` for several tables, by name. They are opened side by side, as each runs a
    short job of its own to learn the columns of its files."""
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        return dict(zip(names, pool.map(lambda n: read_table(spark, folder, n, fmt), names)))


def reject_null_keys(df: DataFrame, name: str) -> DataFrame:
    """Leave out rows of table ``name`` whose key columns hold NULL.

    Such rows cannot be joined or grouped reliably; the quarantine job lists the game rows
    that are left out and why.
    """
    cond = F.lit(True)
    for k in KEY_COLUMNS[name]:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def is_valid_game() -> Column:
    """True for a game row that has every value the game-level jobs need."""
    cond = F.lit(True)
    for c in REQUIRED_GAME_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_games(df: DataFrame) -> DataFrame:
    """Game rows with non-null League, Season, DayNum, both team ids and both scores."""
    return df.filter(is_valid_game())


def missing_columns(columns: list[str] | None = None) -> Column:
    """Comma-joined names of the listed columns that are NULL, in list order ('' if none)."""
    columns = columns or REQUIRED_GAME_COLUMNS
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])


def load_games(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Valid rows of a game table (``regular_compact``, ``regular_detailed``, ``tourney_compact``)."""
    return valid_games(read_table(spark, folder, name, fmt))


def write_predictions(preds: DataFrame, path: str) -> None:
    """Write ``ID,Pred`` as one CSV file with a header, sorted by ID as text, replacing ``path``.

    One file means one task, so the rows are sorted there, after the exchange that brings them
    together; the sort can spill.
    """
    (preds.select("ID", "Pred").repartition(1).sortWithinPartitions("ID")
     .write.mode("overwrite").option("header", True).csv(path))


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Read back a prediction file written by :func:`write_predictions`."""
    raw = spark.read.option("header", True).csv(path)
    return raw.select(F.col("ID").cast("string"), F.col("Pred").cast("double"))


def store_table(df: DataFrame, folder: str, name: str,
                partition_by: tuple[str, ...] = ("League", "Season")) -> None:
    """Write table ``name`` to ``{folder}/{name}.parquet`` (a new folder), partitioned by those
    of ``partition_by`` it has, so that reads filtered on league or season skip whole folders.
    :func:`read_table` reads the result like a single file."""
    cols = [c for c in partition_by if c in df.columns]
    writer = conform(df, name).write.mode("errorifexists")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(table_path(folder, name))
