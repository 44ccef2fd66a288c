"""Pairs of teams: labelled postseason games, parsed forecast requests, and the two-sided
feature join that turns a pair into one model row (``T1_*``, ``T2_*`` and ``D_* = T1 - T2``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketry.functions.columns import lower_first

# Men's team ids lie below this value, women's at or above it.
LEAGUE_BOUNDARY = 3000

# Validation seasons start here for each flagship league; earlier seasons train.
HOLDOUT_CUTOFFS = {"M": 2021, "W": 2022}


def canonical_matchups(games: DataFrame, *also: str) -> DataFrame:
    """``Team1`` = the lower id, ``Team2`` = the higher, ``Target`` = 1 if ``Team1`` won.

    Repeated games are kept, and so are the columns ``also``. Rows without Season or either team id
    are left out.
    """
    ok = F.col("Season").isNotNull() & F.col("WTeamID").isNotNull() & F.col("LTeamID").isNotNull()
    t1, t2 = lower_first("WTeamID", "LTeamID")
    return games.filter(ok).select(
        "League", "Season", *also, "GameSeq", t1.alias("Team1"), t2.alias("Team2"),
        (F.col("WTeamID") == t1).cast("int").alias("Target"))


def _id_part(parts: F.Column, i: int, name: str) -> F.Column:
    value = F.get(parts, i).try_cast("bigint")
    msg = F.concat(F.lit(f"matchup ID without a numeric {name}: "), F.col("ID"))
    return F.when(value.isNull(), F.raise_error(msg)).otherwise(value)


def parse_matchup_id(requests: DataFrame) -> DataFrame:
    """Add ``Season``, ``Team1``, ``Team2`` from ``ID`` = ``Season_Team1_Team2``.

    The pair keeps its order. A missing or non-numeric part stops the job; parts after the
    third are ignored.
    """
    parts = F.split(F.col("ID"), "_")
    return requests.withColumns({
        "Season": _id_part(parts, 0, "season").cast("int"),
        "Team1": _id_part(parts, 1, "first team"),
        "Team2": _id_part(parts, 2, "second team"),
    })


def route_league(parsed: DataFrame, boundary: int = LEAGUE_BOUNDARY) -> DataFrame:
    """``League`` = M if ``Team1`` < ``boundary``, else W; ``Team2`` is not consulted."""
    return parsed.withColumn(
        "League", F.when(F.col("Team1") < boundary, F.lit("M")).otherwise(F.lit("W")))


def season_holdout(matchups: DataFrame, cutoffs: dict[str, int] = HOLDOUT_CUTOFFS) -> DataFrame:
    """Label each row of the leagues in ``cutoffs`` ``valid`` (Season >= cutoff) or ``train``."""
    cutoff = F.lit(None).cast("int")
    for league, season in cutoffs.items():
        cutoff = F.when(F.col("League") == league, F.lit(season)).otherwise(cutoff)
    return (matchups.filter(F.col("League").isin(list(cutoffs)))
            .withColumn("Split", F.when(F.col("Season") >= cutoff, F.lit("valid"))
                        .otherwise(F.lit("train"))))


def pair_features(pairs: DataFrame, features: DataFrame, feature_cols: list[str],
                  keys: tuple[str, str] = ("League", "Season")) -> DataFrame:
    """Attach both teams' features as ``T1_*`` and ``T2_*`` and their differences ``D_*``.

    Two left joins on (League, Season, team): pairs without features keep their row with NULL
    features. ``D_c`` is NULL when either side is.

    The feature table is first narrowed to the (League, Season) values the pairs mention (a
    semi-join against their distinct league-seasons), so a forecast for one season joins one
    season's teams. That narrowed table is usually small enough for adaptive execution to
    broadcast it after measuring it; otherwise it stays a sort-merge join.
    """
    k = list(keys)
    features = features.join(pairs.select(*k).distinct(), k, "left_semi")
    side1 = features.select(*k, F.col("TeamID").alias("Team1"),
                            *[F.col(c).alias(f"T1_{c}") for c in feature_cols])
    side2 = features.select(*k, F.col("TeamID").alias("Team2"),
                            *[F.col(c).alias(f"T2_{c}") for c in feature_cols])
    joined = pairs.join(side1, [*k, "Team1"], "left").join(side2, [*k, "Team2"], "left")
    base = [c for c in pairs.columns]
    return joined.select(
        *base,
        *[f"T1_{c}" for c in feature_cols],
        *[f"T2_{c}" for c in feature_cols],
        *[(F.col(f"T1_{c}") - F.col(f"T2_{c}")).alias(f"D_{c}") for c in feature_cols])


def model_input_columns(df: DataFrame) -> list[str]:
    """Model inputs in table order: the columns starting ``T1_``, ``T2_`` or ``D_``."""
    return [c for c in df.columns if c.startswith(("T1_", "T2_", "D_"))]
