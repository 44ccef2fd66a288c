"""The team-season feature table: one row per (League, Season, TeamID) with a box-score game.

Columns, in order: the 28 season aggregates, five recent-form means, schedule strength,
end-of-season Elo and the two day-133 consensus ranks. A team-season found only in compact
results or rankings gets no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.operators.elo import EloConfig, elo_ratings
from bracketry.operators.games import team_game_metrics
from bracketry.operators.season import (RECENT_FORM, SEASON_AGGREGATES, TEAM_SEASON,
                                        consensus_rank, ranking_snapshot, recent_form,
                                        schedule_strength, team_season_summary)
from bracketry.sources.tables import read_tables, reject_null_keys, valid_games

SUMMARY_COLUMNS = [name for name, _, _ in SEASON_AGGREGATES] + ["Losses"]
RANK_COLUMNS = ["OrdinalMeanRank", "OrdinalMedianRank"]
FEATURE_COLUMNS = (SUMMARY_COLUMNS + [name for name, _ in RECENT_FORM]
                   + ["SOS_WinPct", "Elo"] + RANK_COLUMNS)


def build_team_features(detailed: DataFrame, compact: DataFrame,
                        ranks: DataFrame | None = None, recent_n: int = 10,
                        elo: EloConfig = EloConfig(), rank_day: int = 133) -> DataFrame:
    """Join the season summary, recent form, schedule strength, Elo and consensus ranks.

    ``detailed`` and ``compact`` are valid game rows. Every part is keyed by team-season and
    left-joined onto the summary, so the summary's rows decide which team-seasons exist.
    """
    team_games = team_game_metrics(detailed)
    summary = team_season_summary(team_games)
    form = recent_form(team_games, recent_n)
    sos = schedule_strength(team_games)
    ratings = elo_ratings(compact, elo)
    feats = (summary.join(form, TEAM_SEASON, "left")
             .join(sos, TEAM_SEASON, "left")
             .join(ratings, TEAM_SEASON, "left"))
    if ranks is not None:
        consensus = consensus_rank(ranking_snapshot(ranks, rank_day))
        feats = feats.join(consensus, ["Season", "TeamID"], "left")
    else:
        feats = feats.withColumns({c: F.lit(None).cast("double") for c in RANK_COLUMNS})
    return feats.select(*TEAM_SEASON, *FEATURE_COLUMNS)


def load_feature_inputs(spark: SparkSession, folder: str, fmt: str = "parquet"):
    """Read the three inputs of the feature table: valid detailed and compact games, ranks."""
    tables = read_tables(spark, folder, "regular_detailed", "regular_compact", "ordinal_ranks",
                         fmt=fmt)
    return (valid_games(tables["regular_detailed"]), valid_games(tables["regular_compact"]),
            reject_null_keys(tables["ordinal_ranks"], "ordinal_ranks"))


def persist_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet under ``path`` (which must not exist yet) and read it back,
    cutting the lineage.

    Later jobs (each side of the pair join, each model fit) then scan the stored table
    instead of re-running its plan.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def team_feature_table(spark: SparkSession, folder: str, out_path: str | None = None,
                       fmt: str = "parquet") -> DataFrame:
    """Build the feature table from the tables in ``folder``; persist it if ``out_path`` is set."""
    detailed, compact, ranks = load_feature_inputs(spark, folder, fmt)
    feats = build_team_features(detailed, compact, ranks)
    if out_path:
        return persist_table(feats, out_path)
    return feats
