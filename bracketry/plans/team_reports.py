"""Reports on team-games and team-seasons, each a function of (spark, folder of tables).

The folder holds one Parquet table per input (``regular_detailed.parquet`` and so on). Each
report reads only the valid game rows (non-null Season, DayNum, team ids and scores); repeated
rows count again, as they do in the results feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketry.operators.adjusted import opponent_adjusted
from bracketry.operators.games import (GAME_KEYS, efficiency_ratings,
                                       game_context_flags, possessions,
                                       rebound_turnover_rates, shooting_rates,
                                       team_game_metrics, team_game_unpivot)
from bracketry.operators.season import (TEAM_SEASON, consensus_rank, last_n_games,
                                        rank_periods, ranking_snapshot, recent_form, schedule_strength,
                                        season_aggregates, team_season_summary)
from bracketry.plans.common import round_doubles
from bracketry.plans.features import team_feature_table as _build_feature_table
from bracketry.session import run_folder
from bracketry.sources.tables import load_games, read_table

ROW_KEYS = GAME_KEYS + ["TeamID"]


def _team_games(spark: SparkSession, folder: str) -> DataFrame:
    return team_game_metrics(load_games(spark, folder, "regular_detailed"))


def _rated(games: DataFrame) -> DataFrame:
    return efficiency_ratings(possessions(team_game_unpivot(games)))


# ---- per team-game rows -------------------------------------------------------------------

def team_game_unpivot_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid detailed game as two team-side rows with own and opponent (``Opp*``) counts."""
    return team_game_unpivot(load_games(spark, folder, "regular_detailed"))


def game_context_flags_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per team-side row: win, score difference and 0/1 home, away and neutral flags."""
    tg = game_context_flags(team_game_unpivot(load_games(spark, folder, "regular_detailed")))
    return tg.select(*ROW_KEYS, "Win", "ScoreDiff", "IsHome", "IsAway", "IsNeutral")


def possessions_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per team-side row: possessions of each side and their mean floored at one."""
    tg = possessions(team_game_unpivot(load_games(spark, folder, "regular_detailed")))
    return round_doubles(tg.select(*ROW_KEYS, "Poss", "OppPoss", "AvgPoss"))


def shooting_rates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per team-side row: effective field-goal share of both sides, true shooting, FT rate."""
    tg = shooting_rates(team_game_unpivot(load_games(spark, folder, "regular_detailed")))
    return round_doubles(tg.select(*ROW_KEYS, "eFG", "Opp_eFG", "TS", "FTRate"))


def rebound_turnover_rates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per team-side row: offensive and defensive rebound shares, turnovers per possession."""
    tg = team_game_unpivot(load_games(spark, folder, "regular_detailed"))
    tg = rebound_turnover_rates(possessions(tg))
    return round_doubles(tg.select(*ROW_KEYS, "ORPct", "DRPct", "TOPct"))


def efficiency_ratings_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per team-side row: points scored and allowed per 100 possessions and the difference."""
    return round_doubles(_team_games(spark, folder)
                         .select(*ROW_KEYS, "OffRtg", "DefRtg", "NetRtg"))


def last_n_games_report(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Each team-season's final ``n`` team-games, ``Recency`` 1 being the most recent."""
    tg = team_game_unpivot(load_games(spark, folder, "regular_detailed"))
    return last_n_games(tg, n).select(*ROW_KEYS, "Win", "Recency")


# ---- per team-season ----------------------------------------------------------------------

def team_season_record(spark: SparkSession, folder: str) -> DataFrame:
    """Games, wins, losses, win share, scoring averages, median margin, venue shares, OTs."""
    names = ["Games", "Wins", "Losses", "WinPct", "AvgScore", "AvgOppScore", "AvgMargin",
             "MedianMargin", "HomeRate", "AwayRate", "NeutralRate", "OTs"]
    tg = game_context_flags(team_game_unpivot(load_games(spark, folder, "regular_detailed")))
    return round_doubles(season_aggregates(tg, names))


def team_season_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Mean possessions and mean offensive, defensive and net ratings."""
    names = ["AvgPoss", "OffRtg", "DefRtg", "NetRtg"]
    return round_doubles(season_aggregates(_team_games(spark, folder), names))


def team_season_shooting(spark: SparkSession, folder: str) -> DataFrame:
    """Mean effective field-goal share for and against, true shooting and free-throw rate."""
    names = ["eFG", "Opp_eFG", "TS", "FTRate"]
    return round_doubles(season_aggregates(_team_games(spark, folder), names))


def team_season_rebounding(spark: SparkSession, folder: str) -> DataFrame:
    """Mean offensive and defensive rebound shares and turnovers per possession."""
    names = ["ORPct", "DRPct", "TOPct"]
    return round_doubles(season_aggregates(_team_games(spark, folder), names))


def team_season_box_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Mean assists, turnovers, steals, blocks and fouls per game."""
    names = ["Ast", "TO", "Stl", "Blk", "PF"]
    tg = team_game_unpivot(load_games(spark, folder, "regular_detailed"))
    return round_doubles(season_aggregates(tg, names))


def team_season_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 28 season aggregates per team-season."""
    return round_doubles(team_season_summary(_team_games(spark, folder)))


def recent_form_report(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Win share, margin and ratings averaged over each team-season's final ``n`` games."""
    tg = _team_games(spark, folder).select(*ROW_KEYS, "Win", "ScoreDiff", "OffRtg", "DefRtg",
                                           "NetRtg")
    return round_doubles(recent_form(tg, n))


def schedule_strength_report(spark: SparkSession, folder: str) -> DataFrame:
    """Mean full-season win share of the opponents each team-season played, once per game."""
    tg = team_game_unpivot(load_games(spark, folder, "regular_detailed"))
    return round_doubles(schedule_strength(tg))


def ranking_snapshot_report(spark: SparkSession, folder: str, day: int = 133) -> DataFrame:
    """The ranks published on ``day`` exactly; repeated rows and NULL ranks are kept."""
    return ranking_snapshot(read_table(spark, folder, "ordinal_ranks"), day)


def consensus_rank_report(spark: SparkSession, folder: str, day: int = 133) -> DataFrame:
    """Mean and exact median of each team-season's ranks on ``day`` across rating systems."""
    snap = ranking_snapshot(read_table(spark, folder, "ordinal_ranks"), day)
    return round_doubles(consensus_rank(snap))


def compact_only_team_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Team-seasons with regular-season results but no box-score game (hence no feature row)."""
    def sides(games: DataFrame) -> DataFrame:
        return games.select("League", "Season",
                            F.explode(F.array("WTeamID", "LTeamID")).alias("TeamID"))

    compact = sides(load_games(spark, folder, "regular_compact")).distinct()
    detailed = sides(load_games(spark, folder, "regular_detailed"))
    return compact.join(detailed, TEAM_SEASON, "left_anti")


def team_feature_table_report(spark: SparkSession, folder: str) -> DataFrame:
    """The persisted team-season feature table (see :mod:`bracketry.plans.features`)."""
    out = run_folder(spark, "team_features")
    return round_doubles(_build_feature_table(spark, folder, out))


def ranking_system_agreement(spark: SparkSession, folder: str, day: int = 133) -> DataFrame:
    """Per season and rating system: how closely its day-``day`` ranks follow the consensus.

    ``Agreement`` is the correlation, over the system's ranked teams, between its rank and the
    team's mean rank across all systems that day (NULL with fewer than two distinct values on
    either side). ``Teams`` counts the system's non-null ranks; repeated rows count again.
    """
    snap = ranking_snapshot(read_table(spark, folder, "ordinal_ranks"), day)
    consensus = consensus_rank(snap).select("Season", "TeamID", "OrdinalMeanRank")
    ranked = snap.filter(F.col("OrdinalRank").isNotNull()).join(
        consensus, ["Season", "TeamID"])
    r = F.col("OrdinalRank").cast("double")
    c = F.col("OrdinalMeanRank")
    out = ranked.groupBy("Season", "SystemName").agg(
        F.count("*").alias("Teams"),
        F.try_divide(F.covar_pop(r, c), F.stddev_pop(r) * F.stddev_pop(c)).alias("Agreement"))
    return round_doubles(out)


def opponent_adjusted_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Per team-season: offensive and defensive rating corrected for the opponents met.

    Games without a recorded box score (no field-goal attempts on either side) don't count."""
    games = load_games(spark, folder, "regular_detailed").where("WFGA != 0 or LFGA != 0")
    return round_doubles(opponent_adjusted(_rated(games)), 9)


def ranking_system_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Per league and rating system: games before which it had ranked both teams, and how often the
    better-ranked one won (half for equal ranks), over all games and in the postseason."""
    keys = ["League", "Season", "DayNum", "WTeamID", "LTeamID"]
    games = load_games(spark, folder, "regular_compact").select(*keys, F.lit(False).alias("Post"))
    games = games.union(read_table(spark, folder, "tourney_compact").select(*keys, F.lit(True)))
    periods = rank_periods(read_table(spark, folder, "ordinal_ranks"))
    for side in ("W", "L"):
        own = periods.withColumnsRenamed({"TeamID": f"{side}TeamID", "Rank": f"{side}Rank"})
        on = ["Season", f"{side}TeamID", *(["SystemName"] if side == "L" else [])]
        games = games.join(own, on).where("Since < DayNum and DayNum <= Until").drop("Since", "Until")
    score = (F.when(F.col("WRank") < F.col("LRank"), 1.0).when(F.col("WRank") == F.col("LRank"), 0.5)
             .otherwise(0.0))
    return round_doubles(games.withColumn("Score", score).groupBy("League", "SystemName").agg(
        F.count("*").alias("Games"), F.avg("Score").alias("Accuracy"),
        F.count_if("Post").alias("PostGames"),
        F.avg(F.when(F.col("Post"), F.col("Score"))).alias("PostAccuracy")))
