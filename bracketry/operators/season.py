"""Team-season operators: season aggregates, recent form, schedule strength, consensus ranks.

Every aggregate groups on K = (League, Season, TeamID). Spark runs them as partial (map-side)
plus final aggregation, so a team with very many games is combined before the shuffle. The
exact medians use Spark's ``median``, whose buffer is a map from distinct value to count;
margins and ordinal ranks are small integers, so a buffer stays small however many games or
ranks a group has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketry.functions.columns import ratio

TEAM_SEASON = ["League", "Season", "TeamID"]

# The season aggregates, in output order: (name, aggregate, input column).
SEASON_AGGREGATES = [
    ("Games", "count", "Win"),
    ("Wins", "sum", "Win"),
    ("WinPct", "avg", "Win"),
    ("AvgScore", "avg", "Score"),
    ("AvgOppScore", "avg", "OppScore"),
    ("AvgMargin", "avg", "ScoreDiff"),
    ("MedianMargin", "median", "ScoreDiff"),
    ("AvgPoss", "avg", "AvgPoss"),
    ("OffRtg", "avg", "OffRtg"),
    ("DefRtg", "avg", "DefRtg"),
    ("NetRtg", "avg", "NetRtg"),
    ("eFG", "avg", "eFG"),
    ("Opp_eFG", "avg", "Opp_eFG"),
    ("TS", "avg", "TS"),
    ("ORPct", "avg", "ORPct"),
    ("DRPct", "avg", "DRPct"),
    ("TOPct", "avg", "TOPct"),
    ("FTRate", "avg", "FTRate"),
    ("Ast", "avg", "Ast"),
    ("TO", "avg", "TO"),
    ("Stl", "avg", "Stl"),
    ("Blk", "avg", "Blk"),
    ("PF", "avg", "PF"),
    ("HomeRate", "avg", "IsHome"),
    ("AwayRate", "avg", "IsAway"),
    ("NeutralRate", "avg", "IsNeutral"),
    ("OTs", "avg", "NumOT"),
]

# The recent-form aggregates: (name, input column), averaged over the final n team-games.
RECENT_FORM = [
    ("Last10WinPct", "Win"),
    ("Last10Margin", "ScoreDiff"),
    ("Last10OffRtg", "OffRtg"),
    ("Last10DefRtg", "DefRtg"),
    ("Last10NetRtg", "NetRtg"),
]

_AGG = {"count": F.count, "sum": F.sum, "avg": F.avg, "median": F.median}


def _season_exprs(names: list[str] | None = None) -> list[F.Column]:
    out = []
    for name, fn, src in SEASON_AGGREGATES:
        if names is not None and name not in names:
            continue
        expr = _AGG[fn](F.col(src))
        if fn in ("count", "sum"):
            expr = expr.cast("bigint")
        else:
            expr = expr.cast("double")
        out.append(expr.alias(name))
    return out


def team_season_summary(team_games: DataFrame, keys: list[str] = TEAM_SEASON) -> DataFrame:
    """The 28 season aggregates per team-season: the 27 of ``SEASON_AGGREGATES`` plus ``Losses``.

    Rates are means of per-game values over the games where they are non-null, not ratios of
    season totals. ``team_games`` comes from :func:`bracketry.operators.games.team_game_metrics`.
    """
    return (team_games.groupBy(*keys).agg(*_season_exprs())
            .withColumn("Losses", F.col("Games") - F.col("Wins")))


def season_aggregates(team_games: DataFrame, names: list[str],
                      keys: list[str] = TEAM_SEASON) -> DataFrame:
    """A subset of the season aggregates, by name (column pruning reaches the scan)."""
    out = team_games.groupBy(*keys).agg(*_season_exprs([n for n in names if n != "Losses"]))
    if "Losses" in names:
        out = out.withColumn("Losses", F.col("Games") - F.col("Wins"))
    return out.select(*keys, *names)


def recency_order(keys: list[str] = TEAM_SEASON) -> Window:
    """Newest team-game first: later day first, a loss before a win on the same day (wins count
    as earlier), then the later-recorded game first."""
    return Window.partitionBy(*keys).orderBy(F.col("DayNum").desc(), F.col("Win").asc(),
                                             F.col("GameSeq").desc())


def last_n_games(team_games: DataFrame, n: int = 10, keys: list[str] = TEAM_SEASON) -> DataFrame:
    """Each team-season's final ``n`` team-games (all if fewer), numbered ``Recency`` 1..n from
    the most recent.

    ``row_number() <= n`` is planned as a window group limit: a partial top-n runs before the
    shuffle, so a team with a huge schedule ships at most ``n`` rows per map task.
    """
    ranked = team_games.withColumn("Recency", F.row_number().over(recency_order(keys)))
    return ranked.filter(F.col("Recency") <= n)


def recent_form(team_games: DataFrame, n: int = 10, keys: list[str] = TEAM_SEASON) -> DataFrame:
    """Means of win, margin and ratings over each team-season's final ``n`` team-games."""
    last = last_n_games(team_games, n, keys)
    return last.groupBy(*keys).agg(
        *[F.avg(F.col(src)).cast("double").alias(name) for name, src in RECENT_FORM])


def form_before_day(team_games: DataFrame) -> DataFrame:
    """What was known of a team before each day it played: (League, Season, TeamID, DayNum, Games,
    WinPct, Margin, NetRtg) over its games of earlier days in the season, never the same day.

    Games are 0 and means NULL on a team's first day; games without a rating are skipped in NetRtg
    only. Games add up per day first, so the running sums pass over a row per team and day."""
    def total(name: str) -> F.Column:
        return F.sum(name).over(Window.partitionBy(*TEAM_SEASON).orderBy("DayNum")
                                .rangeBetween(Window.unboundedPreceding, -1))

    daily = team_games.groupBy(*TEAM_SEASON, "DayNum").agg(
        F.count("*").alias("Games"), F.sum("Win").alias("Wins"), F.sum("ScoreDiff").alias("Points"),
        F.count("NetRtg").alias("Rated"), F.sum("NetRtg").alias("Rating"))
    return daily.select(
        *TEAM_SEASON, "DayNum", F.coalesce(total("Games"), F.lit(0)).alias("Games"),
        ratio(total("Wins"), total("Games")).alias("WinPct"),
        ratio(total("Points"), total("Games")).alias("Margin"),
        ratio(total("Rating"), total("Rated")).alias("NetRtg"))


def schedule_strength(team_games: DataFrame, keys: list[str] = TEAM_SEASON) -> DataFrame:
    """``SOS_WinPct``: mean over a team's games of the opponent's full-season win share.

    An opponent met twice counts twice, and its record includes the games against this team.
    Games and wins are first counted per (team, opponent) pair. ``team_games`` has both sides of
    every game, so what all teams won against an opponent is what it lost: its record is a window
    sum over these counts, without a join or a second look at the games.
    """
    opponent = Window.partitionBy(*[k for k in keys if k != "TeamID"], "OppTeamID")
    pairs = team_games.groupBy(*keys, "OppTeamID").agg(
        F.count("*").alias("Met"), F.sum("Win").alias("Lost"))
    games = F.sum("Met").over(opponent)
    return (pairs.withColumn("OppWinPct", (games - F.sum("Lost").over(opponent)) / games)
            .groupBy(*keys).agg((F.sum(F.col("OppWinPct") * F.col("Met")) / F.sum("Met"))
                                .cast("double").alias("SOS_WinPct")))


def ranking_snapshot(ranks: DataFrame, day: int = 133) -> DataFrame:
    """Ranks published on exactly ``day``, with no fallback to an earlier day."""
    return ranks.filter(F.col("RankingDayNum") == day)


def ranks_of_teams(ranks: DataFrame, games: DataFrame) -> DataFrame:
    """The rows of ``ranks`` whose team plays in ``games``.

    Rankings name no league, so this keeps the ranks of some leagues before they are grouped. The
    teams are broadcast: one id each, however many games they play.
    """
    teams = games.select(F.explode(F.array("WTeamID", "LTeamID")).alias("TeamID")).distinct()
    return ranks.join(F.broadcast(teams), "TeamID", "left_semi")


def consensus_rank(snapshot: DataFrame, mean_name: str = "OrdinalMeanRank",
                   median_name: str = "OrdinalMedianRank") -> DataFrame:
    """Per (Season, TeamID): mean and exact median of the ranks; repeats count again."""
    return snapshot.groupBy("Season", "TeamID").agg(
        F.avg("OrdinalRank").cast("double").alias(mean_name),
        F.median("OrdinalRank").cast("double").alias(median_name))


def feature_keys(team_games: DataFrame, keys: list[str] = TEAM_SEASON) -> DataFrame:
    """The team-seasons that get a feature row: those with at least one team-game."""
    return team_games.select(*keys).distinct()


def rank_periods(ranks: DataFrame) -> DataFrame:
    """(Season, TeamID, SystemName, Rank, Since, Until): the games before which a rank was a team's
    latest are those after day ``Since``, up to and with day ``Until``.

    NULL ranks count as not published; of several on one day the lowest counts. Periods of one team
    and system never overlap."""
    published = Window.partitionBy("Season", "TeamID", "SystemName").orderBy(
        "RankingDayNum", F.desc("OrdinalRank"))
    return (ranks.where("OrdinalRank is not null")
            .select("Season", "TeamID", "SystemName", F.col("OrdinalRank").alias("Rank"),
                    F.col("RankingDayNum").alias("Since"),
                    F.lead("RankingDayNum", 1, 2 ** 31 - 1).over(published).alias("Until"))
            .where("Since < Until"))
