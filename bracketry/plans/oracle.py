"""Reference SQL (DuckDB dialect) stating what the exactly-defined reports return.

The tables are expected as views under their own names. Tests run these statements in DuckDB
and compare them with the Spark reports row for row. Doubles are rounded to six places, as the
reports round them: first to 12 places as a DECIMAL, then to 6, so that a value a few ulps
either side of a 7th-decimal tie rounds the same way in both engines. DuckDB notes: ``/`` on integers is true division, ``ln`` is the natural
log, and sums of integers are HUGEINT, so they are cast to BIGINT.
"""

from __future__ import annotations

from bracketry.sources.tables import BOX_STATS

VALID = ("Season IS NOT NULL AND DayNum IS NOT NULL AND WTeamID IS NOT NULL "
         "AND LTeamID IS NOT NULL AND WScore IS NOT NULL AND LScore IS NOT NULL")

_W = ", ".join(f'"W{s}" AS "{s}"' for s in BOX_STATS)
_L_OPP = ", ".join(f'"L{s}" AS "Opp{s}"' for s in BOX_STATS)
_L = ", ".join(f'"L{s}" AS "{s}"' for s in BOX_STATS)
_W_OPP = ", ".join(f'"W{s}" AS "Opp{s}"' for s in BOX_STATS)

# Team-side rows of valid detailed games, then the per-game metrics.
TEAM_GAMES_CTE = f"""
d AS (SELECT * FROM regular_detailed WHERE {VALID}),
tg0 AS (
  SELECT League, GameSeq, Season, DayNum, WTeamID AS TeamID, LTeamID AS OppTeamID, 1 AS Win,
         WScore AS Score, LScore AS OppScore, WLoc AS Loc, NumOT, {_W}, {_L_OPP}
  FROM d
  UNION ALL
  SELECT League, GameSeq, Season, DayNum, LTeamID, WTeamID, 0, LScore, WScore,
         CASE WHEN WLoc = 'H' THEN 'A' WHEN WLoc = 'A' THEN 'H' WHEN WLoc = 'N' THEN 'N' END,
         NumOT, {_L}, {_W_OPP}
  FROM d
),
tg1 AS (
  SELECT *, Score - OppScore AS ScoreDiff,
         CAST(coalesce(Loc = 'H', false) AS INTEGER) AS IsHome,
         CAST(coalesce(Loc = 'A', false) AS INTEGER) AS IsAway,
         CAST(coalesce(Loc = 'N', false) AS INTEGER) AS IsNeutral,
         CAST(FGA - "OR" + "TO" + CAST(0.475 AS DOUBLE) * FTA AS DOUBLE) AS Poss,
         CAST(OppFGA - OppOR + OppTO + CAST(0.475 AS DOUBLE) * OppFTA AS DOUBLE) AS OppPoss
  FROM tg0
),
tg2 AS (
  SELECT *, CASE WHEN (Poss + OppPoss) / 2.0 < 1 THEN 1.0 ELSE (Poss + OppPoss) / 2.0 END
            AS AvgPoss
  FROM tg1
),
tg AS (
  SELECT *,
    (FGM + 0.5 * FGM3) / nullif(CAST(FGA AS DOUBLE), 0) AS eFG,
    (OppFGM + 0.5 * OppFGM3) / nullif(CAST(OppFGA AS DOUBLE), 0) AS Opp_eFG,
    Score / nullif(2.0 * (FGA + CAST(0.44 AS DOUBLE) * FTA), 0) AS TS,
    FTA / nullif(CAST(FGA AS DOUBLE), 0) AS FTRate,
    "OR" / nullif(CAST("OR" + OppDR AS DOUBLE), 0) AS ORPct,
    DR / nullif(CAST(DR + OppOR AS DOUBLE), 0) AS DRPct,
    "TO" / AvgPoss AS TOPct,
    100.0 * Score / AvgPoss AS OffRtg,
    100.0 * OppScore / AvgPoss AS DefRtg,
    100.0 * Score / AvgPoss - 100.0 * OppScore / AvgPoss AS NetRtg
  FROM tg2
)"""

ROW_KEYS = "League, GameSeq, Season, DayNum, TeamID"
K = "League, Season, TeamID"


def _r(expr: str, name: str) -> str:
    return f"round(CAST(CAST({expr} AS DOUBLE) AS DECIMAL(38, 12)), 6)::DOUBLE AS {name}"


TEAM_GAME_UNPIVOT_SQL = f"""WITH {TEAM_GAMES_CTE}
SELECT League, GameSeq, Season, DayNum, TeamID, OppTeamID, Win, Score, OppScore, Loc, NumOT,
  {", ".join(f'"{s}"' for s in BOX_STATS)}, {", ".join(f'"Opp{s}"' for s in BOX_STATS)}
FROM tg"""

GAME_CONTEXT_FLAGS_SQL = f"""WITH {TEAM_GAMES_CTE}
SELECT {ROW_KEYS}, Win, ScoreDiff, IsHome, IsAway, IsNeutral FROM tg"""

POSSESSIONS_SQL = f"""WITH {TEAM_GAMES_CTE}
SELECT {ROW_KEYS}, {_r("Poss", "Poss")}, {_r("OppPoss", "OppPoss")},
  {_r("AvgPoss", "AvgPoss")} FROM tg"""

SHOOTING_RATES_SQL = f"""WITH {TEAM_GAMES_CTE}
SELECT {ROW_KEYS}, {_r("eFG", "eFG")}, {_r("Opp_eFG", "Opp_eFG")}, {_r("TS", "TS")},
  {_r("FTRate", "FTRate")} FROM tg"""

REBOUND_TURNOVER_RATES_SQL = f"""WITH {TEAM_GAMES_CTE}
SELECT {ROW_KEYS}, {_r("ORPct", "ORPct")}, {_r("DRPct", "DRPct")}, {_r("TOPct", "TOPct")}
FROM tg"""

EFFICIENCY_RATINGS_SQL = f"""WITH {TEAM_GAMES_CTE}
SELECT {ROW_KEYS}, {_r("OffRtg", "OffRtg")}, {_r("DefRtg", "DefRtg")}, {_r("NetRtg", "NetRtg")}
FROM tg"""

LAST_N_GAMES_SQL = f"""WITH {TEAM_GAMES_CTE},
ranked AS (
  SELECT {ROW_KEYS}, Win, row_number() OVER (PARTITION BY {K}
      ORDER BY DayNum DESC, Win ASC, GameSeq DESC) AS Recency
  FROM tg
)
SELECT {ROW_KEYS}, Win, CAST(Recency AS INTEGER) AS Recency FROM ranked WHERE Recency <= 10"""

TEAM_SEASON_RECORD_SQL = f"""WITH {TEAM_GAMES_CTE}
SELECT {K}, count(*) AS Games, CAST(sum(Win) AS BIGINT) AS Wins,
  CAST(count(*) - sum(Win) AS BIGINT) AS Losses, {_r("avg(Win)", "WinPct")},
  {_r("avg(Score)", "AvgScore")}, {_r("avg(OppScore)", "AvgOppScore")},
  {_r("avg(ScoreDiff)", "AvgMargin")}, {_r("median(ScoreDiff)", "MedianMargin")},
  {_r("avg(IsHome)", "HomeRate")}, {_r("avg(IsAway)", "AwayRate")},
  {_r("avg(IsNeutral)", "NeutralRate")}, {_r("avg(NumOT)", "OTs")}
FROM tg GROUP BY {K}"""

TEAM_SEASON_EFFICIENCY_SQL = f"""WITH {TEAM_GAMES_CTE}
SELECT {K}, {_r("avg(AvgPoss)", "AvgPoss")}, {_r("avg(OffRtg)", "OffRtg")},
  {_r("avg(DefRtg)", "DefRtg")}, {_r("avg(NetRtg)", "NetRtg")}
FROM tg GROUP BY {K}"""

TEAM_SEASON_SHOOTING_SQL = f"""WITH {TEAM_GAMES_CTE}
SELECT {K}, {_r("avg(eFG)", "eFG")}, {_r("avg(Opp_eFG)", "Opp_eFG")}, {_r("avg(TS)", "TS")},
  {_r("avg(FTRate)", "FTRate")}
FROM tg GROUP BY {K}"""

TEAM_SEASON_REBOUNDING_SQL = f"""WITH {TEAM_GAMES_CTE}
SELECT {K}, {_r("avg(ORPct)", "ORPct")}, {_r("avg(DRPct)", "DRPct")},
  {_r("avg(TOPct)", "TOPct")}
FROM tg GROUP BY {K}"""

TEAM_SEASON_BOX_AVERAGES_SQL = f"""WITH {TEAM_GAMES_CTE}
SELECT {K}, {_r("avg(Ast)", "Ast")}, {_r('avg("TO")', '"TO"')}, {_r("avg(Stl)", "Stl")},
  {_r("avg(Blk)", "Blk")}, {_r("avg(PF)", "PF")}
FROM tg GROUP BY {K}"""

TEAM_SEASON_SUMMARY_SQL = f"""WITH {TEAM_GAMES_CTE}
SELECT {K}, count(*) AS Games, CAST(sum(Win) AS BIGINT) AS Wins, {_r("avg(Win)", "WinPct")},
  {_r("avg(Score)", "AvgScore")}, {_r("avg(OppScore)", "AvgOppScore")},
  {_r("avg(ScoreDiff)", "AvgMargin")}, {_r("median(ScoreDiff)", "MedianMargin")},
  {_r("avg(AvgPoss)", "AvgPoss")}, {_r("avg(OffRtg)", "OffRtg")}, {_r("avg(DefRtg)", "DefRtg")},
  {_r("avg(NetRtg)", "NetRtg")}, {_r("avg(eFG)", "eFG")}, {_r("avg(Opp_eFG)", "Opp_eFG")},
  {_r("avg(TS)", "TS")}, {_r("avg(ORPct)", "ORPct")}, {_r("avg(DRPct)", "DRPct")},
  {_r("avg(TOPct)", "TOPct")}, {_r("avg(FTRate)", "FTRate")}, {_r("avg(Ast)", "Ast")},
  {_r('avg("TO")', '"TO"')}, {_r("avg(Stl)", "Stl")}, {_r("avg(Blk)", "Blk")},
  {_r("avg(PF)", "PF")}, {_r("avg(IsHome)", "HomeRate")}, {_r("avg(IsAway)", "AwayRate")},
  {_r("avg(IsNeutral)", "NeutralRate")}, {_r("avg(NumOT)", "OTs")},
  CAST(count(*) - sum(Win) AS BIGINT) AS Losses
FROM tg GROUP BY {K}"""

RECENT_FORM_SQL = f"""WITH {TEAM_GAMES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {K}
      ORDER BY DayNum DESC, Win ASC, GameSeq DESC) AS Recency
  FROM tg
)
SELECT {K}, {_r("avg(Win)", "Last10WinPct")}, {_r("avg(ScoreDiff)", "Last10Margin")},
  {_r("avg(OffRtg)", "Last10OffRtg")}, {_r("avg(DefRtg)", "Last10DefRtg")},
  {_r("avg(NetRtg)", "Last10NetRtg")}
FROM ranked WHERE Recency <= 10 GROUP BY {K}"""

SCHEDULE_STRENGTH_SQL = f"""WITH {TEAM_GAMES_CTE},
rec AS (SELECT {K}, avg(Win) AS WinPct FROM tg GROUP BY {K})
SELECT tg.League, tg.Season, tg.TeamID, {_r("avg(o.WinPct)", "SOS_WinPct")}
FROM tg LEFT JOIN rec o
  ON o.League = tg.League AND o.Season = tg.Season AND o.TeamID = tg.OppTeamID
GROUP BY tg.League, tg.Season, tg.TeamID"""

RANKING_SNAPSHOT_SQL = """SELECT Season, RankingDayNum, SystemName, TeamID, OrdinalRank
FROM ordinal_ranks WHERE RankingDayNum = 133"""

CONSENSUS_RANK_SQL = f"""SELECT Season, TeamID, {_r("avg(OrdinalRank)", "OrdinalMeanRank")},
  {_r("median(OrdinalRank)", "OrdinalMedianRank")}
FROM ordinal_ranks WHERE RankingDayNum = 133 GROUP BY Season, TeamID"""

COMPACT_ONLY_TEAM_SEASONS_SQL = f"""WITH
c AS (SELECT League, Season, WTeamID AS TeamID FROM regular_compact WHERE {VALID}
      UNION SELECT League, Season, LTeamID FROM regular_compact WHERE {VALID}),
d AS (SELECT League, Season, WTeamID AS TeamID FROM regular_detailed WHERE {VALID}
      UNION SELECT League, Season, LTeamID FROM regular_detailed WHERE {VALID})
SELECT * FROM c EXCEPT SELECT * FROM d"""

LEAGUE_SEASON_OVERVIEW_SQL = f"""WITH g AS (SELECT * FROM regular_compact WHERE {VALID}),
t AS (SELECT League, Season, WTeamID AS TeamID FROM g UNION ALL
      SELECT League, Season, LTeamID FROM g),
teams AS (SELECT League, Season, count(DISTINCT TeamID) AS Teams FROM t GROUP BY ALL),
agg AS (SELECT League, Season, count(*) AS Games, avg(WScore - LScore) AS MeanMargin,
               count(*) FILTER (WHERE NumOT > 0) AS OvertimeGames FROM g GROUP BY ALL)
SELECT agg.League, agg.Season, Games, Teams, {_r("MeanMargin", "MeanMargin")}, OvertimeGames
FROM agg JOIN teams USING (League, Season)"""

HOME_WIN_SHARE_SQL = f"""SELECT League, Season, count(*) AS HomeGames,
  {_r("avg(CASE WHEN WLoc = 'H' THEN 1.0 ELSE 0.0 END)", "HomeWinShare")}
FROM regular_compact WHERE {VALID} AND WLoc IN ('H', 'A') GROUP BY League, Season"""

HEAD_TO_HEAD_SEASON_SQL = f"""SELECT League, Season, least(WTeamID, LTeamID) AS Team1,
  greatest(WTeamID, LTeamID) AS Team2, count(*) AS Games,
  CAST(sum(CASE WHEN WTeamID < LTeamID THEN 1 ELSE 0 END) AS BIGINT) AS Team1Wins
FROM regular_compact WHERE {VALID} GROUP BY ALL"""


def _histogram_sql(values_sql: str, group: str, bins: int, count_name: str) -> str:
    g = ", ".join(f"s.{c.strip()}" for c in group.split(","))
    return f"""WITH v AS ({values_sql}),
s0 AS (SELECT {group}, min(x) AS mn, max(x) AS mx FROM v GROUP BY {group}),
s AS (SELECT {group}, CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo,
             CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi FROM s0),
b AS (SELECT {", ".join(f"v.{c.strip()}" for c in group.split(","))},
        least(CAST(floor({bins}.0 * (v.x - s.lo) / (s.hi - s.lo)) AS BIGINT) + 1, {bins}) AS Bin
      FROM v JOIN s USING ({group})),
c AS (SELECT {group}, Bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT {g}, s.lo, s.hi, r.Bin FROM s, (SELECT range AS Bin FROM range(1, {bins} + 1)) r)
SELECT {", ".join(f"grid.{c.strip()}" for c in group.split(","))}, CAST(grid.Bin AS INTEGER) AS Bin,
  round(CAST(grid.lo + (grid.Bin - 1) * (grid.hi - grid.lo) / {bins}.0 AS DECIMAL(38, 12)), 6)::DOUBLE AS Lo,
  round(CAST(CASE WHEN grid.Bin = {bins} THEN grid.hi
             ELSE grid.lo + grid.Bin * (grid.hi - grid.lo) / {bins}.0 END AS DECIMAL(38, 12)), 6)::DOUBLE AS Hi,
  coalesce(c.n, 0) AS {count_name}
FROM grid LEFT JOIN c USING ({group}, Bin)"""


MARGIN_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT League, CAST(WScore - LScore AS DOUBLE) AS x FROM regular_compact WHERE {VALID}",
    "League", 40, "Games")

LATEST_SEASON_TEAMS_SQL = f"""WITH {TEAM_GAMES_CTE},
keys AS (SELECT DISTINCT {K} FROM tg),
latest AS (SELECT League, max(Season) AS Season FROM keys GROUP BY League)
SELECT keys.* FROM keys JOIN latest USING (League, Season)"""

OFFENSE_DEFENSE_PROFILE_SQL = f"""WITH {TEAM_GAMES_CTE},
latest AS (SELECT League, max(Season) AS Season FROM tg GROUP BY League)
SELECT {K}, {_r("avg(100.0 * Score / AvgPoss)", "OffRtg")},
  {_r("avg(100.0 * OppScore / AvgPoss)", "DefRtg")}
FROM tg JOIN latest USING (League, Season) GROUP BY {K}"""

TOP_NET_RATING_TEAMS_SQL = f"""WITH {TEAM_GAMES_CTE},
latest AS (SELECT League, max(Season) AS Season FROM tg GROUP BY League),
per_team AS (
  SELECT {K}, avg(100.0 * (Score - OppScore) / AvgPoss) AS NetRtg
  FROM tg JOIN latest USING (League, Season) GROUP BY {K}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY League ORDER BY NetRtg DESC, TeamID ASC) AS Rank
  FROM per_team WHERE NetRtg IS NOT NULL)
SELECT League, Season, CAST(Rank AS INTEGER) AS Rank, TeamID, {_r("NetRtg", "NetRtg")}
FROM ranked WHERE Rank <= 10"""

CANONICAL_MATCHUPS_SQL = """SELECT League, Season, GameSeq, least(WTeamID, LTeamID) AS Team1,
  greatest(WTeamID, LTeamID) AS Team2, CAST(WTeamID < LTeamID AS INTEGER) AS Target
FROM tourney_compact
WHERE Season IS NOT NULL AND WTeamID IS NOT NULL AND LTeamID IS NOT NULL"""

SEASON_HOLDOUT_SQL = f"""WITH m AS ({CANONICAL_MATCHUPS_SQL})
SELECT *, CASE WHEN (League = 'M' AND Season >= 2021) OR (League = 'W' AND Season >= 2022)
               THEN 'valid' ELSE 'train' END AS Split
FROM m WHERE League IN ('M', 'W')"""

PARSE_MATCHUP_IDS_SQL = """SELECT ID, CAST(split_part(ID, '_', 1) AS INTEGER) AS Season,
  CAST(split_part(ID, '_', 2) AS BIGINT) AS Team1, CAST(split_part(ID, '_', 3) AS BIGINT) AS Team2
FROM matchup_requests"""

ROUTE_LEAGUE_SQL = """SELECT ID,
  CASE WHEN CAST(split_part(ID, '_', 2) AS BIGINT) < 3000 THEN 'M' ELSE 'W' END AS League
FROM matchup_requests"""

UNMATCHED_REQUEST_TEAMS_SQL = f"""WITH {TEAM_GAMES_CTE},
keys AS (SELECT DISTINCT {K} FROM tg),
r AS (SELECT ID, CASE WHEN Team1 < 3000 THEN 'M' ELSE 'W' END AS League, Season, Team1, Team2
      FROM ({PARSE_MATCHUP_IDS_SQL})),
x AS (SELECT r.*,
        NOT EXISTS (SELECT 1 FROM keys k WHERE k.League = r.League AND k.Season = r.Season
                    AND k.TeamID = r.Team1) AS Team1Missing,
        NOT EXISTS (SELECT 1 FROM keys k WHERE k.League = r.League AND k.Season = r.Season
                    AND k.TeamID = r.Team2) AS Team2Missing
      FROM r)
SELECT * FROM x WHERE Team1Missing OR Team2Missing"""

_REQUIRED = ["League", "Season", "DayNum", "WTeamID", "LTeamID", "WScore", "LScore"]
_MISSING = ("concat_ws(',', " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in _REQUIRED) + ")")
_INVALID = " OR ".join(f"{c} IS NULL" for c in _REQUIRED)

RESULTS_QUARANTINE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS SourceTable, GameSeq, {_MISSING} AS MissingColumns FROM {t} "
    f"WHERE {_INVALID}"
    for t in ("regular_compact", "regular_detailed", "tourney_compact"))

STREAMING_RESULTS_QUARANTINE_SQL = (
    f"SELECT GameSeq, {_MISSING} AS MissingColumns FROM regular_compact WHERE {_INVALID}")

STREAMING_TEAM_RECORDS_SQL = f"""WITH g AS (SELECT * FROM regular_compact WHERE {VALID}),
t AS (SELECT League, Season, WTeamID AS TeamID, 1 AS Win FROM g UNION ALL
      SELECT League, Season, LTeamID, 0 FROM g)
SELECT League, Season, TeamID, count(*) AS Games, CAST(sum(Win) AS BIGINT) AS Wins,
  CAST(count(*) - sum(Win) AS BIGINT) AS Losses
FROM t GROUP BY ALL"""

STREAMING_RECENT_FORM_SQL = f"""WITH {TEAM_GAMES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {K}
      ORDER BY DayNum DESC, Win ASC, GameSeq DESC) AS Recency
  FROM tg
)
SELECT {K}, {_r("avg(Win)", "Last10WinPct")}, {_r("avg(ScoreDiff)", "Last10Margin")}
FROM ranked WHERE Recency <= 10 GROUP BY {K}"""


# Elo as a recursive fold: per league-season, a list of ratings (one slot per team that played)
# is updated game by game in (DayNum, GameSeq) order. Use after ``WITH RECURSIVE``.
ELO_CTE = f"""
g AS (
  SELECT League, Season, DayNum, GameSeq, WTeamID, LTeamID,
         CAST(WScore - LScore AS DOUBLE) AS m,
         CAST(CASE WHEN WLoc = 'H' THEN 70 WHEN WLoc = 'A' THEN -70 ELSE 0 END AS DOUBLE) AS h,
         row_number() OVER (PARTITION BY League, Season ORDER BY DayNum, GameSeq) AS n
  FROM regular_compact WHERE {VALID}),
ids AS (
  SELECT League, Season, list(DISTINCT t ORDER BY t) AS ids
  FROM (SELECT League, Season, WTeamID AS t FROM g UNION ALL
        SELECT League, Season, LTeamID FROM g)
  GROUP BY League, Season),
gi AS (
  SELECT g.*, list_position(ids.ids, g.WTeamID) AS iw, list_position(ids.ids, g.LTeamID) AS il
  FROM g JOIN ids USING (League, Season)),
fold AS (
  SELECT League, Season, 0 AS n, list_transform(ids, lambda x: CAST(1500 AS DOUBLE)) AS r,
         NULL::DOUBLE AS rw, NULL::DOUBLE AS rl, NULL::DOUBLE AS d
  FROM ids
  UNION ALL
  SELECT League, Season, n, list_transform(generate_series(1, len(r)),
           lambda i: CASE WHEN i = iw THEN rw + d WHEN i = il THEN rl - d ELSE r[i] END),
         rw, rl, d
  FROM (
    SELECT f.League, f.Season, gi.n, f.r, gi.iw, gi.il, f.r[gi.iw] AS rw, f.r[gi.il] AS rl,
      CAST(20 AS DOUBLE) * ln(gi.m + 1) * CAST(2.2 AS DOUBLE)
        / (CAST(0.001 AS DOUBLE) * (f.r[gi.iw] - f.r[gi.il]) + CAST(2.2 AS DOUBLE))
        * (1 - 1 / (1 + pow(CAST(10 AS DOUBLE),
                            -(f.r[gi.iw] + gi.h - f.r[gi.il]) / CAST(400 AS DOUBLE)))) AS d
    FROM fold f JOIN gi ON gi.League = f.League AND gi.Season = f.Season AND gi.n = f.n + 1)
),
last AS (SELECT League, Season, max(n) AS n FROM fold GROUP BY League, Season),
elo AS (
  SELECT f.League, f.Season, u.TeamID, u.Elo
  FROM fold f JOIN last USING (League, Season, n) JOIN ids USING (League, Season),
       LATERAL (SELECT unnest(ids.ids) AS TeamID, unnest(f.r) AS Elo) u)"""

# Feature rows (team-seasons with a valid box-score game) with WinPct and Elo.
FEATURE_RATINGS_CTE = f"""{TEAM_GAMES_CTE},
fr AS (SELECT {K}, avg(Win) AS WinPct FROM tg GROUP BY {K}),
fe AS (SELECT fr.*, elo.Elo FROM fr LEFT JOIN elo USING (League, Season, TeamID))"""

ELO_RATINGS_SQL = f"""WITH RECURSIVE {ELO_CTE}
SELECT League, Season, TeamID, round(CAST(Elo AS DECIMAL(38, 12)), 6)::DOUBLE AS Elo FROM elo"""

ELO_GAME_TRAJECTORY_SQL = f"""WITH RECURSIVE {ELO_CTE}
SELECT gi.League, gi.Season, gi.DayNum, gi.GameSeq, gi.WTeamID, gi.LTeamID,
  round(CAST(f.rw AS DECIMAL(38, 12)), 6)::DOUBLE AS WEloBefore, round(CAST(f.rl AS DECIMAL(38, 12)), 6)::DOUBLE AS LEloBefore, round(CAST(f.d AS DECIMAL(38, 12)), 6)::DOUBLE AS Delta
FROM fold f JOIN gi USING (League, Season, n)"""

ELO_POWER_RANKING_SQL = f"""WITH RECURSIVE {ELO_CTE}
SELECT League, Season, TeamID, round(CAST(Elo AS DECIMAL(38, 12)), 6)::DOUBLE AS Elo,
  CAST(rank() OVER (PARTITION BY League, Season ORDER BY Elo DESC) AS INTEGER) AS Rank
FROM elo"""

TOURNEY_UPSETS_SQL = f"""WITH RECURSIVE {ELO_CTE}
SELECT t.League, t.Season, t.GameSeq, t.WTeamID, t.LTeamID, round(CAST(w.Elo AS DECIMAL(38, 12)), 6)::DOUBLE AS WElo,
  round(CAST(l.Elo AS DECIMAL(38, 12)), 6)::DOUBLE AS LElo
FROM tourney_compact t
JOIN elo w ON w.League = t.League AND w.Season = t.Season AND w.TeamID = t.WTeamID
JOIN elo l ON l.League = t.League AND l.Season = t.Season AND l.TeamID = t.LTeamID
WHERE w.Elo < l.Elo"""

_LABELLED = """m AS (
  SELECT League, Season, GameSeq, least(WTeamID, LTeamID) AS Team1,
         greatest(WTeamID, LTeamID) AS Team2, CAST(WTeamID < LTeamID AS INTEGER) AS Target
  FROM tourney_compact
  WHERE Season IS NOT NULL AND WTeamID IS NOT NULL AND LTeamID IS NOT NULL)"""

_EXPECT = "1 / (1 + pow(CAST(10 AS DOUBLE), -({a} - {b}) / CAST(400 AS DOUBLE)))"

TOURNEY_ELO_EXPECTATION_SQL = f"""WITH RECURSIVE {ELO_CTE}, {_LABELLED}
SELECT m.League, m.Season, m.GameSeq, m.Team1, m.Team2, m.Target, round(CAST(a.Elo AS DECIMAL(38, 12)), 6)::DOUBLE AS Elo1,
  round(CAST(b.Elo AS DECIMAL(38, 12)), 6)::DOUBLE AS Elo2, round(CAST({_EXPECT.format(a="a.Elo", b="b.Elo")} AS DECIMAL(38, 12)), 6)::DOUBLE AS P
FROM m
LEFT JOIN elo a ON a.League = m.League AND a.Season = m.Season AND a.TeamID = m.Team1
LEFT JOIN elo b ON b.League = m.League AND b.Season = m.Season AND b.TeamID = m.Team2"""

ELO_BRIER_SCORE_SQL = f"""WITH RECURSIVE {ELO_CTE}, {FEATURE_RATINGS_CTE}, {_LABELLED},
p AS (
  SELECT m.League, m.Target, {_EXPECT.format(a="a.Elo", b="b.Elo")} AS p
  FROM m
  JOIN fe a ON a.League = m.League AND a.Season = m.Season AND a.TeamID = m.Team1
  JOIN fe b ON b.League = m.League AND b.Season = m.Season AND b.TeamID = m.Team2
  WHERE a.Elo IS NOT NULL AND b.Elo IS NOT NULL)
SELECT League, count(*) AS Games, round(CAST(avg(pow(p - Target, 2)) AS DECIMAL(38, 12)), 6)::DOUBLE AS Brier
FROM p GROUP BY League"""

_PAIR_COLS = """round(CAST(a.Elo AS DECIMAL(38, 12)), 6)::DOUBLE AS T1_Elo, round(CAST(b.Elo AS DECIMAL(38, 12)), 6)::DOUBLE AS T2_Elo, round(CAST(a.Elo - b.Elo AS DECIMAL(38, 12)), 6)::DOUBLE AS D_Elo,
  round(CAST(a.WinPct AS DECIMAL(38, 12)), 6)::DOUBLE AS T1_WinPct, round(CAST(b.WinPct AS DECIMAL(38, 12)), 6)::DOUBLE AS T2_WinPct,
  round(CAST(a.WinPct - b.WinPct AS DECIMAL(38, 12)), 6)::DOUBLE AS D_WinPct"""

TOURNEY_MATCHUP_RATINGS_SQL = f"""WITH RECURSIVE {ELO_CTE}, {FEATURE_RATINGS_CTE}, {_LABELLED}
SELECT m.League, m.Season, m.Team1, m.Team2, m.Target, {_PAIR_COLS}
FROM m
LEFT JOIN fe a ON a.League = m.League AND a.Season = m.Season AND a.TeamID = m.Team1
LEFT JOIN fe b ON b.League = m.League AND b.Season = m.Season AND b.TeamID = m.Team2"""

_REQUESTS = """r AS (
  SELECT ID, CASE WHEN CAST(split_part(ID, '_', 2) AS BIGINT) < 3000 THEN 'M' ELSE 'W' END
           AS League,
         CAST(split_part(ID, '_', 1) AS INTEGER) AS Season,
         CAST(split_part(ID, '_', 2) AS BIGINT) AS Team1,
         CAST(split_part(ID, '_', 3) AS BIGINT) AS Team2
  FROM matchup_requests)"""

REQUEST_MATCHUP_RATINGS_SQL = f"""WITH RECURSIVE {ELO_CTE}, {FEATURE_RATINGS_CTE}, {_REQUESTS}
SELECT r.ID, r.League, r.Season, r.Team1, r.Team2, {_PAIR_COLS}
FROM r
LEFT JOIN fe a ON a.League = r.League AND a.Season = r.Season AND a.TeamID = r.Team1
LEFT JOIN fe b ON b.League = r.League AND b.Season = r.Season AND b.TeamID = r.Team2"""

ELO_BASELINE_FORECAST_SQL = f"""WITH RECURSIVE {ELO_CTE}, {FEATURE_RATINGS_CTE}, {_REQUESTS},
p AS (
  SELECT r.ID, {_EXPECT.format(a="a.Elo", b="b.Elo")} AS p
  FROM r
  LEFT JOIN fe a ON a.League = r.League AND a.Season = r.Season AND a.TeamID = r.Team1
  LEFT JOIN fe b ON b.League = r.League AND b.Season = r.Season AND b.TeamID = r.Team2)
SELECT ID, round(CAST(CASE WHEN p < 0.02 THEN 0.02 WHEN p > 0.98 THEN 0.98 ELSE p END AS DECIMAL(38, 12)), 6)::DOUBLE AS Pred
FROM p ORDER BY ID"""

ELO_HISTOGRAM_SQL = _histogram_sql(
    f"""WITH RECURSIVE {ELO_CTE}, {FEATURE_RATINGS_CTE},
latest AS (SELECT League, max(Season) AS Season FROM fe GROUP BY League)
SELECT League, Season, Elo AS x FROM fe JOIN latest USING (League, Season)
WHERE Elo IS NOT NULL""", "League, Season", 30, "Teams")


ELO_CALIBRATION_SQL = f"""WITH RECURSIVE {ELO_CTE},
pg AS (
  SELECT gi.League,
    CASE WHEN gi.WTeamID < gi.LTeamID THEN e ELSE 1 - e END AS P,
    CAST(gi.WTeamID < gi.LTeamID AS INTEGER) AS Target
  FROM fold f JOIN gi USING (League, Season, n),
    LATERAL (SELECT {_EXPECT.format(a="f.rw + gi.h", b="f.rl")} AS e))
SELECT League, CAST(least(floor(P * 10) + 1, 10) AS INTEGER) AS Bin, count(*) AS Games,
  round(CAST(avg(P) AS DECIMAL(38, 12)), 6)::DOUBLE AS MeanProb,
  round(CAST(avg(Target) AS DECIMAL(38, 12)), 6)::DOUBLE AS WinShare
FROM pg GROUP BY ALL"""


PYTHAGOREAN_WINS_SQL = f"""WITH g AS (SELECT * FROM regular_compact WHERE {VALID}),
t AS (SELECT League, Season, WTeamID AS TeamID, 1 AS Win, WScore AS PF, LScore AS PA FROM g
      UNION ALL
      SELECT League, Season, LTeamID, 0, LScore, WScore FROM g),
a AS (SELECT League, Season, TeamID, count(*) AS Games, CAST(sum(Win) AS BIGINT) AS Wins,
             CAST(sum(PF) AS BIGINT) AS PointsFor, CAST(sum(PA) AS BIGINT) AS PointsAgainst
      FROM t GROUP BY ALL),
p AS (SELECT *, Wins / CAST(Games AS DOUBLE) AS w,
        CASE WHEN PointsFor > 0
             THEN 1 / (1 + pow(CAST(PointsAgainst AS DOUBLE) / CAST(PointsFor AS DOUBLE),
                               CAST(13.91 AS DOUBLE)))
             WHEN PointsAgainst > 0 THEN CAST(0 AS DOUBLE) END AS s
      FROM a)
SELECT League, Season, TeamID, Games, Wins, PointsFor, PointsAgainst,
  round(CAST(w AS DECIMAL(38, 12)), 6)::DOUBLE AS WinPct,
  round(CAST(s AS DECIMAL(38, 12)), 6)::DOUBLE AS PythagWinPct,
  round(CAST(w - s AS DECIMAL(38, 12)), 6)::DOUBLE AS Luck
FROM p"""


RANKING_SYSTEM_AGREEMENT_SQL = """WITH s AS (SELECT * FROM ordinal_ranks WHERE RankingDayNum = 133),
c AS (SELECT Season, TeamID, avg(OrdinalRank) AS m FROM s GROUP BY Season, TeamID),
j AS (SELECT s.Season, s.SystemName, CAST(s.OrdinalRank AS DOUBLE) AS r, c.m
      FROM s JOIN c USING (Season, TeamID) WHERE s.OrdinalRank IS NOT NULL)
SELECT Season, SystemName, count(*) AS Teams,
  round(CAST(covar_pop(r, m) / nullif(stddev_pop(r) * stddev_pop(m), 0) AS DECIMAL(38, 12)), 6)
    ::DOUBLE AS Agreement
FROM j GROUP BY Season, SystemName"""


_FORM = ["WinPct", "Margin", "NetRtg"]


def _pregame(side: str, prefix: str) -> str:
    return f"{side}.Games AS {prefix}_Games, " + ", ".join(
        _r(f"{side}.{c}", f"{prefix}_{c}") for c in _FORM)


# Every game with both teams' form over the earlier days of the season.
PREGAME_MATCHUPS_SQL = f"""WITH {TEAM_GAMES_CTE},
f AS (
  SELECT DISTINCT League, Season, TeamID, DayNum, count(*) OVER w AS Games, avg(Win) OVER w AS WinPct,
         avg(ScoreDiff) OVER w AS Margin, avg(NetRtg) OVER w AS NetRtg
  FROM tg WINDOW w AS (PARTITION BY League, Season, TeamID ORDER BY DayNum
                       RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
g AS (SELECT *, least(WTeamID, LTeamID) AS Team1, greatest(WTeamID, LTeamID) AS Team2 FROM d)
SELECT g.League, g.Season, g.DayNum, g.GameSeq, Team1, Team2,
  CAST(WTeamID = Team1 AS INTEGER) AS Target,
  {_pregame("a", "T1")}, {_pregame("b", "T2")},
  a.Games - b.Games AS D_Games, {", ".join(_r(f"a.{c} - b.{c}", f"D_{c}") for c in _FORM)}
FROM g JOIN f a ON (a.League, a.Season, a.DayNum, a.TeamID) = (g.League, g.Season, g.DayNum, Team1)
JOIN f b ON (b.League, b.Season, b.DayNum, b.TeamID) = (g.League, g.Season, g.DayNum, Team2)"""


# How often the team that a rating system ranked better before a game won it.
RANKING_SYSTEM_ACCURACY_SQL = f"""WITH g AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT League, Season, DayNum, WTeamID, LTeamID, false AS Post FROM regular_compact WHERE {VALID}
    UNION ALL SELECT League, Season, DayNum, WTeamID, LTeamID, true FROM tourney_compact)),
r AS (SELECT Season, TeamID, SystemName, RankingDayNum AS Day, min(OrdinalRank) AS Rank
      FROM ordinal_ranks WHERE OrdinalRank IS NOT NULL GROUP BY ALL),
w AS (SELECT id, SystemName, arg_max(Rank, Day) AS Rank FROM g JOIN r
      ON g.Season = r.Season AND WTeamID = TeamID AND Day < DayNum GROUP BY ALL),
l AS (SELECT id, SystemName, arg_max(Rank, Day) AS Rank FROM g JOIN r
      ON g.Season = r.Season AND LTeamID = TeamID AND Day < DayNum GROUP BY ALL),
s AS (SELECT League, w.SystemName, Post, CASE WHEN w.Rank < l.Rank THEN 1.0 WHEN w.Rank = l.Rank THEN 0.5
             ELSE 0.0 END AS Score
      FROM g JOIN w USING (id) JOIN l ON l.id = w.id AND l.SystemName = w.SystemName)
SELECT League, SystemName, count(*) AS Games, {_r("avg(Score)", "Accuracy")},
  count(*) FILTER (Post) AS PostGames, {_r("avg(Score) FILTER (Post)", "PostAccuracy")}
FROM s GROUP BY League, SystemName"""

_RESULT_COLUMNS = ["League", "Season", "DayNum", "WTeamID", "WScore", "LTeamID", "LScore", "WLoc",
                   "NumOT"]
_VENUE = "CASE WHEN WLoc IN ('H', 'A', 'N') THEN WLoc END"

# Both result feeds as one row per game.
REPAIRED_RESULTS_SQL = f"""WITH
c AS (SELECT DISTINCT ON (GameSeq) * REPLACE ({_VENUE} AS WLoc)
      FROM regular_compact),
d AS (SELECT DISTINCT ON (GameSeq) * REPLACE ({_VENUE} AS WLoc)
      FROM regular_detailed),
m AS (SELECT GameSeq, {", ".join(f"coalesce(c.{x}, d.{x}) AS {x}" for x in _RESULT_COLUMNS)},
        coalesce(greatest({", ".join(f'd."{s}{x}"' for s in "WL" for x in BOX_STATS)}) > 0, false)
          AS HasBox
      FROM c FULL JOIN d USING (GameSeq))
SELECT * FROM m WHERE League IS NOT NULL AND {VALID}"""


def oracle_queries() -> dict[str, str]:
    """Report name -> DuckDB SQL for every report with an exact SQL statement."""
    return {
        "team_game_unpivot": TEAM_GAME_UNPIVOT_SQL,
        "game_context_flags": GAME_CONTEXT_FLAGS_SQL,
        "possessions": POSSESSIONS_SQL,
        "shooting_rates": SHOOTING_RATES_SQL,
        "rebound_turnover_rates": REBOUND_TURNOVER_RATES_SQL,
        "efficiency_ratings": EFFICIENCY_RATINGS_SQL,
        "last_n_games": LAST_N_GAMES_SQL,
        "team_season_record": TEAM_SEASON_RECORD_SQL,
        "team_season_efficiency": TEAM_SEASON_EFFICIENCY_SQL,
        "team_season_shooting": TEAM_SEASON_SHOOTING_SQL,
        "team_season_rebounding": TEAM_SEASON_REBOUNDING_SQL,
        "team_season_box_averages": TEAM_SEASON_BOX_AVERAGES_SQL,
        "team_season_summary": TEAM_SEASON_SUMMARY_SQL,
        "recent_form": RECENT_FORM_SQL,
        "schedule_strength": SCHEDULE_STRENGTH_SQL,
        "ranking_snapshot": RANKING_SNAPSHOT_SQL,
        "consensus_rank": CONSENSUS_RANK_SQL,
        "compact_only_team_seasons": COMPACT_ONLY_TEAM_SEASONS_SQL,
        "canonical_matchups": CANONICAL_MATCHUPS_SQL,
        "pregame_matchups": PREGAME_MATCHUPS_SQL,
        "season_holdout": SEASON_HOLDOUT_SQL,
        "parse_matchup_ids": PARSE_MATCHUP_IDS_SQL,
        "route_league": ROUTE_LEAGUE_SQL,
        "unmatched_request_teams": UNMATCHED_REQUEST_TEAMS_SQL,
        "elo_ratings": ELO_RATINGS_SQL,
        "elo_game_trajectory": ELO_GAME_TRAJECTORY_SQL,
        "elo_power_ranking": ELO_POWER_RANKING_SQL,
        "tourney_upsets": TOURNEY_UPSETS_SQL,
        "tourney_elo_expectation": TOURNEY_ELO_EXPECTATION_SQL,
        "elo_brier_score": ELO_BRIER_SCORE_SQL,
        "tourney_matchup_ratings": TOURNEY_MATCHUP_RATINGS_SQL,
        "request_matchup_ratings": REQUEST_MATCHUP_RATINGS_SQL,
        "elo_baseline_forecast": ELO_BASELINE_FORECAST_SQL,
        "elo_histogram": ELO_HISTOGRAM_SQL,
        "elo_calibration": ELO_CALIBRATION_SQL,
        "ranking_system_accuracy": RANKING_SYSTEM_ACCURACY_SQL,
        "ranking_system_agreement": RANKING_SYSTEM_AGREEMENT_SQL,
    }
