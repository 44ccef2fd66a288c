"""Pairs: labels, request parsing and routing, the two-sided feature join."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from bracketry.operators.matchups import (canonical_matchups, pair_features, parse_matchup_id,
                                          route_league, season_holdout)


def test_label_lower_id_first(spark):
    # A made-up postseason game.
    games = spark.createDataFrame(
        [("M", 2020, 1, 1200, 1100)], "League string, Season int, GameSeq bigint, "
        "WTeamID bigint, LTeamID bigint")
    r = canonical_matchups(games).first()
    assert (r["Team1"], r["Team2"], r["Target"]) == (1100, 1200, 0)


def requests(spark, ids):
    return spark.createDataFrame([(i,) for i in ids], "ID string")


def test_parse_keeps_order_and_ignores_extra_parts(spark):
    rows = parse_matchup_id(requests(spark, ["2026_01101_1102", "2024_3000_1101_extra"])) \
        .orderBy("ID").collect()
    assert (rows[0]["Season"], rows[0]["Team1"], rows[0]["Team2"]) == (2024, 3000, 1101)
    assert (rows[1]["Season"], rows[1]["Team1"], rows[1]["Team2"]) == (2026, 1101, 1102)


@pytest.mark.parametrize("bad", ["2026_1101", "2026_x_1102", "2026__1102"])
def test_parse_rejects_malformed_ids(spark, bad):
    with pytest.raises(PySparkException):
        parse_matchup_id(requests(spark, [bad])).collect()


def test_routing_uses_first_team_only(spark):
    out = route_league(parse_matchup_id(requests(spark, ["2026_2999_3001", "2026_3000_1101"])))
    got = {r["ID"]: r["League"] for r in out.collect()}
    assert got == {"2026_2999_3001": "M", "2026_3000_1101": "W"}


def test_holdout_cutoffs(spark):
    rows = [("M", 2020), ("M", 2021), ("W", 2021), ("W", 2022), ("X", 2030)]
    df = spark.createDataFrame(rows, "League string, Season int")
    got = {(r["League"], r["Season"]): r["Split"] for r in season_holdout(df).collect()}
    assert got == {("M", 2020): "train", ("M", 2021): "valid", ("W", 2021): "train",
                   ("W", 2022): "valid"}


def test_pair_join_keeps_unknown_teams_and_swaps_negate(spark):
    feats = spark.createDataFrame(
        [("M", 2026, 1101, 1.0, 10.0), ("M", 2026, 1102, 3.0, None)],
        "League string, Season int, TeamID bigint, a double, b double")
    pairs = spark.createDataFrame(
        [("M", 2026, 1101, 1102), ("M", 2026, 1102, 1101), ("M", 2026, 1101, 1999)],
        "League string, Season int, Team1 bigint, Team2 bigint")
    out = {(r["Team1"], r["Team2"]): r for r in pair_features(pairs, feats, ["a", "b"]).collect()}
    assert len(out) == 3
    assert out[(1101, 1102)]["D_a"] == -2.0 == -out[(1102, 1101)]["D_a"]
    assert out[(1101, 1102)]["D_b"] is None
    assert out[(1101, 1999)]["T2_a"] is None and out[(1101, 1999)]["T1_a"] == 1.0
    cols = pair_features(pairs, feats, ["a", "b"]).columns
    assert cols[4:] == ["T1_a", "T1_b", "T2_a", "T2_b", "D_a", "D_b"]
