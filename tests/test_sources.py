"""Readers bind by column name, reject NULL keys, and the prediction file is one sorted CSV."""

from __future__ import annotations

import glob
import os

from bracketry.sources.tables import (read_predictions, read_table, reject_null_keys,
                                      store_table, write_predictions)
from conftest import data_dir


def test_csv_with_permuted_columns_reads_the_same(spark, scratch_dir):
    src = read_table(spark, data_dir("sf0.001"), "regular_compact")
    cols = list(reversed(src.columns)) + ["Extra"]
    shuffled = src.selectExpr(*[f"`{c}`" for c in src.columns[::-1]], "'x' AS Extra")
    assert shuffled.columns == cols
    shuffled.coalesce(1).write.option("header", True).csv(
        os.path.join(scratch_dir, "regular_compact.csv"))
    back = read_table(spark, scratch_dir, "regular_compact", fmt="csv")
    assert back.columns == src.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, src.collect()),
                                                                  key=repr)


def test_rows_with_null_keys_are_rejected(spark):
    df = spark.createDataFrame([(None, "M"), (1, None), (2, "W")], "GameSeq bigint, League string")
    assert [r["GameSeq"] for r in reject_null_keys(df, "regular_compact").collect()] == [2]


def test_prediction_file_is_one_sorted_csv(spark, scratch_dir):
    # Made-up request ids and probabilities.
    preds = spark.createDataFrame([("2026_1103_1104", 0.4), ("2026_1101_1102", 0.7),
                                   ("2026_1101_1110", 0.5)], "ID string, Pred double")
    path = os.path.join(scratch_dir, "out")
    write_predictions(preds.repartition(3), path)
    write_predictions(preds.repartition(3), path)
    assert len(glob.glob(os.path.join(path, "*.csv"))) == 1
    ids = [r["ID"] for r in read_predictions(spark, path).collect()]
    assert ids == sorted(ids)


def test_partitioned_folder_reads_the_same_and_prunes(spark, scratch_dir):
    src = read_table(spark, data_dir("sf0.001"), "regular_compact")
    store_table(src, scratch_dir, "regular_compact")
    assert os.path.isdir(os.path.join(scratch_dir, "regular_compact.parquet", "League=M"))
    back = read_table(spark, scratch_dir, "regular_compact")
    assert back.columns == src.columns
    assert [f.dataType for f in back.schema.fields] == [f.dataType for f in src.schema.fields]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, src.collect()),
                                                                  key=repr)
    plan = back.filter("Season = 2020")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Season" in plan
