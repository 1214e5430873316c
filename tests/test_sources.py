"""Line sources: current deliveries, classification, scans and the text round trip."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from yearcast.sources import lines as L

T0 = dt.datetime(2026, 1, 5, 0, 0)
T1 = dt.datetime(2026, 1, 9, 0, 0)


def made_up_lines(spark):
    # Made-up deliveries: file a is delivered twice, one row is an exact copy.
    rows = [
        ("yp_train/20260104/a.txt", 1, "2001,1,2", T0),
        ("yp_train/20260104/a.txt", 1, "2002,1,2", T1),
        ("yp_train/20260104/a.txt", 2, "1990,x,2", T1),
        ("yp_train/20260104/b.txt", 1, "1980,5,6", T0),
        ("yp_train/20260104/b.txt", 1, "1980,5,6", T0),
        ("yp_train/20260104/b.txt", 2, "   ", T0),
        ("yp_train/20260104/b.txt", 3, "1979,1,2,3", T0),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string, landed_at timestamp")


def test_current_lines_keep_latest_delivery_once(spark):
    cur = {(r["file_name"][-5:], r["line_no"]): r["line"] for r in L.current_lines(made_up_lines(spark)).collect()}
    assert cur == {("a.txt", 1): "2002,1,2", ("a.txt", 2): "1990,x,2", ("b.txt", 1): "1980,5,6", ("b.txt", 2): "   ", ("b.txt", 3): "1979,1,2,3"}


def test_classification_reasons(spark):
    classified = L.classify_lines(L.current_lines(made_up_lines(spark)), width=2)
    reasons = {(r["file_name"][-5:], r["line_no"]): r["reason"] for r in classified.collect()}
    assert reasons == {("a.txt", 1): None, ("a.txt", 2): "not_numeric", ("b.txt", 1): None, ("b.txt", 2): "blank", ("b.txt", 3): "width"}


def test_ragged_scan_accepts_any_width_and_keeps_copies(spark):
    scanned, observation = L.scan_labelled(made_up_lines(spark))
    rows = scanned.collect()
    assert len(rows) == 5
    assert observation.get == {"accepted": 5, "rejected": 2}


def test_rejected_lines_are_reported_as_a_warning(spark, caplog):
    scanned, observation = L.scan_labelled(made_up_lines(spark))
    L.report_when_observed(observation, "made-up lines")
    scanned.count()
    for _ in range(100):
        if caplog.records:
            break
        time.sleep(0.1)
    (record,) = caplog.records
    assert record.levelname == "WARNING" and record.getMessage() == "made-up lines: 5 lines accepted, 2 rejected"


def test_thresholds(spark):
    df = spark.createDataFrame([(1979.0,), (1980.0,), (1981.0,)], "label double")
    assert L.above(df, 1980).count() == 1
    assert L.from_year(df, 1980).count() == 2
    assert L.above(df, None).count() == 3


def test_partitioned_scan_has_requested_partitions(spark, sf001):
    scanned, _ = L.scan_labelled(spark.read.parquet(f"{sf001}/train_lines.parquet"))
    spread = L.spread_partitions(scanned, 42)
    assert spread.rdd.getNumPartitions() >= 42
    assert spread.count() == scanned.count()
