"""Streaming extraction and daily counts: exactly once across a stop and restart."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from rescon.sources.csv_io import read_narrow_csv
from rescon.streaming import daily_counts, extract_stream

# A header and landed lines made up for the test.
HEADER = [
    "@attribute PredCN_central_2 integer [0, 4]",
    "@attribute PredSS_r1_4 {C,E,H}",
    "@attribute PSSM_r1_3_T integer [-12, 12]",
    "@attribute AA_freq_central_M real [0.0, 1.0]",
    "@attribute PSSM_r2_-1_L integer [-12, 12]",
    "@attribute PSSM_r1_-2_R integer [-12, 12]",
    "@attribute class {0,1}",
]
DAY = dt.datetime(2026, 3, 1, 12, 0, 0)


def header(spark):
    return spark.createDataFrame([(i + 1, t) for i, t in enumerate(HEADER)], "line_no bigint, line string")


def land(spark, folder, rows):
    df = spark.createDataFrame(rows, "file string, line_no bigint, landed timestamp, line string")
    df.coalesce(1).write.mode("append").parquet(folder)


def test_extract_stream_resumes_without_loss_or_repeats(spark, scratch):
    landing, out, bad, chk = (os.path.join(scratch, n) for n in ("landing", "out", "bad", "chk"))
    land(spark, landing, [("a", 1, DAY, "1,H,2,0.5,3,4,1"), ("a", 2, DAY, "1,H,2"), ("a", 3, DAY, "")])
    extract_stream.run_extract_stream(spark, header(spark), landing, out, bad, chk)
    assert read_narrow_csv(spark, out).count() == 1
    # A late delivery and a repeated line land after the stop.
    land(spark, landing, [("b", 1, DAY - dt.timedelta(days=2), "0,C,-1,0.1,0,0,0"),
                          ("b", 2, DAY - dt.timedelta(days=2), "0,C,-1,0.1,0,0,0")])
    extract_stream.run_extract_stream(spark, header(spark), landing, out, bad, chk)
    extract_stream.run_extract_stream(spark, header(spark), landing, out, bad, chk)
    rows = sorted(tuple(r) for r in read_narrow_csv(spark, out).collect())
    assert rows == [(0, "C", -1, 0.1, 0, 0, 0), (0, "C", -1, 0.1, 0, 0, 0), (1, "H", 2, 0.5, 3, 4, 1)]
    quarantined = spark.read.parquet(bad).collect()
    assert [(r.file, r.line_no, r.reason) for r in quarantined] == [("a", 2, "width")]
    with open(os.path.join(out, sorted(p for p in os.listdir(out) if p.endswith(".csv"))[0])) as fh:
        assert fh.readline().strip().startswith("PredCN_central_2,PredSS_r1_4")


def test_daily_counts_count_late_files_once(spark, scratch):
    landing, out, chk = (os.path.join(scratch, n) for n in ("landing", "out", "chk"))
    land(spark, landing, [("a", i, DAY, f"1,H,2,0.5,3,4,{i % 2}") for i in range(4)])
    daily_counts.run_daily_counts(spark, header(spark), landing, out, chk)
    land(spark, landing, [("b", 1, DAY + dt.timedelta(days=1), "1,H,2,0.5,3,4,1")])
    daily_counts.run_daily_counts(spark, header(spark), landing, out, chk)
    # Three days late: still counted.
    land(spark, landing, [("c", 1, DAY - dt.timedelta(days=2), "1,H,2,0.5,3,4,"),
                          ("c", 2, DAY, "1,H,2,0.5,3,4,1")])
    daily_counts.run_daily_counts(spark, header(spark), landing, out, chk)
    daily_counts.run_daily_counts(spark, header(spark), landing, out, chk)
    got = sorted((str(r.day), r["class"], r.n) for r in daily_counts.read_daily_counts(spark, out).collect())
    assert got == sorted([("2026-03-01", 0, 2), ("2026-03-01", 1, 3), ("2026-03-02", 1, 1), ("2026-02-27", None, 1)])
