"""Job A on a small made-up header and data: output, quarantine, refusals."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import AnalysisException

from rescon.plans import extract

# A header and data lines made up for the test.
HEADER = [
    "@relation t",
    "@attribute chain_id string",
    "@attribute PredCN_central_2 integer [0, 4]",
    "@attribute PredSS_r1_4 {C,E,H}",
    "@attribute PSSM_r1_3_T integer [-12, 12]",
    "@attribute AA_freq_central_M real [0.0, 1.0]",
    "@attribute PSSM_r2_-1_L integer [-12, 12]",
    "@attribute PSSM_r1_-2_R integer [-12, 12]",
    "@attribute class {0,1}",
    "@data",
]
T0 = dt.datetime(2026, 2, 1)


def frames(spark, lines):
    header = spark.createDataFrame([(i + 1, t) for i, t in enumerate(HEADER)], "line_no bigint, line string")
    data = spark.createDataFrame([("f", i + 1, T0, t) for i, t in enumerate(lines)],
                                 "file string, line_no bigint, landed timestamp, line string")
    return header, data


def test_extract_writes_narrow_rows_and_quarantine(spark, scratch):
    header, data = frames(spark, [
        "c:A,1,H,2,0.5,3,4,1", "c:A,1,H,2,0.5,3,4,1", "c:A, 2 ,X,-1,?,0,0,0\r", "c:A,1,H", "", "c:A,x,H,2,0.5,3,4,1",
    ])
    out, bad = os.path.join(scratch, "narrow"), os.path.join(scratch, "bad")
    rows = extract.extract_features_frames(spark, header, data.repartition(2), out, bad)
    got = sorted(tuple(r) for r in rows.collect())
    assert got == [(1, "H", 2, 0.5, 3, 4, 1), (1, "H", 2, 0.5, 3, 4, 1), (2, "X", -1, None, 0, 0, 0)]
    assert rows.columns == ["predcn_central_2", "predss_r1_4", "pssm_r1_3_t", "aa_freq_central_m",
                            "pssm_r2_m1_l", "pssm_r1_m2_r", "class"]
    for part in (p for p in os.listdir(out) if p.endswith(".csv")):
        with open(os.path.join(out, part)) as fh:
            assert fh.readline().strip() == ("PredCN_central_2,PredSS_r1_4,PSSM_r1_3_T,AA_freq_central_M,"
                                             "PSSM_r2_-1_L,PSSM_r1_-2_R,class")
    reasons = sorted((r.line_no, r.reason) for r in spark.read.parquet(bad).collect())
    assert reasons == [(4, "width"), (6, "type")]
    with pytest.raises(AnalysisException):
        extract.extract_features_frames(spark, header, data, out)


def test_extract_refuses_data_of_another_width(spark, scratch):
    header, data = frames(spark, ["c:A,1,H,2,0.5,3,4,1,9", "c:B,1,H,2,0.5,3,4,1,9", "c:A,1,H,2,0.5,3,4,1"])
    out = os.path.join(scratch, "narrow")
    with pytest.raises(ValueError, match="width"):
        extract.extract_features_frames(spark, header, data, out)
    assert not os.path.exists(out)


def test_extract_reads_text_files(spark, scratch):
    header, data = os.path.join(scratch, "header.txt"), os.path.join(scratch, "pairs.data")
    with open(header, "w", newline="") as f:
        f.write("\r\n".join(HEADER))
    with open(data, "w", newline="") as f:
        f.write('c:A,1,"H,2,0.5,3,4,1\r\nc:A,1,a\rb,2,0.5,3,4,0\nc:A,1,H\n\n')
    out, bad = os.path.join(scratch, "narrow"), os.path.join(scratch, "bad")
    rows = extract.extract_features_files(spark, header, data, out, bad)
    assert sorted(tuple(r) for r in rows.collect()) == [(1, '"H', 2, 0.5, 3, 4, 1), (1, "a\rb", 2, 0.5, 3, 4, 0)]
    assert [(r.file, r.line, r.reason) for r in spark.read.parquet(bad).collect()] == [("pairs.data", "c:A,1,H", "width")]
