"""Scanning the narrow labelled CSV: six features and the class.

Each part file starts with its own header row.  A line is read thus: drop one
trailing ``\\r`` and trim; skip empty lines and header rows; split on commas
and trim each field, an empty field being null.  A good line has seven fields
whose integer columns hold integers and whose frequency holds a decimal; the
secondary-structure letter may be any text.  Lines of another width or type
go to the quarantine.

A row is *complete* when all six features are present and the class is 0 or 1.
Complete rows are the modelling input.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rescon.functions import text as T
from rescon.names import CLASS, FEATURE_COLUMNS, FEATURES, NARROW_COLUMNS, NARROW_TYPES

# The header row each narrow part file starts with.
NARROW_HEADER = ",".join(FEATURES + (CLASS,))


def judge_narrow_lines(lines: DataFrame) -> DataFrame:
    """Every narrow line with ``status`` (blank, header, good, bad), ``reason`` and typed columns.

    Typed columns hold parsed values on good lines only; consumers filter on
    ``status``.  The type check is one regular expression per line.
    """
    text = F.btrim(T.strip_cr(F.col("line")), F.lit(T.BLANKS))
    staged = lines.select("file", "line_no", "line", text.alias("_text")).select(
        "file", "line_no", "line", "_text", T.field_count(F.col("_text")).alias("fields")
    )
    width_ok = F.col("fields") == F.lit(len(NARROW_COLUMNS))
    types_ok = T.line_fits(F.col("_text"), [NARROW_TYPES[n] for n in NARROW_COLUMNS], question_mark=False)
    judged = staged.select(
        "file", "line_no", "line", "fields",
        # As a generated row the fields are split once a line; filters on typed columns would repeat a plain expression.
        F.explode(F.array(T.split_fields(F.col("_text")))).alias("_parts"),
        F.when(F.col("_text") == "", "blank")
        .when(F.col("_text") == NARROW_HEADER, "header")
        .when(width_ok & types_ok, "good")
        .otherwise("bad")
        .alias("status"),
    ).withColumn("_why", F.when(F.col("fields") != F.lit(len(NARROW_COLUMNS)), "width").otherwise("type"))
    typed = [
        T.typed(T.missing_to_null(T.field(F.col("_parts"), pos), question_mark=False), NARROW_TYPES[name]).alias(name)
        for pos, name in enumerate(NARROW_COLUMNS, start=1)
    ]
    return judged.select(
        "file", "line_no", "line", "fields", "status",
        F.when(F.col("status") == "bad", F.col("_why")).alias("reason"),
        *typed,
    )


def complete_flag() -> F.Column:
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in FEATURE_COLUMNS])
    return F.coalesce(present & F.col("class").isin(0, 1), F.lit(False))


def scan_narrow_lines(lines: DataFrame) -> DataFrame:
    """Good narrow lines as typed rows keyed by ``(file, line_no)`` plus ``complete``."""
    judged = judge_narrow_lines(lines)
    return (
        judged.where(F.col("status") == "good")
        .select("file", "line_no", *NARROW_COLUMNS)
        .withColumn("complete", complete_flag())
    )


def narrow_quarantine(lines: DataFrame) -> DataFrame:
    """Narrow lines that fail parsing, as stored, with field count and reason."""
    judged = judge_narrow_lines(lines)
    return judged.where(F.col("status") == "bad").select("file", "line_no", "line", "fields", "reason")


def complete_rows(scanned: DataFrame) -> DataFrame:
    """Complete narrow rows (six features present, class 0 or 1), without the flag."""
    return scanned.where(F.col("complete")).select("file", "line_no", *NARROW_COLUMNS)


# DuckDB text of the scanned narrow rows over a view ``narrow_lines``; a CTE body
# named ``scanned`` with the columns of scan_narrow_lines.
SCANNED_NARROW_SQL = r"""
n_raw AS (
  SELECT file, line_no,
         trim(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END,
              ' ' || chr(9)) AS txt
  FROM narrow_lines),
n_parts AS (
  SELECT file, line_no, txt,
         length(txt) - length(replace(txt, ',', '')) + 1 AS fields,
         list_transform(string_split(txt, ','),
                        lambda x: CASE WHEN trim(x, ' ' || chr(9)) = '' THEN NULL
                                  ELSE trim(x, ' ' || chr(9)) END) AS v
  FROM n_raw
  WHERE txt <> ''
    AND txt <> 'PredCN_central_2,PredSS_r1_4,PSSM_r1_3_T,AA_freq_central_M,PSSM_r2_-1_L,PSSM_r1_-2_R,class'),
n_good AS (
  SELECT file, line_no, v FROM n_parts
  WHERE fields = 7
    AND list_bool_and(list_transform([1, 3, 5, 6, 7],
          lambda i: v[i] IS NULL OR (regexp_full_match(v[i], '[+-]?[0-9]+') AND TRY_CAST(v[i] AS INTEGER) IS NOT NULL)))
    AND (v[4] IS NULL OR regexp_full_match(v[4], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))),
scanned AS (
  SELECT file, line_no,
         CAST(v[1] AS INTEGER) AS predcn_central_2, v[2] AS predss_r1_4,
         CAST(v[3] AS INTEGER) AS pssm_r1_3_t, CAST(v[4] AS DOUBLE) AS aa_freq_central_m,
         CAST(v[5] AS INTEGER) AS pssm_r2_m1_l, CAST(v[6] AS INTEGER) AS pssm_r1_m2_r,
         CAST(v[7] AS INTEGER) AS class,
         (v[1] IS NOT NULL AND v[2] IS NOT NULL AND v[3] IS NOT NULL AND v[4] IS NOT NULL
          AND v[5] IS NOT NULL AND v[6] IS NOT NULL AND COALESCE(CAST(v[7] AS INTEGER) IN (0, 1), false)) AS complete
  FROM n_good),
complete_rows AS (
  SELECT file, line_no, predcn_central_2, predss_r1_4, pssm_r1_3_t, aa_freq_central_m,
         pssm_r2_m1_l, pssm_r1_m2_r, class
  FROM scanned WHERE complete)
"""

SCAN_NARROW_LINES_SQL = f"WITH {SCANNED_NARROW_SQL} SELECT * FROM scanned"
