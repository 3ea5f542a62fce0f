"""Judging and parsing the wide, headerless pair lines.

Every landed line is judged once:

* ``blank`` – empty, or only spaces and tabs, after dropping one trailing ``\\r``;
* ``good``  – exactly as many comma-separated fields as the header names, and
  every field that is not missing (``?`` or empty, after trimming spaces and
  tabs) fits its declared type: integers are an optional sign and digits within
  the 32-bit range, reals are plain decimals; strings and nominal letters take
  any text;
* ``bad``   – anything else, with reason ``width`` (wrong field count) or
  ``type`` (a field that does not parse).

Good lines carry one typed column per header column, named by the snake rule
of :mod:`rescon.names`.  Everything is built from Spark expressions on the
split line, so judging stays in generated code and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rescon.functions import text as T
from rescon.session import scratch_path
from rescon.sources.header import HeaderColumn

LINE_KEYS = ("file", "line_no", "landed", "line")


def judge_pair_lines(lines: DataFrame, columns: list[HeaderColumn]) -> DataFrame:
    """All landed rows (repeats kept) with ``fields``, ``status``, ``reason`` and typed columns.

    Typed columns hold parsed values on good lines (and are not to be read on
    others).

    The type check of a line is one regular expression generated from the
    header's declared kinds, so judging a 92-field line is a single compiled
    match; typed columns are cut from the split line only where needed.
    """
    text = T.strip_cr(F.col("line"))
    width = len(columns)
    staged = lines.select(*LINE_KEYS, text.alias("_text")).select(
        *LINE_KEYS,
        "_text",
        T.field_count(F.col("_text")).alias("fields"),
        T.is_blank(F.col("_text")).alias("_blank"),
    )
    width_ok = F.col("fields") == F.lit(width)
    types_ok = T.line_fits(F.col("_text"), [c.kind for c in columns])
    judged = staged.select(
        *LINE_KEYS,
        "fields",
        # As a generated row the fields are split once a line; filters on typed columns would repeat a plain expression.
        F.explode(F.array(T.split_fields(F.col("_text")))).alias("_parts"),
        F.when(F.col("_blank"), F.lit("blank"))
        .when(width_ok & types_ok, F.lit("good"))
        .otherwise(F.lit("bad"))
        .alias("status"),
    )
    # The reason is read off the status and the width, so the line pattern is
    # matched once per line.
    judged = judged.select(
        *LINE_KEYS,
        "fields",
        "_parts",
        "status",
        F.when(F.col("status") == "bad", F.when(F.col("fields") != F.lit(width), F.lit("width")).otherwise(F.lit("type")))
        .alias("reason"),
    )
    # Typed values are meaningful on good lines only; consumers filter on
    # ``status``.  Not repeating the status test in every column keeps the
    # generated code small.
    typed = [T.typed(T.missing_to_null(T.field(F.col("_parts"), c.position)), c.kind).alias(c.column) for c in columns]
    return judged.select(*LINE_KEYS, "fields", "status", "reason", *typed)


def good_rows(judged: DataFrame) -> DataFrame:
    """The parsed rows of the wide data: one per good line, repeats kept."""
    return judged.where(F.col("status") == "good")


def parse_good_lines(lines: DataFrame, columns: list[HeaderColumn]) -> DataFrame:
    """The typed columns of lines that are known to be good, without judging them again.

    All fields are cleaned and read as numbers by one expression each, which
    stays small enough to be compiled, unlike one a column.  Whole numbers of
    good lines have at most 32 bits, which a double holds exactly.
    """
    texts = [c.position - 1 for c in columns if c.kind == "string"]
    clean = lambda x: T.missing_to_null(F.btrim(x, F.lit(T.BLANKS)))
    number = lambda x, i: F.when(~i.isin(texts), x.try_cast("double"))
    # As generated rows the fields are read once a line; later filters would repeat plain expressions.
    cells = lines.select(*LINE_KEYS, F.explode(F.array(F.transform(T.split_fields(T.strip_cr(F.col("line"))), clean))).alias("_cells"))
    both = cells.select("*", F.explode(F.array(F.transform("_cells", number))).alias("_numbers"))
    source = lambda c: F.get("_cells" if c.kind == "string" else "_numbers", F.lit(c.position - 1))
    return both.select(*LINE_KEYS, *((source(c).cast("int") if c.kind == "int" else source(c)).alias(c.column) for c in columns))


def latest_file_delivery(lines: DataFrame) -> DataFrame:
    """Only the latest delivery of each data file; rows listed twice give one row.

    Each file's latest ``landed`` is written to the scratch folder first: one row
    for each file, of a size that Spark then knows.  So the join broadcasts it
    while it is under the session's broadcast threshold and shuffles both sides
    beyond, and the raw text is otherwise shuffled only to collapse copies.
    """
    spark = lines.sparkSession
    path = scratch_path(spark, "latest-deliveries")
    lines.groupBy("file").agg(F.max("landed").alias("landed")).write.parquet(path)
    current = lines.select(*LINE_KEYS).join(spark.read.parquet(path), ["file", "landed"], "left_semi")
    return current.dropDuplicates(["file", "line_no"]).select(*LINE_KEYS)


def line_width_profile(lines: DataFrame, width: int) -> DataFrame:
    """Raw lines by field count, blank lines skipped, repeats counted."""
    text = T.strip_cr(F.col("line"))
    return (
        lines.select(text.alias("_text"))
        .where(~T.is_blank(F.col("_text")))
        .groupBy(T.field_count(F.col("_text")).alias("fields"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("matches_header", F.col("fields") == F.lit(width))
    )


def data_width(lines: DataFrame) -> int | None:
    """The most common field count of the non-blank lines (None without lines)."""
    profile = line_width_profile(lines, 0).orderBy(F.col("lines").desc(), F.col("fields")).limit(1).collect()
    return int(profile[0]["fields"]) if profile else None


def quarantine(judged: DataFrame) -> DataFrame:
    """Bad lines, exactly as stored, with their field count and the reason."""
    return judged.where(F.col("status") == "bad").select(*LINE_KEYS, "fields", "reason")


def file_audit(judged: DataFrame, class_column: str = "class") -> DataFrame:
    """Per landed delivery ``(file, landed)``: line, blank, good, bad and class counts."""
    good = F.col("status") == "good"
    return judged.groupBy("file", "landed").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "blank").alias("blank"),
        F.count_if(good).alias("good"),
        F.count_if(F.col("status") == "bad").alias("bad"),
        F.count_if(good & (F.col(class_column) == 1)).alias("positives"),
        F.count_if(good & (F.col(class_column) == 0)).alias("negatives"),
    )


def feature_null_counts(rows: DataFrame, columns: list[HeaderColumn]) -> DataFrame:
    """Missing values per header column of the parsed rows, with the row count.

    One aggregate pass computes every count; ``stack`` turns the single
    result row into one row per column.
    """
    sums = [F.count_if(F.col(c.column).isNull()).alias(f"_n{c.position}") for c in columns]
    totals = rows.agg(F.count(F.lit(1)).alias("rows"), *sums)
    pieces = ", ".join(
        f"{c.position}, '{c.name.replace(chr(39), chr(39) * 2)}', _n{c.position}" for c in columns
    )
    stacked = totals.selectExpr(f"stack({len(columns)}, {pieces}) AS (position, name, nulls)", "rows")
    return stacked.select(
        F.col("position").cast("int"), "name", F.col("nulls").cast("bigint"), F.col("rows").cast("bigint")
    )


def select_columns(rows: DataFrame, names: list[str], available: list[str]) -> DataFrame:
    """Keep the named typed columns in the given order; an unknown name is an error."""
    unknown = [n for n in names if n not in available]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return rows.select(*names)


# DuckDB text of the judged lines over views ``attribute_lines`` and ``pair_lines``.
# Columns: file, line_no, landed, line, fields, status, reason, vals (cleaned
# field texts) and the helper tables hdr (position, name, kind) and k (kinds, width).
JUDGED_PAIR_LINES_SQL = r"""
hdr AS (
  SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS position,
         CASE WHEN length(tok) >= 2
                   AND ((tok LIKE '"%' AND tok LIKE '%"') OR (tok LIKE '''%' AND tok LIKE '%'''))
              THEN substr(tok, 2, length(tok) - 2) ELSE tok END AS name,
         CASE WHEN lower(rest) LIKE 'integer%' THEN 'int'
              WHEN lower(rest) LIKE 'real%' OR lower(rest) LIKE 'numeric%' THEN 'double'
              WHEN regexp_matches(rest, '^\{\s*[+-]?[0-9]+(\s*,\s*[+-]?[0-9]+)*\s*\}') THEN 'int'
              ELSE 'string' END AS kind
  FROM (SELECT line_no, toks[2] AS tok, lower(toks[1]) AS first,
               regexp_extract(txt, '^[^ \t\r]+[ \t\r]+[^ \t\r]+[ \t\r]*(.*)$', 1) AS rest
        FROM (SELECT line_no, txt, string_split_regex(txt, '[ \t\r]+') AS toks
              FROM (SELECT line_no, regexp_replace(line, '^[ \t\r]+', '') AS txt FROM attribute_lines)))
  WHERE first = '@attribute'),
k AS (SELECT list(kind ORDER BY position) AS kinds, CAST(count(*) AS INTEGER) AS width FROM hdr),
raw AS (
  SELECT file, line_no, CAST(landed AS TIMESTAMP) AS landed, line,
         CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS txt
  FROM pair_lines),
parts AS (
  SELECT file, line_no, landed, line,
         CAST(length(txt) - length(replace(txt, ',', '')) + 1 AS INTEGER) AS fields,
         trim(txt, ' ' || chr(9)) = '' AS blank,
         list_transform(string_split(txt, ','),
                        lambda x: CASE WHEN trim(x, ' ' || chr(9)) IN ('', '?') THEN NULL
                                  ELSE trim(x, ' ' || chr(9)) END) AS vals
  FROM raw),
judged AS (
  SELECT p.*,
         CASE WHEN blank THEN 'blank'
              WHEN fields = k.width AND list_bool_and(list_transform(range(1, k.width + 1),
                     lambda i: vals[i] IS NULL
                          OR (k.kinds[i] = 'int' AND regexp_full_match(vals[i], '[+-]?[0-9]+')
                              AND TRY_CAST(vals[i] AS INTEGER) IS NOT NULL)
                          OR (k.kinds[i] = 'double'
                              AND regexp_full_match(vals[i], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'))
                          OR k.kinds[i] = 'string'))
              THEN 'good' ELSE 'bad' END AS status,
         CASE WHEN blank THEN NULL WHEN fields <> k.width THEN 'width' ELSE 'type' END AS reason0
  FROM parts p, k)
"""


def pair_column_sql(name: str, kind: str) -> str:
    """DuckDB expression for a typed header column of a good judged line."""
    pos = f"(SELECT position FROM hdr WHERE name = '{name}')"
    sql_type = {"int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR"}[kind]
    return f"TRY_CAST(vals[{pos}] AS {sql_type})"
