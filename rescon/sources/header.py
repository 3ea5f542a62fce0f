"""The header file of the wide data: ``@attribute`` lines name its columns.

The header is ARFF/KEEL style.  An attribute line is one whose first token,
after leading spaces and tabs, is ``@attribute`` in any case; its second token
(tokens split on spaces, tabs and ``\\r``) is the column name, with one pair of
surrounding quotes removed.  The rest of the line declares the type:
``string``, ``integer [lo, hi]``, ``real [lo, hi]`` or a nominal set such as
``{C,E,H}``.  A nominal set of integers (``{0,1}``) is read as an integer.

The header is a small, fixed-size file, so its names are collected to the
driver once to build the parsing expressions for the wide data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rescon.names import CLASS, FEATURES, column_name

SEPARATORS = "[ \t\r]+"


@dataclass(frozen=True)
class HeaderColumn:
    position: int
    name: str
    kind: str  # 'int', 'double' or 'string'

    @property
    def column(self) -> str:
        return column_name(self.name)


def _unquote(token):
    quoted = (F.length(token) >= 2) & (
        (token.startswith('"') & token.endswith('"')) | (token.startswith("'") & token.endswith("'"))
    )
    return F.when(quoted, token.substr(F.lit(2), F.length(token) - 2)).otherwise(token)


def attribute_table(attribute_lines: DataFrame) -> DataFrame:
    """``(position, name, kind, declared)`` of every attribute line, in line order; ``declared`` is the type as written."""
    text = F.regexp_replace(F.col("line"), r"^[ \t\r]+", "")
    tokens = F.split(text, SEPARATORS)
    rest = F.regexp_extract(text, r"^[^ \t\r]+[ \t\r]+[^ \t\r]+[ \t\r]*(.*)$", 1)
    low = F.lower(rest)
    kind = (
        F.when(low.startswith("integer"), "int")
        .when(low.startswith("real") | low.startswith("numeric"), "double")
        .when(rest.rlike(r"^\{\s*[+-]?[0-9]+(\s*,\s*[+-]?[0-9]+)*\s*\}"), "int")
        .otherwise("string")
    )
    attrs = attribute_lines.select(
        "line_no",
        F.lower(F.try_element_at(tokens, F.lit(1))).alias("first"),
        _unquote(F.try_element_at(tokens, F.lit(2))).alias("name"),
        kind.alias("kind"),
        F.btrim(rest, F.lit(" \t\r")).alias("declared"),
    ).where(F.col("first") == "@attribute")
    # The header is a fixed-size file of about a hundred lines: one ordered
    # window over it is cheap.
    order = Window.orderBy("line_no")
    return attrs.select(
        F.row_number().over(order).cast("int").alias("position"), "name", "kind", "declared"
    )


def header_attributes(attribute_lines: DataFrame) -> DataFrame:
    """Column names of the wide data, in order: ``(position int, name string)``.

    Fails if a name repeats.
    """
    attrs = attribute_table(attribute_lines)
    header_columns(attrs)
    return attrs.select("position", "name")


def header_columns(attrs: DataFrame) -> list[HeaderColumn]:
    """Collect the (small) attribute table; fail on a repeated name."""
    rows = attrs.orderBy("position").collect()
    cols = [HeaderColumn(r["position"], r["name"], r["kind"]) for r in rows]
    names = [c.name for c in cols]
    if len(set(names)) != len(names):
        dup = sorted({n for n in names if names.count(n) > 1})
        raise ValueError(f"header names repeat: {dup}")
    snake = [c.column for c in cols]
    if len(set(snake)) != len(snake):
        raise ValueError("header names collide once lower-cased with '-' as 'm'")
    return cols


def header_check(attribute_lines: DataFrame) -> DataFrame:
    """One row: name count, distinct names, required names missing, ok."""
    required = list(FEATURES) + [CLASS]
    attrs = attribute_table(attribute_lines)
    summary = attrs.agg(
        F.count("name").cast("int").alias("names"),
        F.count_distinct("name").cast("int").alias("distinct_names"),
        F.collect_set("name").alias("present"),
    )
    missing = F.filter(
        F.array(*[F.lit(n) for n in required]), lambda n: ~F.array_contains(F.col("present"), n)
    )
    return summary.select(
        "names",
        "distinct_names",
        missing.alias("missing"),
    ).withColumn(
        "ok", (F.col("names") == F.col("distinct_names")) & (F.size("missing") == 0)
    )


# DuckDB text of the attribute table over a view ``attribute_lines``.
ATTRIBUTE_TABLE_SQL = r"""
SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS position,
       CASE WHEN length(tok) >= 2
                 AND ((tok LIKE '"%' AND tok LIKE '%"') OR (tok LIKE '''%' AND tok LIKE '%'''))
            THEN substr(tok, 2, length(tok) - 2) ELSE tok END AS name
FROM (SELECT line_no, toks[2] AS tok, lower(toks[1]) AS first
      FROM (SELECT line_no,
                   string_split_regex(regexp_replace(line, '^[ \t\r]+', ''), '[ \t\r]+') AS toks
            FROM attribute_lines))
WHERE first = '@attribute'
"""

HEADER_ATTRIBUTES_SQL = f"SELECT position, name FROM ({ATTRIBUTE_TABLE_SQL})"

HEADER_CHECK_SQL = f"""
WITH a AS ({ATTRIBUTE_TABLE_SQL}),
s AS (SELECT CAST(count(name) AS INTEGER) AS names,
             CAST(count(DISTINCT name) AS INTEGER) AS distinct_names,
             list(name) AS present FROM a)
SELECT names, distinct_names,
       list_filter(['PredCN_central_2', 'PredSS_r1_4', 'PSSM_r1_3_T', 'AA_freq_central_M',
                    'PSSM_r2_-1_L', 'PSSM_r1_-2_R', 'class'],
                   lambda x: NOT list_contains(present, x)) AS missing,
       names = distinct_names
         AND len(list_filter(['PredCN_central_2', 'PredSS_r1_4', 'PSSM_r1_3_T', 'AA_freq_central_M',
                              'PSSM_r2_-1_L', 'PSSM_r1_-2_R', 'class'],
                             lambda x: NOT list_contains(present, x))) = 0 AS ok
FROM s
"""
