"""Jobs over the raw wide data: deliveries, judging, quarantine, audits, pairs.

``pair_lines`` holds the landed lines of the wide, headerless data file
exactly as they arrived (several deliveries of a file, repeats, broken
lines).  These jobs judge every line against the header, keep the current
version of each residue pair and profile the data before modelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rescon.functions.hashing import unit_hash_sql
from rescon.names import FEATURE_COLUMNS, NARROW_COLUMNS
from rescon.operators import pairs as pairs_op
from rescon.operators.pair_table import merge_into
from rescon.operators.metrics import information_gain
from rescon.operators.drift import feature_drift as delivery_drift
from rescon.operators.feature_choice import greedy_features
from rescon.operators.type_audit import column_type_audit as audit_types
from rescon.operators.type_audit import declared_types
from rescon.plans import inputs
from rescon.session import materialize, scratch_path
from rescon.sources import header as hdr
from rescon.sources import pair_lines as pl
from rescon.sources.pair_lines import JUDGED_PAIR_LINES_SQL, pair_column_sql
from rescon.sources.similarity import chain_links
from rescon.sources.tables import ATTRIBUTE_LINES, PAIR_LINES, SIMILARITY_LINES, read_table

PAIR_TABLE_COLUMNS = ("chain_id", "res_i", "res_j", "file", "line_no", "landed") + NARROW_COLUMNS


def header_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Column names of the wide data, in order, from the header's ``@attribute`` lines.

    Fails if a name repeats, or if the name count differs from the width of
    the data (the most common field count of its non-blank lines).
    """
    names = hdr.header_attributes(read_table(spark, tables_dir, ATTRIBUTE_LINES))
    width = len(inputs.header(spark, tables_dir))
    data_width = pl.data_width(read_table(spark, tables_dir, PAIR_LINES))
    if data_width is not None and data_width != width:
        raise ValueError(f"the header names {width} columns but the data lines have {data_width} fields")
    return names


def header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name count, distinct names, required names missing and an ok flag."""
    return hdr.header_check(read_table(spark, tables_dir, ATTRIBUTE_LINES))


def latest_file_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest delivery of each data file, rows listed twice given once; not parsed."""
    return pl.latest_file_delivery(inputs.pair_lines(spark, tables_dir))


def line_width_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank raw lines by field count, and whether the count matches the header."""
    width = len(inputs.header(spark, tables_dir))
    return pl.line_width_profile(inputs.pair_lines(spark, tables_dir), width)


def quarantine_pair_lines(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Store the lines that fail parsing, unchanged, with field count and reason (width or type)."""
    judged, _ = inputs.judged_pairs(spark, tables_dir)
    path = output_path or scratch_path(spark, "quarantine")
    pl.quarantine(judged).write.parquet(path)
    return spark.read.parquet(path)


def file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery of a data file: lines, blank, good, bad, positives and negatives."""
    judged, _ = inputs.judged_pairs(spark, tables_dir)
    return pl.file_audit(judged)


def feature_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per header column over the parsed rows."""
    rows, columns = inputs.pair_rows(spark, tables_dir)
    return pl.feature_null_counts(rows, columns)


def column_type_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header column's declared type against the narrowest type and the misfits that the data shows."""
    attributes = hdr.attribute_table(read_table(spark, tables_dir, ATTRIBUTE_LINES))
    return audit_types(inputs.pair_lines(spark, tables_dir), attributes)


def select_features(spark: SparkSession, tables_dir: str, features: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """The chosen typed feature columns and the class of every parsed row."""
    rows, columns = inputs.pair_rows(spark, tables_dir)
    names = list(features) + ["class"]
    return pl.select_columns(rows, names, [c.column for c in columns])


def scan_pair_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The parsed wide rows: where each good line landed and one typed column per header column."""
    rows, columns = inputs.pair_rows(spark, tables_dir)
    return rows.select("file", "line_no", "landed", *(c.column for c in columns))


def current_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per residue pair: the latest landed version wins."""
    rows, _ = inputs.pair_rows(spark, tables_dir)
    return pairs_op.upsert_latest(None, rows.select(*PAIR_TABLE_COLUMNS))


def latest_pairs(spark: SparkSession, tables_dir: str, pair_table: str | None = None) -> DataFrame:
    """Merge all deliveries into a stored pair table (a fresh one by default) and return its rows."""
    rows, _ = inputs.pair_rows(spark, tables_dir)
    return merge_into(spark, pair_table or scratch_path(spark, "pairs"), rows.select(*PAIR_TABLE_COLUMNS))


def current_wide_pairs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list[hdr.HeaderColumn]]:
    """The current row of each residue pair with all its columns.

    The merge moves the stored lines, which are smaller than their parsed
    columns; the lines that remain are parsed after it.
    """
    rows, columns = inputs.pair_rows(spark, tables_dir)
    current = pairs_op.upsert_latest(None, rows.select(*pairs_op.PAIR_KEY, *pl.LINE_KEYS)).select(*pl.LINE_KEYS)
    return pl.parse_good_lines(current, columns), columns


def pair_class_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery's share of contacts against its day's and the rest's, to spot unusual labelling."""
    rows, _ = inputs.pair_rows(spark, tables_dir)
    return pairs_op.class_drift(rows, inputs.pair_lines(spark, tables_dir))


def chain_families(spark: SparkSession, tables_dir: str, min_identity: float = 30.0) -> DataFrame:
    """Every chain's family of related sequences, and how many chains with pairs it has."""
    rows, _ = inputs.pair_rows(spark, tables_dir)
    links = chain_links(read_table(spark, tables_dir, SIMILARITY_LINES), min_identity)
    return pairs_op.chain_families(pairs_op.keyed_rows(rows), links)


def nonredundant_chains(spark: SparkSession, tables_dir: str, min_identity: float = 30.0, output_path: str | None = None) -> DataFrame:
    """Thin out the chains until no two are close relatives, and write the kept chains' current pairs."""
    pairs = materialize(current_pairs(spark, tables_dir))
    sizes = materialize(pairs.groupBy("chain_id").agg(F.count(F.lit(1)).alias("pairs")))
    links = chain_links(read_table(spark, tables_dir, SIMILARITY_LINES), min_identity)
    chains = materialize(pairs_op.nonredundant_chains(sizes, links))
    pairs.join(chains.where("kept").select("chain_id"), "chain_id", "left_semi").select(pairs.columns).write.parquet(
        output_path or scratch_path(spark, "nonredundant-pairs")
    )
    return chains


def feature_relevance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bits each column of the wide data tells about the class of the current pairs."""
    rows, columns = current_wide_pairs(spark, tables_dir)
    asked = [c for c in columns if c.column not in (*pairs_op.PAIR_KEY, "class")]
    return information_gain(rows.where(F.col("class").isin(0, 1)), [(c.position, c.name, c.column) for c in asked])


def greedy_feature_set(spark: SparkSession, tables_dir: str, rounds: int = 6) -> DataFrame:
    """The few columns of the wide data that together tell most about the class of the current pairs."""
    rows, columns = current_wide_pairs(spark, tables_dir)
    asked = [c for c in columns if c.column not in (*pairs_op.PAIR_KEY, "class")]
    # Stored before the filter, which would otherwise parse all columns in one expression.
    parsed = materialize(rows.select("class", *(c.column for c in asked)))
    return greedy_features(parsed, [(c.position, c.name, c.column) for c in asked], rounds=rounds)


def feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every delivery and column, how far the values stray from all other deliveries."""
    lines, columns = inputs.pair_lines(spark, tables_dir), inputs.header(spark, tables_dir)
    types = declared_types(hdr.attribute_table(read_table(spark, tables_dir, ATTRIBUTE_LINES)))
    numbers = {r["position"] for r in types.where("widest < 2").select("position").collect()}
    asked = [c for c in columns if c.column not in (*pairs_op.PAIR_KEY, "class")]
    once = lines.dropDuplicates(["file", "line_no", "landed"])
    good = pl.good_rows(pl.judge_pair_lines(once, columns))
    return delivery_drift(good, lines, [(c.position, c.name, c.kind, c.position in numbers) for c in asked])


def pair_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Residue pairs delivered more than once whose versions carry both class 0 and class 1."""
    rows, _ = inputs.pair_rows(spark, tables_dir)
    return pairs_op.label_conflicts(rows)


def chain_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chain of the current pairs: pairs, contacts, non-contacts, unlabelled."""
    return pairs_op.chain_class_balance(current_pairs(spark, tables_dir))


def chain_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole chains to train or test (about 80% train), by a hash of the chain id.

    The chains of the current pairs are exactly the chains of parsed rows with
    a complete pair key, so the pair merge is not needed here.
    """
    rows, _ = inputs.pair_rows(spark, tables_dir)
    return pairs_op.chain_split(pairs_op.keyed_rows(rows))


def approx_chain_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct chains among the parsed rows."""
    rows, _ = inputs.pair_rows(spark, tables_dir)
    return pairs_op.approx_chain_count(rows)


# ---------------------------------------------------------------------------
# Independent DuckDB statements of the same results, over views named after
# the landed tables.  Tests compare the jobs with them.

def _good_rows_sql(columns: dict[str, str]) -> str:
    cols = ", ".join(f"{pair_column_sql(name, kind)} AS {alias}" for alias, (name, kind) in columns.items())
    return f"good AS (SELECT file, line_no, landed, {cols} FROM judged WHERE status = 'good')"


_NARROW_OF_PAIRS = {
    "predcn_central_2": ("PredCN_central_2", "int"),
    "predss_r1_4": ("PredSS_r1_4", "string"),
    "pssm_r1_3_t": ("PSSM_r1_3_T", "int"),
    "aa_freq_central_m": ("AA_freq_central_M", "double"),
    "pssm_r2_m1_l": ("PSSM_r2_-1_L", "int"),
    "pssm_r1_m2_r": ("PSSM_r1_-2_R", "int"),
    "class": ("class", "int"),
}
_KEYED = {"chain_id": ("chain_id", "string"), "res_i": ("res_i", "int"), "res_j": ("res_j", "int"),
          **_NARROW_OF_PAIRS}

LATEST_FILE_DELIVERY_SQL = """
SELECT DISTINCT file, line_no, landed, line
FROM (SELECT file, line_no, CAST(landed AS TIMESTAMP) AS landed, line,
             max(CAST(landed AS TIMESTAMP)) OVER (PARTITION BY file) AS latest
      FROM pair_lines)
WHERE landed = latest
"""

LINE_WIDTH_PROFILE_SQL = f"""
WITH {JUDGED_PAIR_LINES_SQL}
SELECT fields, count(*) AS lines, fields = (SELECT width FROM k) AS matches_header
FROM judged WHERE status <> 'blank' GROUP BY fields
"""

QUARANTINE_PAIR_LINES_SQL = f"""
WITH {JUDGED_PAIR_LINES_SQL}
SELECT file, line_no, landed, line, fields, reason0 AS reason FROM judged WHERE status = 'bad'
"""

FILE_AUDIT_SQL = f"""
WITH {JUDGED_PAIR_LINES_SQL},
c AS (SELECT file, landed, status,
             CASE WHEN status = 'good' THEN {pair_column_sql('class', 'int')} END AS class FROM judged)
SELECT file, landed, count(*) AS lines,
       count(*) FILTER (WHERE status = 'blank') AS blank,
       count(*) FILTER (WHERE status = 'good') AS good,
       count(*) FILTER (WHERE status = 'bad') AS bad,
       count(*) FILTER (WHERE status = 'good' AND class = 1) AS positives,
       count(*) FILTER (WHERE status = 'good' AND class = 0) AS negatives
FROM c GROUP BY file, landed
"""

FEATURE_NULL_COUNTS_SQL = f"""
WITH {JUDGED_PAIR_LINES_SQL},
g AS (SELECT vals FROM judged WHERE status = 'good')
SELECT h.position, h.name, count(*) FILTER (WHERE g.vals[h.position] IS NULL) AS nulls, count(*) AS rows
FROM hdr h CROSS JOIN g GROUP BY h.position, h.name
"""

SELECT_FEATURES_SQL = f"""
WITH {JUDGED_PAIR_LINES_SQL}, {_good_rows_sql(_NARROW_OF_PAIRS)}
SELECT {", ".join(NARROW_COLUMNS)} FROM good
"""

LATEST_PAIRS_SQL = f"""
WITH {JUDGED_PAIR_LINES_SQL}, {_good_rows_sql(_KEYED)},
ranked AS (SELECT *, row_number() OVER (PARTITION BY chain_id, res_i, res_j
                                        ORDER BY landed DESC, file, line_no) AS rn
           FROM good WHERE chain_id IS NOT NULL AND res_i IS NOT NULL AND res_j IS NOT NULL)
SELECT {", ".join(PAIR_TABLE_COLUMNS)} FROM ranked WHERE rn = 1
"""

CHAIN_CLASS_BALANCE_SQL = f"""
WITH latest AS ({LATEST_PAIRS_SQL})
SELECT chain_id, count(*) AS pairs,
       count(*) FILTER (WHERE class = 1) AS positives,
       count(*) FILTER (WHERE class = 0) AS negatives,
       count(*) FILTER (WHERE class IS NULL OR class NOT IN (0, 1)) AS unlabelled
FROM latest GROUP BY chain_id
"""

EXTRACT_FEATURES_SQL = SELECT_FEATURES_SQL

CHAIN_SPLIT_SQL = f"""
WITH {JUDGED_PAIR_LINES_SQL}, {_good_rows_sql(_KEYED)}
SELECT chain_id,
       CASE WHEN {unit_hash_sql('chain', 'chain_id')} < 3435973836 THEN 'train' ELSE 'test' END AS split
FROM (SELECT DISTINCT chain_id FROM good
      WHERE chain_id IS NOT NULL AND res_i IS NOT NULL AND res_j IS NOT NULL)
"""

PAIR_LABEL_CONFLICTS_SQL = f"""
WITH {JUDGED_PAIR_LINES_SQL}, {_good_rows_sql(_KEYED)}
SELECT chain_id, res_i, res_j, count(*) AS versions,
       count(*) FILTER (WHERE class = 1) AS positives,
       count(*) FILTER (WHERE class = 0) AS negatives
FROM (SELECT DISTINCT file, line_no, landed, chain_id, res_i, res_j, class FROM good)
WHERE chain_id IS NOT NULL AND res_i IS NOT NULL AND res_j IS NOT NULL
GROUP BY chain_id, res_i, res_j
HAVING count(*) FILTER (WHERE class = 1) > 0 AND count(*) FILTER (WHERE class = 0) > 0
"""

PAIR_CLASS_DRIFT_SQL = f"""
WITH {JUDGED_PAIR_LINES_SQL}, {_good_rows_sql({"class": ("class", "int")})},
d AS (SELECT DISTINCT file, CAST(landed AS TIMESTAMP) AS landed FROM pair_lines),
g AS (SELECT DISTINCT file, line_no, landed, class FROM good WHERE class IN (0, 1)),
e AS (SELECT d.file, d.landed, CAST(d.landed AS DATE) AS day, count(g.class) AS labelled,
             count(*) FILTER (WHERE g.class = 1) AS positives
      FROM d LEFT JOIN g ON d.file = g.file AND d.landed = g.landed GROUP BY ALL),
t AS (SELECT *, sum(positives) OVER (PARTITION BY day) / nullif(sum(labelled) OVER (PARTITION BY day), 0) AS day_share,
             CAST(sum(labelled) OVER () AS DOUBLE) AS n, CAST(sum(positives) OVER () AS DOUBLE) AS k FROM e),
s AS (SELECT *, positives / nullif(labelled, 0) AS share, (k - positives) / nullif(n - labelled, 0) AS rest_share,
             k / nullif(n, 0) AS p FROM t)
SELECT file, landed, day, labelled, positives, share, day_share, rest_share,
       (share - rest_share) / nullif(sqrt(p * (1 - p) * (1 / nullif(labelled, 0) + 1 / nullif(n - labelled, 0))), 0) AS z
FROM s
"""

FEATURE_RELEVANCE_SQL = f"""
WITH {JUDGED_PAIR_LINES_SQL},
r AS (SELECT vals, TRY_CAST(vals[(SELECT position FROM hdr WHERE name = 'class')] AS INTEGER) AS class,
             row_number() OVER (PARTITION BY {", ".join(pair_column_sql(*_KEYED[k]) for k in pairs_op.PAIR_KEY)}
                                ORDER BY landed DESC, file, line_no) AS rn
      FROM judged WHERE status = 'good' AND {" AND ".join(pair_column_sql(*_KEYED[k]) + " IS NOT NULL" for k in pairs_op.PAIR_KEY)}),
v AS (SELECT h.position, h.name, r.class,
             CASE WHEN h.kind = 'string' THEN r.vals[h.position]
                  ELSE CAST(TRY_CAST(r.vals[h.position] AS DOUBLE) + 0.0 AS VARCHAR) END AS value
      FROM hdr h CROSS JOIN r WHERE r.rn = 1 AND r.class IN (0, 1)),
c AS (SELECT position, value, CAST(count(*) AS DOUBLE) AS n, CAST(sum(class) AS DOUBLE) AS k
      FROM v WHERE value IS NOT NULL GROUP BY ALL),
b AS (SELECT *, n * ln(n) - CASE WHEN k > 0 THEN k * ln(k) ELSE 0 END - CASE WHEN n > k THEN (n - k) * ln(n - k) ELSE 0 END AS bits
      FROM (SELECT position, n, k, true AS part FROM c
            UNION ALL SELECT position, sum(n), sum(k), false FROM c GROUP BY position)),
g AS (SELECT position, CAST(sum(n) FILTER (WHERE NOT part) AS BIGINT) AS rows,
             (sum(bits) FILTER (WHERE NOT part) - sum(bits) FILTER (WHERE part)) / ln(2) / sum(n) FILTER (WHERE NOT part) AS gain
      FROM b GROUP BY position)
SELECT h.position, h.name, coalesce(g.rows, 0) AS rows, CASE WHEN g.gain < 1e-12 THEN 0 ELSE g.gain END AS gain
FROM hdr h LEFT JOIN g USING (position) WHERE h.name NOT IN ('chain_id', 'res_i', 'res_j', 'class')
"""

COLUMN_TYPE_AUDIT_SQL = rf"""
WITH {JUDGED_PAIR_LINES_SQL},
a AS (SELECT CAST(row_number() OVER (ORDER BY line_no) AS INTEGER) AS position,
             trim(regexp_extract(txt, '^\S+\s+\S+\s*(.*)$', 1), ' ' || chr(9) || chr(13)) AS declared
      FROM (SELECT line_no, ltrim(line, ' ' || chr(9) || chr(13)) AS txt FROM attribute_lines)
      WHERE regexp_matches(lower(txt), '^@attribute\s')),
d AS (SELECT *, regexp_extract(declared, '^(integer|real)', 1) AS base,
             TRY_CAST(regexp_extract(declared, '\[\s*([^,\s]+)', 1) AS DOUBLE) AS lo,
             TRY_CAST(regexp_extract(declared, ',\s*([^\]\s]+)\s*\]', 1) AS DOUBLE) AS hi,
             CASE WHEN starts_with(declared, '{{') THEN string_split(trim(declared, '{{}}'), ',') END AS members FROM a),
v AS (SELECT h.position, j.vals[h.position] AS value FROM hdr h CROSS JOIN judged j, k
      WHERE NOT j.blank AND j.fields = k.width AND j.vals[h.position] IS NOT NULL),
t AS (SELECT position, value, CASE WHEN regexp_full_match(value, '[+-]?[0-9]+') AND TRY_CAST(value AS INTEGER) IS NOT NULL THEN 0
                                   WHEN regexp_full_match(value, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') THEN 1 ELSE 2 END AS kind FROM v),
m AS (SELECT t.*, (base = 'integer' AND kind > 0) OR (base = 'real' AND kind > 1)
                  OR coalesce(TRY_CAST(value AS DOUBLE) < lo OR TRY_CAST(value AS DOUBLE) > hi, false)
                  OR coalesce(NOT list_contains(members, value), false) AS misfit
      FROM t JOIN d USING (position)),
g AS (SELECT position, count(*) AS filled, max(kind) AS kind, count(*) FILTER (WHERE misfit) AS misfits,
             min(value) FILTER (WHERE misfit) AS example FROM m GROUP BY position)
SELECT hdr.position, hdr.name, d.declared, coalesce(filled, 0) AS filled,
       CASE g.kind WHEN 0 THEN 'integer' WHEN 1 THEN 'real' WHEN 2 THEN 'text' END AS narrowest, coalesce(misfits, 0) AS misfits, example
FROM hdr JOIN d USING (position) LEFT JOIN g USING (position)
"""

FEATURE_DRIFT_SQL = f"""
WITH {JUDGED_PAIR_LINES_SQL},
d AS (SELECT DISTINCT file, landed FROM judged),
once AS (SELECT DISTINCT ON (file, line_no, landed) file, landed, vals FROM judged WHERE status = 'good'),
c AS (SELECT position, name, kind <> 'string' AS is_number FROM hdr WHERE name NOT IN ('chain_id', 'res_i', 'res_j', 'class')),
v AS (SELECT file, landed, position, is_number, vals[position] AS t,
             CASE WHEN is_number THEN CAST(vals[position] AS DOUBLE) + 0.0 END AS x
      FROM once CROSS JOIN c WHERE vals[position] IS NOT NULL),
n AS (SELECT file, landed, position, is_number, x, CASE WHEN NOT is_number THEN t END AS t, count(*) AS n FROM v GROUP BY ALL),
u AS (SELECT position, is_number, x, t, sum(n) AS every FROM n GROUP BY ALL),
f AS (SELECT d.file, d.landed, c.position, c.name, c.is_number,
             (SELECT count(*) FROM once o WHERE o.file = d.file AND o.landed = d.landed) AS rows,
             coalesce((SELECT sum(n.n) FROM n WHERE n.file = d.file AND n.landed = d.landed AND n.position = c.position), 0) AS filled,
             coalesce((SELECT sum(u.every) FROM u WHERE u.position = c.position), 0) AS total
      FROM d CROSS JOIN c),
g AS (SELECT f.file, f.landed, f.position, f.is_number, u.x, coalesce(n.n, 0) / f.filled AS own,
             (u.every - coalesce(n.n, 0)) / (f.total - f.filled) AS rest
      FROM f JOIN u USING (position) LEFT JOIN n ON n.file = f.file AND n.landed = f.landed AND n.position = f.position
                                                AND n.x IS NOT DISTINCT FROM u.x AND n.t IS NOT DISTINCT FROM u.t
      WHERE f.filled > 0 AND f.total > f.filled),
s AS (SELECT *, abs(sum(own - rest) OVER (PARTITION BY file, landed, position ORDER BY x)) AS step FROM g),
e AS (SELECT file, landed, position, CASE WHEN any_value(is_number) THEN max(step) ELSE sum(abs(own - rest)) / 2 END AS gap
      FROM s GROUP BY ALL)
SELECT f.file, f.landed, f.position, f.name, f.rows, CAST(f.filled AS BIGINT) AS filled,
       CAST(f.total - f.filled AS BIGINT) AS rest_filled, e.gap
FROM f LEFT JOIN e USING (file, landed, position)
"""
