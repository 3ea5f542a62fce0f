"""Jobs over the narrow labelled CSV: scan, write, balance, split, index, vectors.

The complete narrow rows (six features present, class 0 or 1) are the
modelling input.  ``(file, line_no)`` identifies a row and feeds the stable
hash that chooses sampled rows and splits, so every choice is repeatable on
any partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rescon.functions.hashing import unit_hash_sql
from rescon.names import CATEGORICAL_COLUMN, FEATURE_COLUMNS, NARROW_COLUMNS
from rescon.operators import boundary
from rescon.operators import features as feat
from rescon.operators import sampling
from rescon.plans import inputs
from rescon.session import scratch_path
from rescon.session import materialize
from rescon.sources import csv_io
from rescon.sources import narrow as nar
from rescon.sources.tables import NARROW_LINES, read_table
from rescon.sources.narrow import SCAN_NARROW_LINES_SQL as _SCAN_SQL
from rescon.sources.narrow import SCANNED_NARROW_SQL

KEY = ("file", "line_no")
ROW_COLUMNS = KEY + NARROW_COLUMNS
# Index columns after the category text is replaced by its index.
INDEXED_COLUMNS = KEY + tuple(c for c in NARROW_COLUMNS if c != CATEGORICAL_COLUMN) + (CATEGORICAL_COLUMN,)


def scan_narrow_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good narrow lines as seven typed columns keyed by file and line, with ``complete``."""
    return inputs.narrow_scanned(spark, tables_dir)


def quarantine_narrow_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Narrow lines that fail parsing (wrong width or a non-numeric field), as stored, with the reason."""
    return nar.narrow_quarantine(read_table(spark, tables_dir, NARROW_LINES))


def write_narrow_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write the scanned rows as a CSV folder (header row per part) and read it back."""
    rows = inputs.narrow_scanned(spark, tables_dir).select(*NARROW_COLUMNS)
    path = path or scratch_path(spark, "narrow-csv")
    csv_io.write_csv_folder(rows, path, csv_io.narrow_header_names())
    return csv_io.read_narrow_csv(spark, path)


def filter_class(spark: SparkSession, tables_dir: str, value: int = 1) -> DataFrame:
    """Scanned rows of one class; rows with a null class never match."""
    return sampling.filter_class(inputs.narrow_scanned(spark, tables_dir), value).select(*ROW_COLUMNS)


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per class value over all scanned rows, null included."""
    return sampling.class_counts(inputs.narrow_scanned(spark, tables_dir))


def minority_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negatives, positives and the smaller of the two among complete rows."""
    return sampling.minority_size(inputs.narrow_complete(spark, tables_dir))


def complete_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows materialized once, for jobs that pass over them several times
    (class counts, the hash histogram, then the selection)."""
    return materialize(inputs.narrow_complete(spark, tables_dir))


def limit_per_class(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    """At most ``n`` complete rows of each class, chosen by the stable row hash."""
    return sampling.limit_per_class(complete_once(spark, tables_dir), n, keys=KEY)


def union_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag union of the class-1 and class-0 complete rows."""
    complete = inputs.narrow_complete(spark, tables_dir)
    return sampling.union_classes(sampling.filter_class(complete, 1), sampling.filter_class(complete, 0))


def undersample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly m complete rows of each class, m the smaller class size."""
    return sampling.undersample(complete_once(spark, tables_dir), keys=KEY)


def undersample_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All minority rows and each majority row with probability m / M."""
    return sampling.undersample_approx(complete_once(spark, tables_dir), keys=KEY)


def boundary_undersample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All minority rows and as many majority rows, those hardest to tell from them, with their ``distance``."""
    numeric = [c for c in FEATURE_COLUMNS if c != CATEGORICAL_COLUMN]
    complete = complete_once(spark, tables_dir)
    return boundary.boundary_undersample(complete, numeric, [CATEGORICAL_COLUMN], keys=KEY).select(*ROW_COLUMNS, "distance")


def train_test_split(spark: SparkSession, tables_dir: str, train_share: float = 0.8) -> DataFrame:
    """The balanced rows, each marked train or test (about 80/20) by the row hash."""
    return sampling.train_test_split(undersample(spark, tables_dir), train_share, keys=KEY)


def split_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positives, negatives and totals of all balanced rows, train and test."""
    return sampling.split_counts(train_test_split(spark, tables_dir))


def category_class_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows by secondary-structure value and class."""
    complete = inputs.narrow_complete(spark, tables_dir)
    return complete.groupBy(F.col(CATEGORICAL_COLUMN).alias("value"), "class").agg(F.count(F.lit(1)).alias("n"))


def string_index_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The category dictionary of the secondary-structure letter over complete rows."""
    return feat.string_index_fit(inputs.narrow_complete(spark, tables_dir))


def indexed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with the category index appended as ``predss_r1_4_idx``."""
    complete = inputs.narrow_complete(spark, tables_dir)
    return feat.dictionary_join(complete, feat.string_index_fit(complete))


def string_index_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with the dictionary index of the category as a number."""
    return indexed_rows(spark, tables_dir).select(*ROW_COLUMNS, f"{CATEGORICAL_COLUMN}_idx")


def replace_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete rows with the category text replaced by its index (now the last column)."""
    return feat.replace_category_index(indexed_rows(spark, tables_dir)).select(*INDEXED_COLUMNS)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` indexed rows by (file, line_no): a top-k, not a full sort."""
    return replace_category_index(spark, tables_dir).orderBy(*KEY).limit(n)


def assembled_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indexed complete rows with the six features packed into a vector."""
    return feat.assemble(replace_category_index(spark, tables_dir), FEATURE_COLUMNS)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """file, line_no, the feature vector as doubles (fixed order, unscaled) and class."""
    return assembled_rows(spark, tables_dir).select(*KEY, feat.as_array("features").alias("features"), "class")


def labelled_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training shape: feature vector and label."""
    points = feat.labelled_points(assembled_rows(spark, tables_dir))
    return points.select(feat.as_array("features").alias("features"), "label")


def minmax_scale_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vector slot: the minimum and maximum over the assembled rows."""
    return feat.minmax_fit(assemble_features(spark, tables_dir), "features")


def minmax_scale_apply(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assembled rows scaled to [0, 1] by the fitted ranges, clipped below 0."""
    assembled = assemble_features(spark, tables_dir)
    ranges = feat.minmax_ranges(feat.minmax_fit(assembled, "features"))
    return feat.minmax_apply(assembled, ranges, "features", "scaled").select(*KEY, "scaled", "class")


def naive_bayes_fit(spark: SparkSession, tables_dir: str, smoothing: float = 1.0) -> DataFrame:
    """Closed-form multinomial naive Bayes on the scaled rows."""
    return feat.naive_bayes_fit(minmax_scale_apply(spark, tables_dir), smoothing, "scaled")


# ---------------------------------------------------------------------------
# Independent DuckDB statements over a view ``narrow_lines``.

SCAN_NARROW_LINES_SQL = _SCAN_SQL
_ROWS = ", ".join(ROW_COLUMNS)
_SAMPLE_HASH = unit_hash_sql("sample", "file", "line_no")
_SPLIT_HASH = unit_hash_sql("split", "file", "line_no")

FILTER_CLASS_SQL = f"WITH {SCANNED_NARROW_SQL} SELECT {_ROWS} FROM scanned WHERE class = 1"

CLASS_COUNTS_SQL = f"WITH {SCANNED_NARROW_SQL} SELECT class, count(*) AS n FROM scanned GROUP BY class"

_MINORITY = """m AS (SELECT count(*) FILTER (WHERE class = 0) AS negatives,
                   count(*) FILTER (WHERE class = 1) AS positives,
                   least(count(*) FILTER (WHERE class = 0), count(*) FILTER (WHERE class = 1)) AS m
            FROM complete_rows)"""

MINORITY_SIZE_SQL = f"WITH {SCANNED_NARROW_SQL}, {_MINORITY} SELECT negatives, positives, m FROM m"

_RANKED = f"""ranked AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY h, file, line_no) AS rn
            FROM (SELECT *, {_SAMPLE_HASH} AS h FROM complete_rows))"""

LIMIT_PER_CLASS_SQL = f"WITH {SCANNED_NARROW_SQL}, {_RANKED} SELECT {_ROWS} FROM ranked WHERE rn <= 1000"

UNION_CLASSES_SQL = f"""WITH {SCANNED_NARROW_SQL}
SELECT {_ROWS} FROM complete_rows WHERE class = 1
UNION ALL SELECT {_ROWS} FROM complete_rows WHERE class = 0"""

_BALANCED = f"""{SCANNED_NARROW_SQL}, {_MINORITY}, {_RANKED},
balanced AS (SELECT {_ROWS} FROM ranked WHERE rn <= (SELECT m FROM m))"""

UNDERSAMPLE_SQL = f"WITH {_BALANCED} SELECT * FROM balanced"

UNDERSAMPLE_APPROX_SQL = f"""WITH {SCANNED_NARROW_SQL}, {_MINORITY},
big AS (SELECT CASE WHEN negatives >= positives THEN 0 ELSE 1 END AS majority,
               greatest(negatives, positives) AS mm, m FROM m)
SELECT {_ROWS} FROM complete_rows, big
WHERE class = 1 - majority
   OR (mm = m)
   OR (class = majority AND {_SAMPLE_HASH} < (CAST(m AS HUGEINT) * 4294967296) // mm)"""

_SPLIT = f"""{_BALANCED},
split AS (SELECT *, CASE WHEN {_SPLIT_HASH} < 3435973836 THEN 'train' ELSE 'test' END AS split FROM balanced)"""

TRAIN_TEST_SPLIT_SQL = f"WITH {_SPLIT} SELECT * FROM split"

SPLIT_COUNTS_SQL = f"""WITH {_SPLIT}
SELECT coalesce(split, 'all') AS split,
       count(*) FILTER (WHERE class = 1) AS positives,
       count(*) FILTER (WHERE class = 0) AS negatives,
       count(*) AS total
FROM split GROUP BY ROLLUP (split)"""

CATEGORY_CLASS_CROSSTAB_SQL = f"""WITH {SCANNED_NARROW_SQL}
SELECT predss_r1_4 AS value, class, count(*) AS n FROM complete_rows GROUP BY predss_r1_4, class"""

_DICT = """dict AS (SELECT value, CAST(row_number() OVER (ORDER BY n DESC, value) - 1 AS DOUBLE) AS idx, n
         FROM (SELECT predss_r1_4 AS value, count(*) AS n FROM complete_rows GROUP BY predss_r1_4))"""

STRING_INDEX_FIT_SQL = f"WITH {SCANNED_NARROW_SQL}, {_DICT} SELECT value, idx, n FROM dict"

_INDEXED = f"""{SCANNED_NARROW_SQL}, {_DICT},
indexed AS (SELECT c.*, d.idx AS predss_r1_4_idx FROM complete_rows c JOIN dict d ON c.predss_r1_4 = d.value)"""

STRING_INDEX_APPLY_SQL = f"WITH {_INDEXED} SELECT {_ROWS}, predss_r1_4_idx FROM indexed"

_REPLACED = ", ".join(INDEXED_COLUMNS[:-1])
REPLACE_CATEGORY_INDEX_SQL = f"WITH {_INDEXED} SELECT {_REPLACED}, predss_r1_4_idx AS predss_r1_4 FROM indexed"

PREVIEW_ROWS_SQL = f"""WITH {_INDEXED}
SELECT {_REPLACED}, predss_r1_4_idx AS predss_r1_4 FROM indexed ORDER BY file, line_no LIMIT 20"""

_ASSEMBLED = f"""{_INDEXED},
assembled AS (SELECT file, line_no,
                     [CAST(predcn_central_2 AS DOUBLE), predss_r1_4_idx, CAST(pssm_r1_3_t AS DOUBLE),
                      aa_freq_central_m, CAST(pssm_r2_m1_l AS DOUBLE), CAST(pssm_r1_m2_r AS DOUBLE)] AS features,
                     class
              FROM indexed)"""

ASSEMBLE_FEATURES_SQL = f"WITH {_ASSEMBLED} SELECT file, line_no, features, class FROM assembled"

LABELLED_POINTS_SQL = f"WITH {_ASSEMBLED} SELECT features, class AS label FROM assembled"

_NAMES = ["PredCN_central_2", "PredSS_r1_4", "PSSM_r1_3_T", "AA_freq_central_M", "PSSM_r2_-1_L", "PSSM_r1_-2_R"]
_FIT = " UNION ALL ".join(
    f"SELECT {k} AS slot, '{n}' AS feature, min(features[{k + 1}]) AS lo, max(features[{k + 1}]) AS hi FROM assembled"
    for k, n in enumerate(_NAMES)
)
_RANGES = f"ranges AS (SELECT CAST(slot AS INTEGER) AS slot, feature, lo, hi FROM ({_FIT}))"

MINMAX_SCALE_FIT_SQL = f"WITH {_ASSEMBLED}, {_RANGES} SELECT * FROM ranges"

_SCALED_SLOTS = ", ".join(
    f"""greatest(CASE WHEN r{k}.hi = r{k}.lo THEN 0.5
                      ELSE (a.features[{k + 1}] - r{k}.lo) / (r{k}.hi - r{k}.lo) END, 0.0)"""
    for k in range(6)
)
_RANGE_JOINS = " ".join(f"JOIN ranges r{k} ON r{k}.slot = {k}" for k in range(6))
_SCALED = f"""{_ASSEMBLED}, {_RANGES},
scaled AS (SELECT a.file, a.line_no, [{_SCALED_SLOTS}] AS scaled, a.class FROM assembled a {_RANGE_JOINS})"""

MINMAX_SCALE_APPLY_SQL = f"WITH {_SCALED} SELECT file, line_no, scaled, class FROM scaled"

NAIVE_BAYES_FIT_SQL = f"""WITH {_SCALED},
cls AS (SELECT * FROM (VALUES (0), (1)) t(class)),
slots AS (SELECT * FROM range(6) t(slot)),
per AS (SELECT c.class, count(s.class) AS n,
               {", ".join(f"coalesce(sum(s.scaled[{j + 1}]), 0.0) AS s{j}" for j in range(6))}
        FROM cls c LEFT JOIN scaled s ON s.class = c.class GROUP BY c.class),
tot AS (SELECT sum(n) AS nn FROM per)
SELECT CAST(p.class AS INTEGER) AS class, CAST(sl.slot AS INTEGER) AS slot,
       ln((p.n + 1.0) / (t.nn + 2.0)) AS log_prior,
       ln(([{", ".join(f"p.s{j}" for j in range(6))}][sl.slot + 1] + 1.0)
          / ({" + ".join(f"p.s{j}" for j in range(6))} + 6.0)) AS log_theta
FROM per p CROSS JOIN slots sl CROSS JOIN tot t"""

WRITE_NARROW_CSV_SQL = f"""WITH {SCANNED_NARROW_SQL}
SELECT predcn_central_2, predss_r1_4, pssm_r1_3_t, aa_freq_central_m, pssm_r2_m1_l, pssm_r1_m2_r, class
FROM scanned"""

QUARANTINE_NARROW_LINES_SQL = r"""
WITH q_raw AS (
  SELECT file, line_no, line,
         trim(CASE WHEN suffix(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END,
              ' ' || chr(9)) AS txt
  FROM narrow_lines),
q_parts AS (
  SELECT file, line_no, line, txt,
         CAST(length(txt) - length(replace(txt, ',', '')) + 1 AS INTEGER) AS fields,
         list_transform(string_split(txt, ','),
                        lambda x: CASE WHEN trim(x, ' ' || chr(9)) = '' THEN NULL ELSE trim(x, ' ' || chr(9)) END) AS v
  FROM q_raw
  WHERE txt <> ''
    AND txt <> 'PredCN_central_2,PredSS_r1_4,PSSM_r1_3_T,AA_freq_central_M,PSSM_r2_-1_L,PSSM_r1_-2_R,class')
SELECT file, line_no, line, fields, CASE WHEN fields <> 7 THEN 'width' ELSE 'type' END AS reason
FROM q_parts
WHERE fields <> 7
   OR NOT (list_bool_and(list_transform([1, 3, 5, 6, 7],
             lambda i: v[i] IS NULL OR (regexp_full_match(v[i], '[+-]?[0-9]+') AND TRY_CAST(v[i] AS INTEGER) IS NOT NULL)))
           AND (v[4] IS NULL OR regexp_full_match(v[4], '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')))
"""
