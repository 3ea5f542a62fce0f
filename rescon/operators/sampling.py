"""Class filters, counts, exact and approximate balancing, and splits.

Row choices are made by the stable hash of :mod:`rescon.functions.hashing`, so
the same input gives the same rows on every run and partitioning.

Exact balancing needs "the first *n* rows of a class" in hash order.  A window
partitioned by class would put each class into one task, so instead the rows
are counted per (class, hash bucket) on the top ``bucket_bits`` bits of the
hash.  That histogram is small (at most two classes times 2^bits buckets), and
its running sums show, per class, which buckets are kept whole and which single
bucket holds the cut.  Only the rows of that boundary bucket are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rescon.functions.hashing import HASH_RANGE, threshold, unit_hash

SAMPLE_SALT = "sample"
SPLIT_SALT = "split"
DEFAULT_BUCKET_BITS = 16


def filter_class(df: DataFrame, value: int, label: str = "class") -> DataFrame:
    """Rows whose class equals ``value``; null and other classes match neither."""
    return df.where(F.col(label) == F.lit(value))


def class_counts(df: DataFrame, label: str = "class") -> DataFrame:
    """``(class, n)``: rows per class value, one row for null if any."""
    return df.groupBy(F.col(label).alias("class")).agg(F.count(F.lit(1)).alias("n"))


def minority_size(df: DataFrame, label: str = "class") -> DataFrame:
    """One row: negatives, positives and ``m`` = the smaller (0 if a class is absent)."""
    return df.agg(
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count_if(F.col(label) == 1).alias("positives"),
    ).withColumn("m", F.least("negatives", "positives"))


def class_sizes(df: DataFrame, label: str = "class") -> tuple[int, int]:
    """Driver-side ``(negatives, positives)``."""
    row = minority_size(df, label).collect()[0]
    return int(row["negatives"]), int(row["positives"])


def union_classes(first: DataFrame, second: DataFrame) -> DataFrame:
    """Bag union by column name: every row of both, duplicates kept."""
    return first.unionByName(second)


def _hashed(df: DataFrame, salt: str, keys: tuple[str, ...], bits: int) -> DataFrame:
    h = unit_hash(salt, *keys)
    return df.withColumn("_h", h).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 32 - bits))


def first_rows_per_class(
    df: DataFrame,
    limits: dict[int, int],
    label: str = "class",
    keys: tuple[str, ...] = ("file", "line_no"),
    salt: str = SAMPLE_SALT,
    bucket_bits: int = DEFAULT_BUCKET_BITS,
) -> DataFrame:
    """Exactly ``min(limits[c], count of c)`` rows of each class ``c``, chosen in hash order.

    Rows are ordered by ``(hash, keys)``.  ``keys`` identify a row, or else
    rows sharing them are identical copies: copies share a hash, and whichever
    of them are taken the output is the same, so the choice never depends on
    layout.  Classes not in ``limits`` are dropped.
    """
    hashed = _hashed(df, salt, keys, bucket_bits)
    hist = hashed.groupBy(F.col(label).alias("_c"), "_b").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy("_c").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hist = hist.withColumn("_end", F.sum("_n").over(running)).withColumn("_start", F.col("_end") - F.col("_n"))
    limit_of = F.create_map(*[x for c, n in limits.items() for x in (F.lit(c), F.lit(int(n)))])
    limit_col = F.element_at(limit_of, F.col("_c")) if limits else F.lit(None)
    # At most one boundary bucket per class: the one holding the cut.
    cuts = (
        hist.where(F.col("_c").isNotNull())
        .withColumn("_limit", limit_col)
        .where((F.col("_start") < F.col("_limit")) & (F.col("_end") >= F.col("_limit")))
        .select("_c", "_b", (F.col("_limit") - F.col("_start")).alias("_take"))
        .collect()
    )
    boundary = {int(r["_c"]): (int(r["_b"]), int(r["_take"])) for r in cuts}

    whole = F.lit(False)
    for c, n in limits.items():
        if n <= 0:
            continue
        cls = F.col(label) == F.lit(c)
        if c in boundary:
            b, _ = boundary[c]
            whole = whole | (cls & (F.col("_b") < F.lit(b)))
        else:
            whole = whole | cls
    kept = hashed.where(whole).drop("_h", "_b")
    if boundary:
        at_cut = F.lit(False)
        take_of = []
        for c, (b, take) in boundary.items():
            at_cut = at_cut | ((F.col(label) == F.lit(c)) & (F.col("_b") == F.lit(b)))
            take_of += [F.lit(c), F.lit(take)]
        kept = kept.unionByName(_take_in_order(hashed.where(at_cut), label, keys, F.create_map(*take_of)))
    return kept


COPY_CHUNK = 100_000


def _take_in_order(rows: DataFrame, label: str, keys: tuple[str, ...], take_of) -> DataFrame:
    """The first ``take_of[class]`` rows of one bucket per class in ``(hash, keys)`` order.

    Identical copies share a key; they are first collapsed into one row with a
    copy count (a partial aggregate, so a large group of copies never reaches
    one task), ranked as distinct rows, and the kept copies are re-emitted in
    chunks of ``COPY_CHUNK`` spread over tasks.
    """
    columns = [c for c in rows.columns if c not in ("_h", "_b")]
    groups = rows.groupBy(*columns, "_h", "_b").agg(F.count(F.lit(1)).alias("_k"))
    before = Window.partitionBy(label, "_b").orderBy("_h", *keys).rowsBetween(Window.unboundedPreceding, -1)
    groups = groups.withColumn("_before", F.coalesce(F.sum("_k").over(before), F.lit(0)))
    keep = F.least(F.col("_k"), F.greatest(F.element_at(take_of, F.col(label)) - F.col("_before"), F.lit(0)))
    chunks = (
        groups.withColumn("_n", keep)
        .where(F.col("_n") > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / COPY_CHUNK).cast("int"))))
        .withColumn("_m", F.least(F.lit(COPY_CHUNK), F.col("_n") - F.col("_chunk") * COPY_CHUNK))
    )
    spread = chunks.repartition("_h", "_chunk")
    return spread.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_m").cast("int")))).select(*columns)


def limit_per_class(df: DataFrame, n: int, label: str = "class", keys=("file", "line_no")) -> DataFrame:
    """At most ``n`` rows of each class 0 and 1, the same choice on every run."""
    if n < 0:
        raise ValueError("n must be >= 0")
    return first_rows_per_class(df, {0: n, 1: n}, label=label, keys=keys)


def undersample(df: DataFrame, label: str = "class", keys=("file", "line_no")) -> DataFrame:
    """Exact balance: all rows of the smaller class and as many of the larger."""
    negatives, positives = class_sizes(df, label)
    m = min(negatives, positives)
    return first_rows_per_class(df, {0: m, 1: m}, label=label, keys=keys)


def undersample_approx(df: DataFrame, label: str = "class", keys=("file", "line_no")) -> DataFrame:
    """All minority rows, each majority row kept independently with probability m / M.

    One pass after the class counts, no shuffle: a row is kept when its hash
    falls below ``m / M`` of the hash range.
    """
    negatives, positives = class_sizes(df, label)
    m, big = min(negatives, positives), max(negatives, positives)
    if big == 0:
        return df.where(F.lit(False))
    majority = 0 if negatives >= positives else 1
    cut = (m * HASH_RANGE) // big
    keep = (F.col(label) == F.lit(1 - majority)) | (
        (F.col(label) == F.lit(majority)) & (unit_hash(SAMPLE_SALT, *keys) < F.lit(cut))
    )
    if m == big:
        keep = F.col(label).isin(0, 1)
    return df.where(keep)


def train_test_split(df: DataFrame, train_share: float = 0.8, keys=("file", "line_no"),
                     salt: str = SPLIT_SALT) -> DataFrame:
    """Adds ``split`` = 'train' or 'test' from the row hash; not stratified, no shuffle."""
    return df.withColumn(
        "split",
        F.when(unit_hash(salt, *keys) < F.lit(threshold(train_share)), F.lit("train")).otherwise(F.lit("test")),
    )


def split_counts(split_df: DataFrame, label: str = "class") -> DataFrame:
    """Rows ``all``, ``train``, ``test`` with positives, negatives and total (one rollup)."""
    return (
        split_df.rollup("split")
        .agg(
            F.count_if(F.col(label) == 1).alias("positives"),
            F.count_if(F.col(label) == 0).alias("negatives"),
            F.count(F.lit(1)).alias("total"),
        )
        .select(F.coalesce("split", F.lit("all")).alias("split"), "positives", "negatives", "total")
    )
