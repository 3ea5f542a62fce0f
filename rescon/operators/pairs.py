"""Residue-pair tables: the current row per pair, chain balance and chain splits.

A pair is named by ``(chain_id, res_i, res_j)``.  Files are delivered again
and some pairs appear in more than one file, so the current version of a pair
is the row landed last (ties to the smallest ``(file, line_no)``).

Chains are heavily skewed (one chain may hold a large share of all lines).
Nothing here partitions by chain alone over raw rows: the pair merge shuffles
on the full pair key, and chain-level counts are partial aggregates, so a hot
chain is pre-counted on every map task before its single row per task is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rescon.functions.hashing import threshold, unit_hash
from rescon.functions.times import utc_day
from rescon.operators.components import connected
from rescon.session import materialize

PAIR_KEY = ("chain_id", "res_i", "res_j")
CHAIN_SALT = "chain"
FAMILY_SALT = "family"


def keyed_rows(rows: DataFrame, key=PAIR_KEY) -> DataFrame:
    """Rows whose pair key is complete."""
    cond = None
    for k in key:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return rows.where(cond)


def latest_per_pair(rows: DataFrame, key=PAIR_KEY) -> DataFrame:
    """One row per pair key: the latest ``landed``, ties to the smallest ``(file, line_no)``.

    ``row_number() = 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated deliveries are reduced on the map side.
    """
    order = Window.partitionBy(*key).orderBy(F.col("landed").desc(), F.col("file").asc(), F.col("line_no").asc())
    return rows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn")


def upsert_latest(current: DataFrame | None, updates: DataFrame, key=PAIR_KEY) -> DataFrame:
    """Merge new rows into a pair table: a later ``landed`` replaces the stored row.

    ``current`` is a previous output of :func:`latest_per_pair` (or None).
    Rerunning with the same updates, or after more rows land, keeps the
    latest version of every pair.
    """
    merged = keyed_rows(updates, key) if current is None else current.unionByName(keyed_rows(updates, key))
    return latest_per_pair(merged, key)


def label_conflicts(rows: DataFrame, key=PAIR_KEY, label: str = "class") -> DataFrame:
    """Pairs whose labelled versions disagree: versions, positives and negatives per pair key.

    A row listed twice (same file, line and landing time) is one version.  Only
    pairs with both a class-0 and a class-1 version are kept.
    """
    return (
        keyed_rows(rows, key)
        .select(*key, "file", "line_no", "landed", label)
        .dropDuplicates([*key, "file", "line_no", "landed"])
        .groupBy(*key)
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col(label) == 1).alias("positives"),
            F.count_if(F.col(label) == 0).alias("negatives"),
        )
        .where((F.col("positives") > 0) & (F.col("negatives") > 0))
    )


def class_drift(rows: DataFrame, deliveries: DataFrame, label: str = "class") -> DataFrame:
    """Each delivery's share of class 1 against its day's and against all other deliveries'.

    ``deliveries`` lists all (file, landed); ``rows`` are the parsed rows, of
    which copies (same file, line and landing time) count once.  ``z`` is the
    two-proportion score of the delivery against the rest.  A ratio over no
    rows is null.
    """
    once = rows.where(F.col(label).isin(0, 1)).select("file", "landed", "line_no", label).dropDuplicates(["file", "landed", "line_no"])
    counted = once.groupBy("file", "landed").agg(F.count(F.lit(1)).alias("labelled"), F.count_if(F.col(label) == 1).alias("positives"))
    zero = {"labelled": 0, "positives": 0}
    each = materialize(
        deliveries.select("file", "landed").distinct().join(counted, ["file", "landed"], "left").fillna(zero)
        .withColumn("day", utc_day(F.col("landed")))
    )
    days = each.groupBy("day").agg(F.try_divide(F.sum("positives"), F.sum("labelled")).alias("day_share"))
    total = each.agg(F.coalesce(F.sum("labelled"), F.lit(0)), F.coalesce(F.sum("positives"), F.lit(0))).collect()[0]
    n, rest = F.col("labelled"), F.lit(total[0]) - F.col("labelled")
    share = F.try_divide(F.col("positives"), n)
    rest_share = F.try_divide(F.lit(total[1]) - F.col("positives"), rest)
    p = F.try_divide(F.lit(total[1]), F.lit(total[0]))
    spread = F.sqrt(p * (1 - p) * (F.try_divide(F.lit(1.0), n) + F.try_divide(F.lit(1.0), rest)))
    return each.join(days, "day").select(
        "file", "landed", "day", "labelled", "positives", share.alias("share"), "day_share",
        rest_share.alias("rest_share"), F.try_divide(share - rest_share, spread).alias("z"),
    )


def chain_families(chains: DataFrame, links: DataFrame) -> DataFrame:
    """``(chain_id, family, chains)``: the chain's family of related chains and how many of ``chains`` it has.

    A family is all that ``links`` (a, b) join, also through chains that are not
    in ``chains``; its name is the smallest id among them all.
    """
    roots = connected(links)
    named = chains.select("chain_id").distinct().join(roots, F.col("chain_id") == F.col("node"), "left")
    named = materialize(named.select("chain_id", F.coalesce("root", "chain_id").alias("family")))
    return named.join(named.groupBy("family").agg(F.count(F.lit(1)).alias("chains")), "family").select("chain_id", "family", "chains")


def nonredundant_chains(sizes: DataFrame, links: DataFrame) -> DataFrame:
    """``(chain_id, pairs, kept, representative)``: a choice of chains of which no two are linked.

    ``sizes`` has ``chain_id`` and ``pairs``.  Chains come in order of their
    pairs, most first, then of their ids; one is kept unless it is linked to a kept
    chain before it.  Every round decides all chains that wait for no other, so
    there are far fewer rounds than chains.
    """
    first = sizes.select(F.struct((-F.col("pairs")).alias("size"), "chain_id").alias("a"))
    second = first.withColumnRenamed("a", "b")
    both = links.where("a != b").select(F.col("a").alias("x"), F.col("b").alias("y"))
    known = both.join(first, F.col("x") == F.col("a.chain_id")).join(second, F.col("y") == F.col("b.chain_id"))
    # ``a`` comes before ``b``.
    edges = materialize(known.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    waiting, dropped = edges, None
    while not waiting.isEmpty():
        free = waiting.select("a").distinct().join(waiting.select(F.col("b").alias("a")), "a", "left_anti")
        gone = materialize(waiting.join(free, "a").select(F.col("b.chain_id").alias("chain_id")).distinct())
        dropped = gone if dropped is None else materialize(dropped.union(gone))
        decided = gone.select(F.col("chain_id").alias("g"))
        left = waiting.join(free, "a", "left_anti")
        for end in ("a", "b"):
            left = left.join(decided, F.col(f"{end}.chain_id") == F.col("g"), "left_anti")
        waiting = materialize(left)
    if dropped is None:
        return sizes.select("chain_id", "pairs", F.lit(True).alias("kept"), F.col("chain_id").alias("representative"))
    kept_ends = edges.join(dropped.select(F.col("chain_id").alias("g")), F.col("a.chain_id") == F.col("g"), "left_anti")
    nearest = kept_ends.groupBy(F.col("b.chain_id").alias("chain_id")).agg(F.min("a")["chain_id"].alias("first"))
    return sizes.join(nearest, "chain_id", "left").select(
        "chain_id", "pairs", F.col("first").isNull().alias("kept"), F.coalesce("first", "chain_id").alias("representative")
    )


def family_split(families: DataFrame, train_share: float = 0.8) -> DataFrame:
    """``(family, split)``: whole families to train or test by a hash of their name.

    The first and the last in hash order always go to train and to test, so
    that two families are enough for both.
    """
    hashed = families.select("family").distinct().withColumn("h", unit_hash(FAMILY_SALT, "family"))
    ends = hashed.agg(F.min(F.struct("h", "family")), F.max(F.struct("h", "family"))).collect()[0]
    first, last = (F.lit(e["family"] if e else None) for e in ends)
    return hashed.select(
        "family",
        F.when(F.col("family") == first, "train").when(F.col("family") == last, "test")
        .when(F.col("h") < F.lit(threshold(train_share)), "train").otherwise("test").alias("split"),
    )


def chain_class_balance(pairs: DataFrame, label: str = "class") -> DataFrame:
    """Per chain: pairs, positives, negatives, unlabelled (class null or other)."""
    return (
        pairs.groupBy("chain_id")
        .agg(
            F.count(F.lit(1)).alias("pairs"),
            F.count_if(F.col(label) == 1).alias("positives"),
            F.count_if(F.col(label) == 0).alias("negatives"),
        )
        .withColumn("unlabelled", F.col("pairs") - F.col("positives") - F.col("negatives"))
    )


def chain_split(rows: DataFrame, train_share: float = 0.8) -> DataFrame:
    """``(chain_id, split)``: whole chains to train or test by a hash of the chain id."""
    chains = rows.where(F.col("chain_id").isNotNull()).select("chain_id").distinct()
    return chains.withColumn(
        "split",
        F.when(unit_hash(CHAIN_SALT, "chain_id") < F.lit(threshold(train_share)), F.lit("train")).otherwise(
            F.lit("test")
        ),
    )


def approx_chain_count(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null chain ids (HyperLogLog++, one pass)."""
    return rows.agg(F.approx_count_distinct("chain_id", relative_error).cast("bigint").alias("chains"))
