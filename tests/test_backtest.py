"""Testing a model on each week's new pairs."""

from datetime import date

from pyspark.sql import functions as F

from rescon.plans import models as model_plans


def weekly_pairs(spark):
    """Made-up pairs of four weeks, a quarter of them in contact; the last week's labels follow another rule."""
    n = F.col("id")
    week = F.date_add(F.lit(date(2024, 1, 1)), (F.floor(n / 800) * 7).cast("int"))
    contact = F.when(n < 2400, n % 4 == 0).otherwise(n % 4 == 1).cast("int")
    return spark.range(3000).select(
        F.lit("1abcA").alias("chain_id"), n.cast("int").alias("res_i"), (n + 6).cast("int").alias("res_j"), week.alias("week"),
        (n % 4).cast("int").alias("predcn_central_2"), F.when(n % 3 == 0, "H").otherwise("C").alias("predss_r1_4"),
        (n % 7).cast("int").alias("pssm_r1_3_t"), (n % 11 / 11).alias("aa_freq_central_m"),
        (n % 5).cast("int").alias("pssm_r2_m1_l"), (n % 13).cast("int").alias("pssm_r1_m2_r"), contact.alias("class"),
    )


def test_each_week_is_tested_on_a_model_of_earlier_weeks(spark):
    pairs = weekly_pairs(spark)
    rows = sorted(model_plans.backtest(pairs).collect())
    assert [r.week for r in rows] == [date(2024, 1, 8), date(2024, 1, 15), date(2024, 1, 22)]
    assert [r.train_rows for r in rows] == [400, 800, 1200]
    assert [(r.tn + r.fp, r.fn + r.tp) for r in rows] == [(600, 200), (600, 200), (450, 150)]
    # The rule is learned from earlier weeks, so it fails only where the labels change.
    assert rows[0].auc > 0.95 and rows[1].auc > 0.95 and rows[2].auc < 0.7
    # Later weeks change nothing for earlier ones.
    assert sorted(model_plans.backtest(pairs.where("week < '2024-01-16'")).collect()) == rows[:2]


def test_no_week_with_enough_rows_before_it(spark):
    assert model_plans.backtest(weekly_pairs(spark).where("res_i < 900"), least=201).collect() == []
