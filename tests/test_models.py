"""Grids, tuning laws and preset fits on a small learnable table made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rescon.operators import models
from rescon.plans import models as model_plans


def test_grid_has_63_points_in_order(spark):
    rows = models.grid_rows()
    assert len(rows) == 63
    assert rows[0] == ("rf_1", 1, "random_forest", "trees=5;depth=2")
    assert rows[1] == ("rf_1", 2, "random_forest", "trees=5;depth=3")
    assert ("lr_2", 9, "logistic", "regularization=0.001;elastic_net=0.9") in rows
    assert ("mlp_1", 2, "perceptron", "layers=[6,9,3,2]") in rows
    assert ("nb_1", 1, "naive_bayes", "smoothing=0.0") in rows
    counts = {}
    for preset, *_ in rows:
        counts[preset] = counts.get(preset, 0) + 1
    assert counts == {"rf_1": 9, "rf_2": 9, "gbt_1": 9, "gbt_2": 9, "lr_1": 9, "lr_2": 9, "mlp_1": 3, "nb_1": 6}


def complete_rows(spark, n=1600, seed=7):
    """Made-up complete narrow rows with a noisy, learnable class."""
    rnd = random.Random(seed)
    data = []
    for i in range(n):
        cn, ss, t = rnd.randint(0, 4), rnd.choice("CEH"), rnd.randint(-10, 9)
        m, l, r = rnd.randint(0, 100) / 1000, rnd.randint(-6, 5), rnd.randint(-7, 7)
        noise = rnd.randint(-6, 6)
        y = int(2 * t + l + 2 * cn + (4 if ss == "H" else 0) + noise > 4)
        data.append((f"part-{i % 3}", i, cn, ss, t, m, l, r, y))
    schema = ("file string, line_no bigint, predcn_central_2 int, predss_r1_4 string, pssm_r1_3_t int, "
              "aa_freq_central_m double, pssm_r2_m1_l int, pssm_r1_m2_r int, class int")
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def prepared(spark):
    return model_plans.prepare(complete_rows(spark))


def test_prepared_split_laws(prepared):
    table = prepared.table
    m = min(table.where("label = 0").count(), table.where("label = 1").count())
    assert table.where("label = 0").count() == table.where("label = 1").count() == m
    assert prepared.train_rows + prepared.test_rows == 2 * m


@pytest.mark.parametrize("preset", ["lr_2", "rf_1", "gbt_1", "mlp_1", "nb_1"])
def test_preset_tunes_and_reports(prepared, preset):
    row = model_plans.tune_report(prepared, preset).collect()[0]
    params = {p for name, _, _, p in models.grid_rows() if name == preset}
    assert row.best_params in params
    assert row.train_rows + row.test_rows == prepared.train_rows + prepared.test_rows
    assert row.tn + row.fp + row.fn + row.tp == row.test_rows
    assert row.auc >= 0.7


def test_winner_has_top_validation_auc(prepared):
    results, *_ = models.validation_grid(models.PRESETS["lr_1"], prepared)
    best = [r for r in results if r["is_best"]]
    assert len(best) == 1
    top = max(r["validation_auc"] for r in results)
    assert best[0]["validation_auc"] == top
    assert best[0]["point"] == min(r["point"] for r in results if r["validation_auc"] == top)


def test_training_on_one_class_fails(spark):
    one = complete_rows(spark, 200).withColumn("class", F.lit(0))
    prepared = model_plans.prepare(one)
    with pytest.raises(ValueError):
        models.tune("lr_2", prepared)


def test_report_jobs_on_the_smallest_tables(spark):
    from tests.conftest import tables

    folder = tables("sf0.001")
    report = model_plans.classification_report(spark, folder, presets=("lr_1", "nb_1", "rf_1"))
    rows = {r.preset: r for r in report.collect()}
    assert set(rows) == {"lr_1", "nb_1", "rf_1"}
    # One shared split: the same train and test sizes in every row.
    assert len({(r.train_rows, r.test_rows) for r in rows.values()}) == 1
    for r in rows.values():
        assert r.tn + r.fp + r.fn + r.tp == r.test_rows

    raw = model_plans.raw_to_report(spark, folder).collect()[0]
    from rescon.plans import extract
    from pyspark.sql import functions as F

    extracted = extract.extract_features(spark, folder)
    complete = extracted.where(
        F.col("predcn_central_2").isNotNull() & F.col("predss_r1_4").isNotNull() & F.col("pssm_r1_3_t").isNotNull()
        & F.col("aa_freq_central_m").isNotNull() & F.col("pssm_r2_m1_l").isNotNull()
        & F.col("pssm_r1_m2_r").isNotNull() & F.col("class").isin(0, 1)
    )
    m = min(complete.where("class = 0").count(), complete.where("class = 1").count())
    assert raw.train_rows + raw.test_rows == 2 * m
    assert raw.tn + raw.fp + raw.fn + raw.tp == raw.test_rows


def test_model_comparison_ranks(spark):
    from tests.conftest import tables

    ranked = model_plans.model_comparison(spark, tables("sf0.001")).collect()
    assert sorted(r["rank"] for r in ranked) == list(range(1, 9))
    by_rank = sorted(ranked, key=lambda r: r["rank"])
    aucs = [r.auc for r in by_rank]
    assert aucs == sorted(aucs, reverse=True)


def test_report_from_a_narrow_csv_folder(spark, scratch):
    import os

    from rescon.plans import narrow
    from tests.conftest import tables

    folder = os.path.join(scratch, "narrow")
    narrow.write_narrow_csv(spark, tables("sf0.001"), folder)
    report = model_plans.classification_report_path(spark, folder, presets=("lr_2", "nb_1")).collect()
    assert [r.preset for r in report] == ["lr_2", "nb_1"]
    assert len({(r.train_rows, r.test_rows) for r in report}) == 1
    with pytest.raises(ValueError):
        model_plans.classification_report_path(spark, folder, presets=("no_such_preset",))


def test_stored_model_scores_only_usable_rows(spark, prepared, scratch):
    path = scratch + "/model"
    model_plans.store_contact_model(prepared, models.tune("lr_2", prepared), path)
    odd = "1 AS predcn_central_2, {} AS predss_r1_4, 1 AS pssm_r1_3_t, 0.1D AS aa_freq_central_m, {} AS pssm_r2_m1_l, 2 AS pssm_r1_m2_r"
    rows = spark.sql(" UNION ALL ".join("SELECT " + odd.format(*v) for v in (("'H'", "1"), ("'h'", "1"), ("'H'", "CAST(NULL AS INT)"))))
    got = [(r.probability is None, r.prediction is None) for r in model_plans.score_pairs(rows, path).collect()]
    assert sorted(got) == [(False, False), (True, True), (True, True)]


def test_boosted_grid_fits_each_depth_once(prepared, monkeypatch):
    fitted, make = [], models.estimator
    monkeypatch.setattr(models, "estimator", lambda preset, point, **options: fitted.append(point) or make(preset, point, **options))
    preset = models.Preset("small", "boosted_trees", (("iterations", (2, 4)), ("depth", (2, 3))), {"seed": 2021})
    results, train, *_ = models.validation_grid(preset, prepared)
    assert sorted((p["iterations"], p["depth"]) for p in fitted) == [(4, 2), (4, 3)]
    held = train.where("holdout")
    for r in results:
        alone = make(preset, r["_point"]).fit(train.where("not holdout"))
        scored = alone.transform(held).select(models.class_one_score(preset).alias("score"), "prediction", "label")
        assert r["validation_auc"] == pytest.approx(models.metrics.summarize(scored)["auc"], abs=1e-9)


def test_large_tables_are_fitted_by_fewer_models_at_once(prepared):
    table = lambda rows, width: models.Prepared(prepared.table, prepared.keys, rows, 0, width=width)
    assert models.fits_at_once(table(1_000, 6), 8) == 8
    assert models.fits_at_once(table(500_000, 88), 8) == 2
    assert models.fits_at_once(table(10**9, 88), 8) == 1
