"""Tuning and scoring MLlib classifiers on a balanced train/test split.

Eight presets (two random forests, two boosted-tree ensembles, two logistic
regressions, a multilayer perceptron and multinomial naive Bayes) each define
a small grid.  Tuning holds out 20% of train by a stable row hash, fits every
grid point on the rest (points run concurrently as separate Spark jobs, as many
as have room for their copies of the rows),
scores the hold-out by exact ROC area of the class-1 score, refits the best
point (first on ties) on all of train and evaluates it on test.

Naive Bayes takes inputs scaled to [0, 1] by the train ranges (clipped at 0)
and is ranked by its class-1 probability; the other models rank by the class-1
raw score, which orders rows as their probability does.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from dataclasses import dataclass, field
from itertools import accumulate

from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    MultilayerPerceptronClassifier,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rescon.operators import features as feat
from rescon.operators import metrics
from rescon.names import FEATURES

VALIDATION_SALT = "validate"
VALIDATION_SHARE = 0.2
# Every running fit keeps its own copy of the train rows in the executors' memory.
# Together the copies may take about this much; larger tables keep all cores busy with fewer fits.
COPIES_BYTES = 1 << 30


@dataclass(frozen=True)
class Preset:
    """A model family, its fixed settings and its grid (first parameter varies slowest)."""

    name: str
    model: str
    grid: tuple[tuple[str, tuple], ...]
    fixed: dict = field(default_factory=dict)

    def points(self) -> list[dict]:
        out: list[dict] = [{}]
        for pname, values in self.grid:
            out = [dict(p, **{pname: v}) for p in out for v in values]
        return out


def _layers(width: int, hidden: tuple[int, ...]) -> list[int]:
    return [width, *hidden, 2]


N_FEATURES = len(FEATURES)

# The eight presets and their grids.  The perceptron's input width is the
# number of features; its layouts differ in the hidden layers.
PRESETS = {
    "rf_1": Preset("rf_1", "random_forest", (("trees", (5, 10, 20)), ("depth", (2, 3, 6))), {"seed": 12345}),
    "rf_2": Preset("rf_2", "random_forest", (("trees", (10, 30, 60)), ("depth", (3, 6, 12))), {"seed": 2021}),
    "gbt_1": Preset("gbt_1", "boosted_trees", (("iterations", (5, 10, 15)), ("depth", (2, 3, 9))), {"seed": 2021}),
    "gbt_2": Preset("gbt_2", "boosted_trees", (("iterations", (10, 15, 20)), ("depth", (3, 6, 12))), {"seed": 2021}),
    "lr_1": Preset("lr_1", "logistic", (("regularization", (0.1, 0.01, 0.001)), ("elastic_net", (0.5, 0.6, 0.8))),
                   {"maxIter": 100}),
    "lr_2": Preset("lr_2", "logistic", (("regularization", (0.1, 0.01, 0.001)), ("elastic_net", (0.6, 0.7, 0.9))),
                   {"maxIter": 100}),
    "mlp_1": Preset("mlp_1", "perceptron",
                    (("layers", tuple(_layers(N_FEATURES, h) for h in ((3,), (9, 3), (5,)))),),
                    {"maxIter": 100, "seed": 2021}),
    "nb_1": Preset("nb_1", "naive_bayes", (("smoothing", (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)),), {}),
}
PRESET_ORDER = ("rf_1", "rf_2", "gbt_1", "gbt_2", "lr_1", "lr_2", "mlp_1", "nb_1")


def format_value(value) -> str:
    if isinstance(value, list):
        return "[" + ",".join(str(v) for v in value) + "]"
    return str(value)


def format_params(point: dict) -> str:
    """``name=value`` pairs in grid order joined by ``;`` (e.g. ``trees=5;depth=2``)."""
    return ";".join(f"{k}={format_value(v)}" for k, v in point.items())


def with_input_width(preset: Preset, width: int) -> Preset:
    """A perceptron preset whose layouts take ``width`` inputs; other presets unchanged."""
    if preset.model != "perceptron":
        return preset
    layouts = tuple([width, *layers[1:]] for layers in dict(preset.grid)["layers"])
    return Preset(preset.name, preset.model, (("layers", layouts),), preset.fixed)


def grid_rows(presets=PRESET_ORDER, width: int = N_FEATURES) -> list[tuple[str, int, str, str]]:
    rows = []
    for name in presets:
        p = with_input_width(PRESETS[name], width)
        for i, point in enumerate(p.points(), start=1):
            rows.append((name, i, p.model, format_params(point)))
    return rows


def grid_points(spark: SparkSession, presets=PRESET_ORDER, width: int = N_FEATURES) -> DataFrame:
    """``(preset, point, model, params)``: every grid point, numbered from 1 per preset."""
    return spark.createDataFrame(grid_rows(presets, width), "preset string, point int, model string, params string")


def estimator(preset: Preset, point: dict, features: str = "features", label: str = "label", categories: int = 0):
    """The MLlib estimator for one grid point.

    Trees need a bin for each of the largest category column's ``categories``.
    """
    common = {"featuresCol": features, "labelCol": label}
    bins = {"maxBins": max(32, categories)}
    if preset.model == "random_forest":
        # Caching node ids avoids re-deriving every row's node for each level of
        # deep trees; it changes speed, not the fitted forest.
        return RandomForestClassifier(numTrees=point["trees"], maxDepth=point["depth"], cacheNodeIds=True,
                                      **bins, **preset.fixed, **common)
    if preset.model == "boosted_trees":
        return GBTClassifier(maxIter=point["iterations"], maxDepth=point["depth"], **bins, **preset.fixed, **common)
    if preset.model == "logistic":
        return LogisticRegression(regParam=point["regularization"], elasticNetParam=point["elastic_net"],
                                  family="multinomial", **preset.fixed, **common)
    if preset.model == "perceptron":
        return MultilayerPerceptronClassifier(layers=list(point["layers"]), **preset.fixed, **common)
    if preset.model == "naive_bayes":
        return NaiveBayes(modelType="multinomial", smoothing=point["smoothing"], **common)
    raise ValueError(f"unknown model {preset.model}")


def class_one_score(preset: Preset) -> F.Column:
    """Class-1 score column of scored rows: probability for naive Bayes, raw score otherwise."""
    source = "probability" if preset.model == "naive_bayes" else "rawPrediction"
    return vector_to_array(F.col(source))[1]


@dataclass
class Prepared:
    """A balanced, split, assembled table ready for tuning (materialized once)."""

    table: DataFrame  # keys..., features (vector), label, split, holdout
    keys: tuple[str, ...]
    train_rows: int
    test_rows: int
    labels: dict[str, list[str]] = field(default_factory=dict)  # dictionary of each text feature
    width: int = N_FEATURES

    @property
    def categories(self) -> int:
        return max(map(len, self.labels.values()), default=0)

    def release(self) -> None:
        """Free the memory that the table takes; it stays readable."""
        self.table.unpersist()

    def part(self, name: str) -> DataFrame:
        return self.table.where(F.col("split") == name)


def model_inputs(preset: Preset, prepared: Prepared) -> tuple[DataFrame, DataFrame, str]:
    """Train and test inputs for a preset; naive Bayes gets min-max scaled features."""
    train, test = prepared.part("train"), prepared.part("test")
    if preset.model != "naive_bayes":
        return train, test, "features"
    ranges = feat.minmax_ranges(feat.minmax_fit(train, "features", prepared.width))
    scale = lambda df: df.withColumn("scaled", array_to_vector(feat.minmax_scaled(feat.as_array("features"), ranges)))
    return scale(train), scale(test), "scaled"


def _scored(model, df: DataFrame, preset: Preset, keys) -> DataFrame:
    out = model.transform(df)
    return out.select(
        *keys, "label", class_one_score(preset).alias("score"), F.col("prediction"),
        "rawPrediction", "probability",
    )


def fits_at_once(prepared: Prepared, parallelism: int) -> int:
    """How many of ``parallelism`` fits may run together: a row takes 8 bytes a feature and about 100 more."""
    copy = prepared.train_rows * (8 * prepared.width + 100)
    return max(1, min(parallelism, COPIES_BYTES // max(copy, 1)))


def longest(preset: Preset, point: dict) -> dict:
    """The grid point whose model also gives this point's scores.

    The first trees of a boosted model are those of a model with fewer iterations.
    """
    return point | {"iterations": max(dict(preset.grid)["iterations"])} if preset.model == "boosted_trees" else point


def boosted_scores(model, df: DataFrame, iterations: dict[int, int], features: str = "features") -> DataFrame:
    """``(point, score, label)``: the class-1 raw score of ``df`` by the model's first trees, as many as each point has iterations."""
    terms = []
    for i, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
        df = tree.setFeaturesCol(features).setPredictionCol(f"_tree{i}").transform(df)
        terms.append(F.col(f"_tree{i}") * F.lit(weight))
    sums = list(accumulate(terms))
    scores = (F.struct(F.lit(p).alias("point"), sums[n - 1].alias("score")) for p, n in iterations.items())
    return df.select("label", F.inline(F.array(*scores))).select("point", "score", "label")


def validation_grid(preset: Preset, prepared: Prepared, parallelism: int = 4) -> tuple[list[dict], DataFrame, DataFrame, str]:
    """Fit every grid point on 80% of train and score the other 20% by exact ROC area.

    The hold-out is one fixed share of train (``holdout``, by row hash) for
    all points.  Returns one dict per point (point, params, validation_auc,
    is_best) and the model inputs, so the caller can refit the winner.
    """
    train, test, fcol = model_inputs(preset, prepared)
    fit_part, hold_part = train.where(~F.col("holdout")), train.where(F.col("holdout"))
    points = preset.points()

    fit = lambda point: estimator(preset, point, features=fcol, categories=prepared.categories).fit(fit_part)
    needed = {format_params(longest(preset, p)): longest(preset, p) for p in points}
    with ThreadPoolExecutor(max_workers=fits_at_once(prepared, parallelism)) as pool:
        fitted = dict(zip(needed, pool.map(fit, needed.values())))
    # The hold-out is scored by all points at once, and their areas take one job.
    scored = []
    for name, model in fitted.items():
        served = {i: p for i, p in enumerate(points, start=1) if format_params(longest(preset, p)) == name}
        if preset.model == "boosted_trees":
            scored.append(boosted_scores(model, hold_part, {i: p["iterations"] for i, p in served.items()}, fcol))
        else:
            scored += [_scored(model, hold_part, preset, ()).select(F.lit(i).alias("point"), "score", "label") for i in served]
    areas = metrics.roc_areas(reduce(DataFrame.union, scored), "point")
    results = [
        {"point": i, "params": format_params(point), "validation_auc": areas.get(i), "_point": point}
        for i, point in enumerate(points, start=1)
    ]
    best = None
    for r in results:
        auc = r["validation_auc"]
        if auc is not None and (best is None or auc > best["validation_auc"]):
            best = r
    if best is None:
        best = results[0]
    for r in results:
        r["is_best"] = r is best
    return results, train, test, fcol


def tune(preset_name: str, prepared: Prepared, parallelism: int = 4) -> dict:
    """Tune a preset, refit the winner on all train and evaluate it on test.

    Returns the metrics row and the test scored rows.
    """
    preset = with_input_width(PRESETS[preset_name], prepared.width)
    if prepared.train_rows == 0:
        raise ValueError("nothing to train on: a class is absent or the split is empty")
    results, train, test, fcol = validation_grid(preset, prepared, parallelism)
    best = next(r for r in results if r["is_best"])
    model = estimator(preset, best["_point"], features=fcol, categories=prepared.categories).fit(train)
    scored = _scored(model, test, preset, prepared.keys)
    return {"preset": preset, "results": results, "best": best, "model": model, "scored": scored}


REPORT_SCHEMA = (
    "preset string, best_params string, validation_auc double, train_rows bigint, test_rows bigint, "
    "tn bigint, fp bigint, fn bigint, tp bigint, accuracy_pct double, f1 double, recall double, auc double"
)


def report_row(tuned: dict, prepared: Prepared) -> DataFrame:
    """One metrics row for a tuned preset, computed on the test scored rows."""
    best = tuned["best"]
    figures = metrics.summarize(tuned["scored"], "score", "prediction", "label")
    row = (
        tuned["preset"].name, best["params"], best["validation_auc"], prepared.train_rows, prepared.test_rows,
        figures["tn"], figures["fp"], figures["fn"], figures["tp"],
        figures["accuracy_pct"], figures["f1"], figures["recall"], figures["auc"],
    )
    return prepared.table.sparkSession.createDataFrame([row], REPORT_SCHEMA)
