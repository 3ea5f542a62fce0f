"""Jobs B and C: prepare the narrow rows once, tune presets, report metrics.

Preparation, shared by every preset of a report:

1. complete narrow rows (six features present, class 0 or 1);
2. the secondary-structure letter replaced by its dictionary index, fitted on
   all complete rows before balancing;
3. exact balancing (all minority rows, as many majority rows);
4. an 80/20 train/test split by row hash, before any fit;
5. the six features assembled into a vector.

The prepared table is materialized once (checkpointed into the shared
checkpoint folder) and every grid fit reads it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rescon.functions.hashing import threshold, unit_hash
from rescon.functions.times import utc_day
from rescon.names import CLASS, FEATURE_COLUMNS, FEATURES, NARROW_COLUMNS, column_name
from rescon.operators import contacts
from rescon.operators import features as feat
from rescon.operators import metrics
from rescon.operators import models
from rescon.operators import pairs as pairs_op
from rescon.operators import sampling
from rescon.operators.ranking import ranked
from rescon.plans import extract, inputs, raw
from rescon.session import materialize, scratch_path
from rescon.sources import csv_io
from rescon.sources import header as hdr
from rescon.sources import pair_lines as pl
from rescon.functions import text as text_fn
from rescon.sources.similarity import chain_links
from rescon.sources.tables import NARROW_LINES, SIMILARITY_LINES, read_table

NARROW_KEY = ("file", "line_no")
LINE_KEY = ("file", "line_no", "landed_us")
DEFAULT_PARALLELISM = 8
PRESET_PARALLELISM = 3


def complete_rows(rows: DataFrame) -> DataFrame:
    """Rows with all six features and class 0 or 1."""
    return rows.dropna(subset=list(FEATURE_COLUMNS)).where(F.col("class").isin(0, 1))


def indexed_rows(complete: DataFrame, keys: tuple[str, ...], columns, label: str = "class", carried=()) -> tuple[DataFrame, dict[str, list[str]]]:
    """Stored rows with text columns replaced by their dictionary index; also returns each text column's dictionary."""
    base = materialize(complete.select(*keys, *columns, F.col(label).cast("int").alias("label"), *carried))
    labels = {c: feat.dictionary_labels(feat.string_index_fit(base, c)) for c, kind in base.dtypes if c in columns and kind == "string"}
    indexed = base
    for column, values in labels.items():
        indexed = feat.replace_category_index(feat.string_index_apply(indexed, values, column), column)
    return indexed, labels


def with_holdout(split: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Mark the share of the train rows that chooses among grid points."""
    in_holdout = unit_hash(models.VALIDATION_SALT, *keys) >= F.lit(threshold(1 - models.VALIDATION_SHARE))
    return split.withColumn("holdout", (F.col("split") == "train") & in_holdout)


def balanced_split(complete: DataFrame, keys: tuple[str, ...], columns, label: str = "class") -> tuple[DataFrame, dict[str, list[str]]]:
    """Index text columns, balance the rows and split them; also returns each text column's dictionary.

    Rows that come with a ``split`` keep it.
    """
    given = ["split"] if "split" in complete.columns else []
    indexed, labels = indexed_rows(complete, keys, columns, label, given)
    m = min(sampling.class_sizes(indexed, "label"))
    balanced = sampling.first_rows_per_class(indexed, {0: m, 1: m}, label="label", keys=keys)
    return with_holdout(balanced if given else sampling.train_test_split(balanced, keys=keys), keys), labels


def assembled(rows: DataFrame, keys: tuple[str, ...], columns, labels: dict[str, list[str]],
              partitions: int | None = None) -> models.Prepared:
    """Pack the feature columns of split rows into vectors and store the result for tuning.

    Every grid fit reads the table many times.  It has as many partitions as
    the session runs tasks at once, unless told otherwise, each in key order:
    forests draw their samples by partition and position.
    """
    vectors = feat.assemble(rows, columns).select(*keys, "features", F.col("label").cast("double"), "split", "holdout")
    dealt = vectors.repartition(partitions or rows.sparkSession.sparkContext.defaultParallelism, *keys)
    # Checkpointed for lineage, then kept in memory until it is released.
    table = materialize(dealt.sortWithinPartitions(*keys)).persist(StorageLevel.MEMORY_AND_DISK)
    sizes = {r["split"]: int(r["n"]) for r in table.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    used = {c: v for c, v in labels.items() if c in columns}
    return models.Prepared(table, keys, sizes.get("train", 0), sizes.get("test", 0), used, len(columns))


def prepare(complete: DataFrame, keys: tuple[str, ...] = NARROW_KEY, features=FEATURE_COLUMNS, label: str = "class",
            partitions: int | None = None) -> models.Prepared:
    """Index, balance, split and assemble complete rows; store the result once."""
    rows, labels = balanced_split(complete, keys, features, label)
    return assembled(rows, keys, features, labels, partitions)


def prepare_narrow(spark: SparkSession, tables_dir: str) -> models.Prepared:
    return prepare(inputs.training_rows(spark, tables_dir))


def tune_report(prepared: models.Prepared, preset: str, parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    return models.report_row(models.tune(preset, prepared, parallelism), prepared)


def tune_preset(spark: SparkSession, tables_dir: str, preset: str,
                parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """Tune one preset on the balanced narrow split and report held-out metrics."""
    prepared = prepare_narrow(spark, tables_dir)
    try:
        return tune_report(prepared, preset, parallelism)
    finally:
        prepared.release()


def tune_random_forest_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest, trees {5, 10, 20} x depth {2, 3, 6}."""
    return tune_preset(spark, tables_dir, "rf_1")


def tune_random_forest_2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random forest, trees {10, 30, 60} x depth {3, 6, 12}."""
    return tune_preset(spark, tables_dir, "rf_2")


def tune_boosted_trees_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees, iterations {5, 10, 15} x depth {2, 3, 9}."""
    return tune_preset(spark, tables_dir, "gbt_1")


def tune_boosted_trees_2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees, iterations {10, 15, 20} x depth {3, 6, 12}."""
    return tune_preset(spark, tables_dir, "gbt_2")


def tune_logistic_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression, regularization {0.1, 0.01, 0.001} x elastic net {0.5, 0.6, 0.8}."""
    return tune_preset(spark, tables_dir, "lr_1")


def tune_logistic_2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic regression, regularization {0.1, 0.01, 0.001} x elastic net {0.6, 0.7, 0.9}."""
    return tune_preset(spark, tables_dir, "lr_2")


def tune_perceptron_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multilayer perceptron, layers {[6,3,2], [6,9,3,2], [6,5,2]}."""
    return tune_preset(spark, tables_dir, "mlp_1")


def tune_naive_bayes_1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes on min-max scaled inputs, smoothing 0 to 1 by 0.2."""
    return tune_preset(spark, tables_dir, "nb_1")


def narrow_feature_width(spark: SparkSession, tables_dir: str) -> int:
    """Number of feature columns the narrow table's header rows declare (all but the class)."""
    lines = read_table(spark, tables_dir, NARROW_LINES)
    text = F.btrim(text_fn.strip_cr(F.col("line")), F.lit(text_fn.BLANKS))
    headers = (
        lines.select(text.alias("t"))
        .where(F.col("t").startswith(FEATURES[0] + ","))
        .groupBy("t")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc())
        .limit(1)
        .collect()
    )
    if not headers:
        return len(FEATURE_COLUMNS)
    names = [n.strip() for n in headers[0]["t"].split(",")]
    return len([n for n in names if n != "class"])


def grid_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every grid point of the eight presets, numbered within its preset.

    The perceptron layouts take their input width from the features the
    narrow table's header rows declare.
    """
    return models.grid_points(spark, width=narrow_feature_width(spark, tables_dir))


def validation_grid(spark: SparkSession, tables_dir: str, preset: str = "lr_2",
                    parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """Per grid point of a preset: validation ROC area on one hold-out of train, and the winner."""
    prepared = prepare_narrow(spark, tables_dir)
    try:
        results, *_ = models.validation_grid(models.PRESETS[preset], prepared, parallelism)
    finally:
        prepared.release()
    rows = [(preset, r["point"], r["params"], r["validation_auc"], r["is_best"]) for r in results]
    return spark.createDataFrame(
        rows, "preset string, point int, params string, validation_auc double, is_best boolean"
    )


def score_test_rows(spark: SparkSession, tables_dir: str, preset: str = "lr_2") -> DataFrame:
    """Test rows scored by the tuned model: raw scores, probabilities, predicted class."""
    prepared = prepare_narrow(spark, tables_dir)
    try:
        return materialize(models.tune(preset, prepared)["scored"].select(
            *prepared.keys,
            F.col("label").cast("int").alias("label"),
            feat.as_array("rawPrediction").alias("raw"),
            feat.as_array("probability").alias("probability"),
            "prediction",
        ))
    finally:
        prepared.release()


def classification_report(spark: SparkSession, tables_dir: str, presets=models.PRESET_ORDER,
                          parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """One metrics row per chosen preset, all tuned on one shared balanced split."""
    return classification_report_frame(inputs.training_rows(spark, tables_dir), presets, parallelism)


def classification_report_frame(complete: DataFrame, presets=models.PRESET_ORDER,
                                parallelism: int = DEFAULT_PARALLELISM, keys=NARROW_KEY,
                                features=FEATURE_COLUMNS, label: str = "class") -> DataFrame:
    """One metrics row per preset over complete rows, with the given feature columns and 0/1 label."""
    unknown = [p for p in presets if p not in models.PRESETS]
    if unknown:
        raise ValueError(f"unknown presets: {unknown}")
    prepared = prepare(complete, keys, features, label)
    # Presets are tuned concurrently (each with its own pool of grid fits), so
    # the long serial fits of one preset overlap with the others.
    try:
        with ThreadPoolExecutor(max_workers=models.fits_at_once(prepared, min(len(presets), PRESET_PARALLELISM))) as pool:
            rows = list(pool.map(lambda p: tune_report(prepared, p, parallelism), presets))
    finally:
        prepared.release()
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    # Every row is computed once; the union is small.
    return materialize(out)


def classification_report_path(spark: SparkSession, narrow_path: str, presets=models.PRESET_ORDER,
                               parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """Jobs B and C entry point over a narrow CSV folder (header row per part file).

    A CSV folder has no row key, so each row gets one from its part file and
    position (stable as long as the folder is unchanged).
    """
    rows = csv_io.read_narrow_csv(spark, narrow_path)
    keyed = rows.withColumn("file", F.input_file_name()).withColumn("line_no", F.monotonically_increasing_id())
    return classification_report_frame(complete_rows(keyed), presets, parallelism)


def model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight presets ranked by test ROC area on one shared split."""
    report = classification_report(spark, tables_dir)
    # Eight rows: one ordered window is cheap.
    order = Window.orderBy(F.col("auc").desc_nulls_last(), F.col("preset").asc())
    return report.select(
        F.row_number().over(order).cast("int").alias("rank"),
        "preset", "best_params", "auc", "accuracy_pct", "f1", "recall",
    )


def raw_to_report(spark: SparkSession, tables_dir: str, preset: str = "lr_2") -> DataFrame:
    """The whole chain from raw files: extract six features, then balance, split, tune, report.

    Job A writes the narrow CSV folder and the quarantine; modelling then uses
    the same good rows keyed by their landed line (file, line number, landing
    time).  Repeated lines stay separate rows; being identical, copies share a
    key and hash, so they fall on the same side of the split and whichever
    copy a balanced sample takes, the rows are the same.
    """
    out = scratch_path(spark, "raw-narrow")
    columns = inputs.header(spark, tables_dir)
    chosen = extract.output_columns(columns)
    kept = materialize(extract.judged_features(inputs.pair_lines(spark, tables_dir), columns, chosen))
    extract.write_features(kept, chosen, len(columns), out, out + "-quarantine")
    rows = pl.good_rows(kept).select("file", "line_no", F.unix_micros("landed").alias("landed_us"), *NARROW_COLUMNS)
    return classification_report_frame(complete_rows(rows), (preset,), keys=LINE_KEY)


def chain_split_report(spark: SparkSession, tables_dir: str, preset: str = "lr_2", min_identity: float = 30.0,
                       parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """A preset's test metrics when related chains never fall on both sides of the split.

    Whole families of chains go to train or test before anything is fitted.  If
    train lacks a class, nothing can be fitted and all metrics are null.
    """
    pairs = materialize(complete_rows(raw.current_pairs(spark, tables_dir)))
    links = chain_links(read_table(spark, tables_dir, SIMILARITY_LINES), min_identity)
    families = materialize(pairs_op.chain_families(pairs, links))
    sides = materialize(pairs_op.family_split(families))
    sizes = {r["split"]: r["count"] for r in sides.groupBy("split").count().collect()}
    chains = families.join(sides, "family").select("chain_id", "split")
    prepared = prepare(pairs.join(chains, "chain_id"), pairs_op.PAIR_KEY)
    try:
        if prepared.part("train").select("label").distinct().count() == 2:
            report = tune_report(prepared, preset, parallelism)
        else:
            row = {"preset": preset, "train_rows": prepared.train_rows, "test_rows": prepared.test_rows}
            report = spark.createDataFrame([row], models.REPORT_SCHEMA)
    finally:
        prepared.release()
    return report.withColumns({
        "train_families": F.lit(sizes.get("train", 0)).cast("bigint"),
        "test_families": F.lit(sizes.get("test", 0)).cast("bigint"),
    })


def backtest(pairs: DataFrame, preset: str = "lr_2", keys=pairs_op.PAIR_KEY, least: int = 100,
             parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """One metrics row per ``week`` of complete rows: trained on balanced rows of earlier weeks, tested on all of its own.

    Weeks before which a class has fewer than ``least`` rows have no row.
    """
    rows, labels = indexed_rows(pairs, keys, FEATURE_COLUMNS, carried=("week",))
    sizes = rows.where("week IS NOT NULL").groupBy("week").agg(*(F.count_if(F.col("label") == k) for k in (0, 1)))
    before, reports = [0, 0], []
    for week, *counts in sorted(sizes.collect()):
        m = min(before)
        before = [a + b for a, b in zip(before, counts)]
        if m < least:
            continue
        earlier = sampling.first_rows_per_class(rows.where(F.col("week") < week), {0: m, 1: m}, label="label", keys=keys)
        split = earlier.withColumn("split", F.lit("train")).unionByName(rows.where(F.col("week") == week).withColumn("split", F.lit("test")))
        prepared = assembled(with_holdout(split, keys), keys, FEATURE_COLUMNS, labels)
        try:
            reports.append(tune_report(prepared, preset, parallelism).select(F.lit(week).alias("week"), "*"))
        finally:
            prepared.release()
    none = pairs.sparkSession.createDataFrame([], "week date, " + models.REPORT_SCHEMA)
    return reduce(DataFrame.unionByName, reports) if reports else none


def weekly_backtest(spark: SparkSession, tables_dir: str, preset: str = "lr_2") -> DataFrame:
    """How well a model tuned on all earlier weeks does on each week's new pairs, in their real class shares.

    A pair belongs to the week (from Monday, UTC) in which it first landed and has its current values.
    """
    rows, _ = inputs.pair_rows(spark, tables_dir)
    first = pairs_op.keyed_rows(rows).groupBy(*pairs_op.PAIR_KEY).agg(F.trunc(utc_day(F.min("landed")), "week").alias("week"))
    return backtest(complete_rows(raw.current_pairs(spark, tables_dir)).join(first, list(pairs_op.PAIR_KEY)), preset)


def wide_split(spark: SparkSession, tables_dir: str, feature_sets: dict[str, list[str]] | None = None,
               label: str = CLASS) -> tuple[DataFrame, dict[str, list[str]], dict[str, list[hdr.HeaderColumn]]]:
    """The current wide pairs, balanced and split once for all lists of header columns.

    Also returns the dictionaries of text columns and each list's columns.  By
    default the lists are the six usual features and all columns but the pair key and the label.
    """
    rows, header = raw.current_wide_pairs(spark, tables_dir)
    known = {c.name: c for c in header}
    if feature_sets is None:
        aside = (*pairs_op.PAIR_KEY, column_name(label))
        feature_sets = {"six": list(FEATURES), "all": [n for n, c in known.items() if c.column not in aside]}
    unknown = sorted({n for names in (*feature_sets.values(), [label]) for n in names if n not in known})
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    sets = {name: [known[n] for n in names] for name, names in feature_sets.items()}
    used = list(dict.fromkeys(c.column for columns in sets.values() for c in columns))
    target = known[label].column
    # Stored before the filter, which would otherwise parse all columns in one expression.
    parsed = materialize(rows.select("file", "line_no", F.unix_micros("landed").alias("landed_us"), *dict.fromkeys([*used, target])))
    keyed = parsed.where(F.col(target).isin(0, 1)).dropna(subset=used)
    split, labels = balanced_split(keyed, LINE_KEY, used, target)
    return materialize(split), labels, sets


def feature_set_report(spark: SparkSession, tables_dir: str, feature_sets: dict[str, list[str]] | None = None,
                       label: str = CLASS, preset: str = "lr_2", parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """A preset's test metrics on several lists of header columns, all on one balanced split.

    By default the six usual features are compared with all columns but the pair key and the label.
    """
    split, labels, sets = wide_split(spark, tables_dir, feature_sets, label)
    reports = []
    for name, columns in sets.items():
        prepared = assembled(split, LINE_KEY, [c.column for c in columns], labels)
        try:
            report = tune_report(prepared, preset, parallelism)
        finally:
            prepared.release()
        reports.append(report.select(F.lit(name).alias("feature_set"), F.lit(len(columns)).alias("features"), "*"))
    return reduce(DataFrame.unionByName, reports)


def shuffled_scores(model, test: DataFrame, keys: tuple[str, ...], width: int) -> DataFrame:
    """``(slot, score, label)``: the test rows scored with one slot at a time dealt anew among them.

    The rows are put in a random order that depends on their keys only; each
    takes the slot's value of the next, and the last that of the first.
    """
    order = ranked(test.select(*keys, feat.as_array("features").alias("own"), "label"), F.xxhash64(F.lit("deal"), *keys), *keys, name="place")
    n = order.count()
    following = order.select((F.pmod(F.col("place") - 2, F.lit(max(n, 1))) + 1).alias("place"), F.col("own").alias("dealt"))
    slots = F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("slot")
    each = order.join(following, "place").select("own", "dealt", "label", slots)
    mixed = F.transform("own", lambda x, k: F.when(k == F.col("slot"), F.get("dealt", k)).otherwise(x))
    return model.transform(each.select("slot", "label", array_to_vector(mixed).alias("features")))


def permutation_importance(spark: SparkSession, tables_dir: str, features: list[str] | None = None, label: str = CLASS,
                           preset: str = "lr_2", parallelism: int = DEFAULT_PARALLELISM) -> DataFrame:
    """How much ROC area a tuned model loses on the test rows when one column is shuffled.

    By default the model uses all header columns but the pair key and the label.
    """
    if models.PRESETS[preset].model == "naive_bayes":
        raise ValueError("naive Bayes needs scaled inputs and cannot be judged this way")
    # All lists share the split, which the default lists fix.
    split, labels, sets = wide_split(spark, tables_dir, {"chosen": features} if features else None, label)
    columns = sets["chosen" if features else "all"]
    prepared = assembled(split, LINE_KEY, [c.column for c in columns], labels)
    try:
        tuned = models.tune(preset, prepared, parallelism)
        auc = metrics.summarize(tuned["scored"])["auc"]
        scored = shuffled_scores(tuned["model"], prepared.part("test"), LINE_KEY, len(columns))
        areas = metrics.roc_areas(scored.select("slot", models.class_one_score(tuned["preset"]).alias("score"), "label"), "slot")
    finally:
        prepared.release()
    rows = [(c.position, c.name, auc, areas.get(k), None if auc is None else auc - areas[k]) for k, c in enumerate(columns)]
    return spark.createDataFrame(rows, "position int, name string, auc double, shuffled_auc double, importance double")


def store_contact_model(prepared: models.Prepared, tuned: dict, path: str, features=FEATURE_COLUMNS) -> None:
    """Store a tuned model with the dictionaries of its text features, ready to score typed rows."""
    if tuned["preset"].model == "naive_bayes":
        raise ValueError("naive Bayes needs scaled inputs and cannot be stored this way")
    dictionaries = [
        StringIndexerModel.from_labels(values, inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep")
        for c, values in prepared.labels.items()
    ]
    columns = [f"{c}_idx" if c in prepared.labels else c for c in features]
    vectors = VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep")
    PipelineModel([*dictionaries, vectors, tuned["model"]]).save(path)


def score_pairs(pairs: DataFrame, path: str, features=FEATURE_COLUMNS) -> DataFrame:
    """Add ``probability`` and ``prediction`` of class 1 by a stored model.

    Both are null where a feature is missing or has a text that the model has not seen.
    """
    model = PipelineModel.load(path)
    usable = reduce(Column.__and__, (F.col(c).isNotNull() for c in features))
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            usable = usable & (F.col(stage.getOutputCol()) < len(stage.labels))
    scored = model.transform(pairs).withColumn("_p", F.when(usable, vector_to_array("probability")[1]))
    return scored.select(*pairs.columns, F.col("_p").alias("probability"), (F.col("_p") > 0.5).cast("int").alias("prediction"))


def scored_contacts(spark: SparkSession, tables_dir: str, preset: str = "lr_2", model_path: str | None = None) -> DataFrame:
    """The current pairs with ``probability`` and ``prediction`` of a model tuned on the narrow rows, which is stored."""
    path = model_path or scratch_path(spark, "contact-model")
    prepared = prepare_narrow(spark, tables_dir)
    try:
        store_contact_model(prepared, models.tune(preset, prepared, DEFAULT_PARALLELISM), path)
    finally:
        prepared.release()
    return score_pairs(raw.current_pairs(spark, tables_dir), path)


def predict_contacts(spark: SparkSession, tables_dir: str, preset: str = "lr_2", model_path: str | None = None) -> DataFrame:
    """Tune a model on the narrow rows, store it, and predict for every current residue pair whether it is in contact."""
    return scored_contacts(spark, tables_dir, preset, model_path).select(*pairs_op.PAIR_KEY, "probability", "prediction")


def calibrate_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted probabilities refitted to the contact shares of the labelled pairs."""
    scored = materialize(scored_contacts(spark, tables_dir).select(*pairs_op.PAIR_KEY, "class", "probability"))
    return contacts.calibrated(scored)


def contact_precision(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per chain and sequence distance, how many of the most likely pairs are real contacts."""
    scored = materialize(scored_contacts(spark, tables_dir).select(*pairs_op.PAIR_KEY, "class", "probability"))
    return contacts.top_precision(scored)


# The grid as literal rows (preset, point, model, params), for checking the expansion.
GRID_POINTS_SQL = """SELECT preset, CAST(point AS INTEGER) AS point, model, params FROM (VALUES
  ('rf_1', 1, 'random_forest', 'trees=5;depth=2'),
  ('rf_1', 2, 'random_forest', 'trees=5;depth=3'),
  ('rf_1', 3, 'random_forest', 'trees=5;depth=6'),
  ('rf_1', 4, 'random_forest', 'trees=10;depth=2'),
  ('rf_1', 5, 'random_forest', 'trees=10;depth=3'),
  ('rf_1', 6, 'random_forest', 'trees=10;depth=6'),
  ('rf_1', 7, 'random_forest', 'trees=20;depth=2'),
  ('rf_1', 8, 'random_forest', 'trees=20;depth=3'),
  ('rf_1', 9, 'random_forest', 'trees=20;depth=6'),
  ('rf_2', 1, 'random_forest', 'trees=10;depth=3'),
  ('rf_2', 2, 'random_forest', 'trees=10;depth=6'),
  ('rf_2', 3, 'random_forest', 'trees=10;depth=12'),
  ('rf_2', 4, 'random_forest', 'trees=30;depth=3'),
  ('rf_2', 5, 'random_forest', 'trees=30;depth=6'),
  ('rf_2', 6, 'random_forest', 'trees=30;depth=12'),
  ('rf_2', 7, 'random_forest', 'trees=60;depth=3'),
  ('rf_2', 8, 'random_forest', 'trees=60;depth=6'),
  ('rf_2', 9, 'random_forest', 'trees=60;depth=12'),
  ('gbt_1', 1, 'boosted_trees', 'iterations=5;depth=2'),
  ('gbt_1', 2, 'boosted_trees', 'iterations=5;depth=3'),
  ('gbt_1', 3, 'boosted_trees', 'iterations=5;depth=9'),
  ('gbt_1', 4, 'boosted_trees', 'iterations=10;depth=2'),
  ('gbt_1', 5, 'boosted_trees', 'iterations=10;depth=3'),
  ('gbt_1', 6, 'boosted_trees', 'iterations=10;depth=9'),
  ('gbt_1', 7, 'boosted_trees', 'iterations=15;depth=2'),
  ('gbt_1', 8, 'boosted_trees', 'iterations=15;depth=3'),
  ('gbt_1', 9, 'boosted_trees', 'iterations=15;depth=9'),
  ('gbt_2', 1, 'boosted_trees', 'iterations=10;depth=3'),
  ('gbt_2', 2, 'boosted_trees', 'iterations=10;depth=6'),
  ('gbt_2', 3, 'boosted_trees', 'iterations=10;depth=12'),
  ('gbt_2', 4, 'boosted_trees', 'iterations=15;depth=3'),
  ('gbt_2', 5, 'boosted_trees', 'iterations=15;depth=6'),
  ('gbt_2', 6, 'boosted_trees', 'iterations=15;depth=12'),
  ('gbt_2', 7, 'boosted_trees', 'iterations=20;depth=3'),
  ('gbt_2', 8, 'boosted_trees', 'iterations=20;depth=6'),
  ('gbt_2', 9, 'boosted_trees', 'iterations=20;depth=12'),
  ('lr_1', 1, 'logistic', 'regularization=0.1;elastic_net=0.5'),
  ('lr_1', 2, 'logistic', 'regularization=0.1;elastic_net=0.6'),
  ('lr_1', 3, 'logistic', 'regularization=0.1;elastic_net=0.8'),
  ('lr_1', 4, 'logistic', 'regularization=0.01;elastic_net=0.5'),
  ('lr_1', 5, 'logistic', 'regularization=0.01;elastic_net=0.6'),
  ('lr_1', 6, 'logistic', 'regularization=0.01;elastic_net=0.8'),
  ('lr_1', 7, 'logistic', 'regularization=0.001;elastic_net=0.5'),
  ('lr_1', 8, 'logistic', 'regularization=0.001;elastic_net=0.6'),
  ('lr_1', 9, 'logistic', 'regularization=0.001;elastic_net=0.8'),
  ('lr_2', 1, 'logistic', 'regularization=0.1;elastic_net=0.6'),
  ('lr_2', 2, 'logistic', 'regularization=0.1;elastic_net=0.7'),
  ('lr_2', 3, 'logistic', 'regularization=0.1;elastic_net=0.9'),
  ('lr_2', 4, 'logistic', 'regularization=0.01;elastic_net=0.6'),
  ('lr_2', 5, 'logistic', 'regularization=0.01;elastic_net=0.7'),
  ('lr_2', 6, 'logistic', 'regularization=0.01;elastic_net=0.9'),
  ('lr_2', 7, 'logistic', 'regularization=0.001;elastic_net=0.6'),
  ('lr_2', 8, 'logistic', 'regularization=0.001;elastic_net=0.7'),
  ('lr_2', 9, 'logistic', 'regularization=0.001;elastic_net=0.9'),
  ('mlp_1', 1, 'perceptron', 'layers=[6,3,2]'),
  ('mlp_1', 2, 'perceptron', 'layers=[6,9,3,2]'),
  ('mlp_1', 3, 'perceptron', 'layers=[6,5,2]'),
  ('nb_1', 1, 'naive_bayes', 'smoothing=0.0'),
  ('nb_1', 2, 'naive_bayes', 'smoothing=0.2'),
  ('nb_1', 3, 'naive_bayes', 'smoothing=0.4'),
  ('nb_1', 4, 'naive_bayes', 'smoothing=0.6'),
  ('nb_1', 5, 'naive_bayes', 'smoothing=0.8'),
  ('nb_1', 6, 'naive_bayes', 'smoothing=1.0')
) t(preset, point, model, params)"""
