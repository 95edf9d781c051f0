"""Gender estimation from given names with a Spark ML random forest.

Gender inferred from a name is an estimate for aggregates only: a name does
not establish a person's gender, and errors differ between naming
traditions. Listed names take their label exactly; the model only scores
names the label list lacks, each distinct name once, and a prediction is
used only when it is confident. Everything else stays unknown ('U') and the
source of each value is kept beside it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from participa.functions.text import first_name, normalize_text
from participa.session import written

# Model input: tagged endings, beginnings and length of the first name.
FEATURE_SQL = (
    "SELECT *, array("
    "concat('s1=', right(first_name, 1)), concat('s2=', right(first_name, 2)), concat('s3=', right(first_name, 3)), "
    "concat('p1=', left(first_name, 1)), concat('p2=', left(first_name, 2)), "
    "concat('n=', CAST(length(first_name) AS STRING))) AS name_tokens FROM __THIS__"
)


def label_names(name_labels: DataFrame, purity: float = 0.9) -> DataFrame:
    """One label per given name from gender counts.

    Names pass through the first-name rule, so spellings that differ in case,
    accents or padding merge, and repeated rows are summed. The label is F
    when the female fraction reaches `purity`, M when the male fraction
    does, and U (ambiguous) otherwise.
    """
    names = name_labels.select(first_name("first_name").alias("first_name"), normalize_text("gender").alias("gender"), "n").where(
        F.col("first_name").isNotNull()
    )
    totals = names.groupBy("first_name").agg(
        F.sum("n").cast("bigint").alias("n_total"),
        F.sum(F.when(F.col("gender") == "F", F.col("n")).otherwise(F.lit(0))).cast("bigint").alias("n_female"),
    )
    female = F.try_divide(F.col("n_female"), F.col("n_total"))
    male = F.try_divide(F.col("n_total") - F.col("n_female"), F.col("n_total"))
    label = F.when(female >= purity, F.lit("F")).when(male >= purity, F.lit("M")).otherwise(F.lit("U"))
    return totals.select("first_name", "n_total", "n_female", female.cast("double").alias("female_fraction"), label.alias("label"))


def author_first_names(authors: DataFrame, labeled: DataFrame) -> DataFrame:
    """Distinct first names of author rows, how many rows carry each, and whether the label list has it."""
    counts = authors.select(first_name("author_name").alias("first_name")).where(F.col("first_name").isNotNull()).groupBy("first_name").count()
    listed = labeled.select("first_name", F.lit(True).alias("_listed"))
    return counts.join(listed, "first_name", "left").select(
        "first_name", F.col("count").cast("bigint").alias("n_rows"), F.coalesce("_listed", F.lit(False)).alias("listed")
    )


def name_features(names: DataFrame) -> DataFrame:
    """Endings, beginnings and length of each distinct name; a part longer than the name is the whole name."""
    n = F.col("first_name")
    return names.select("first_name").where(n.isNotNull()).distinct().select(
        "first_name",
        F.right(n, F.lit(1)).alias("s1"),
        F.right(n, F.lit(2)).alias("s2"),
        F.right(n, F.lit(3)).alias("s3"),
        F.left(n, F.lit(1)).alias("p1"),
        F.left(n, F.lit(2)).alias("p2"),
        F.length(n).alias("n_letters"),
    )


def name_bucket(col) -> F.Column:
    """A number 0-99 that depends on the name alone (from its MD5 digest)."""
    return F.pmod(F.conv(F.substring(F.md5(col), 1, 8), 16, 10).cast("bigint"), F.lit(100))


def split_names(labeled: DataFrame, test_percent: int = 20) -> DataFrame:
    """Train/test split of the F and M names by a hash of the name.

    The split is a function of the name alone: it does not change with
    partitioning, row order or reruns, and no name is on both sides.
    """
    return labeled.where(F.col("label").isin("F", "M")).select(
        "first_name",
        "label",
        F.when(name_bucket(F.col("first_name")) < test_percent, F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def _training_rows(train: DataFrame, partitions: int, *columns: str) -> DataFrame:
    """Names with label 1 for F, in a fixed partitioning and order, so that equal input gives an equal model."""
    label = F.when(F.col("label") == "F", 1.0).otherwise(0.0)
    return train.select("first_name", label.alias("label"), *columns).repartition(partitions, "first_name").sortWithinPartitions("first_name")


def _name_stages(classifier: Estimator) -> list:
    """Features from `first_name` and a classifier, so that a saved model scores any table of names."""
    return [SQLTransformer(statement=FEATURE_SQL), CountVectorizer(inputCol="name_tokens", outputCol="features", binary=True), classifier]


def _forest(num_trees: int, max_depth: int, seed: int) -> RandomForestClassifier:
    return RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=num_trees, maxDepth=max_depth, seed=seed)


def train_gender_model(train: DataFrame, num_trees: int = 50, max_depth: int = 10, seed: int = 42, partitions: int = 8) -> PipelineModel:
    """Fit the name model on train names (label 1 means F)."""
    return Pipeline(stages=_name_stages(_forest(num_trees, max_depth, seed))).fit(_training_rows(train, partitions))


def candidate_classifiers(seed: int = 42) -> dict[str, Estimator]:
    """The classifiers to choose from, by kind and settings."""
    return {
        "random forest, 20 trees of depth 6": _forest(20, 6, seed),
        "random forest, 50 trees of depth 10": _forest(50, 10, seed),
        "logistic regression, L2 penalty 0.01": LogisticRegression(regParam=0.01),
        "logistic regression, L2 penalty 0.1": LogisticRegression(regParam=0.1),
    }


def compare_gender_models(
    names: DataFrame, candidates: Mapping[str, Estimator] | None = None, folds: int = 5, partitions: int = 8
) -> tuple[DataFrame, PipelineModel]:
    """Cross-validate classifiers on the train names of a split and choose the one with the greatest mean AUC.

    A name's fold depends on the name alone. Returns a row per candidate, with the AUC on the test names after
    learning from all train names, and the chosen model. Test names play no part in the choice.
    """
    candidates = dict(sorted((candidates or candidate_classifiers()).items()))
    fold = F.pmod(F.xxhash64("first_name"), F.lit(folds)).cast("int")
    train = _training_rows(names.where("split = 'train'").withColumn("fold", fold), partitions, "fold").cache()
    test = _training_rows(names.where("split = 'test'"), partitions)
    pipeline, auc = Pipeline(stages=[]), BinaryClassificationEvaluator(numBins=0)
    settings = [{pipeline.stages: _name_stages(c)} for c in candidates.values()]
    search = CrossValidator(estimator=pipeline, estimatorParamMaps=settings, evaluator=auc, numFolds=folds, foldCol="fold", parallelism=4)
    means = search.fit(train).avgMetrics
    models = [pipeline.fit(train, s) for s in settings]
    best = max(range(len(means)), key=lambda i: (means[i], -i))
    rows = [(name, float(means[i]), float(auc.evaluate(models[i].transform(test))), i == best) for i, name in enumerate(candidates)]
    train.unpersist()
    return names.sparkSession.createDataFrame(rows, "model string, mean_auc double, test_auc double, chosen boolean"), models[best]


def score_names(model: PipelineModel, names: DataFrame) -> DataFrame:
    """p_female for each row of `names` (one column first_name); scoring stays in the JVM."""
    scored = model.transform(names.select("first_name"))
    return scored.select("first_name", vector_to_array("probability")[1].alias("p_female"))


def predict_gender(names: DataFrame, model: PipelineModel, threshold: float = 0.7) -> DataFrame:
    """Score each distinct name once: F when p_female >= threshold, M when <= 1 - threshold, else U.

    The scores are written, because Spark moves later filters on them below the grouping of names, where the
    model would score every author row.
    """
    tasks = names.sparkSession.sparkContext.defaultParallelism
    scored = written(score_names(model, names.select("first_name").distinct().repartition(tasks, "first_name")), "name-scores")
    p = F.col("p_female")
    predicted = F.when(p >= threshold, F.lit("F")).when(p <= round(1 - threshold, 12), F.lit("M")).otherwise(F.lit("U"))
    return scored.select("first_name", "p_female", predicted.alias("predicted"))


def _confusion(scored: DataFrame) -> DataFrame:
    return scored.select(
        F.col("label"),
        F.when(F.col("p_female") >= 0.5, F.lit("F")).otherwise(F.lit("M")).alias("predicted"),
        F.col("p_female"),
    )


def evaluate_predictions(scored: DataFrame) -> DataFrame:
    """Confusion counts and precision, recall and F1 per class over scored test names.

    `scored` has first_name, label (F or M) and p_female; a name is predicted
    F when p_female >= 0.5. Each ratio is NULL when its denominator is 0.
    All counts come from one pass of conditional aggregates.
    """
    rows = _confusion(scored)
    label, predicted = F.col("label"), F.col("predicted")
    counts = []
    for cls in ("F", "M"):
        counts += [
            F.count_if((predicted == cls) & (label == cls)).alias(f"tp_{cls}"),
            F.count_if((predicted == cls) & (label != cls)).alias(f"fp_{cls}"),
            F.count_if((predicted != cls) & (label == cls)).alias(f"fn_{cls}"),
        ]
    wide = rows.agg(*counts)
    per_class = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(cls).alias("class"), F.col(f"tp_{cls}").alias("tp"), F.col(f"fp_{cls}").alias("fp"), F.col(f"fn_{cls}").alias("fn"))
                    for cls in ("F", "M")
                ]
            )
        ).alias("c")
    ).select("c.*")
    precision = F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).cast("double")
    recall = F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).cast("double")
    f1 = F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return (
        per_class.select("class", F.col("tp").cast("bigint"), F.col("fp").cast("bigint"), F.col("fn").cast("bigint"), precision.alias("precision"), recall.alias("recall"))
        .withColumn("f1", f1.cast("double"))
        .select("class", "tp", "fp", "fn", "precision", "recall", "f1")
    )


def model_quality(scored: DataFrame) -> DataFrame:
    """Held-out accuracy, majority-class share and ROC AUC, each test name weighted once.

    Scored names are first reduced to score groups: per distinct p_female the
    positives (F) and negatives (M). AUC adds, per group, its positives times
    the negatives scored strictly lower plus half of its own negatives, so
    ties count one half. The window runs over distinct scores only.
    """
    groups = scored.groupBy("p_female").agg(
        F.count_if(F.col("label") == "F").alias("pos"),
        F.count_if(F.col("label") == "M").alias("neg"),
    )
    below = Window.orderBy("p_female").rowsBetween(Window.unboundedPreceding, -1)
    ranked = groups.withColumn("neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    high = F.col("p_female") >= 0.5
    n = F.sum(F.col("pos") + F.col("neg"))
    metrics = ranked.agg(
        F.try_divide(F.sum(F.when(high, F.col("pos")).otherwise(F.col("neg"))), n).cast("double").alias("accuracy"),
        F.try_divide(F.greatest(F.sum("pos"), F.sum("neg")), n).cast("double").alias("majority_share"),
        F.try_divide(F.sum(F.col("pos") * F.col("neg_below") + 0.5 * F.col("pos") * F.col("neg")), F.sum("pos") * F.sum("neg"))
        .cast("double")
        .alias("auc"),
    )
    return metrics.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("accuracy", "majority_share", "auc")])
        ).alias("m")
    ).select("m.metric", "m.value")


def name_genders(labeled: DataFrame, predictions: DataFrame) -> DataFrame:
    """Gender and its source for every name that has one: the label, else a confident prediction."""
    labels = labeled.select("first_name", F.col("label").alias("_label"))
    preds = predictions.where(F.col("predicted").isin("F", "M")).select("first_name", F.col("predicted").alias("_predicted"))
    both = labels.join(preds, "first_name", "full")
    return both.select(
        "first_name",
        F.coalesce("_label", "_predicted").alias("gender"),
        F.when(F.col("_label").isNotNull(), F.lit("label")).otherwise(F.lit("model")).alias("gender_source"),
    )


def assign_author_gender(authors: DataFrame, genders: DataFrame) -> DataFrame:
    """Every author row with first_name, gender and gender_source ('label', 'model' or 'none').

    `genders` comes from `name_genders`; rows whose name has neither a label
    nor a confident prediction, or no usable first name, get U and 'none'.
    The row count equals that of `authors`.
    """
    named = authors.withColumn("first_name", first_name("author_name"))
    joined = named.join(genders, "first_name", "left")
    return joined.select(
        *authors.columns,
        "first_name",
        F.coalesce("gender", F.lit("U")).alias("gender"),
        F.coalesce("gender_source", F.lit("none")).alias("gender_source"),
    )
