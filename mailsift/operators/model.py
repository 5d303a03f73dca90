"""The mail classifier: label encoding, class weights, training, scoring and importances.

The fitted model has three parts: a Spark ``PipelineModel`` that weighs a
mail's terms (a SQL stage that builds the tokens and n-grams, a
``CountVectorizerModel`` over the chosen vocabulary, an ``ElementwiseProduct``
with the smoothed IDF weights and an L2 ``Normalizer``), the nodes of a random
forest trained with balanced class weights, and the categories.  Scoring is a
single ``transform`` with no shuffle.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import Broadcast, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailsift.operators.features import ngrams, vocabulary, weighting_stages
from mailsift.operators.forest import broadcast_trees, spark_model, votes
from mailsift.operators.forest import train as train_forest

MIN_TRAINING_ROWS = 5
VOCABULARY_SIZE = 5000
NUM_TREES = 300
MAX_DEPTH = 30
SEED = 42
# Bins per feature: one for 0, the others for quantiles of the positive weights.
MAX_BINS = 16
# Upper bound on distinct categories a model may learn.
MAX_CLASSES = 10_000
# Models of a validation that are trained at the same time.
FOLDS_AT_ONCE = 3


class TooFewRows(ValueError):
    """Raised when there is not enough labelled mail to train on."""


class MailClassifier:
    """A trained classifier: how terms are weighed, the nodes of its forest, and the categories in label order."""

    def __init__(self, weighting: PipelineModel, nodes: DataFrame, labels: list[str]):
        self.weighting, self.nodes, self.labels = weighting, nodes, labels
        self._trees: Broadcast | None = None

    def trees(self) -> Broadcast:
        """The forest for scoring tasks, read from its files once."""
        if self._trees is None:
            self._trees = broadcast_trees(self.nodes, len(model_vocabulary(self)), len(self.labels))
        return self._trees

    def transform(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the ``probability`` of each category (a vector) and the ``predicted_category``."""
        voted = self.weighting.transform(rows).withColumn("votes", votes(F.col("features"), self.trees()))
        return voted.select("*", array_to_vector("votes.probability").alias("probability"), F.element_at(
            F.array(*[F.lit(c) for c in self.labels]), F.col("votes.label") + 1).alias("predicted_category")).drop("votes")


def encode_labels(labeled: DataFrame) -> DataFrame:
    """Every distinct category numbered from 0 in code-point order."""
    cats = labeled.select("category").distinct()
    w = Window.orderBy("category")
    return cats.select("category", (F.row_number().over(w) - 1).cast("int").alias("label_index"))


def class_weights(labeled: DataFrame) -> DataFrame:
    """Balanced weights N / (k * n): rare categories count as much as common ones."""
    counts = labeled.groupBy("category").agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    w = Window.partitionBy()
    total = F.sum("n").over(w)
    k = F.count(F.lit(1)).over(w)
    return counts.select("category", "n", (total / (k * F.col("n"))).cast("double").alias("weight"))


def _labels(labeled: DataFrame) -> list[str]:
    rows = encode_labels(labeled).orderBy("label_index").limit(MAX_CLASSES + 1).collect()
    if len(rows) > MAX_CLASSES:
        raise ValueError(f"more than {MAX_CLASSES} categories")
    return [r["category"] for r in rows]


def train_classifier(labeled: DataFrame, vocabulary_size: int = VOCABULARY_SIZE,
                     num_trees: int = NUM_TREES, max_depth: int = MAX_DEPTH, seed: int = SEED,
                     stop_words: list[str] | None = None) -> MailClassifier:
    """Fit the classifier on ``labeled`` (thread_id, full_text, category); no holdout.

    Raises ``TooFewRows`` below five training rows.  The vocabulary
    and the class list are small by construction (bounded by the
    vocabulary size and the category count) and are read to the driver to
    build the pipeline stages; the rows themselves stay distributed.
    """
    # Tokenizing takes most of the time before the forest, so the mail is dealt to all task slots however its files are cut.
    slots = labeled.sparkSession.sparkContext.defaultParallelism
    docs = labeled.select("thread_id", "full_text", "category").repartition(slots).persist()
    try:
        n_docs = docs.count()
        if n_docs < MIN_TRAINING_ROWS:
            raise TooFewRows(f"need at least {MIN_TRAINING_ROWS} labelled emails to train, "
                             f"found {n_docs}")
        labels = _labels(docs)
        terms = vocabulary(ngrams(docs, stop_words), vocabulary_size).orderBy("rank").collect()
        if not terms:
            raise TooFewRows("the labelled emails hold no terms")
        weighting = PipelineModel(weighting_stages(terms, n_docs, stop_words))
        weights = class_weights(docs)
        weight_of = {r["category"]: r["weight"] for r in weights.collect()}
        index = F.array_position(F.array(*[F.lit(c) for c in labels]), F.col("category")) - 1
        rows = weighting.transform(docs).select(F.xxhash64("thread_id").alias("key"), index.cast("int").alias("label"), "features")
        nodes = train_forest(rows, len(terms), [weight_of[c] for c in labels], num_trees, max_depth, MAX_BINS, seed)
        return MailClassifier(weighting, nodes, labels)
    finally:
        docs.unpersist()


def model_labels(model: MailClassifier) -> list[str]:
    return list(model.labels)


def model_vocabulary(model: MailClassifier) -> list[str]:
    return list(model.weighting.stages[1].vocabulary)


def forest(model: MailClassifier) -> RandomForestClassificationModel:
    """The forest as Spark's own model."""
    return spark_model(model.nodes, len(model_vocabulary(model)), len(model.labels))


def save_model(model: MailClassifier, path: str) -> None:
    """Save all parts below ``path`` in place of the model there; the categories come last."""
    model.weighting.write().overwrite().save(f"{path}/weighting")
    model.nodes.write.mode("overwrite").parquet(f"{path}/forest")
    labels = model.nodes.sparkSession.createDataFrame([(model.labels,)], "labels ARRAY<STRING>")
    labels.coalesce(1).write.mode("overwrite").parquet(f"{path}/labels")


def load_model(path: str) -> MailClassifier:
    """The model saved at ``path``; it scores as before even if another one is saved there later."""
    spark = SparkSession.active()
    model = MailClassifier(PipelineModel.load(f"{path}/weighting"), spark.read.parquet(f"{path}/forest"),
                           list(spark.read.parquet(f"{path}/labels").first()["labels"]))
    model.trees()
    return model


def score(model: MailClassifier, rows: DataFrame) -> DataFrame:
    """Most probable category and its probability for each row (NULL text scored as '').

    Ties go to the first class in label order, which is how the forest picks
    its prediction.
    """
    out = model.transform(rows.withColumn("full_text", F.coalesce("full_text", F.lit(""))))
    return out.select(
        *[c for c in rows.columns if c != "full_text"],
        F.col("predicted_category").alias("category"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def cross_predictions(labeled: DataFrame, folds: int = 3, seed: int = SEED, **training) -> DataFrame | None:
    """Each labelled row predicted by a model that never saw it: (thread_id, actual, category, confidence).

    Rows are dealt to folds by a seeded hash of their id, so a recomputed task deals them alike.  Every fold gets its
    own model with its own vocabulary and weights, trained on the other folds; ``training`` goes to ``train_classifier``.
    None if a model would have too little to learn from.
    """
    fold = F.pmod(F.xxhash64(F.lit(seed), "thread_id"), F.lit(folds))

    def predicted(k: int) -> DataFrame:
        fitted = train_classifier(labeled.where(fold != k), seed=seed, **training)
        return score(fitted, labeled.where(fold == k).select("thread_id", "full_text", F.col("category").alias("actual")))

    # Small steps of one training leave task slots free, which the others use.
    with ThreadPool(min(folds, FOLDS_AT_ONCE)) as pool:
        try:
            parts = pool.map(inheritable_thread_target(labeled.sparkSession)(predicted), range(folds))
        except TooFewRows:
            return None
    return reduce(DataFrame.unionByName, parts)


def category_accuracy(predictions: DataFrame) -> DataFrame:
    """Per category: rows that have it, rows predicted as it, rows that are both, precision (NULL if never predicted) and recall."""
    hit = (F.col("actual") == F.col("category")).cast("bigint")
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    sides = predictions.select(F.explode(F.array(
        F.struct(F.col("actual").alias("category"), one.alias("a"), none.alias("p"), hit.alias("c")),
        F.struct("category", none.alias("a"), one.alias("p"), none.alias("c")))).alias("s")).select("s.*")
    counts = sides.groupBy("category").agg(F.sum("a").alias("actual_count"), F.sum("p").alias("predicted_count"), F.sum("c").alias("correct"))
    return counts.select("*", F.try_divide("correct", "predicted_count").alias("precision"), F.try_divide("correct", "actual_count").alias("recall"))


def feature_importances(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """(term, importance) for every vocabulary term; importances sum to 1."""
    terms = model_vocabulary(model)
    imp = forest(model).featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(terms, [float(x) for x in imp])),
                                 "term STRING, importance DOUBLE")


def top_categories(class_scores: DataFrame, k: int = 3) -> DataFrame:
    """Each row's ``k`` most probable categories, ties by category."""
    ranked = F.array_sort(F.transform("scores", lambda x: F.struct(
        (-x["probability"]).alias("neg"), x["category"].alias("category"),
        x["probability"].alias("probability"))))
    return class_scores.select("thread_id", F.posexplode(F.slice(ranked, 1, k)).alias("pos", "s")) \
        .select("thread_id", (F.col("pos") + 1).cast("int").alias("rank"),
                F.col("s.category").alias("category"), F.col("s.probability").alias("probability"))
