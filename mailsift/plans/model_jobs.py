"""Jobs of the classifier: features, training, scoring, overrides and storing predictions."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import features, merge, model, rules, selection
from mailsift.plans.rule_jobs import model_predictions
from mailsift.plans.workspace import DEFAULT_NOW, Workspace, model_dir, ts_literal
from mailsift.session import path_exists
from mailsift.sources.tables import EMAIL_COLUMNS, emails_table, read_table


def _labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.training_set(emails_table(spark, tables_dir))


def _labeled_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return features.spread(_labeled(spark, tables_dir).select("thread_id", "full_text"))


def tokenize(spark: SparkSession, tables_dir: str, stop_words: list[str] | None = None) -> DataFrame:
    """Word tokens of every stored email, stop words removed (the built-in list by default)."""
    return features.tokenize(emails_table(spark, tables_dir), stop_words)


def ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-email counts of 1- to 3-word terms."""
    return features.ngrams(features.spread(emails_table(spark, tables_dir).select("thread_id", "full_text")))


def vocabulary(spark: SparkSession, tables_dir: str, size: int = model.VOCABULARY_SIZE) -> DataFrame:
    """The classifier vocabulary: most frequent terms of the labelled mail."""
    return features.vocabulary(features.ngrams(_labeled_texts(spark, tables_dir)), size).select("term", "frequency", "rank")


def tfidf(spark: SparkSession, tables_dir: str, size: int = model.VOCABULARY_SIZE) -> DataFrame:
    """Normalised TF-IDF weights of every labelled email over the vocabulary."""
    labeled = _labeled_texts(spark, tables_dir)
    return features.tfidf(labeled, features.vocabulary(features.ngrams(labeled), size), labeled.count())


def encode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class index of every training category."""
    return model.encode_labels(_labeled(spark, tables_dir))


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balanced class weights of the training categories."""
    return model.class_weights(_labeled(spark, tables_dir))


def fit_and_save(spark: SparkSession, tables_dir: str) -> model.MailClassifier:
    """Train on the current labels and save the model in place of the one before."""
    fitted = model.train_classifier(_labeled(spark, tables_dir))
    model.save_model(fitted, model_dir(spark))
    return fitted


def saved_model(spark: SparkSession) -> model.MailClassifier | None:
    """The model that ``train_classifier`` or ``retrain_and_rescore`` saved last; None before that."""
    path = model_dir(spark)
    return model.load_model(path) if path_exists(spark, path + "/labels") else None


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the classifier; returns the classes it knows with their row counts."""
    fitted = fit_and_save(spark, tables_dir)
    labeled = _labeled(spark, tables_dir)
    known = spark.createDataFrame([(c,) for c in model.model_labels(fitted)], "category STRING")
    return (model.encode_labels(labeled).join(model.class_weights(labeled), "category")
            .join(known, "category", "left_semi").select("category", "label_index", "n"))


def validate_classifier(spark: SparkSession, tables_dir: str, folds: int = 3) -> DataFrame:
    """How well the classifier labels mail it was not trained on, per category; the saved model stays as it is.

    The predictions are kept in the run folder, for a look at the mail that was misjudged.  No rows if there is too
    little labelled mail.
    """
    predictions = model.cross_predictions(_labeled(spark, tables_dir), folds)
    if predictions is None:
        return spark.createDataFrame([], ("category STRING, actual_count BIGINT, predicted_count BIGINT, correct BIGINT, "
                                          "precision DOUBLE, recall DOUBLE"))
    return model.category_accuracy(Workspace(spark, "validate_classifier").publish("predictions", predictions))


SCORES_SCHEMA = "thread_id STRING, category STRING, confidence DOUBLE"


def score_emails(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most probable category and its probability for every email without a manual label.

    Without a saved model there are no rows.
    """
    m = saved_model(spark)
    if m is None:
        return spark.createDataFrame([], SCORES_SCHEMA)
    rows = selection.select_for_scoring(emails_table(spark, tables_dir)).select("thread_id", "full_text")
    return model.score(m, rows).select("thread_id", "category", "confidence")


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of every vocabulary term in the saved forest; no rows without one."""
    m = saved_model(spark)
    return spark.createDataFrame([], "term STRING, importance DOUBLE") if m is None else model.feature_importances(m, spark)


def probe_sender(spark: SparkSession, tables_dir: str, pattern: str = "newsdesk", n: int = 1) -> DataFrame:
    """Raw model prediction for the first stored emails of a sender, before any override; no rows without a saved model."""
    m = saved_model(spark)
    if m is None:
        return spark.createDataFrame([], "thread_id STRING, sender STRING, category STRING, confidence DOUBLE")
    e = emails_table(spark, tables_dir)
    picked = (e.where(F.lower("sender").contains(pattern.lower()))
              .select("thread_id", "sender", "full_text").orderBy("thread_id").limit(n))
    return model.score(m, picked).select("thread_id", "sender", "category", "confidence")


def top_categories(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The three most probable categories of every scored email."""
    return model.top_categories(read_table(spark, tables_dir, "class_scores"), k)


def overridden_scores(preds: DataFrame, hard_rules: DataFrame, guards: DataFrame) -> DataFrame:
    """Predictions (thread_id, sender, category, confidence) after sender rules and guards."""
    return rules.guard_categories(rules.apply_hard_rules(preds, hard_rules), guards).select(
        "thread_id", "category", "confidence")


def store_scores(emails: DataFrame, final: DataFrame, now) -> DataFrame:
    """Write final predictions into rows without a manual label."""
    unlabelled = emails.where(F.col("manual_category").isNull()).select("thread_id")
    return merge.merge_predictions(emails, final.join(unlabelled, "thread_id", "left_semi"), now)


def apply_model_scores(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Store the overridden stored class scores as machine labels; publish the snapshot."""
    emails = emails_table(spark, tables_dir)
    preds = model_predictions(read_table(spark, tables_dir, "class_scores"), emails)
    final = overridden_scores(preds, read_table(spark, tables_dir, "hard_rules"),
                              read_table(spark, tables_dir, "guards"))
    return Workspace(spark, "apply_model_scores").publish(
        "emails", store_scores(emails, final, ts_literal(now)))


def predict_into(emails: DataFrame, m: model.MailClassifier | None, hard_rules: DataFrame,
                 guards: DataFrame, now) -> DataFrame:
    """Score rows without a manual label, override, and store; no model changes nothing.

    Each row is scored where it lies and carries its other columns along, so the table is neither joined nor shuffled.
    """
    if m is None:
        return emails
    open_rows = emails.where(F.col("manual_category").isNull()).select(
        "thread_id", "sender", "full_text", F.struct(*EMAIL_COLUMNS).alias("__row"))
    scored = rules.apply_hard_rules(model.score(m, open_rows), hard_rules, keep=["__row"])
    final = rules.guard_categories(scored, guards, keep=["__row"])
    changed = ~(F.col("category").eqNullSafe(F.col("__row.ai_category")) & F.col("confidence").eqNullSafe(F.col("__row.ai_confidence")))
    new = {"ai_category": F.col("category"), "ai_confidence": F.col("confidence"),
           "updated_at": F.when(changed, now).otherwise(F.col("__row.updated_at"))}
    stored = final.select(*[new.get(c, F.col(f"__row.{c}")).alias(c) for c in EMAIL_COLUMNS])
    return emails.where(F.col("manual_category").isNotNull()).select(*EMAIL_COLUMNS).unionByName(stored)


def predict_all(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Score, override and store predictions for all mail without a manual label.

    Without a saved model the table is published unchanged.
    """
    out = predict_into(emails_table(spark, tables_dir), saved_model(spark), read_table(spark, tables_dir, "hard_rules"),
                       read_table(spark, tables_dir, "guards"), ts_literal(now))
    return Workspace(spark, "predict_all").publish("emails", out)


def retrain_and_rescore(spark: SparkSession, tables_dir: str, now: datetime = DEFAULT_NOW) -> DataFrame:
    """Retrain on current labels, save the model for all scoring jobs, and rescore everything without a manual label."""
    out = predict_into(emails_table(spark, tables_dir), fit_and_save(spark, tables_dir), read_table(spark, tables_dir, "hard_rules"),
                       read_table(spark, tables_dir, "guards"), ts_literal(now))
    return Workspace(spark, "retrain_and_rescore").publish("emails", out)
