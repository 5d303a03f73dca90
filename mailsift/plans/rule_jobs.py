"""Jobs that apply rule lists and mine new ones from the labelled mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailsift.operators import labeling, mining, rules, selection
from mailsift.plans.workspace import Workspace
from mailsift.sources.tables import emails_table, read_table


def model_predictions(class_scores: DataFrame, emails: DataFrame) -> DataFrame:
    """Top class of every scores row, with the stored sender (thread_id, sender, category, confidence)."""
    top = class_scores.select("thread_id", rules.top_score(F.col("scores")).alias("t"))
    return top.join(emails.select("thread_id", "sender"), "thread_id", "left").select(
        "thread_id", "sender", F.col("t.category").alias("category"),
        F.col("t.probability").alias("confidence"))


def overridden_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    preds = model_predictions(read_table(spark, tables_dir, "class_scores"),
                              emails_table(spark, tables_dir))
    return rules.apply_hard_rules(preds, read_table(spark, tables_dir, "hard_rules"))


def apply_hard_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model predictions with sender rules applied."""
    return overridden_predictions(spark, tables_dir).select(
        "thread_id", "category", "confidence", "rule_fired")


def guard_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions after sender rules and person guards."""
    guarded = rules.guard_categories(overridden_predictions(spark, tables_dir),
                                     read_table(spark, tables_dir, "guards"))
    return guarded.select("thread_id", "category", "confidence")


def classify_by_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-free categories from the hand-kept ordered rule list."""
    return rules.classify_by_rules(emails_table(spark, tables_dir),
                                   read_table(spark, tables_dir, "filter_rules"))


def rule_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each rule of the hand-kept list would do to the stored mail."""
    return rules.rule_coverage(emails_table(spark, tables_dir), read_table(spark, tables_dir, "filter_rules"))


def compare_labelers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the labelling model, the classifier and the rule list agree with the categories people assigned.

    One row per source and assigned category.  Rules search only the mail that a person filed.
    """
    filed = emails_table(spark, tables_dir).where(F.col("manual_category").isNotNull())
    judged = {
        "labeler": labeling.accepted_predictions(read_table(spark, tables_dir, "label_replies")),
        "classifier": guard_categories(spark, tables_dir),
        "rules": rules.classify_by_rules(filed, read_table(spark, tables_dir, "filter_rules")),
    }
    parts = [filed.select("thread_id", "manual_category").join(given.select("thread_id", "category"), "thread_id", "left")
             .groupBy("manual_category").agg(F.count("*").alias("mails"), F.count("category").alias("judged"),
                                             F.count_if(F.col("category") == F.col("manual_category")).alias("agreed"))
             .select(F.lit(source).alias("source"), "*") for source, given in judged.items()]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selection.training_set(emails_table(spark, tables_dir))


def sender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled mail per category and exact sender."""
    return mining.sender_counts(_labeled(spark, tables_dir))


def sender_purity(spark: SparkSession, tables_dir: str, min_count: int = 3,
                  min_share: float = 0.8) -> DataFrame:
    """Senders whose labelled mail falls almost entirely in one category."""
    return mining.sender_purity(sender_counts(spark, tables_dir), min_count, min_share)


def top_senders(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most frequent pure senders per category."""
    return mining.top_senders(sender_purity(spark, tables_dir), k)


def top_features(spark: SparkSession, tables_dir: str, k: int = 500) -> DataFrame:
    """The most important model terms."""
    return mining.top_features(read_table(spark, tables_dir, "term_weights"), k)


def term_hits(spark: SparkSession, tables_dir: str, k: int = 500) -> DataFrame:
    """Labelled emails containing each candidate term."""
    terms = mining.candidate_terms(top_features(spark, tables_dir, k))
    return mining.term_hits(_labeled(spark, tables_dir), terms).select("thread_id", "category", "term")


def keyword_dominance(spark: SparkSession, tables_dir: str, min_docs: int = 6,
                      ratio: float = 3, k: int = 500) -> DataFrame:
    """Candidate terms far more frequent in one category than in all others."""
    return mining.keyword_dominance(term_hits(spark, tables_dir, k), min_docs, ratio)


def top_keywords(spark: SparkSession, tables_dir: str, k: int = 30) -> DataFrame:
    """Each category's leading dominant terms."""
    return mining.top_keywords(keyword_dominance(spark, tables_dir), top_features(spark, tables_dir), k)


def mined_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mining.distill_rules(top_senders(spark, tables_dir), top_keywords(spark, tables_dir))


def distill_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ordered sender-then-keyword rule list; written as the run's rule table."""
    return Workspace(spark, "distill_rules").publish("rules", mined_rules(spark, tables_dir))


def mined_rule_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categorise all stored mail with the rules mined from it."""
    ws = Workspace(spark, "mined_rule_classifier")
    rule_table = ws.publish("rules", mined_rules(spark, tables_dir))
    classified = rules.classify_by_rules(emails_table(spark, tables_dir), rule_table)
    return ws.publish("classified", classified)
