"""Classifier laws on small made-up mail: refusal, reload, probabilities, importances."""

import tempfile
import threading

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from mailsift.operators import model

# Made-up mail for the test: three categories with distinct vocabularies.
TEXTS = {
    "Finance/Banking": ["your bank statement and balance transfer", "balance statement iban transfer now"],
    "Travel/Transportation": ["flight boarding pass and gate change", "train ticket boarding gate delay"],
    "Shopping/Orders & Receipts": ["order receipt shipped parcel", "receipt for your order parcel tracking"],
}


def _labeled(spark, copies=3):
    rows = []
    for cat, texts in TEXTS.items():
        for c in range(copies):
            for i, t in enumerate(texts):
                rows.append((f"{cat[:3]}-{c}-{i}", f"{t} {'extra' * (c % 2)}", cat))
    return spark.createDataFrame(rows, "thread_id STRING, full_text STRING, category STRING")


def test_refuses_fewer_than_five_rows(spark):
    with pytest.raises(model.TooFewRows):
        model.train_classifier(_labeled(spark).limit(4), num_trees=3)


def test_train_score_reload(spark):
    lab = _labeled(spark)
    fitted = model.train_classifier(lab, num_trees=20, max_depth=8)
    assert model.model_labels(fitted) == sorted(TEXTS)
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    model.save_model(fitted, path)
    again = model.load_model(path)
    rows = lab.select("thread_id", "full_text")
    a = sorted(map(tuple, model.score(fitted, rows).collect()))
    b = sorted(map(tuple, model.score(again, rows).collect()))
    assert a == b
    truth = {r["thread_id"]: r["category"] for r in lab.collect()}
    correct = sum(1 for tid, cat, _ in a if truth[tid] == cat)
    assert correct / len(a) > 1 / 3
    k = len(TEXTS)
    assert all(1 / k - 1e-9 <= conf <= 1 + 1e-9 for _, _, conf in a)
    upper = model.score(fitted, rows.withColumn("full_text", F.upper("full_text")))
    assert sorted(map(tuple, upper.collect())) == a
    probs = fitted.transform(rows).select(vector_to_array("probability").alias("p")).collect()
    assert all(abs(sum(r["p"]) - 1.0) < 1e-9 for r in probs)
    imp = model.feature_importances(fitted, spark).collect()
    assert all(r["importance"] >= 0 for r in imp)
    assert abs(sum(r["importance"] for r in imp) - 1.0) < 1e-9


def test_top_categories_ties(spark):
    scores = spark.createDataFrame(
        [("t", [("B", 0.4), ("A", 0.4), ("C", 0.2)]), ("u", [("A", 1.0)])],
        "thread_id STRING, scores ARRAY<STRUCT<category: STRING, probability: DOUBLE>>")
    got = [(r["thread_id"], r["rank"], r["category"]) for r in
           model.top_categories(scores, 2).orderBy("thread_id", "rank").collect()]
    assert got == [("t", 1, "A"), ("t", 2, "B"), ("u", 1, "A")]


def test_folds_are_predicted_by_models_that_never_saw_them(spark, monkeypatch):
    lab = _labeled(spark, 6)
    seen = []
    train = model.train_classifier

    def recording(rows, **options):
        fitted = train(rows, **options)
        seen.append(({r["thread_id"] for r in rows.collect()}, set(model.model_vocabulary(fitted))))
        return fitted

    # One word per mail that no other mail holds.
    lab = lab.withColumn("full_text", F.concat_ws(" ", "full_text", F.concat(F.lit("only"), F.translate("thread_id", "-/ &", "____"))))
    monkeypatch.setattr(model, "train_classifier", recording)
    got = model.cross_predictions(lab, 3, num_trees=10, max_depth=5).collect()
    everyone = {r["thread_id"] for r in lab.collect()}
    assert sorted(r["thread_id"] for r in got) == sorted(everyone)
    held_out = [everyone - trained for trained, _ in seen]
    assert sum(map(len, held_out)) == len(everyone) and set().union(*held_out) == everyone
    for out, (_, vocabulary) in zip(held_out, seen, strict=True):
        own = {"only" + t.translate(str.maketrans("-/ &", "____")).lower() for t in out}
        assert own and not own & vocabulary
    assert sum(r["actual"] == r["category"] for r in got) / len(got) > 0.8


def test_too_little_mail_is_not_validated(spark):
    assert model.cross_predictions(_labeled(spark).limit(6), 3, num_trees=2) is None


def test_accuracy_per_category(spark):
    rows = spark.createDataFrame([("1", "A", "A"), ("2", "A", "B"), ("3", "B", "B"), ("4", "", "A"), ("5", "A", "A")],
                                 "thread_id STRING, actual STRING, category STRING")
    got = {r["category"]: tuple(r)[1:] for r in model.category_accuracy(rows).collect()}
    assert got == {"A": (3, 3, 2, 2 / 3, 2 / 3), "B": (1, 2, 1, 0.5, 1.0), "": (1, 0, 0, None, 0.0)}


def test_folds_are_trained_at_the_same_time(spark, monkeypatch):
    together = threading.Barrier(3)

    def waiting(rows, **options):
        together.wait(20)
        raise model.TooFewRows

    monkeypatch.setattr(model, "train_classifier", waiting)
    assert model.cross_predictions(_labeled(spark), 3) is None
