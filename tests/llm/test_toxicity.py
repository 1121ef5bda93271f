"""The toxicity model ranks documents that it has not seen."""

import random

import numpy as np

from amity.llm import queries, toxicity
from amity.llm.toxicity import features, fit_positive_unlabelled, fit_toxicity, toxicity_score
from tests.conftest import tables_dir


def made_up_texts(rng, count, toxic):
    """Texts of invented words; toxic ones hold some of ten marker words."""
    words, markers = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}x" for i in range(600)], [f"bad{chr(97 + i)}" for i in range(10)]
    return [" ".join(rng.choices(words, k=rng.choice([20, 200, 600])) + rng.sample(markers, 3) * toxic) for _ in range(count)]


def test_learns_from_positive_and_unlabelled_text():
    rng = random.Random(1)
    positive = [features(t) for t in made_up_texts(rng, 150, True)]
    unlabelled = [features(t) for t in made_up_texts(rng, 850, False) + made_up_texts(rng, 150, True)]
    model = fit_positive_unlabelled(positive, unlabelled, prior=0.15)
    assert np.mean([model.score(features(t)) >= 0.7 for t in made_up_texts(rng, 100, True)]) > 0.95
    assert np.mean([model.score(features(t)) >= 0.7 for t in made_up_texts(rng, 300, False)]) < 0.02


def test_no_examples_and_odd_texts(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "x"), (2, "word " * 60_000)], "doc_id long, text string")
    for rows in ([], [(1, None), (2, 0)], [(2, 1), (2, 1), (9, 1)]):
        model = fit_toxicity(docs, spark.createDataFrame(rows, "doc_id long, toxic int"))
        scores = [r.s for r in docs.select(toxicity_score(model)("text").alias("s")).collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def test_labels_that_only_confirm_toxic_texts(spark):
    rng = random.Random(4)
    texts = made_up_texts(rng, 300, True) + made_up_texts(rng, 1700, False)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = fit_toxicity(docs, spark.createDataFrame([(i, 1) for i in range(150)], "doc_id long, toxic int"))
    scores = np.array([model.score(features(t)) for t in texts])
    assert (scores[150:300] >= 0.7).mean() > 0.9 and (scores[300:] >= 0.7).mean() < 0.02


def test_held_out_accuracy(spark):
    path = tables_dir("sf0.1")
    toxic = {r.doc_id: r.toxic for r in spark.read.parquet(f"{path}/labels.parquet").collect()}
    rows = [r for r in queries.scored_toxicity(spark, path).collect() if r.held_out and r.doc_id in toxic]
    hits = sum(r.predicted and toxic[r.doc_id] for r in rows)
    assert hits / sum(r.predicted for r in rows) > 0.9
    assert hits / sum(toxic[r.doc_id] for r in rows) > 0.8


def test_words_are_remembered_for_one_task_only(spark):
    from pyspark.sql import functions as F
    kept = F.udf(lambda _: sum(len(v) for k, v in vars(toxicity).items() if isinstance(v, dict) and not k.startswith("__")), "long")
    docs = spark.range(1).selectExpr("'some made up words' as text").coalesce(1)
    model = toxicity.ToxicityModel(np.empty(0, np.int32), np.empty(0), 0.0)
    assert [r[0] for r in docs.select(toxicity_score(model)("text")).collect()] == [0.5]
    assert [r[0] for r in docs.select(kept("text")).collect()] == [0]
