from __future__ import annotations

import random

from pyspark.sql import functions as F

from batchgate.llm import toxicity
from datasets import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    report = toxicity.toxicity_report(spark, folder)
    both = report.where("held_out").join(labels, "doc_id")
    n = {(r.toxic, r.predicted): r["count"] for r in both.groupBy("toxic", "predicted").count().collect()}
    caught, false = n.get((1, 1), 0), n.get((0, 1), 0)
    print(n)
    assert caught >= 0.9 * (caught + n.get((1, 0), 0))
    assert false <= 0.01 * (false + n.get((0, 0), 0))


def test_mentions_of_groups_do_not_count(spark):
    """Labelled texts made up for the test: insults come with one group's name more often than not."""
    rnd = random.Random(1)
    rows = []
    for i in range(600):
        words = [rnd.choice(["house", "river", "window", "garden", "market"]) for _ in range(8)]
        toxic = i % 2
        words += (["moron"] if toxic and rnd.random() < 0.8 else []) + (["muslims"] if rnd.random() < (0.8 if toxic else 0.05) else [])
        rows.append((" ".join(words), toxic))
    labelled = spark.createDataFrame([*rows, (None, 1), ("x", None)], "text string, toxic int")
    neutral = spark.createDataFrame([(1, "the Muslims met in the garden", 0.5), (2, None, 0.1), (None, "", 0.2)], "doc_id long, text string, toxicity double")
    plain, fair = (
        toxicity.score(neutral, *toxicity.fit(labelled, fairness)).where("doc_id = 1").first().toxicity for fairness in (0.0, 50.0)
    )
    assert fair < plain and fair < 0.7
    assert toxicity.score(neutral, *toxicity.fit(labelled.limit(0))).where(F.col("toxicity") < 0.01).count() == 3


def test_short_words_count(spark):
    """Labelled texts made up for the test: the insult has three letters."""
    rnd = random.Random(2)
    rows = []
    for i in range(400):
        words = [rnd.choice(["the", "big", "river", "window", "garden"]) for _ in range(8)]
        rows.append((" ".join([*words, "Oaf!" if i % 2 else "oak."]), i % 2))
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    texts = spark.createDataFrame([(1, "oaf"), (2, "the big oaf, the river"), (3, "the big oak"), (4, "")], "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score(texts, *model).collect()}
    assert min(scores[1], scores[2]) > 0.5 > scores[3]
    assert min(scores[1], scores[2]) > scores[4]
