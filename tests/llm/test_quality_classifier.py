from __future__ import annotations

import numpy as np

from batchgate.llm import quality_classifier as Q
from datasets import data_dir


def test_held_out_accuracy(spark):
    folder = data_dir("sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    rows = Q.quality_report(spark, folder).where("held_out").join(labels.where("quality is not null"), "doc_id").toPandas()
    good, bad = rows[rows.quality == 1], rows[rows.quality == 0]
    ranks = rows["score"].rank()
    area = (ranks[good.index].sum() - len(good) * (len(good) + 1) / 2) / (len(good) * len(bad))
    print(area, (good.predicted == 1).mean(), (bad.predicted == 0).mean())
    assert area > 0.97
    assert (good.predicted == 1).mean() > 0.98
    assert (bad.predicted == 0).mean() > 0.85


def test_isotonic_is_the_closest_rising_function():
    rnd = np.random.RandomState(2)
    values = rnd.uniform(size=12)
    labels = (rnd.uniform(size=12) < values).astype(float)
    points, levels = Q.isotonic(values, labels)
    assert (np.diff(points) > 0).all() and (np.diff(levels) > 0).all()
    # closed form: the level at i is the largest, over starts up to i, of the smallest mean up to an end from i on
    sorted_labels = labels[np.argsort(values)]
    fitted = [max(min(sorted_labels[a : b + 1].mean() for b in range(i, 12)) for a in range(i + 1)) for i in range(12)]
    assert np.allclose(np.unique(np.round(fitted, 9)), np.round(levels, 9))


def test_statistics_do_not_depend_on_neighbours():
    """Made-up texts, odd ones included."""
    texts = [b"", None, b"one\ntwo\ntwo\n", b"A A A!!", "Été à 5 h.".encode(), b"x " * 3_000_000, b"\n\n"]
    together = Q.statistics(texts)
    assert together.shape == (7, Q.N_STATISTICS) and np.isfinite(together).all()
    assert np.allclose(together, np.vstack([Q.statistics([t]) for t in texts]))
    assert together[3, 1] == 3 / 8 and np.isclose(together[2, 15], 3 / 4)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, "Some text.", 3.0), (1, None, 1.0), (None, "", 2.0)], "doc_id long, text string, quality_score double")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0), (7, 0)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        model = Q.fit(Q.training_rows(docs, known))
        rows = Q.score(docs, model).collect()
        assert len(rows) == 3 and all(0 <= r.quality_score <= 1 for r in rows)
    assert {r.quality_score for r in rows} == {0.5}
    assert Q.score(docs.limit(0), model).count() == 0
