"""Short benchmark passages and missing labels, on texts made up for these tests."""

import random

import numpy as np
import pytest

from eventide.llm import decontaminate, quality


def fewest_edits(passage, text):
    """Edits that turn the passage into some part of the text."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(passage, 1):
        new = [i]
        for j, d in enumerate(text, 1):
            new.append(min(row[j - 1] + (c != d), row[j] + 1, new[-1] + 1))
        row = new
    return min(row)


def test_short_passages_are_found_at_their_full_budget(spark):
    rng = random.Random(3)
    items, docs = [], []
    for length in range(8, 41):
        passage = "".join(rng.choices("abcdefgh", k=length))
        items.append((length, passage))
        for edits in range(length // 10 + 2):
            part = list(passage)
            for at in rng.sample(range(length), edits):
                part[at] = rng.choice(["", "x", part[at] + "y"])
            docs.append((len(docs), "q" * rng.randrange(30) + " " + "".join(part) + " " + "z" * rng.randrange(20)))
    found = decontaminate.contaminated(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    expected = {(d, i, e) for d, text in docs for i, p in items if (e := fewest_edits(p, text)) <= len(p) // 10}
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found.collect()} == expected and len(expected) > 60


def test_tiny_passages_are_found_as_whole_words(spark):
    docs = spark.createDataFrame([(1, "say  YES now"), (2, "yesterday"), (3, "yes"), (4, None), (5, ""), (6, "a 42")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "yes"), (2, "42"), (3, ""), (4, None)], "item_id long, text string")
    found = decontaminate.contaminated(docs, items)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 4, 7, 0), (3, 1, 0, 3, 0), (6, 2, 2, 4, 0)]
    assert decontaminate.drop_contaminated(docs, items).count() == 6


@pytest.mark.parametrize("labels, score", [([], 0.5), ([1, 1, 1], 0.8), ([0, 0], 0.25), ([None], 0.5)])
def test_scores_without_both_labels_are_constant(spark, labels, score):
    values = [0.5] * len(quality.STATISTICS)
    rows = spark.createDataFrame([(values, y) for y in labels], "statistics array<double>, label int")
    trees = quality.fit(rows)
    scored = spark.createDataFrame([(values,), (None,)], "statistics array<double>")
    assert [r[0] for r in scored.select(quality.score(trees, scored)).collect()] == pytest.approx([score] * 2)
    assert scored.limit(0).select(quality.score(trees, scored)).count() == 0


def test_flat_trees_equal_the_fitted_model(spark):
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.functions import array_to_vector, vector_to_array

    rng = np.random.default_rng(4)
    table = rng.random((300, len(quality.STATISTICS)))
    labels = (table[:, 0] + table[:, 1] * table[:, 2] > 0.8).astype(int)
    rows = spark.createDataFrame([(t.tolist(), int(y)) for t, y in zip(table, labels)], "statistics array<double>, label int")
    rows = rows.withColumn("features", array_to_vector("statistics"))
    model = GBTClassifier(maxIter=5, maxDepth=3, seed=1).fit(rows)
    own = quality.score(quality.flatten(model), rows)
    for r in model.transform(rows).select(own.alias("own"), vector_to_array("probability")[1].alias("theirs")).collect():
        assert r["own"] == pytest.approx(r["theirs"])
