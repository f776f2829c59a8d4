"""The quality classifier: accuracy on held-out rows, its trees and its statistics."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from linetally.llm import boosted_trees
from linetally.llm.quality_classifier import STATISTICS, quality_scores, statistics

from conftest import sf_dir

SCHEMA = "doc_id long, text string, lang string, quality int, statistics string"


def test_held_out_labels_are_predicted(spark):
    docs, labels = (spark.read.parquet(f"{sf_dir('sf0.1')}/{t}.parquet") for t in ("documents", "labels"))
    found = quality_scores(docs, labels).join(labels, "doc_id").where("held_out").toPandas()
    assert len(found) > 1000 and (found["predicted"] == found["quality"]).mean() > 0.98
    assert all(zlib.crc32(str(i).encode()) % 3 == 1 for i in found["doc_id"])
    assert ((found["score"] >= 0.5) == found["predicted"]).all()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choice(["one", "two", "more"]) + ("###" if i % 2 else "") for _ in range(40)), "en", 1, "x")
            for i in range(60)]
    rows += [rows[0], (100, None, None, None, None), (101, "", None, None, None), (None, "a b", None, None, None),
             (102, "w " * 60_000, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_labels_that_are_held_out_change_no_score(spark, docs):
    labels = [(i, 1 - i % 2) for i in range(60)]
    wrong = [(i, 1 - q if zlib.crc32(str(i).encode()) % 3 == 1 else q) for i, q in labels]
    odd = [(3, None), (5, 7), (None, 1), (7, 0), (7, 0)]
    one, other = (sorted(map(repr, quality_scores(docs, spark.createDataFrame(rows, "doc_id long, quality int"))
                             .collect())) for rows in (labels, wrong + odd))
    assert one == other and len(one) == docs.count()
    assert all((("predicted=1" in r) == (i % 2 == 0)) for i in range(60) for r in one if f"doc_id={i}," in r)


def test_without_labels_or_documents(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality_scores(docs, none).collect()} == {0.5}
    assert quality_scores(docs.limit(0), none).count() == 0


def test_trees_learn_a_rule_of_two_columns():
    x = np.random.default_rng(0).random((4000, 5)).astype(np.float32)
    y = ((x[:, 1] > 0.5) ^ (x[:, 3] > 0.3)).astype(float)
    model = boosted_trees.fit(x[:3000], y[:3000])
    assert ((model.scores(x[3000:]) > 0.5) == y[3000:]).mean() > 0.97
    assert boosted_trees.fit(x, np.ones(4000)).scores(x).min() > 0.99


def test_statistics_of_a_text():
    text = "The cat. The cat.\nThe cat. The cat.\n\nno no NO 12"
    got = dict(zip(STATISTICS, statistics([b"", text.encode(), b"x y"])[1].tolist()))
    assert got["distinct_words"] == pytest.approx(6 / 12 - 1 / 12)
    assert got["words_repeated_at_once"] == pytest.approx(1 / 12)
    assert got["distinct_lines"] == pytest.approx(2 / 3)
    assert got["digits"] == pytest.approx(2 / len(text))
    assert got["line_ends"] == pytest.approx(3 / len(text))
    assert got["log_lines"] == pytest.approx(np.log(4))
    assert not statistics([b"", b" \n"]).any()
