"""The binomial tail behind the quality thresholds, against the plain sum of its terms."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from linetally.llm.quality import binomial_tail


def plain_tail(k: int, n: int, rate: float) -> float:
    def log_term(i: int) -> float:
        return (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
                + i * math.log(rate) + (n - i) * math.log1p(-rate))
    return math.fsum(math.exp(log_term(i)) for i in range(k + 1))


def test_tail_equals_the_sum_of_its_terms(spark):
    """The largest case stands for a million labels."""
    cases = [(0, 1), (0, 50), (1, 60), (3, 400), (999, 21_000), (1000, 21_000), (1001, 21_000), (1040, 21_000),
             (49_999, 1_000_000), (49_500, 1_000_000), (49_000, 1_000_000), (40_000, 1_000_000)]
    df = spark.createDataFrame(cases + [(3, 60), (50, 1000)], "k long, n long")
    got = {(r["k"], r["n"]): r["p"] for r in
           df.select("k", "n", binomial_tail(F.col("k"), F.col("n"), 0.05).alias("p")).collect()}
    assert got.pop((3, 60)) == got.pop((50, 1000)) == 1.0
    for (k, n), p in got.items():
        assert p == pytest.approx(plain_tail(k, n, 0.05), rel=1e-6, abs=1e-300), (k, n)
