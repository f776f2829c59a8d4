"""The source divergence audit against a plain version that compares all terms."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from linetally.llm.divergence import Comparison, Forest, divergence, shares

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SCHEMA = "doc_id long, text string, lang string, source string, term string, n int"


def expected(rows, min_documents, top):
    seen, in_docs, out = defaultdict(Counter), defaultdict(Counter), []
    for _, text, lang, source, *_ in rows:
        terms = [t.translate(LOWER) for t in TERM.findall(text or "")]
        seen[lang or "", source or ""].update(terms)
        in_docs[lang or ""].update(set(terms))
    for lang in {lang for lang, _ in seen}:
        kept = [t for t, n in in_docs[lang].items() if n >= min_documents]
        counts = {s: [n[t] for t in kept] for (own, s), n in seen.items() if own == lang}
        counts[None] = [sum(c) for c in zip(*counts.values())]
        share = {s: [1 + 10**9 * (n + 2) // (sum(c) + 2 * len(kept)) for n in c] for s, c in counts.items()}

        def apart(a, b):
            return [(p - q) ** 2 // (p + q) for p, q in zip(share[a], share[b])]

        for s in counts.keys() - {None}:
            pairs = [(-sum(apart(s, o)), o.encode()) for o in counts if o not in (s, None)]
            terms = [(-f, t.encode()) for f, t, n, p, q in zip(apart(s, None), kept, counts[s], share[s],
                                                              share[None]) if n and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(found)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    words = ["The", "the", "été", "日本", "x-ray", "B", "a1b", "~", "Ünï", *(f"w{chr(97 + i)}" for i in range(24))]
    out = [(i, " ".join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(60))),
            rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "é", "", None]), "x", 1) for i in range(150)]
    return [*out, out[0], (200, None, "fr", "only", "", 0), (201, "... 12", "fr", "other", None, None),
            (202, "rare " * 20_000, "en", "long", None, None), (None, "the the", "en", "a", None, None)]


@pytest.mark.parametrize("chunk_terms, block_groups", [(1 << 14, 32), (4, 2), (1, 1)])
def test_divergence_equals_a_plain_version(spark, rows, chunk_terms, block_groups):
    """However the trees and the sources are cut."""
    df = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = divergence(df, 5, 4, chunk_terms=chunk_terms, block_groups=block_groups)
    assert sorted(map(tuple, got.collect())) == expected(rows, 5, 4)


def test_no_documents(spark):
    assert divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shares_are_exact_for_large_counts():
    counts = np.array([0, 1, 10**9, 7 * 10**12, 9 * 10**13])
    total, terms = 98 * 10**12, 12_345_678
    assert shares(counts, total, terms).tolist() == [
        1 + 10**9 * (n + 2) // (total + 2 * terms) for n in counts.tolist()]


def test_equal_runs_are_one_node_and_priced_once():
    counts = np.tile([3, 0, 0, 1], (2, 256))
    counts[1, 0] = 9
    forest = Forest(counts)
    assert [len(level) for level in forest.levels[1:4]] == [3, 2, 2]
    met = Comparison(forest, 0, 1, counts.sum(axis=1), 1024)
    assert max(len(p) for p in met.prices) <= 4
