"""Find secrets in texts with a trigram index in front of regular expressions.

From each rule's pattern a Boolean query over trigrams (three bytes, A-Z lower-cased)
is derived that every match satisfies. A task indexes its texts block by block:
for each trigram of any query, the texts that contain it. Intersecting and
uniting these lists gives a rule's candidates, and only they are searched with
the pattern. A rule whose pattern has no mandatory trigram searches all texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.texts import as_bytes, read, text_slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` is shorter than ``at_least`` are dropped."""

    kind: str
    pattern: str
    at_least: int = 0
    group: int = 0


# In order of precedence for spans that begin at the same character.
RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                   r"([A-Za-z0-9+/_.=-]+)", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    Rule("private_key", r"-----BEGIN (?:[A-Z0-9]+ )*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment_key", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
BASE_KINDS = ("assign", "access", "hex")
# Strings that a part of a pattern may stand for before it counts as open.
_MOST_STRINGS = 64

# A query is a trigram, ("all", queries), ("any", queries), or None for no condition.
Query = bytes | tuple | None


def _all(queries: Iterable[Query]) -> Query:
    found = list(dict.fromkeys(q for q in queries if q is not None))
    return ("all", tuple(found)) if found else None


def _any(queries: Iterable[Query]) -> Query:
    found = list(dict.fromkeys(queries))
    return None if None in found else ("any", tuple(found))


def _strings(items: Iterable[tuple]) -> set[str] | None:
    """All strings that a sequence of parsed items can match, if they are few."""
    found = {""}
    for op, arg in items:
        own: set[str] | None = None
        if op is ops.LITERAL:
            own = {chr(arg)}
        elif op is ops.AT:
            own = {""}
        elif op is ops.IN and all(o is ops.LITERAL for o, _ in arg):
            own = {chr(a) for _, a in arg}
        elif op is ops.SUBPATTERN:
            own = _strings(arg[-1])
        elif op is ops.BRANCH:
            parts = [_strings(x) for x in arg[1]]
            own = None if None in parts else set().union(*parts)
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[1] == 1:
            own = _strings(arg[2])
            own = own if own is None or arg[0] else own | {""}
        if own is None or len(own) * len(found) > _MOST_STRINGS:
            return None
        found = {a + b for a in found for b in own}
    return found


def _of_strings(strings: set[str]) -> Query:
    texts = [s.encode().lower() for s in strings]
    return _any(_all(t[i:i + 3] for i in range(len(t) - 2)) for t in texts)


def _of_items(items: Iterable[tuple]) -> Query:
    queries: list[Query] = []
    run: set[str] = {""}
    for item in items:
        own = _strings([item])
        if own is not None and len(own) * len(run) <= _MOST_STRINGS:
            run = {a + b for a in run for b in own}
            continue
        queries.append(_of_strings(run))
        run = own if own is not None else {""}
        op, arg = item
        if own is not None:
            continue
        if op is ops.SUBPATTERN:
            queries.append(_of_items(arg[-1]))
        elif op is ops.BRANCH:
            queries.append(_any(_of_items(x) for x in arg[1]))
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT) and arg[0] > 0:
            queries.append(_of_items(arg[2]))
    return _all([*queries, _of_strings(run)])


def trigram_query(pattern: str) -> Query:
    """A condition on a text's trigrams that holds wherever ``pattern`` matches."""
    return _of_items(_parser.parse(pattern, re.ASCII))


def trigrams_of(query: Query) -> set[bytes]:
    if query is None:
        return set()
    return {query} if isinstance(query, bytes) else set().union(*map(trigrams_of, query[1]))


_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32


class Scanner:
    """Searches lists of texts for all rules."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
        self._trigrams = sorted(set().union(*(trigrams_of(q) for _, _, q in self.rules)))
        self._number = np.zeros(1 << 24, np.uint8 if len(self._trigrams) < 256 else np.uint32)
        for i, t in enumerate(self._trigrams):
            self._number[int.from_bytes(t, "big")] = i + 1

    def _postings(self, texts: list[bytes]) -> dict[bytes, np.ndarray]:
        """For each trigram, which of the texts contain it."""
        data = _LOWER[np.frombuffer(b"\0\0".join(texts) + b"\0\0", np.uint8)]
        number = self._number[data[:-2] << 16 | data[1:-1] << 8 | data[2:]]
        at = np.flatnonzero(number)
        ends = np.cumsum([len(t) + 2 for t in texts])
        found = np.zeros((len(self._trigrams) + 1, len(texts)), bool)
        found[number[at], np.searchsorted(ends, at, side="right")] = True
        return dict(zip(self._trigrams, found[1:]))

    def _candidates(self, query: Query, postings: dict[bytes, np.ndarray], n: int) -> np.ndarray:
        if query is None:
            return np.ones(n, bool)
        if isinstance(query, bytes):
            return postings[query]
        parts = [self._candidates(q, postings, n) for q in query[1]]
        return (np.logical_and if query[0] == "all" else np.logical_or).reduce(parts)

    def scan(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """For each text: start, number of the rule, and end of each secret, in order."""
        postings = self._postings(texts)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        decoded: dict[int, str] = {}
        for number, (rule, pattern, query) in enumerate(self.rules):
            for i in np.flatnonzero(self._candidates(query, postings, len(texts))).tolist():
                text = decoded.get(i)
                if text is None:
                    text = decoded[i] = texts[i].decode()
                for m in pattern.finditer(text):
                    start, end = m.span(rule.group)
                    if end - start >= rule.at_least:
                        found[i].append((m.start(), number, m.end()))
        return [sorted(f) for f in found]


def secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
            base_kinds: tuple[str, ...] = BASE_KINDS) -> DataFrame:
    """The secrets of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``; ``n_<kind>`` for each base kind; ``base_sha256``, a hash of
    the base kinds' spans; and ``spans``, all of them as ``kind:start:end`` joined by
    commas, in characters, end exclusive. Matches of one kind do not overlap. A null
    or empty text has none: counts 0, empty ``spans``. Repeated rows each get theirs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for part in text_slices(batches, "text"):
            found = scanner.scan(as_bytes(part.column("text")))
            named = [[(rules[r].kind, f"{rules[r].kind}:{a}:{b}") for a, r, b in f] for f in found]
            counts = [pa.array([sum(k == kind for k, _ in f) for f in named], pa.int64())
                      for kind in base_kinds]
            base = [hashlib.sha256(",".join(s for k, s in f if k in base_kinds).encode())
                    .hexdigest() for f in named]
            yield pa.record_batch(
                [part.column("doc_id"), *counts, pa.array(base, pa.string()),
                 pa.array([",".join(s for _, s in f) for f in named], pa.string())],
                names=["doc_id", *(f"n_{k}" for k in base_kinds), "base_sha256", "spans"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, ", ".join(["doc_id long", *(f"n_{k} long" for k in base_kinds),
                                        "base_sha256 string", "spans string"])))


def run_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in all ``documents``."""
    return secrets(read(spark, base_dir, "documents"))
