"""Count tokens per section of a document, encoding each document once, as a whole.

Sections encoded one by one would give other tokens at their borders. Here every
token keeps the characters of the document that it covers, and these spans are
joined with the sections' spans. A token that crosses a border goes to one
section, by rule:

- ``"first"``: the section that holds its first character;
- ``"most"``: the section that holds most of its characters, the earlier of equals.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.llm.texts import read, text_slices
from linetally.llm.token_files import tokenizer_text
from linetally.llm.tokens import ENCODED_BYTES, encoder


def line_starts(text: str) -> list[int]:
    """Each line is a section and holds its own line end."""
    starts, at = [0], text.find("\n") + 1
    while 0 < at < len(text):
        starts.append(at)
        at = text.find("\n", at) + 1
    return starts


def owners(begins: np.ndarray, ends: np.ndarray, sections: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token; ``sections`` are their first characters, in order."""
    own = np.searchsorted(sections, begins, side="right") - 1
    if rule == "most":
        last = np.searchsorted(sections, np.maximum(ends - 1, begins), side="right") - 1
        for i in np.flatnonzero(last > own):
            cuts = np.concatenate(([begins[i]], sections[own[i] + 1:last[i] + 1], [ends[i]]))
            own[i] += int(np.argmax(np.diff(cuts)))
    return own


def section_tokens(docs: DataFrame, tokenizer_json: str,
                   sections: Callable[[str], list[int]] = line_starts,
                   rule: str = "first") -> DataFrame:
    """Tokens of each section of every row of ``docs`` (``doc_id``, ``text``).

    ``sections`` gives the first characters of a text's sections, in order and
    beginning with 0. Returns ``doc_id``, ``section`` (from 0), ``start`` and ``end``
    (characters, end exclusive) and ``n_tokens``; the sections of a document sum up to
    the tokens of its whole text. A null or empty text has one empty section.
    Repeated rows each give their sections.
    """
    if rule not in ("first", "most"):
        raise ValueError(f"unknown rule: {rule}")
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(shared.value)
        for part in text_slices(batches, "text", ENCODED_BYTES):
            texts = [t or "" for t in part.column("text").to_pylist()]
            ids, per_text = own.encode(part.column("text"))
            begins = own.char_starts(ids, per_text)
            ends = begins + np.maximum(own.chars(ids), 1)
            cuts = np.cumsum(per_text)[:-1]
            rows = []
            for i, (text, a, b) in enumerate(zip(texts, np.split(begins, cuts),
                                                 np.split(ends, cuts))):
                starts = np.array(sections(text), np.int64)
                counts = np.bincount(owners(a, b, starts, rule), minlength=len(starts))
                rows.append((np.full(len(starts), i), np.arange(len(starts)), starts,
                             np.append(starts[1:], len(text)), counts))
            text, *columns = (np.concatenate(c) for c in zip(*rows))
            yield pa.record_batch([part.column("doc_id").take(pa.array(text)),
                                   *(pa.array(c.astype(np.int64)) for c in columns)],
                                  names=["doc_id", "section", "start", "end", "n_tokens"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, section long, start long, end long, n_tokens long"))


def run_section_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of each line of all ``documents``."""
    return section_tokens(read(spark, base_dir, "documents"), tokenizer_text())
