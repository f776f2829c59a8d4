"""Fast tokenizing of many texts with a file of the ``tokenizers`` library.

Byte-level tokenizers cut a text at every space that a letter, digit or sign
follows, and between a letter or digit and a full stop or comma before such a space,
and treat the pieces one by one. The encoder uses this: it encodes each distinct
piece once and copies the ids for its repeats. A text with other spaces (doubled, or
before a line end) is encoded as a whole, so the ids are always those that the
tokenizer gives for the whole text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Pieces whose ids a worker keeps from one slice of texts to the next.
KEPT_PIECES = 600_000
# Bytes of text to encode at once: larger slices have fewer distinct pieces each.
ENCODED_BYTES = 4_000_000
# A space before white space of any script, or at the end.
_LOOSE_SPACE = r" (?:[\s\x0B\x1C-\x1F\x{85}\p{Z}]|\z)"
_MARKS = ".,"
_MARKED = r"[\p{L}\p{N}][.,]\z"


class _Numbers(dict):
    def __missing__(self, piece: str) -> int:
        number = self[piece] = len(self)
        return number


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all members of runs given by their starts and lengths."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def _bytes_of_letters() -> dict[str, int]:
    """The letter by which byte-level vocabularies write each byte.

    Visible Latin-1 characters stand for themselves, the other bytes, in order,
    for the characters from 256 on.
    """
    seen = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in seen]
    return {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(rest)}


class TextEncoder:
    """Encodes lists of texts without special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._numbers = _Numbers()
        self._kept = (np.zeros(0, np.int32), np.zeros(0, np.int64))  # ids, and ids per piece
        size = self._tokenizer.get_vocab_size()
        byte = _bytes_of_letters()
        words = [self._tokenizer.id_to_token(i) or "" for i in range(size)]
        bytes_of = [[byte.get(c, 0) for c in w] for w in words]
        self._after_space = np.array([b[:1] == [0x20] for b in bytes_of])
        # Characters that begin in a token, and whether it begins inside one.
        self._begun = np.array([sum(x & 0xC0 != 0x80 for x in b) for b in bytes_of], np.int64)
        self._inside = np.array([bool(b) and b[0] & 0xC0 == 0x80 for b in bytes_of])

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and ids per piece, of pieces that follow a space and hold none."""
        joined = [" " + " ".join(pieces[i:i + 100]) for i in range(0, len(pieces), 100)]
        done = self._tokenizer.encode_batch_fast(joined, add_special_tokens=False)
        ids = np.array([i for e in done for i in e.ids], np.int32)
        begins = np.flatnonzero(self._after_space[ids])
        return ids, np.diff(np.append(begins, len(ids)))

    def _numbered(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of each piece without its mark, and 1 more than the mark's place or 0."""
        found = pieces.dictionary_encode()
        distinct = found.dictionary
        marked = pc.match_substring_regex(distinct, _MARKED)
        bare = pc.if_else(marked, pc.utf8_rtrim(distinct, _MARKS), distinct)
        bare = bare.to_numpy(zero_copy_only=False)  # much faster than a list
        comma = pc.ends_with(distinct, _MARKS[1]).to_numpy(zero_copy_only=False)
        marks = marked.to_numpy(zero_copy_only=False) * (1 + comma)
        numbers = np.fromiter(map(self._numbers.__getitem__, bare), np.int64, len(bare))
        at = found.indices.to_numpy()
        return numbers[at], marks[at]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text; null counts as empty."""
        if not len(texts):
            return np.zeros(0, np.int32), np.zeros(0, np.int64)
        texts = pc.fill_null(texts, "")
        numbers, known = self._numbers, len(self._numbers)
        loose = pc.match_substring_regex(texts, _LOOSE_SPACE)
        pieces = pc.split_pattern(pc.if_else(loose, "", texts), " ")
        first = pieces.offsets.to_numpy()[:-1] - pieces.offsets[0].as_py()
        pieces = pieces.flatten()
        # First pieces, which no space precedes, and texts with loose spaces are encoded alone.
        wholes = pc.if_else(loose, texts, pieces.take(pa.array(first))).to_pylist()
        later = np.ones(len(pieces), bool)
        later[first] = False
        # For each piece its own place in the table of ids below, and that of its mark.
        places = np.zeros((len(pieces), 2), np.int64)
        places[later] = np.stack(self._numbered(pieces.filter(pa.array(later))), axis=1)
        fresh = list(islice(reversed(numbers), len(numbers) - known))[::-1]
        done = self._tokenizer.encode_batch_fast([*_MARKS, *wholes], add_special_tokens=False)
        alone = (np.array([i for e in done for i in e.ids], np.int32),
                 np.array([0, *(len(e.ids) for e in done)], np.int64))
        ids, lengths = (np.concatenate(x)
                        for x in zip(self._kept, self._encode_pieces(fresh), alone))
        places[:, 1] += len(numbers)  # where an entry without ids and those of the marks lie
        places[first, 0] = len(numbers) + 1 + len(_MARKS) + np.arange(len(texts))
        starts = np.cumsum(lengths) - lengths
        sizes = lengths[places]
        per_text = np.add.reduceat(sizes.sum(axis=1), first)

        taken = ids[ragged(starts[places].ravel(), sizes.ravel())]
        keep = max(known, min(len(numbers), KEPT_PIECES))
        for piece in fresh[keep - known:]:
            del numbers[piece]
        self._kept = (ids[:int(lengths[:keep].sum())], lengths[:keep])
        return taken, per_text

    def char_starts(self, ids: np.ndarray, per_text: np.ndarray) -> np.ndarray:
        """For the ids of some texts in a row, the character of its text at which each begins.

        An id that begins inside a character gets that character.
        """
        begun = np.cumsum(self._begun[ids]) - self._begun[ids]
        first = np.cumsum(per_text) - per_text
        base = np.append(begun, 0)[first]
        return begun - np.repeat(base, per_text) - self._inside[ids]

    def chars(self, ids: np.ndarray) -> np.ndarray:
        """How many characters each id touches."""
        return self._begun[ids] + self._inside[ids]


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder per worker process and tokenizer."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark keeps the cores busy
    return TextEncoder(tokenizer_json)
