"""Canonical, length-limited Huffman codes over numpy arrays of ids."""

from __future__ import annotations

import numpy as np

# No code is longer, so that a decoder needs one table of 2**20 entries at most.
MAX_BITS = 20


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """The best code length of each symbol with a positive count; none is over ``max_bits``.

    Package-merge: in each of ``max_bits`` rounds the pairs of the last round's
    list join the single symbols. Lists are sorted, so the chosen items of a
    round are its first ones, and so are the symbols among them.
    """
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols do not fit codes of {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    rounds, pairs = [], single[:0]
    for _ in range(max_bits):
        merged = np.concatenate((single, pairs))
        order = np.argsort(merged, kind="stable")
        rounds.append(order < len(single))
        merged = merged[order][:len(merged) // 2 * 2]
        pairs = merged[::2] + merged[1::2]
    chosen = 2 * (len(used) - 1)
    for is_single in reversed(rounds):
        singles = int(is_single[:chosen].sum())
        lengths[used[:singles]] += 1
        chosen = 2 * (chosen - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length, then symbol."""
    codes = np.zeros(len(lengths), np.uint64)
    code = 0
    for bits in range(1, int(lengths.max(initial=0)) + 1):
        members = np.flatnonzero(lengths == bits)
        codes[members] = np.arange(code, code + len(members), dtype=np.uint64)
        code = (code + len(members)) << 1
    return codes


# Bits of a decoding table's entry that hold a code's length; the others hold its symbol.
_LENGTH_BITS = MAX_BITS.bit_length()


def decoding_table(lengths: np.ndarray) -> tuple[np.ndarray, int]:
    """Symbol and length for every value of the next ``bits`` bits, in one number, and ``bits``."""
    bits = max(1, int(lengths.max(initial=0)))
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    spans = 1 << (bits - lengths[used])
    entries = np.ones(1 << bits, np.uint32)
    entries[:spans.sum()] = np.repeat(used << _LENGTH_BITS | lengths[used], spans)
    return entries, bits


def pack(ids: np.ndarray, codes: np.ndarray, lengths: np.ndarray,
         every: int) -> tuple[bytes, np.ndarray]:
    """The codes of ``ids`` as bytes, and the bit at which each ``every``-th id begins."""
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    begins = ends - sizes
    total = int(ends[-1]) if len(ids) else 0
    words = np.zeros((total >> 5) + 3, np.uint64)
    if len(ids):
        # A code lies in two neighbouring 32-bit words; no two codes share a bit.
        value = codes[ids] << (64 - sizes - (begins & 31)).astype(np.uint64)
        word = begins >> 5
        first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        words[word[first]] += np.add.reduceat(value >> np.uint64(32), first)
        words[word[first] + 1] += np.add.reduceat(value & np.uint64(0xFFFFFFFF), first)
    return words.astype(">u4").tobytes()[:(total + 7) >> 3], begins[::every].astype(np.int64)


def unpack(data: bytes, n: int, checkpoints: np.ndarray, every: int,
           table: tuple[np.ndarray, int]) -> np.ndarray:
    """Decode ``n`` ids, all stretches between checkpoints at once."""
    entries, bits = table
    length = np.uint32((1 << _LENGTH_BITS) - 1)
    raw = np.frombuffer(data + bytes(8), np.uint8).astype(np.uint32)
    window = raw[:-3] << 24 | raw[1:-2] << 16 | raw[2:-1] << 8 | raw[3:]  # 32 bits from each byte
    at = checkpoints.astype(np.int64)
    out = np.zeros((every, len(at)), np.uint32)
    for i in range(min(every, n)):
        if i == n - (len(at) - 1) * every:  # the last stretch is shorter
            at = at[:-1]
        value = window.take(at >> 3)
        value <<= (at & 7).astype(np.uint32)
        value >>= np.uint32(32 - bits)
        found = entries.take(value)
        out[i, :len(at)] = found
        at = at + (found & length)
    return (out.T.reshape(-1)[:n] >> np.uint32(_LENGTH_BITS)).astype(np.int32)
