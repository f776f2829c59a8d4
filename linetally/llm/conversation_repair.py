"""Find a conversation's structural faults and the cheapest edits that mend them.

A sound conversation has an optional system turn and then pairs of a user's and an
assistant's turn. Each row is kept, given another role, or deleted, and empty turns can
be inserted. Blank and repeated rows must go. The cheapest edits are found by
iterative-deepening A*: a depth-first search in the ASCII order of the edits' letters
(D, I, K, R) under a rising bound on the cost, with a table of states that failed, so
the first path it accepts is the answer. What comes later is only known to a row through
the last role kept, so a long conversation is searched in short runs from its end, each
for all roles that can precede it.

Conversations of up to ``PIECE_ROWS`` rows are handled whole. Longer ones are cut into
pieces of that size, which tasks search alone for every role before and after them; the
pieces' costs then tell which of these searches count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import count, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linetally.llm.texts import text_slices
from linetally.operators.rank import global_rank
from linetally.session import checkpoint_dir, scratch_path

PIECE_ROWS = 1_000
# Rows searched at once: enough for nearly every conversation.
RUN_ROWS = 24

# Characters of results handed on at once.
BATCH_SIZE = 1_000_000

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
_SPACES = " \t\n\v\f\r"
_NEVER = 1 << 60

# What the roles kept so far end in: nothing, a system, a user or an assistant turn.
_NONE, _SYSTEM, _USER, _ASSISTANT = range(4)
# The turn that a changed or inserted row must be, and what a kept one may be.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = ({"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER})
_ROLES = (None, "system", "user", "assistant")
# Cost and edits that complete a conversation after its last row.
_END = ((0, ""), (2 * INSERT, "II"), (INSERT, "I"), (0, ""))

# A row as the search sees it: its role's initial, or None if it must go, and what it
# costs to keep.
Row = tuple[str | None, int]
# A cost, and the letters of its edits.
Found = tuple[int, str]


def _search(rows: list[Row], state: int, after: Sequence[Found]) -> Found:
    """The cheapest edits from ``state`` on; ``after`` has those that follow ``rows``."""
    # A user's or assistant's turn can always be inserted.
    ends = {state, _USER, _ASSISTANT}
    if state == _NONE and any(initial == "s" for initial, _ in rows):
        ends.add(_SYSTEM)
    least = [min(after[end][0] for end in ends)]  # a lower bound on the cost from each row on
    if least[0] >= _NEVER:
        return _NEVER, ""
    for initial, extra in reversed(rows):
        least.append(least[-1] + (DELETE if initial is None else min(extra, DELETE)))
    least.reverse()
    failed: dict[tuple[int, int], int] = {}

    def walk(at: int, state: int, left: int) -> str | None:
        if at == len(rows):
            return after[state][1] if after[state][0] <= left else None
        if failed.get((at, state), -1) >= left:
            return None
        initial, extra = rows[at]
        follows = _NEXT[state]
        edits = [("D", DELETE, at + 1, state), ("I", INSERT, at, follows)]
        if initial in _KEPT[state]:
            edits.append(("K", extra, at + 1, _KEPT[state][initial]))
        if initial is not None:
            edits.append(("R", REROLE + extra, at + 1, follows))
        for letter, cost, to, then in edits:
            if cost + least[to] <= left:
                rest = walk(to, then, left - cost)
                if rest is not None:
                    return letter + rest
        failed[at, state] = left
        return None

    for bound in count(least[0]):
        found = walk(0, state, bound)
        if found is not None:
            return bound, found


def cheapest_edits(rows: list[Row], after: Sequence[Found] = _END,
                   run_rows: int = RUN_ROWS) -> list[Found]:
    """For each state before ``rows``: the least cost and its edits, ASCII-least among equals."""
    best = list(after)
    for start in reversed(range(0, len(rows), run_rows)):
        best = [_search(rows[start:start + run_rows], state, best) for state in range(4)]
    return best


def _examined(role: str, text: str, repeated: bool) -> tuple[str, Row]:
    """A row's first fault, and the row as the search sees it."""
    content = text.strip(_SPACES)
    if not content or repeated:
        return "duplicate" if content else "blank", (None, 0)
    if content[-1] not in ".!?":
        return "truncated", (role[:1], TRUNCATED)
    return "", (role[:1], 0)


def _mended(rows: list[tuple[str, str]], edits: str, state: int) -> list[dict[str, str]]:
    """The turns that ``edits`` make of ``rows`` (role and text)."""
    turns, left = [], iter(rows)
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(left)
        if edit == "D":
            continue
        state = _KEPT[state][role[:1]] if edit == "K" else _NEXT[state]
        turns.append({"role": role if edit == "K" else _ROLES[state], "text": text})
    return turns


def _illegal(roles: Iterable[tuple[str | None, str]]) -> int:
    """How many of these neighbouring roles may not follow each other."""
    return sum(a is not None and a[:1] + b[:1] not in ("su", "ua", "au") for a, b in roles)


def _rows(batch: pa.RecordBatch) -> Iterator[dict]:
    """The rows of a batch; numbers and texts go through numpy, which is much faster."""
    columns = [c.to_pylist() if pa.types.is_nested(c.type) or (c.null_count and not pa.types.is_string(c.type))
               else c.to_numpy(zero_copy_only=False).tolist() for c in batch.columns]
    return (dict(zip(batch.schema.names, values)) for values in zip(*columns))


def _groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[list[dict]]:
    """Neighbouring rows with equal ``keys``, also across batches."""
    rows = (row for part in text_slices(batches, "text") for row in _rows(part))
    return (list(group) for _, group in groupby(rows, itemgetter(*keys)))


def _batched(rows: Iterable[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as batches, each ended by the row with which ``size`` adds up to ``BATCH_SIZE``."""
    held, total = [], 0

    def batch() -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    for row in rows:
        held.append(row)
        total += size(row)
        if total >= BATCH_SIZE:
            yield batch()
            held, total = [], 0
    if held:
        yield batch()


_PIECE = ("conv_id long, piece long, gaps long, blank long, duplicate long, truncated long, "
          "illegal long, cost long, audit string, turns array<struct<role: string, text: string>>")


_PIECE_SCHEMA = pa.schema([
    *((name, pa.int64()) for name in ("conv_id", "piece", "gaps", "blank", "duplicate", "truncated",
                                      "illegal", "cost")),
    ("audit", pa.string()),
    ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])


def _piece(rows: list[dict], piece: int, gaps: int, faults: list[str], illegal: int, cost: int,
           edits: str, state: int = _NONE) -> tuple:
    kinds = [faults.count(kind) for kind in ("blank", "duplicate", "truncated")]
    turns = _mended([(r["role"], r["text"]) for r in rows], edits, state)
    return rows[0]["conv_id"], piece, gaps, *kinds, illegal, cost, edits, turns


def _pieces(rows: Iterable[tuple]) -> Iterator[pa.RecordBatch]:
    return _batched(rows, _PIECE_SCHEMA, lambda row: sum(len(t["text"]) for t in row[-1]) + 100)


def _repair_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _pieces(map(_repaired_whole, _groups(batches, "conv_id")))


def _repaired_whole(rows: list[dict]) -> tuple:
    seen, faults, searched = set(), [], []
    for r in rows:
        fault, row = _examined(r["role"], r["text"], (r["role"], r["text"]) in seen)
        seen.add((r["role"], r["text"]))
        faults.append(fault)
        searched.append(row)
    turns = {r["turn"] for r in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    roles = [r["role"] for r in rows]
    return _piece(rows, 0, gaps, faults, _illegal(pairwise(roles)),
                  *cheapest_edits(searched)[_NONE])


def _search_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A piece's cheapest edits for every state before and after it."""
    for rows in _groups(batches, "conv_id", "piece"):
        searched = [_examined(r["role"], r["text"], r["repeated"])[1] for r in rows]
        found = [cheapest_edits(searched, [(0 if s == end else _NEVER, "") for s in range(4)])
                 for end in range(4)]
        yield pa.record_batch(
            [pa.array([rows[0]["conv_id"]], pa.int64()), pa.array([rows[0]["piece"]], pa.int64()),
             pa.array([[f[s][0] for s in range(4) for f in found]], pa.list_(pa.int64())),
             pa.array([[f[s][1] for s in range(4) for f in found]], pa.list_(pa.string()))],
            names=["conv_id", "piece", "costs", "edits"])


def _backward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the last piece to the first: the state to end in, for every state before a piece."""
    conv_id = after = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            if after is None or row["conv_id"] != conv_id:
                conv_id, after = row["conv_id"], _END
            last = after is _END
            best = []
            for s in range(4):
                total, edits, end = min((row["costs"][4 * s + e] + after[e][0],
                                         row["edits"][4 * s + e], e) for e in range(4))
                best.append((total, edits + (_END[end][1] if last else ""), end))
            out.append({"conv_id": conv_id, "piece": row["piece"], "totals": [b[0] for b in best],
                        "edits": [b[1] for b in best], "ends": [b[2] for b in best]})
            after = [(total, "") for total, _, _ in best]
        yield pa.RecordBatch.from_pylist(out, _CHOICES)


def _forward(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the first piece on: the edits that count. The first piece has the whole cost."""
    conv_id = state = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            first = state is None or row["conv_id"] != conv_id
            if first:
                conv_id, state = row["conv_id"], _NONE
            out.append({"conv_id": conv_id, "piece": row["piece"], "state": state,
                        "cost": row["totals"][state] if first else 0, "edits": row["edits"][state]})
            state = row["ends"][state]
        yield pa.RecordBatch.from_pylist(out, _CHOSEN)


_CHOICES = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("totals", pa.list_(pa.int64())),
                      ("edits", pa.list_(pa.string())), ("ends", pa.list_(pa.int64()))])
_CHOSEN = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("state", pa.int64()),
                     ("cost", pa.int64()), ("edits", pa.string())])


def _repair_piece(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def repaired(rows: list[dict]) -> tuple:
        first = rows[0]
        faults = [_examined(r["role"], r["text"], r["repeated"])[0] for r in rows]
        return _piece(rows, first["piece"], first["gaps"], faults,
                      _illegal((r["before"], r["role"]) for r in rows), first["cost"], first["edits"],
                      first["state"])

    return _pieces(map(repaired, _groups(batches, "conv_id", "piece")))


def _repair_long(rows: DataFrame, piece_rows: int) -> DataFrame:
    """Pieces of conversations that may be of any length, in order."""
    spark = rows.sparkSession
    path = scratch_path(spark, "long-conversations")
    global_rank(rows, _order(), "place").write.parquet(path)
    placed = spark.read.parquet(path)
    first = placed.groupBy("conv_id", "role", F.md5("text")).agg(F.min("place").alias("place"))
    before = placed.select((F.col("place") + 1).alias("place"), F.col("conv_id").alias("same"),
                           F.col("role").alias("before"))
    path = scratch_path(spark, "conversation-pieces")
    (placed.join(first.select("place", F.lit(False).alias("repeated")), "place", "left")
     .join(before, "place", "left")
     .withColumn("before", F.when(F.col("same").eqNullSafe(F.col("conv_id")), F.col("before")))
     .select("conv_id", F.floor(F.col("place") / piece_rows).alias("piece"), "place", "turn", "role",
             "text", F.coalesce("repeated", F.lit(True)).alias("repeated"), "before")
     .write.parquet(path))
    pieces = spark.read.parquet(path)

    searched = (pieces.drop("turn", "before").repartition("conv_id", "piece")
                .sortWithinPartitions("conv_id", "piece", "place")
                .mapInArrow(_search_piece, "conv_id long, piece long, costs array<long>, edits array<string>"))
    chosen = (searched.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("piece"))
              .mapInArrow(_backward, "conv_id long, piece long, totals array<long>, "
                                     "edits array<string>, ends array<long>")
              .repartition("conv_id").sortWithinPartitions("conv_id", "piece")
              .mapInArrow(_forward, "conv_id long, piece long, state long, cost long, edits string"))
    spans = pieces.groupBy("conv_id").agg(
        F.min("piece").alias("piece"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"))
    return (pieces.join(chosen.join(spans, ["conv_id", "piece"], "left").fillna(0, ["gaps"]),
                        ["conv_id", "piece"]).repartition("conv_id", "piece")
            .sortWithinPartitions("conv_id", "piece", "place").mapInArrow(_repair_piece, _PIECE))


def _order() -> list:
    """By turn, nulls first. Turns that share a number are told apart by role and text."""
    return ["conv_id", "turn", "role", F.left("text", F.lit(64)), F.md5("text")]


def _repaired(rows: DataFrame, piece_rows: int) -> list[DataFrame]:
    """Pieces, those of a conversation in order within a partition: of short ones, then of long."""
    rows = (rows.where(F.col("conv_id").isNotNull())
            .select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                    *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text"))))
    checkpoint_dir(rows.sparkSession)
    long = (rows.groupBy("conv_id").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > piece_rows).select("conv_id").checkpoint())
    some = not long.isEmpty()
    short = rows.join(long, "conv_id", "left_anti") if some else rows
    whole = short.repartition("conv_id").sortWithinPartitions(*_order()).mapInArrow(_repair_whole, _PIECE)
    if not some:
        return [whole]
    pieces = _repair_long(rows.join(long, "conv_id", "left_semi"), piece_rows)
    return [whole, pieces.repartition("conv_id").sortWithinPartitions("conv_id", "piece")]


def repaired_conversations(rows: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """The repaired turns of each conversation, with its faults and edits.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation of more than
    ``piece_rows`` rows comes in several rows, in the order of ``piece``, whose numbers add
    up: ``gaps`` (turn numbers missing in between), ``blank``, ``duplicate`` and
    ``truncated`` (each row's first fault), ``illegal`` (neighbouring roles that may not
    follow each other) and ``cost``. ``audit`` has a letter for each edit and ``turns`` the
    result.

    A null role or text counts as one space, so such a text is blank. Null turns come
    first and leave no gaps. Repeated rows are duplicates. Rows without a ``conv_id``
    belong to no conversation and are left out; an empty table gives no rows.
    """
    first, *more = _repaired(rows, piece_rows)
    return first.union(more[0]) if more else first


def _report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batched(_summed(row for batch in batches for row in _rows(batch)), _REPORT_SCHEMA,
                    lambda row: len(row[-2]) + 100)


def _summed(rows: Iterable[dict]) -> Iterator[tuple]:
    for conv_id, pieces in groupby(rows, itemgetter("conv_id")):
        numbers, audit, digest, join = [0] * 6, [], hashlib.sha256(), ""
        for piece in pieces:
            numbers = [a + piece[c] for a, c in zip(numbers, _NUMBERS)]
            audit.append(piece["audit"])
            for turn in piece["turns"]:
                digest.update(f"{join}{turn['role']}:{turn['text']}".encode())
                join = "\n"
        yield conv_id, *numbers, "".join(audit), digest.hexdigest()


_NUMBERS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
_REPORT_SCHEMA = pa.schema([*((name, pa.int64()) for name in ("conv_id", *_NUMBERS)), ("audit", pa.string()),
                            ("repaired_sha256", pa.string())])


def repair_report(rows: DataFrame, conversations: DataFrame, piece_rows: int = PIECE_ROWS) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: its faults, edits and result.

    Columns are those of ``repaired_conversations``, with all pieces joined, and the
    SHA-256 of the repaired ``role:text`` lines. A conversation without rows has no faults
    and an empty result.
    """
    fields = ", ".join(["conv_id long", *(f"{c} long" for c in _NUMBERS), "audit string",
                        "repaired_sha256 string"])
    first, *more = [part.mapInArrow(_report, fields) for part in _repaired(rows, piece_rows)]
    found = first.union(more[0]) if more else first
    wanted = (conversations.select(F.col("conv_id").cast("long")).where(F.col("conv_id").isNotNull())
              .distinct())
    return (wanted.join(found, "conv_id", "left").fillna(0, list(_NUMBERS))
            .fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}))
