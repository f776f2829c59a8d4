"""Token ids of a corpus as compressed binary files, and their reader.

``write_token_files`` makes a folder with two Parquet tables:

- ``codebook``: ``id`` and ``bits``, the length of each id's canonical Huffman
  code. The lengths follow from the ids' counts over the whole corpus.
- ``blocks``: runs of whole documents that can be decoded on their own. ``shard``
  and ``block`` order them; ``before`` counts the ids of earlier blocks of the
  shard; ``doc_ids`` and ``doc_tokens`` list the documents and their ids;
  ``payload`` holds the codes, first bit first, and ``checkpoints`` the bit at
  which every 128th id begins.

Documents are in ascending order of their id, and an end id follows each one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linetally.llm.huffman import canonical_codes, code_lengths, decoding_table, pack, unpack
from linetally.llm.texts import read, text_slices
from linetally.llm.tokens import ENCODED_BYTES, encoder
from linetally.session import scratch_path

# Ids in a block, about: a block ends with the document that reaches this number.
BLOCK_TOKENS = 131_072
CHECKPOINT_TOKENS = 128
END_ID = 0
TOKENIZER_FILE = "byte_bpe_50k.json"


def tokenizer_text(folder: str | None = None, name: str = TOKENIZER_FILE) -> str:
    """The tokenizer file's content; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.array([values], pa.list_(kind))


_HEAD = "shard int, block int, before long, doc_ids array<long>, doc_tokens array<int>"


def _id_blocks(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Blocks of plain ids, their lower and upper 16 bits apart; upper ones that are all 0 are null.

    Each task ends with a row that has only ``used``, the ids that it met, and ``uses``, how often.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    fields = f"{_HEAD}, low binary, high binary, used array<long>, uses array<long>"
    names = [f.split()[0] for f in fields.split(", ")]
    longs = pa.list_(pa.int64())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        shard, block, before, size = TaskContext.get().partitionId(), 0, 0, 0
        held: list[tuple[np.ndarray, pa.Array, np.ndarray]] = []  # ids, documents and their ids' number
        seen = np.zeros(0, np.int64)

        def flush() -> pa.RecordBatch:
            ids = np.concatenate([x for x, _, _ in held]).astype("<u4")
            docs = pa.concat_arrays([x for _, x, _ in held])
            return pa.record_batch(
                [pa.array([shard], pa.int32()), pa.array([block], pa.int32()),
                 pa.array([before], pa.int64()), pa.ListArray.from_arrays([0, len(docs)], docs),
                 _lists(np.concatenate([x for _, _, x in held]), pa.int32()),
                 pa.array([ids.astype("<u2").tobytes()]),
                 pa.array([(ids >> np.uint32(16)).astype("<u2").tobytes() if ids.max() >> 16 else None],
                          pa.binary()),
                 pa.array([None], longs), pa.array([None], longs)], names=names)

        for part in text_slices(batches, "text", ENCODED_BYTES):
            ids, counts = encode(part.column("text"))
            ids = np.insert(ids, np.cumsum(counts), end_id)
            cuts = np.cumsum(counts + 1)
            new = np.bincount(ids, minlength=len(seen))
            new[:len(seen)] += seen
            seen, doc, start = new, 0, 0
            while doc < len(cuts):
                # The block ends with the document that reaches its size.
                stop = min(int(np.searchsorted(cuts, start + BLOCK_TOKENS - size)) + 1, len(cuts))
                held.append((ids[start:cuts[stop - 1]], part.column("doc_id")[doc:stop],
                             counts[doc:stop] + 1))
                size += int(cuts[stop - 1]) - start
                doc, start = stop, int(cuts[stop - 1])
                if size >= BLOCK_TOKENS:
                    yield flush()
                    block, before, held, size = block + 1, before + size, [], 0
        if held:
            yield flush()
        used = np.flatnonzero(seen)
        yield pa.record_batch([*(pa.array([None], kind) for kind in (
            pa.int32(), pa.int32(), pa.int64(), longs, pa.list_(pa.int32()), pa.binary(), pa.binary())),
            _lists(used, pa.int64()), _lists(seen[used], pa.int64())], names=names)

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, fields))


def _ids(low: pa.Scalar, high: pa.Scalar) -> np.ndarray:
    ids = np.frombuffer(low.as_buffer(), "<u2").astype(np.int64)
    return ids | np.frombuffer(high.as_buffer(), "<u2").astype(np.int64) << 16 if high.is_valid else ids


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str,
                      end_id: int = END_ID) -> None:
    """Encode every text of ``docs`` (``doc_id``, ``text``) and write the files to ``path``.

    A null text counts as empty and so holds the end id alone. Rows with equal
    ids follow each other in any order, rows without an id come first. An empty
    table gives empty files.
    """
    spark = docs.sparkSession
    plain = scratch_path(spark, "plain-ids")
    _id_blocks(docs, tokenizer_json, end_id).write.option("compression", "zstd").parquet(plain)
    written = spark.read.parquet(plain)
    blocks = written.where(F.col("block").isNotNull()).drop("used", "uses")
    # One row per id that occurs, so at most as many as the tokenizer has.
    counted = (written.where(F.col("block").isNull()).select(F.inline(F.arrays_zip("used", "uses")))
               .groupBy(F.col("used").alias("id")).agg(F.sum("uses").alias("n")).toPandas())
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 0, np.int64)
    counts[counted["id"].to_numpy(np.int64)] = counted["n"]
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    (spark.createDataFrame(list(zip(used.tolist(), lengths[used].tolist())), "id int, bits int")
     .coalesce(1).write.parquet(f"{path}/codebook"))
    shared = spark.sparkContext.broadcast((canonical_codes(lengths), lengths))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, bits = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                payload, marks = pack(_ids(batch.column(5)[i], batch.column(6)[i]), codes, bits,
                                      CHECKPOINT_TOKENS)
                yield pa.record_batch(
                    [*(batch.column(c).slice(i, 1) for c in range(5)),
                     _lists(marks, pa.int64()), pa.array([payload])],
                    names=["shard", "block", "before", "doc_ids", "doc_tokens", "checkpoints",
                           "payload"])

    (blocks.mapInArrow(run, f"{_HEAD}, checkpoints array<long>, payload binary")
     .write.parquet(f"{path}/blocks"))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is taken
    over its ids as little-endian 32-bit integers. ``with_ids`` adds the ``ids``.
    """
    book = spark.read.parquet(f"{path}/codebook").toPandas()  # at most one row per token id
    lengths = np.zeros(int(book["id"].max()) + 1 if len(book) else 0, np.int64)
    lengths[book["id"].to_numpy(np.int64)] = book["bits"]
    shared = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.parquet(f"{path}/blocks")
    # One row per writing task.
    shards = (blocks.groupBy("shard")
              .agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x))
                   .alias("size")))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("size").over(earlier), F.lit(0))
                            .alias("offset"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = decoding_table(shared.value)
        for batch in batches:
            for doc_ids, doc_tokens, marks, payload, start in zip(*batch.columns):
                sizes = doc_tokens.values.to_numpy().astype(np.int64)
                ids = unpack(payload.as_py(), int(sizes.sum()), marks.values.to_numpy(),
                             CHECKPOINT_TOKENS, table)
                each = np.split(ids, np.cumsum(sizes)[:-1])
                columns = [doc_ids.values, pa.array(start.as_py() + np.cumsum(sizes) - sizes),
                           pa.array(sizes),
                           pa.array([zlib.crc32(x.astype("<u4").tobytes()) for x in each],
                                    pa.int64())]
                names = ["doc_id", "start", "n_tokens", "ids_crc32"]
                if with_ids:
                    columns.append(pa.array(each, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.record_batch(columns, names=names)

    return (blocks.join(F.broadcast(offsets), "shard")
            .select("doc_ids", "doc_tokens", "checkpoints", "payload",
                    (F.col("offset") + F.col("before")).alias("start"))
            .mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long"
                        + ", ids array<int>" * with_ids))


def token_report(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Write the files of ``docs`` to the session's shared folder and read them back."""
    path = scratch_path(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_json)
    return read_token_files(docs.sparkSession, path)


def run_token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token files of all ``documents``, as read back."""
    return token_report(read(spark, base_dir, "documents"), tokenizer_text())
