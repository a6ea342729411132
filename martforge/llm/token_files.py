"""Token ids of a corpus stored as canonical Huffman codes, and read back block by block.

One pass counts the ids of the whole corpus; the counts give a length-limited code, so common ids take
few bits. The files are Parquet, one row per block of documents, in ascending document order. A block
holds the bits, the bit offset of every ``CHECKPOINT``-th id, its documents' ids and lengths, and how many
ids its part of the corpus holds before it; parts follow each other in document order. Blocks
are decoded on their own, and within a block all stretches between checkpoints at the same time.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martforge.llm.tables import map_batches, map_texts, pieces
from martforge.llm.token_ids import default_tokenizer, encoder
from martforge.session import fresh_folder

LONGEST_CODE = 16
CHECKPOINT = 2048
_BLOCK = "part long, start long, n_ids long, bits binary, offsets array<long>, doc_ids array<long>, lengths array<long>"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each symbol's code: the best prefix code without codes over ``longest`` (package-merge)."""
    used = np.flatnonzero(counts)
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} symbols don't fit into codes of {longest} bits")
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) == 1:
        lengths[used] = 1
    if len(used) < 2:
        return lengths
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    # Each level merges the leaves with pairs of the level below; a level remembers which were leaves.
    level, was_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(longest - 1):
        packages = level[:len(level) // 2 * 2].reshape(-1, 2).sum(1)
        merged = np.concatenate([leaves, packages])
        by_weight = np.argsort(merged, kind="stable")
        level = merged[by_weight]
        was_leaf.append(by_weight < len(leaves))
    taken = 2 * len(leaves) - 2
    for is_leaf in reversed(was_leaf):
        n = int(is_leaf[:taken].sum())
        lengths[order[:n]] += 1
        taken = 2 * (taken - n)
    return lengths


def canonical_codes(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes in order of (length, symbol), and the symbols in that order."""
    symbols = np.flatnonzero(lengths)
    symbols = symbols[np.argsort(lengths[symbols], kind="stable")]
    widths = 1 << (LONGEST_CODE - lengths[symbols].astype(np.int64))
    codes = np.zeros(len(lengths), np.int64)
    codes[symbols] = (np.cumsum(widths) - widths) >> (LONGEST_CODE - lengths[symbols].astype(np.int64))
    return codes, symbols


def pack(ids: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The ids' codes as bits, and the bit offset of every checkpoint."""
    size = lengths[ids].astype(np.int64)
    ends = np.cumsum(size)
    starts = ends - size
    # A code of up to 16 bits touches three bytes at most; no two codes share a bit, so sums join them.
    shifted = codes[ids] << (24 - (starts & 7) - size)
    n_bytes = int((ends[-1] + 7) // 8) if len(ids) else 0
    out = np.zeros(n_bytes + 3)
    for part in range(3):
        out += np.bincount((starts >> 3) + part, weights=(shifted >> (16 - 8 * part)) & 255, minlength=len(out))
    return out[:n_bytes].astype(np.uint8).tobytes(), starts[::CHECKPOINT]


def unpack(bits: bytes, offsets: np.ndarray, n_ids: int, lengths: np.ndarray) -> np.ndarray:
    """The ids of a block: one table look-up per id, for all checkpoints side by side."""
    _, symbols = canonical_codes(lengths)
    widths = 1 << (LONGEST_CODE - lengths[symbols].astype(np.int64))
    table = np.repeat(symbols, widths)
    table = np.concatenate([table, np.zeros((1 << LONGEST_CODE) - len(table), np.int64)])
    data = np.frombuffer(bits + bytes(4), np.uint8).astype(np.int64)
    out = np.zeros((len(offsets), CHECKPOINT), np.uint32)
    at = np.array(offsets, np.int64)
    for step in range(min(CHECKPOINT, n_ids)):
        live = len(at) if step < n_ids - (len(at) - 1) * CHECKPOINT else len(at) - 1
        at = at[:live]
        byte = at >> 3
        window = (data[byte] << 16 | data[byte + 1] << 8 | data[byte + 2]) >> (8 - (at & 7)) & 0xFFFF
        out[:live, step] = table[window]
        at = at + lengths[table[window]]
    return out.reshape(-1)[:n_ids]


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, end_id: int = 1) -> None:
    """Encode every whole text, each closed by ``end_id``, into files under ``path``.

    ``path/ids`` holds the blocks in ascending ``doc_id`` order and ``path/code`` the bits of each id's
    code. A null text is empty. Rows without ``doc_id`` are left out, further columns are ignored, and
    an empty table gives files without rows.
    """
    spark = docs.sparkSession
    definition = Path(tokenizer or default_tokenizer("word_bpe_49k.json")).read_text(encoding="utf-8")
    shared = spark.sparkContext.broadcast(definition)

    def encode(piece: pa.RecordBatch) -> pa.RecordBatch:
        ids, counts = encoder(shared.value).encode(piece.column("text"), end_id)
        ends = pa.array(np.concatenate([[0], np.cumsum(counts)]) * 2, pa.int32())
        raw = ids.astype(np.uint16)
        if len(ids) and int(ids.max()) > 0xFFFF:
            raise ValueError("token ids over 65535 aren't supported")
        blobs = pa.Array.from_buffers(pa.binary(), len(counts), [None, ends.buffers()[1], pa.py_buffer(raw)])
        return pa.record_batch([piece.column("doc_id").cast(pa.int64()), blobs], ["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << 16, np.int64)
        for batch in batches:
            for blob in batch.column("ids"):
                total += np.bincount(np.frombuffer(blob.as_buffer(), np.uint16), minlength=1 << 16)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["id", "n"])

    plain = fresh_folder(spark, "token-ids")
    (map_texts(docs.where("doc_id is not null"), ["doc_id", "text"], encode, "doc_id long, ids binary")
     .write.option("compression", "zstd").parquet(plain))
    encoded = spark.read.parquet(plain)
    counts = np.zeros(1 << 16, np.int64)  # at most one number per id of the vocabulary
    for row in map_batches(encoded.select("ids"), count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).collect():
        counts[row["id"]] = row["n"]
    lengths = code_lengths(counts)
    codes, _ = canonical_codes(lengths)
    book = spark.sparkContext.broadcast((lengths, codes))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in pieces(batch, "ids"):
                blobs = [np.frombuffer(x.as_buffer(), np.uint16) for x in piece.column("ids")]
                ids = np.concatenate(blobs)
                bits, offsets = pack(ids, *book.value)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "start": start, "n_ids": len(ids), "bits": bits, "offsets": offsets.tolist(),
                    "doc_ids": piece.column("doc_id").to_pylist(), "lengths": [len(x) for x in blobs]}], schema)
                start += len(ids)

    schema = pa.schema([("part", pa.int64()), ("start", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.binary()),
                        *((x, pa.list_(pa.int64())) for x in ("offsets", "doc_ids", "lengths"))])
    ordered = encoded.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    map_batches(ordered, write, _BLOCK).write.option("compression", "uncompressed").parquet(f"{path}/ids")
    used = np.flatnonzero(lengths)
    spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id int, n_bits int").coalesce(1).write.parquet(f"{path}/code")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    lengths = np.zeros(1 << 16, np.uint8)
    for row in spark.read.parquet(f"{path}/code").collect():
        lengths[row["id"]] = row["n_bits"]
    book = spark.sparkContext.broadcast(lengths)
    blocks = spark.read.parquet(f"{path}/ids")
    # One row per task that wrote the files, not per block.
    sizes = np.array(sorted(map(tuple, blocks.groupBy("part").agg(F.sum("n_ids")).collect())), np.int64).reshape(-1, 2)
    before = spark.sparkContext.broadcast(dict(zip(sizes[:, 0].tolist(), (np.cumsum(sizes[:, 1]) - sizes[:, 1]).tolist(), strict=True)))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch.column(name)[row].as_py() for name in batch.schema.names}
                ids = unpack(block["bits"], np.array(block["offsets"], np.int64), block["n_ids"], book.value)
                counts = np.array(block["lengths"], np.int64)
                ends = np.cumsum(counts)
                start = before.value[block["part"]] + block["start"]
                blobs = pa.Array.from_buffers(pa.binary(), len(counts), [
                    None, pa.array(np.append(0, ends) * 4, pa.int32()).buffers()[1], pa.py_buffer(ids)])
                yield pa.record_batch([pa.array(block["doc_ids"], pa.int64()), pa.array(ends - counts + start), blobs], ["doc_id", "start", "ids"])

    return map_batches(blocks, decode, "doc_id long, start long, ids binary")


def token_digests(tokens: DataFrame) -> DataFrame:
    """Number and crc32 of each document's ids, taken as little-endian 32-bit integers."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blobs = [x.as_buffer() for x in batch.column("ids")]
            yield pa.record_batch([batch.column("doc_id"), batch.column("start"), pa.array([x.size // 4 for x in blobs], pa.int64()),
                                   pa.array([crc32(x) for x in blobs], pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return map_batches(tokens, digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
