"""Packing of tokenised documents into sequences of one length: concatenate and cut.

All documents form one stream of tokens, each followed by an end token, and
the stream is cut every ``length`` tokens.  Pass one tokenises and keeps the
running total within each partition; the partition totals, summed in order,
give every document its place in the stream; pass two cuts.  A document that
crosses a cut gives one piece on each side.  Only the last sequence is padded.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.llm.common import Staging, map_batches
from pumpline.tables import read_table

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECES = ("doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


@cache
def encoder(path: str) -> tiktoken.Encoding:
    """A byte-level BPE tokenizer file (``tokenizers`` JSON) as a fast encoder with the same ids.

    The file writes each byte as a printable character: bytes that print keep
    their code point, the others follow from 256 on.  Merges must be ranked by
    id, as they are in such files; another kind of file is an error.
    """
    with open(path, encoding="utf-8") as file:
        saved = json.load(file)
    special = {t["content"]: t["id"] for t in saved.get("added_tokens", [])}
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in plain}
    byte_of |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    vocabulary = saved["model"]["vocab"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in saved["model"]["merges"]]
    merged = [vocabulary[a + b] for a, b in pairs]
    if merged != sorted(merged):
        raise ValueError(f"{path}: merges are not ranked by id")
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                             special_tokens=special)


def _tokenised(path: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Like the tokenizer itself, read its special tokens where a text spells them out.
        encode, part, total = encoder(path).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, len(batch), 500):
                few = batch.slice(at, 500)
                ids = [[*encode(text or "", allowed_special="all"), end_id] for text in few.column("text").to_pylist()]
                sizes = np.fromiter(map(len, ids), np.int64, len(ids))
                ends = total + np.cumsum(sizes)
                flat = np.fromiter((i for row in ids for i in row), np.int32, int(sizes.sum()))
                lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), flat)
                yield pa.RecordBatch.from_arrays(
                    [few.column("doc_id"), lists, pa.array(ends - sizes), pa.array(ends),
                     pa.array(np.full(len(ids), part, np.int32))], ["doc_id", "ids", "start", "end", "part"])
                total = int(ends[-1])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                few = batch.slice(at, 500)
                rows = []
                for doc_id, ids, place in zip(few.column("doc_id").to_pylist(), few.column("ids"),
                                              few.column("place").to_pylist(), strict=True):
                    ids = ids.values.to_numpy(zero_copy_only=False).astype("<u4")
                    cuts = [0, *range(length - place % length, len(ids), length), len(ids)]
                    for a, b in zip(cuts, cuts[1:], strict=False):
                        piece = ids[a:b]
                        rows.append((doc_id, a, b - a, piece.astype(np.int32), zlib.crc32(piece.tobytes()), len(ids),
                                     (place + a) // length, (place + a) % length))
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32()), *[pa.int64()] * 4]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    ["doc_id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"])
    return run


def pack_documents(documents: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of documents (``doc_id``, ``text``) with their tokens and their place in a sequence.

    Every token lies in exactly one piece, pieces of a sequence are gapless
    from offset 0, and every sequence but the last is full.  A null or empty
    text is its end token alone.  Repeated rows are packed as often as they
    occur; a null ``doc_id`` stays null; other columns are ignored.  An empty
    table gives no pieces.  ``tokenizer`` must exist on every executor.
    """
    staging = Staging(documents.sparkSession, "packing")
    tokens = staging.store(map_batches(documents.select("doc_id", "text"), _tokenised(tokenizer, end_id),
                                       "doc_id long, ids array<int>, start long, end long, part int"), "tokens")
    totals = sorted((r["part"], r["total"]) for r in tokens.groupBy("part").agg(F.max("end").alias("total")).collect())
    before = accumulate((n for _, n in totals), initial=0)
    offsets = documents.sparkSession.createDataFrame(
        [(part, first) for (part, _), first in zip(totals, before, strict=False)], "part int, first long")
    # One row per partition of the scan, so this side is always small.
    placed = tokens.join(F.broadcast(offsets), "part").select(
        "doc_id", "ids", (F.col("first") + F.col("start")).alias("place"))
    return map_batches(placed, _cut(length), PIECES)


def run_pack_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens: one row per piece, with a checksum of its ids."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, tables, "documents"), tokenizer).drop("ids")
