"""Removal of repeated passages by a depth-limited radix sort of suffixes.

Two suffixes matter to each other only through their first ``depth`` bytes.
Sorting them digit by digit, most significant first, and stopping at that
depth leaves groups that are exactly the repeated windows; a suffix that is
alone after a digit needs no further one.  The digits are strings, not bytes:

1. Every window holds an anchor, its 32-byte string of least hash, which equal
   windows share.  Neighbouring windows share an anchor too, so one row stands
   for such a run, about one for 35 bytes.  Rows are grouped by anchor, and by
   the whole text of the run: a run that also occurs earlier is repeated as a
   whole.
2. Runs that differ but share their anchor are split in windows that reach far
   to its left and windows that reach far to its right, and grouped by those
   66 or 67 bytes.
3. Inside such a group, windows are compared at full depth.  A very large group
   is compared in parts, which then meet under that last digit.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpline.llm.common import Staging, map_batches
from pumpline.llm.textbytes import PIECE_BYTES, buffers, mix, prefix_hashes, span_hashes
from pumpline.tables import read_table

GRAM = 32
PLACE = np.uint64((1 << 28) - 1)
NO_ID = -(1 << 63)
RUNS = "doc long, copy int, start int, windows int, lead int, gram long, context long"


def anchor_runs(data: np.ndarray, offsets: np.ndarray, depth: int) -> list[np.ndarray]:
    """Runs of windows with one anchor: row, start, number of windows, bytes before the anchor, its hash
    and the hash of the run's text."""
    found, width = [[np.zeros(0, np.int64)] * 4 + [np.zeros(0, np.uint64)] * 2], depth - GRAM + 1
    for at in range(0, len(data) - depth + 1, PIECE_BYTES):
        piece = data[at:at + PIECE_BYTES + depth - 1]
        windows = len(piece) - depth + 1
        sums, down = prefix_hashes(piece)
        n = len(piece) - GRAM + 1
        gram = mix((sums[GRAM:] - sums[:n]) * down[:n])
        least, span = (gram & ~PLACE) | np.arange(n, dtype=np.uint64), 1
        while span * 2 <= width:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        if width > span:
            least = np.minimum(least[:span - width], least[width - span:])
        # Windows that end in the next text belong to none; they part the runs of two texts.
        inside = np.zeros(windows + 1, np.int8)
        first, last = np.maximum(offsets[:-1] - at, 0), np.minimum(offsets[1:] - at - depth + 1, windows)
        inside[first[last > first]] += 1
        inside[last[last > first]] -= 1
        inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
        begins = np.concatenate(([0], np.flatnonzero((least[1:] != least[:-1]) | (inside[1:] != inside[:-1])) + 1))
        ends = np.concatenate((begins[1:], [windows]))[inside[begins]]
        begins = begins[inside[begins]]
        anchor = (least[begins] & PLACE).astype(np.int64)
        context = span_hashes(sums, down, begins, ends + depth - 1) + (anchor - begins).astype(np.uint64)
        row = np.searchsorted(offsets, begins + at, "right") - 1
        found.append([row, begins + at - offsets[row], ends - begins, anchor - begins, gram[anchor], context])
    return [np.concatenate(x) for x in zip(*found, strict=True)]


def after_first(group: list[np.ndarray], place: list[np.ndarray]) -> np.ndarray:
    """Marks the members of each group that lie after its first place."""
    order = np.lexsort((*reversed(place), *reversed(group)))
    opens = np.ones(len(order), bool)
    opens[1:] = np.any([x[order[1:]] != x[order[:-1]] for x in group], axis=0)
    first = order[np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
    marks = np.zeros(len(order), bool)
    marks[order] = np.any([x[order] != x[first] for x in place], axis=0)
    return marks


def _runs(depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, start, windows, lead, gram, context = anchor_runs(*buffers(batch.column("text")), depth)
            doc, copy = (batch.column(c).to_numpy()[row] for c in ("doc", "copy"))
            # Repeats inside a batch are settled here, so that a passage found everywhere sends one row
            # per batch.  A settled run has negative windows and a group of its own.
            again = after_first([gram, context], [doc, copy, start])
            gram[again] = mix(gram[again] + mix(doc[again].view(np.uint64) + start[again].astype(np.uint64)))
            windows[again] *= -1
            columns = [doc, copy, *(x.astype(np.int32) for x in (start, windows, lead)), gram.view(np.int64),
                       context.view(np.int64)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)),
                                             ["doc", "copy", "start", "windows", "lead", "gram", "context"])
    return run


def _halves(depth: int):
    """Open runs of each text as two rows, each with the text of its windows and the digit that they share."""
    half = (depth - GRAM) // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column("text"))
            runs = batch.column("runs").combine_chunks() if isinstance(batch.column("runs"), pa.ChunkedArray) \
                else batch.column("runs")
            row = np.repeat(np.arange(len(batch)), np.diff(runs.offsets.to_numpy()))
            start, windows, lead = (runs.flatten().field(i).to_numpy().astype(np.int64) for i in range(3))
            anchor, end = start + lead, start + windows
            cut = np.clip(anchor - half + 1, start, end)  # windows before it reach `half` bytes left of the anchor
            for low, high, left, right in ((start, cut, half, GRAM), (cut, end, 0, depth - half + 1)):
                some = np.flatnonzero(high > low)
                for at in range(0, len(some), 20_000):
                    own = some[at:at + 20_000]
                    base = offsets[row[own]]
                    texts = [data[a:b].tobytes() for a, b in zip((base + low[own]).tolist(), (
                        base + high[own] + depth - 1).tolist(), strict=True)]
                    digits = [hash_bytes(data[a:b]) for a, b in zip((base + anchor[own] - left).tolist(), (
                        base + anchor[own] + right).tolist(), strict=True)]
                    doc, copy = (batch.column(c).to_numpy()[row[own]] for c in ("doc", "copy"))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(digits, pa.int64()), pa.array(doc), pa.array(copy),
                         pa.array(low[own].astype(np.int32)), pa.array(texts, pa.binary())],
                        ["digit", "doc", "copy", "start", "part"])
    return run


def hash_bytes(data: np.ndarray) -> int:
    return int.from_bytes(sha256(data.tobytes()).digest()[:8], "little", signed=True)


def _repeated_windows(depth: int, group_rows: int):
    """Windows that also start earlier, from rows in order of their digit.

    A group of more than ``group_rows`` rows is never gathered.  It is compared
    part by part, and the first window of each text in a part leaves with
    a ``digit`` of its own at full depth, under which the parts meet.
    """
    def compare(rows: pa.Table, whole: bool) -> pa.RecordBatch:
        data, offsets = buffers(rows.column("part"))
        counts = np.diff(offsets) - depth + 1
        row = np.repeat(np.arange(len(counts)), counts)
        step = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        sums, down = prefix_hashes(data)
        begin = offsets[row] + step
        value = span_hashes(sums, down, begin, begin + depth)
        doc, copy, start = (rows.column(c).to_numpy() for c in ("doc", "copy", "start"))
        start = start[row] + step
        again = after_first([value], [doc[row], copy[row], start])
        # Neighbouring windows leave as one run.
        first = again & ~(np.concatenate(([False], again[:-1])) & (step > 0))
        number = np.cumsum(first)[again] - 1
        size = np.bincount(number, minlength=int(first.sum())) if again.any() else np.zeros(0, np.int64)
        open_ = np.flatnonzero(~again) if not whole else np.zeros(0, np.int64)
        out = np.concatenate((np.flatnonzero(first), open_))
        digit = np.concatenate((np.zeros(len(size), np.int64), value[open_].view(np.int64)))
        return pa.RecordBatch.from_arrays(
            [pa.array(digit, mask=np.arange(len(out)) < len(size)), pa.array(doc[row[out]]), pa.array(copy[row[out]]),
             pa.array(start[out].astype(np.int32)),
             pa.array(np.concatenate((size, np.ones(len(open_), np.int64))).astype(np.int32))],
            ["digit", "doc", "copy", "start", "windows"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, split = None, None  # rows of the last group, and the digit of a group that is compared in parts
        for batch in batches:
            for at in range(0, len(batch), group_rows):
                few = pa.Table.from_batches([batch.slice(at, group_rows)])
                rows = pa.concat_tables([kept, few]) if kept is not None else few
                digits = rows.column("digit").to_numpy()
                if split is not None:
                    end = int(np.searchsorted(digits, split, "right"))
                    if end:
                        yield compare(rows.slice(0, end), whole=False)
                    rows, digits = rows.slice(end), digits[end:]
                    if not len(digits):
                        kept = None
                        continue
                    split = None
                cut = int(np.searchsorted(digits, digits[-1]))  # the last group may go on
                if cut:
                    yield compare(rows.slice(0, cut), whole=True)
                kept = rows.slice(cut)
                if len(kept) > group_rows:
                    split = digits[-1]
                    yield compare(kept, whole=False)
                    kept = None
        if kept is not None:
            yield compare(kept, whole=True)
    return run


def _remove(depth: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                few = batch.slice(at, 1000)
                data, offsets = buffers(few.column("text"))
                kept, spans = [], []
                for i, found in enumerate(few.column("repeated").to_pylist()):
                    text, own, last, parts = data[offsets[i]:offsets[i + 1]].tobytes(), [], 0, []
                    for start, windows in sorted((r["start"], r["windows"]) for r in found or ()):
                        end = start + windows + depth - 1
                        if own and start <= own[-1][1]:
                            own[-1] = own[-1][0], max(end, own[-1][1])
                        else:
                            own.append((start, end))
                    for start, end in own:
                        parts.append(text[last:start])
                        last = end
                    kept.append(b"".join([*parts, text[last:]]))
                    spans.append([{"start": a, "end": b} for a, b in own])
                kind = pa.struct([("start", pa.int64()), ("end", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [few.column("doc"), pa.array(np.diff(offsets)), pa.array(kept, pa.binary()),
                     pa.array(spans, pa.list_(kind))], ["doc", "n_bytes", "kept", "spans"])
    return run


def remove_repeated_bytes(documents: DataFrame, depth: int = 100, group_rows: int = 50_000) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``kept`` and removed ``spans`` of every text (``doc_id``, ``text``).

    A byte is removed where a string of ``depth`` bytes that covers it also
    starts earlier: in a document of smaller ``doc_id`` or earlier in the same
    one; overlapping strings count, and strings never cross documents.  Texts
    are UTF-8 bytes, a null text is empty, texts shorter than ``depth`` are
    kept.  A null ``doc_id`` comes first.  Of several texts with one
    ``doc_id`` the order is fixed but arbitrary; exactly repeated rows get the
    same result.  Other columns are ignored.  ``depth`` is at least 66.
    """
    if depth < 2 * GRAM + 2:
        raise ValueError(f"depth must be at least {2 * GRAM + 2} bytes")
    text = F.coalesce("text", F.lit(""))
    texts = documents.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), F.hash(text).alias("copy"),
                             text.alias("text"))
    runs = map_batches(texts, _runs(depth), RUNS)
    group = Window.partitionBy("gram")
    place = F.struct("doc", "copy", "start")
    earliest = F.first(place).over(Window.partitionBy("gram", "context").orderBy("doc", "copy", "start"))
    marked = (runs.withColumn("settled", (F.col("windows") < 0) | (earliest != place))
              .withColumn("open", ~F.col("settled") & (F.min("context").over(group) != F.max("context").over(group)))
              .where("settled or open").select("doc", "copy", "start", F.abs("windows").alias("windows"), "lead", "open"))
    staging = Staging(documents.sparkSession, "repeated")
    marked = staging.store(marked, "runs")

    found = marked.where("open").groupBy("doc", "copy").agg(
        F.collect_list(F.struct("start", "windows", "lead")).alias("runs"))
    halves = map_batches(texts.join(found, ["doc", "copy"]), _halves(depth),
                         "digit long, doc long, copy int, start int, part binary")
    split = staging.store(map_batches(
        halves.repartition("digit").sortWithinPartitions("digit"), _repeated_windows(depth, group_rows),
        "digit long, doc long, copy int, start int, windows int"), "split")
    same = Window.partitionBy("digit").orderBy("doc", "copy", "start")
    parted = (split.where("digit is not null").withColumn("earliest", F.first(place).over(same))
              .where(F.col("earliest") != place))
    columns = ["doc", "copy", "start", "windows"]
    repeated = (marked.where("not open").select(columns).union(split.where("digit is null").select(columns))
                .union(parted.select(columns)).groupBy("doc", "copy").agg(F.collect_set(F.struct("start", "windows")).alias("repeated")))
    return map_batches(texts.join(repeated, ["doc", "copy"], "left").select("doc", "text", "repeated"), _remove(depth),
                       "doc long, n_bytes long, kept binary, spans array<struct<start:bigint,end:bigint>>").select(
        F.nullif("doc", F.lit(NO_ID)).alias("doc_id"), "n_bytes", "kept", "spans")


def run_remove_repeated_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how much of it repeats earlier strings of 100 bytes, and a checksum of the rest."""
    return remove_repeated_bytes(read_table(spark, tables, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
