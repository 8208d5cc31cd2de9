"""Join of near-duplicate documents on the Jaccard similarity of their shingle sets.

Vertical partitioning: shingles have one global order (their hash), which is
cut into fragments.  It serves twice.

* Candidates.  Sets as similar as the threshold asks differ in few shingles,
  so some fine fragment of theirs holds the same shingles.  Each document
  gives one key per fine fragment; documents with a common key are candidates.
  Keys are used rarest first, and only as many as the threshold calls for.
  The number of fragments grows with the set such that ``CLEAN`` equal
  fragments are expected at the threshold itself, so that a link is missed
  with a chance below 1e-8, and common lines alone make no candidates.
* Verification.  Each coarse fragment counts its partial overlap of each
  pair; the counts are summed per pair and compared exactly.

Only the groups that the links form are wanted, so documents with equal sets
take part once, and a key first pairs its documents with one of them.  A
second search covers what that leaves out: every pair of documents that share
a key but are not yet in one group.  Their sketches are compared where the key's
documents meet, and only pairs that can be similar enough are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pumpline.llm.common import Staging, map_batches
from pumpline.llm.textbytes import buffers, mix, shingles, slices, words
from pumpline.operators.components import connected_components
from pumpline.tables import read_table

CLEAN = 20
COARSE_BITS = 3
SKETCH_BITS = 1024
SKETCH_LONGS = SKETCH_BITS // 64
#: Sets of more than 2**(WHOLE + 1) shingles have only a sample of them in their sketch.
WHOLE = 9
#: Documents of a key that are compared with each other in one piece.
BLOCK = 4096


@cache
def fine_fragments(size_class: int, percent: int) -> int:
    """Fragments for sets of 2**size_class to 2**(size_class + 1) shingles."""
    differing = 2 ** (size_class + 1) * 2 * (100 - percent) / (100 + percent)
    n = 64
    while n * np.exp(-differing / n) < CLEAN:
        n += 16
    return n


def size_classes(n: int, percent: int) -> set[int]:
    """The size class of a set of ``n`` shingles and that of the largest partner it can have."""
    return {n.bit_length() - 1, (n * 100 // percent).bit_length() - 1}


def fragment_keys(distinct: np.ndarray, percent: int) -> np.ndarray:
    """One key per non-empty fine fragment, for each size class that a partner can belong to."""
    n, keys = len(distinct), []
    spread = mix(distinct)
    for size_class in size_classes(n, percent):
        count = np.uint64(fine_fragments(size_class, percent))
        fragment = ((distinct >> np.uint64(32)) * count) >> np.uint64(32)
        first = np.concatenate(([0], np.flatnonzero(np.diff(fragment)) + 1))
        content = np.add.reduceat(spread, first)
        key = mix(content + fragment[first] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(size_class))
        # The last bit tells the size class, of which a set has at most two.
        keys.append((key & ~np.uint64(1)) | np.uint64(size_class & 1))
    return np.concatenate(keys)


def sketches(distinct: np.ndarray, percent: int) -> np.ndarray:
    """For even and for odd size classes, bits that tell whether an odd number of shingles fell on them.

    Two sets differ in at least as many shingles as their sketches differ in bits.
    """
    result, spread = np.zeros((2, SKETCH_LONGS), np.uint64), mix(distinct)
    for size_class in size_classes(len(distinct), percent):
        skipped = max(0, size_class - WHOLE)
        chosen = spread[spread >> np.uint64(64 - skipped) == 0] if skipped else spread
        hits = np.bincount((chosen % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
        result[size_class % 2] = np.packbits((hits % 2).astype(bool)).view(np.uint64)
    return result.ravel()


def most_bits(shingles_of_both: np.ndarray, size_class: int, percent: int) -> np.ndarray:
    """Bits in which sketches may differ if the sets are similar enough.

    Six standard deviations above what is expected at the threshold; for
    sketches of whole sets never more than the shingles that may differ.
    """
    differing = shingles_of_both * ((100 - percent) / (100 + percent))
    share = 0.5 ** max(0, size_class - WHOLE)
    left = np.exp(-2 * differing * share / SKETCH_BITS)
    odd = (1 - left) / 2
    spread = SKETCH_BITS * odd * (1 - odd) + left ** 2 * differing * share * (1 - share)
    most = SKETCH_BITS * odd + 6 * np.sqrt(spread)
    return np.minimum(most, differing + 1e-6) if share == 1 else most


def _distinct_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for first, last in slices(column):
        value, _, counts = words(*buffers(column.slice(first, last - first)))
        hashes, numbers = shingles(value, counts, size)
        for part in np.split(hashes, np.cumsum(numbers)[:-1]):
            yield np.unique(part)


def _signed(values: np.ndarray) -> np.ndarray:
    return values.view(np.int64)


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.concatenate(parts), kind))


def _profiles(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            numbers, signature, check, keys, sketch = [], [], [], [], []
            for distinct in _distinct_sets(batch.column("text"), size):
                numbers.append(len(distinct))
                signature.append(int(_signed(mix(distinct).sum(keepdims=True))[0]))
                check.append(int(_signed(mix(distinct ^ np.uint64(0x5DEECE66D)).sum(keepdims=True))[0]))
                keys.append(_signed(fragment_keys(distinct, percent)) if len(distinct) else np.zeros(0, np.int64))
                sketch.append(_signed(sketches(distinct, percent)) if len(distinct) else np.zeros(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(numbers, pa.int64()), pa.array(signature, pa.int64()),
                 pa.array(check, pa.int64()), _lists(keys, pa.int64()), _lists(sketch, pa.int64())],
                ["doc_id", "n_shingles", "signature", "check", "keys", "sketch"])
    return run


def _coarse_fragments(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                few = batch.slice(at, 1000)
                ids, fragment, parts = [], [], []
                for own, distinct in zip(few.column("doc_id").to_pylist(), _distinct_sets(few.column("text"), size),
                                         strict=True):
                    place = (distinct >> np.uint64(64 - COARSE_BITS)).astype(np.int64)
                    # The fragment fixes the first bits, so the next 32 tell its shingles apart.
                    short = (distinct >> np.uint64(32 - COARSE_BITS)).astype(np.uint32).view(np.int32)
                    for f, part in enumerate(np.split(short, np.searchsorted(place, range(1, 2**COARSE_BITS)))):
                        if len(part):
                            ids.append(own)
                            fragment.append(f)
                            parts.append(part)
                if parts:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, pa.int64()), pa.array(fragment, pa.int32()), _lists(parts, pa.int32())],
                        ["id", "fragment", "part"])
    return run


def _near_sketches(percent: int):
    """Of the documents of a key (``own``) those pairs whose sketches are near enough, if in different groups."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("own")
            ends = np.cumsum([0, *own.value_lengths().to_pylist()])
            *columns, sketch = own.flatten().flatten()
            ids, n, component, block = (column.to_numpy() for column in columns)
            sketch = sketch.flatten().to_numpy().view(np.uint64).reshape(-1, SKETCH_LONGS)
            for key, first, last in zip(batch.column("key").to_pylist(), ends[:-1].tolist(), ends[1:].tolist(),
                                        strict=True):
                size_class = int(n[first]).bit_length() - 1
                size_class += (size_class ^ key) & 1
                rows = np.arange(first, last)
                left, right = (rows[block[rows] == b] for b in (block[rows].min(), block[rows].max()))
                for at in range(0, len(left), 256):
                    a = left[at:at + 256, None]
                    near = component[a] != component[right]
                    near &= 100 * np.minimum(n[a], n[right]) >= percent * np.maximum(n[a], n[right])
                    if block[left[0]] == block[right[0]]:
                        near &= ids[a] < ids[right]
                    if not near.any():
                        continue
                    bits = np.zeros(near.shape, np.uint16)
                    for word in range(SKETCH_LONGS):
                        bits += np.bitwise_count(sketch[a, word] ^ sketch[right, word])
                    i, j = np.nonzero(near & (bits <= most_bits(n[a] + n[right], size_class, percent)))
                    if len(i):
                        i, j = left[at + i], right[j]
                        i, j = np.where(ids[i] < ids[j], i, j), np.where(ids[i] < ids[j], j, i)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(x[side]) for x in (ids, n, component) for side in (i, j)],
                            ["a", "b", "n_a", "n_b", "in_a", "in_b"])
    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` that are similar enough, as edges between their components."""
    left = sets.select(F.col("id").alias("a"), "fragment", F.col("part").alias("part_a"))
    right = sets.select(F.col("id").alias("b"), "fragment", F.col("part").alias("part_b"))
    overlap = (pairs.join(left, "a").join(right, ["b", "fragment"]).groupBy(*pairs.columns)
               .agg(F.sum(F.size(F.array_intersect("part_a", "part_b"))).alias("common")))
    return overlap.where(100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).select(
        F.col("in_a").alias("src"), F.col("in_b").alias("dst"))


def _open_pairs(placed: DataFrame, named: DataFrame, percent: int) -> DataFrame:
    """Pairs of a key's documents that can be similar enough; documents of a large key meet block by block."""
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    sketch = F.slice("sketch", F.abs(F.col("key") % 2) * SKETCH_LONGS + 1, SKETCH_LONGS)
    members = (placed.withColumn("id", F.col("own.id")).join(named.select("id", "sketch"), "id")
               .withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("int"))
               .select("key", "block", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other"),
                       F.struct(*[F.col(f"own.{c}").alias(c) for c in ("id", "n", "component")], "block",
                                sketch.alias("sketch")).alias("own")))
    met = members.groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list("own").alias("own"))
    return map_batches(met.where(F.size("own") > 1).select("key", "own"), _near_sketches(percent),
                       "a long, b long, n_a long, n_b long, in_a long, in_b long")


def near_duplicate_groups(documents: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``documents``.

    Two documents are linked when 100 x common shingles >= ``percent`` x all
    shingles of the two; ``component_id`` is the least ``doc_id`` reachable
    by links, the document itself included.  Words are what white space
    separates, with A-Z in lower case.  A text of fewer words than a shingle
    is one shingle; a null text or one without words has none and is linked
    with nothing.  Rows that share a ``doc_id`` are documents of their own.  A row without ``doc_id`` links nothing and has a null component.
    Other columns are ignored; an empty table gives an empty result.
    """
    staging = Staging(documents.sparkSession, "jaccard")
    texts = documents.select("doc_id", "text")
    made = map_batches(texts, _profiles(size, percent),
                       "doc_id long, n_shingles long, signature long, check long, keys array<long>, "
                       "sketch array<long>")
    profiles = staging.store(made, "profiles")
    classes = profiles.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)).groupBy("signature", "check").agg(
        F.min("doc_id").alias("id"), F.first("n_shingles").alias("n"), F.first("keys").alias("keys"),
        F.first("sketch").alias("sketch"))
    odd = lambda key: F.abs(key % 2)
    in_class = [F.size(F.filter("keys", lambda key, o=o: odd(key) == o)).alias(f"keys_{o}") for o in (0, 1)]
    named = staging.store(classes.select("signature", "check", "id", "n", "sketch", *in_class), "classes")
    keyed = classes.select(F.explode("keys").alias("key"), "id")
    shared = keyed.join(keyed.groupBy("key").count().where("count > 1"), "key").withColumn("odd", odd(F.col("key")))
    # Every differing shingle spoils one key at most.  So of a set's keys, rarest first, one more than
    # shingles may differ is enough to meet every partner; keys that nobody shares count as rarest.
    rarest = Window.partitionBy("id", "odd")
    rank = F.row_number().over(rarest.orderBy("count", "key")) - F.count("*").over(rarest)
    postings = staging.store(
        shared.join(named.select("id", "n", "keys_0", "keys_1"), "id").withColumn("rank", rank)
        .where(F.col("rank") + F.when(F.col("odd") == 0, F.col("keys_0")).otherwise(F.col("keys_1"))
               <= F.floor(F.col("n") * (100 - percent) / percent) + 1).select("key", "id", "n"), "postings")
    wanted = staging.store(postings.select(F.col("id").alias("doc_id")).distinct(), "wanted")
    sets = staging.store(map_batches(texts.join(wanted, "doc_id", "left_semi"), _coarse_fragments(size),
                                     "id long, fragment int, part array<int>"), "sets")

    # First each key's documents meet one of them, then all that share a key but are in no common group yet.
    groups = named.select("id", F.col("id").alias("component"))
    for step in ("heads", "rest"):
        placed = staging.store(postings.join(groups, "id").select("key", F.struct("id", "n", "component").alias("own")),
                               f"{step}-placed")
        mixed = placed.groupBy("key").agg(F.min("own").alias("head"), F.min("own.component").alias("low"),
                                          F.max("own.component").alias("high"), F.count("*").alias("count"))
        mixed = mixed.where("low != high")
        if step == "heads":
            pairs = (placed.join(mixed, "key").where("own.component != head.component")
                     .where(100 * F.least("own.n", "head.n") >= percent * F.greatest("own.n", "head.n"))
                     .select(*[F.col(f"{side}.{c}").alias(f"{n}{x}") for side, x in (("head", "a"), ("own", "b"))
                               for c, n in (("id", ""), ("n", "n_"), ("component", "in_"))]))
        else:
            pairs = _open_pairs(placed.join(mixed.select("key", "count"), "key"), named, percent)
        pairs = pairs.distinct()
        links = staging.store(_links(staging.store(pairs, f"{step}-pairs"), sets, percent), f"{step}-links")
        merged = connected_components(links.select(F.col("src").alias("node")).union(links.select("dst")), links)
        groups = staging.store(groups.join(merged.select(F.col("node").alias("component"), F.col("component").alias("to")),
                                           "component", "left")
                               .select("id", F.coalesce("to", "component").alias("component")), f"{step}-groups")
    least = named.select("signature", "check", "id").join(groups, "id").select("signature", "check", "component")
    return profiles.drop("keys", "sketch").join(least, ["signature", "check"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
        .alias("component_id"))


def run_near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near-duplicate documents: five-word shingles, Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(read_table(spark, tables, "documents"))
