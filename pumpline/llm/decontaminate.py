"""Benchmark decontamination: find benchmark items inside documents.

Windows as long as an item are fingerprinted with SimHash over their
five-word shingles.  A multi-index finds the items near a fingerprint: it is
split into blocks, and two fingerprints within the radius must nearly agree
in one block, so looking up each block finds them all.  Found pairs are then
verified by their exact weighted shingle similarity.  Only windows that share
a shingle with the benchmark are fingerprinted, since others cannot be
similar.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.llm.common import map_batches
from pumpline.llm.textbytes import buffers, shingles, slices, words
from pumpline.tables import read_table

RADIUS = 20
#: Letters and digits make words, as do all bytes of characters beyond ASCII.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
BITS = np.arange(64, dtype=np.uint64)
PASS_BYTES = 16 << 20
#: Shingles of a text that are searched at once.
PIECE = 5000
FOUND = "doc_id long, item_id long, start_word long, n_words long, similarity double"


class ItemIndex:
    """Benchmark items with their fingerprints in a multi-index of eight blocks of eight bits."""

    def __init__(self, items: list[tuple[int, str]]):
        value, _, counts = words(*buffers(pa.array([text for _, text in items], pa.string())), PUNCTUATION)
        hashes, self.sizes = shingles(value, counts)
        parts = np.split(hashes, np.cumsum(self.sizes)[:-1])
        self.ids = [i for i, _ in items]
        self.n_words = counts
        self.sets = [Counter(part.tolist()) for part in parts]
        # Each shingle's items lie together, with the weight that the shingle has in them.
        item = np.repeat(np.arange(len(items)), self.sizes)
        order = np.lexsort((item, hashes))
        shingle, item = hashes[order], item[order]
        opens = np.flatnonzero(np.diff(shingle, prepend=~shingle[:1]).astype(bool) | np.diff(item, prepend=-1).astype(bool))
        self.item = item[opens]
        self.known, self.first, self.n_items = np.unique(shingle[opens], return_index=True, return_counts=True)
        # Shingles that many items share say less about any of them.
        self.full = 1 + np.log(max(1, len(items)))
        self.known_weight = self.full - np.log(self.n_items)
        self.weight = dict(zip(self.known.tolist(), self.known_weight.tolist(), strict=True))
        self.amount = np.diff(opens, append=len(item)) * np.repeat(self.known_weight, self.n_items)
        self.total = np.bincount(self.item, self.amount, len(items))
        self.present = np.zeros(1 << 20, bool)
        self.present[self.known & np.uint64((1 << 20) - 1)] = True
        self.prints = np.array([self.fingerprints(part, np.zeros(1, np.int64), len(part))[0] if len(part) else 0
                                for part in parts], np.uint64)
        distance = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
        self.near = distance <= RADIUS // 8

    def places(self, part: np.ndarray) -> np.ndarray:
        """Each shingle's place among the known ones, or -1."""
        place = np.minimum(np.searchsorted(self.known, part), len(self.known) - 1)
        return np.where(self.known[place] == part, place, -1)

    def fingerprints(self, part: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """SimHash of each window of ``size`` shingles; the last ones may be shorter."""
        place = self.places(part)
        weight = np.where(place < 0, self.full, self.known_weight[place])
        signs = np.where((part[:, None] >> BITS) & np.uint64(1), 1.0, -1.0) * weight[:, None]
        sums = np.concatenate((np.zeros((1, 64)), np.cumsum(signs, axis=0)))
        total = sums[np.minimum(starts + size, len(part))] - sums[starts]
        return ((total > 0).astype(np.uint64) << BITS).sum(axis=1, dtype=np.uint64)

    def similarity(self, own: Counter, i: int) -> float:
        """Weight of the common shingles over the weight of all, repeated ones counted as often as they occur."""
        item = self.sets[i]
        common = sum(min(n, item[s]) * self.weight[s] for s, n in own.items() if s in item)
        every = sum(n * self.weight.get(s, self.full) for s, n in own.items())
        return common / (every + sum(n * self.weight[s] for s, n in item.items()) - common)

    def search(self, hashes: np.ndarray, threshold: float) -> Iterator[tuple[int, int, int, float]]:
        """Item, first word, words and similarity of the best window of each item found in each piece of a text.

        Pieces overlap by the longest item, so every window lies whole in one
        of them, and memory grows neither with the text nor with what it holds.
        """
        longest = int(self.sizes.max())
        step = max(PIECE, longest)
        for low in range(0, len(hashes), step):
            for i, start, n, similarity in self._search(hashes[low:low + step + longest - 1], step, threshold):
                yield i, low + start, n, similarity

    def _search(self, hashes: np.ndarray, step: int, threshold: float) -> Iterator[tuple[int, int, int, float]]:
        here = np.flatnonzero(self.present[hashes & np.uint64((1 << 20) - 1)])
        place = self.places(hashes[here])
        here, place = here[place >= 0], place[place >= 0]
        # Only items with enough of their weight in the piece can have a similar window there.
        found = np.unique(place)
        length = self.n_items[found]
        posting = np.repeat(self.first[found] - np.cumsum(length) + length, length) + np.arange(length.sum())
        shared = np.bincount(self.item[posting], self.amount[posting], len(self.ids))
        items = np.flatnonzero((shared > 0) & (shared >= (threshold - 1e-9) * self.total))
        for size in np.unique(self.sizes[items]).tolist():
            windows = {}
            for i in items[self.sizes[items] == size].tolist():
                own = np.fromiter(self.sets[i], np.uint64, len(self.sets[i]))
                at = here[np.isin(place, self.places(own))]
                starts = np.unique(at[:, None] - np.arange(size))
                windows[i] = starts[(starts >= 0) & (starts < step)]
            starts = np.unique(np.concatenate(list(windows.values())))
            # Gaps without hits are left out, so a long text costs no more than its hits.
            prints = np.concatenate([np.zeros(0, np.uint64)] + [
                self.fingerprints(hashes[run[0]:run[-1] + size], run - run[0], size)
                for run in np.split(starts, np.flatnonzero(np.diff(starts) > 1) + 1) if len(run)])
            for i, own in windows.items():
                value = prints[np.searchsorted(starts, own)]
                blocks = self.near[value.view(np.uint8).reshape(-1, 8), self.prints[i:i + 1].view(np.uint8)]
                near = own[blocks.any(axis=1) & (np.bitwise_count(value ^ self.prints[i]) <= RADIUS)]
                best = max(((self.similarity(Counter(hashes[w:w + size].tolist()), i), -w) for w in near.tolist()),
                           default=(-1.0, 0))
                if best[0] >= threshold:
                    yield i, -best[1], int(self.n_words[i]), best[0]


def _search(index: ItemIndex, threshold: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ids = [], batch.column("doc_id").to_pylist()
            for first, last in slices(batch.column("text")):
                value, _, counts = words(*buffers(batch.column("text").slice(first, last - first)), PUNCTUATION)
                hashes, numbers = shingles(value, counts)
                touched = index.present[hashes & np.uint64((1 << 20) - 1)]
                ends = np.cumsum(numbers)
                for row in np.unique(np.searchsorted(ends, np.flatnonzero(touched), "right")).tolist():
                    best = {}
                    for i, start, n, similarity in index.search(hashes[ends[row] - numbers[row]:ends[row]], threshold):
                        if i not in best or similarity > best[i][2]:
                            best[i] = start, n, similarity
                    rows += [(ids[first + row], index.ids[i], *found) for i, found in best.items()]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            kinds = [pa.int64()] * 4 + [pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                             ["doc_id", "item_id", "start_word", "n_words", "similarity"])
    return run


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row for each document and benchmark item it contains: where, how long and how similar.

    ``benchmark`` has ``item_id`` and ``text``.  Words are lower-cased runs of
    letters and digits.  Each pair is reported once, with its most similar
    window.  Null and empty texts on either side match nothing; repeated rows
    are each reported.  The benchmark is searched in passes of at most about
    16 MB of items, so that an index always fits an executor.
    """
    items = benchmark.where(F.length(F.trim("text")) > 0).select("item_id", "text")
    passes = 1 + (items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]) // PASS_BYTES
    found = documents.sparkSession.createDataFrame([], FOUND)
    for n in range(passes):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == n).dropDuplicates().collect()
        if part:
            found = found.union(map_batches(documents.select("doc_id", "text"),
                                            _search(ItemIndex([tuple(r) for r in part]), threshold), FOUND))
    return found


def run_find_benchmark_items(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, with similarity of at least 0.8."""
    return find_benchmark_items(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
