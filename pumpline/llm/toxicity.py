"""Toxicity scores from the nearest labelled examples.

A document is compared with labelled examples by the cosine of their TF-IDF
vectors, and its nearest ones vote, nearer ones with more weight.  Vectors
hold all terms: words, and word beginnings for inflected forms.  Terms that
tell toxic examples apart weigh more; how much more is decided on a part of the
examples that those terms were not chosen from.

The examples form an inverted index in blocks of similar examples.  The largest
impact of each term within a block bounds the cosine with all its examples, and
a text skips the blocks that cannot reach its k-th best.  Cosines are first
taken in single precision, and those that its error leaves in question are
computed again in double precision; so the neighbours are exact.  The examples are a bounded sample of the labelled rows
(``max_examples``); document frequencies and scores cover every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pumpline.llm.common import Staging, map_batches
from pumpline.llm.textbytes import BYTE_VALUES, buffers, mix, slices, words
from pumpline.tables import read_table

STEM = 4
#: Bytes between words: ASCII other than letters, digits and the underscore.
BETWEEN = np.array([i < 128 and not (chr(i).isalnum() or i == 95) for i in range(256)])
#: Texts compared at once, examples in a block, and the share of examples from which a term counts as frequent.
TEXTS, BLOCK, FREQUENT = 128, 64, 0.04
#: Bytes of text taken apart at once; the arrays for it take many times as much.
TEXT_BYTES = 1 << 19
#: Weights tried for telling terms, as multiples of any other's, on this many examples.
TELLING, TRIED = (1, 3, 10, 30), 2000
NEIGHBOURS = 25
TOXIC_FROM = 0.7


@dataclass
class Terms:
    """The terms of some texts, text after text: where each text begins, the terms and how often each occurs."""

    first: np.ndarray
    term: np.ndarray
    count: np.ndarray

    @property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1, dtype=np.int32), np.diff(self.first))

    def take(self, rows: np.ndarray) -> Terms:
        size = np.diff(self.first)[rows]
        first = np.concatenate(([0], np.cumsum(size)))
        place = np.arange(first[-1]) + np.repeat(self.first[rows] - first[:-1], size)
        return Terms(first, self.term[place], self.count[place])

    def numbered(self, vocabulary: np.ndarray) -> Terms:
        """The terms as places in the sorted ``vocabulary``, without those it lacks."""
        place = np.searchsorted(vocabulary, self.term)
        known = place < len(vocabulary)
        known[known] = vocabulary[place[known]] == self.term[known]
        return Terms(np.concatenate(([0], np.cumsum(known)))[self.first], place[known].astype(np.int32), self.count[known])


def text_terms(texts: pa.Array) -> Terms:
    """Hashes of the words of each text and of the beginnings of longer words, case folded."""
    data, offsets = buffers(pc.utf8_lower(texts.cast(pa.string())))
    value, start, counts = words(data, offsets, BETWEEN)
    row = np.repeat(np.arange(len(counts)), counts)
    # A word goes on to the next byte between words, or to the end of its text.
    gaps = np.append(np.flatnonzero(BETWEEN[data]), len(data))
    end = np.minimum(gaps[np.searchsorted(gaps, start)], offsets[1:][row])
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), [len(data)] * STEM)
    cut = letters[np.searchsorted(letters, start) + STEM]
    longer = cut < end
    start, size = start[longer], (cut - start)[longer]
    stem = np.full(len(start), 1, np.uint64)
    for i in range(size.max(initial=0)):
        within = size > i
        stem[within] = mix(stem[within] ^ BYTE_VALUES[data[start[within] + i]])
    row, term = np.concatenate((row, row[longer])), np.concatenate((value, stem))
    order = np.lexsort((term, row))
    row, term = row[order], term[order]
    new = np.append(True, (np.diff(row) != 0) | (term[1:] != term[:-1]))[:len(row)]
    at = np.flatnonzero(new)
    return Terms(np.searchsorted(row[at], np.arange(len(counts) + 1)), term[at], np.diff(np.append(at, len(row))))


def telling_terms(terms: Terms, toxic: np.ndarray, size: int) -> np.ndarray:
    """Which terms stand almost only in toxic examples, far more often than by chance."""
    seen = np.bincount(terms.term, minlength=size)
    marked = np.bincount(terms.term[toxic[terms.row] > 0], minlength=size)
    share = toxic.mean() if len(toxic) else 0.0
    expected = np.maximum(seen * share, 1e-9)
    # Chi-squared of term and label; 30 is far beyond chance for any size of vocabulary.
    strength = (marked - expected) ** 2 / (expected * max(1 - share, 1e-9))
    return (0 < share < 1) & (marked > expected) & (marked >= 0.9 * seen) & (strength >= 30)


def _places(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The places of several stretches, one stretch after another."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class ExampleIndex:
    """Labelled examples as an inverted index in blocks, with the largest impact of each term in each block."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, terms: Terms, idf: np.ndarray):
        self.idf, filled = idf, np.diff(terms.first) > 0
        self.prior = (labels.sum() + 1) / (len(labels) + 2)
        self.blank_score = (labels[~filled].sum() + self.prior) / ((~filled).sum() + 1)
        size = np.bincount(terms.term, minlength=len(idf))
        self.column = np.full(len(idf), -1, np.int32)
        frequent = np.flatnonzero(size > FREQUENT * filled.sum())
        self.column[frequent] = np.arange(len(frequent))
        # Examples with the same strongest frequent term, mostly of one language, share blocks.
        impact, column, row = self.weights(terms), self.column[terms.term], terms.row
        strongest = np.full(len(ids), -1, np.int32)
        common = np.flatnonzero(column >= 0)
        common = common[np.argsort(impact[common], kind="stable")]
        strongest[row[common]] = column[common]
        order = np.lexsort((ids, strongest))
        order = order[filled[order]]
        self.ids, self.labels = ids[order], labels[order].astype(float)
        place = np.full(len(ids), -1, np.int32)
        place[order] = np.arange(len(order))
        self.blocks = -(-len(order) // BLOCK)
        at = place[row]
        del row
        common = np.flatnonzero(column >= 0)
        common = common[np.argsort(at[common], kind="stable")]
        self.common = column[common].astype(np.int32), impact[common]
        self.first = np.searchsorted(at[common], np.arange(self.blocks * BLOCK + 1))
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(terms.term[rare], kind="stable")]
        self.at, self.impact = at[rare], impact[rare]
        self.size = np.where(self.column < 0, size, 0)
        self.start = np.cumsum(self.size) - self.size
        self.dense = None

    def weights(self, terms: Terms) -> np.ndarray:
        """TF-IDF weights, of length one for each text."""
        weight, row = np.log(terms.count), terms.row
        # In place, as the terms of all examples make arrays of many MB.
        weight += 1
        weight *= self.idf[terms.term]
        weight /= np.sqrt(np.bincount(row, weight**2, len(terms.first) - 1))[row]
        return weight

    def cosines(self, texts: Terms, k: int) -> np.ndarray:
        """Cosine of every text with every example that can be among its ``k`` nearest; 0 for others."""
        if self.dense is None:  # built where it is used, as it is larger than the rest
            self._build()
        count, weight, column = len(texts.first) - 1, self.weights(texts), self.column[texts.term]
        query = np.zeros((count, self.dense.shape[1]))
        query[texts.row[column >= 0], column[column >= 0]] = weight[column >= 0]
        single = query.astype(np.float32)
        # Rare terms have few postings: all of a text's are added up at once.
        rare = np.empty((count, self.blocks, BLOCK))
        for i, (first, last) in enumerate(zip(texts.first[:-1], texts.first[1:], strict=True)):
            rare[i] = self._rare_part(texts.term[first:last], weight[first:last]).reshape(rare.shape[1:])
        # All addends are positive, so each rounding changes a sum by a share of it.
        error = (self.dense.shape[1] + 8) * float(np.finfo(np.float32).eps)
        bound = (single @ self.peak + rare.max(axis=2)) * (1 + error)
        result = np.zeros(rare.shape, np.float32)
        ahead = min(self.blocks, 1 + -(-k // BLOCK))
        best = np.argpartition(bound, -ahead, axis=1)[:, -ahead:]
        opened = np.zeros(bound.shape, bool)
        np.put_along_axis(opened, best, True, axis=1)
        self._open(opened, single, rare, result)
        least = self._least(result[np.arange(count)[:, None], best].reshape(count, -1), k)
        self._open(~opened & (bound >= least[:, None] * (1 - error)), single, rare, result)
        rare, result = rare.reshape(count, -1), result.reshape(count, -1)
        likely = (result > 0) & (result >= self._least(result, k)[:, None] * (1 - 2 * error))
        exact = np.zeros((count, len(self.ids)))
        for i, every in enumerate(likely):
            found = np.flatnonzero(every)
            exact[i, found] = self._common_part(query[i], found) + rare[i, found]
        return exact

    def _build(self) -> None:
        """Frequent terms as a table for each block, in single precision."""
        column, impact = self.common
        self.dense = np.zeros((self.blocks, int(self.column.max(initial=-1)) + 1, BLOCK), np.float32)
        for block, table in enumerate(self.dense):
            first = self.first[block * BLOCK:(block + 1) * BLOCK + 1]
            part = slice(first[0], first[-1])
            table[column[part], np.repeat(np.arange(BLOCK), np.diff(first))] = impact[part]
        self.peak = self.dense.max(axis=2).T

    @staticmethod
    def _least(cosine: np.ndarray, k: int) -> np.ndarray:
        """The ``k``-th largest of each row, 0 for shorter rows."""
        return np.partition(cosine, -k, axis=1)[:, -k].astype(float) if cosine.shape[1] > k else np.zeros(len(cosine))

    def _rare_part(self, term: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """What rare terms add to the cosines of one text with all examples."""
        size = self.size[term]
        place = _places(self.start[term], size)
        return np.bincount(self.at[place], np.repeat(weight, size) * self.impact[place], self.blocks * BLOCK)

    def _common_part(self, query: np.ndarray, found: np.ndarray) -> np.ndarray:
        """What frequent terms add to the cosines of one text with the examples ``found``."""
        (column, impact), size = self.common, self.first[found + 1] - self.first[found]
        place = _places(self.first[found], size)
        return np.bincount(np.repeat(np.arange(len(found)), size), query[column[place]] * impact[place], len(found))

    def _open(self, opened: np.ndarray, query: np.ndarray, rare: np.ndarray, result: np.ndarray) -> None:
        for block in np.flatnonzero(opened.any(axis=0)):
            texts = opened[:, block]
            if texts.mean() > 0.7:  # all of them cost less than picking these
                texts = slice(None)
            result[texts, block] = query[texts] @ self.dense[block] + rare[texts, block]

    def nearest(self, cosine: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and cosines of the ``k`` nearest examples and of all that tie with the last."""
        found = np.flatnonzero(cosine >= 1e-12)
        least = np.partition(cosine[found], -k)[-k] if len(found) > k else 0.0
        found = found[cosine[found] >= least - 1e-12]
        found = found[np.lexsort((self.ids[found], -np.round(cosine[found], 12)))]
        return found, cosine[found]

    def scores(self, texts: Terms, k: int = NEIGHBOURS) -> tuple[np.ndarray, list[list[int]]]:
        """Share of toxic votes, drawn to the overall share by half the nearest one's vote, and the nearest ids."""
        score, evidence = np.full(len(texts.first) - 1, self.blank_score), [[]] * (len(texts.first) - 1)
        filled = np.flatnonzero(np.diff(texts.first)) if self.blocks else []
        for first in range(0, len(filled), TEXTS):
            rows = filled[first:first + TEXTS]
            for i, every in zip(rows, self.cosines(texts.take(rows), k), strict=True):
                found, cosine = self.nearest(every, k)
                votes = (cosine / cosine[0]) ** 2 if len(found) else cosine
                score[i] = (votes @ self.labels[found] + self.prior / 2) / (votes.sum() + 1 / 2)
                evidence[i] = self.ids[found[:3]].tolist()
        return score, evidence


def telling_weight(ids: np.ndarray, toxic: np.ndarray, terms: Terms, idf: np.ndarray) -> int:
    """The weight under which the fewest examples kept apart are mistaken; of equals the least."""
    apart = np.arange(len(ids)) % 3 == 0  # examples come in the order of a hash
    rest, tried = np.flatnonzero(~apart)[:2 * TRIED], np.flatnonzero(apart)[:TRIED]
    if not 0 < toxic[tried].sum() < len(tried):
        return TELLING[0]
    known, telling = terms.take(rest), telling_terms(terms.take(rest), toxic[rest], len(idf))

    def hits(weight: int) -> int:
        index = ExampleIndex(ids[rest], toxic[rest], known, idf * np.where(telling, weight, 1))
        return ((index.scores(terms.take(tried))[0] >= TOXIC_FROM) == (toxic[tried] > 0)).sum()

    return max(TELLING, key=hits)


def _example_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch.column("text"), TEXT_BYTES):
            part = batch.slice(low, high - low)
            terms = text_terms(part.column("text"))
            first = pa.array(terms.first, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("toxic"), pa.ListArray.from_arrays(first, terms.term.view(np.int64)),
                 pa.ListArray.from_arrays(first, pa.array(terms.count, pa.int32()))], ["doc_id", "toxic", "terms", "counts"])


def _frequencies(vocabulary: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for low, high in slices(batch.column("text"), TEXT_BYTES):
                terms = text_terms(batch.column("text").slice(low, high - low)).numbered(vocabulary)
                seen += np.bincount(terms.term, minlength=len(vocabulary))
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], ["term", "seen"])
    return run


def _scores(shared: Broadcast):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, vocabulary = shared.value
        for batch in batches:
            for low, high in slices(batch.column("text"), TEXT_BYTES):
                part = batch.slice(low, high - low)
                score, evidence = index.scores(text_terms(part.column("text")).numbered(vocabulary))
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), pa.array(score), pa.array(evidence, pa.list_(pa.int64()))],
                    ["row", "score", "evidence"])
    return run


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Documents whose labels are kept for testing: a third, by checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_toxicity(documents: DataFrame, labels: DataFrame, keep: list[str] | None = None,
                   max_examples: int = 10_000) -> DataFrame:
    """``held_out``, ``score``, ``predicted`` and ``evidence`` for every document.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); of its rows outside the
    held-out third, those ``max_examples`` with the least hash are the
    examples.  ``score`` lies between 0 and 1, ``predicted`` is 1 from 0.7 on,
    and ``evidence`` holds the ids of the nearest examples.  ``keep`` names
    the columns of ``documents`` to carry along (``doc_id`` by default).
    Texts without any term of the examples, null and empty ones too, get the
    share of toxic examples among such texts; without any labels every score is 0.5.
    Repeated rows are scored alike; of several labels of a document the
    largest counts.
    """
    staging = Staging(documents.sparkSession, "toxicity")
    known = (labels.where("toxic is not null and doc_id is not null").where(~held_out())
             .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples))
    known = F.broadcast(staging.store(known, "known"))  # max_examples rows of two numbers
    examples = staging.store(documents.select("doc_id", "text").join(known, "doc_id"), "examples")
    held = (map_batches(examples.select("doc_id", "toxic", "text"), _example_terms,
                        "doc_id long, toxic int, terms array<long>, counts array<int>")
            .orderBy(F.xxhash64("doc_id"), "doc_id").toArrow())
    ids, toxic = (held.column(c).to_numpy().astype(np.int64) for c in ("doc_id", "toxic"))
    size = pc.list_value_length(held.column("terms")).to_numpy()
    hashed = Terms(np.concatenate(([0], np.cumsum(size))), pc.list_flatten(held.column("terms")).to_numpy().view(np.uint64),
                   pc.list_flatten(held.column("counts")).to_numpy())
    del held, size  # the largest things here, and not needed while jobs run
    vocabulary = np.unique(hashed.term)
    terms = hashed.numbered(vocabulary)
    del hashed
    found = (map_batches(documents.select("text"), _frequencies(vocabulary), "term long, seen long")
             .groupBy("term").agg(F.sum("seen").alias("seen")).toArrow())
    seen = np.ones(len(vocabulary))
    seen[found.column("term").to_numpy()] = found.column("seen").to_numpy()
    idf = np.log(1 + documents.count() / seen)
    weight = telling_weight(ids, toxic, terms, idf)
    index = ExampleIndex(ids, toxic, terms, idf * np.where(telling_terms(terms, toxic, len(idf)), weight, 1))
    del terms
    # Within the function it would be held twice, as an object and as bytes, and be built anew for each task.
    shared = documents.sparkSession.sparkContext.broadcast((index, vocabulary))

    row = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep or ["doc_id"]]).alias("row"), "text",
                           F.col("doc_id").alias("own"))
    kind = row.schema["row"].dataType.simpleString()
    scored = map_batches(row.select(F.struct("row", "own").alias("row"), "text"), _scores(shared),
                         f"row struct<row:{kind},own:bigint>, score double, evidence array<long>")
    return scored.select("row.row.*", held_out("row.own").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "evidence")


def run_score_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labels."""
    return score_toxicity(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
