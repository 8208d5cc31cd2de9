"""Periodic runs: stretches of a text that repeat themselves word for word.

The method seeds and extends along diagonals.  A run of period ``q`` shows on
the diagonal of lag ``q``: every word equals the word ``q`` places on.  Word
sequences of ``k`` words are indexed for ``k = 16, 32, 64, ...``; at each size
only periods of at most ``k`` and, from the second size on, more than ``k / 2``
are looked for.  A run that is long enough holds at least ``k`` matches in a
row there, so no run goes without a seed.

A seed is a sequence with its next occurrence in the same text.  Within a run
the next occurrence is always exactly one period away: a nearer one would give
the run a second, smaller period (Fine and Wilf's theorem).  So it is enough
to pair neighbouring occurrences, and a phrase that stands in a text thousands
of times costs no more than one that stands there twice.  Seeds of one lag that
follow on each other cover one stretch, which is extended once and not again.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pumpline.llm.common import map_batches
from pumpline.llm.textbytes import slices

LEAST_WORDS = 24
LEAST_PERIODS = 3
SEED_WORDS = 16  # LEAST_WORDS - 8: the fewest matches in a row of any run, reached at period 8
RUN = "struct<start: long, length: long, period: long>"


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of a column of texts one after another, and the offsets of its rows."""
    lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words, row = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.greater(pc.binary_length(words), 0)
    counts = np.bincount(row.filter(filled).to_numpy(), minlength=len(texts))
    return words.filter(filled), np.concatenate(([0], np.cumsum(counts)))


def periodic_runs(words: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, in order of start, then period.

    ``words`` holds the number of each word, row after row; starts count from the
    first word of the first row.  Runs never cross rows.
    """
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    end = offsets[1:][row]
    # Numbers of the sequences that recur in their row; all others are -1 and leave the search.
    number = np.full(len(words), -1)
    keys, at, size, found = row * (words.max(initial=0) + 1) + words, np.arange(len(words)), 1, []
    while len(at):
        order = np.argsort(keys, kind="stable")
        keys, at = keys[order], at[order]
        same = keys[1:] == keys[:-1]
        if size >= SEED_WORDS:
            lag = (at[1:] - at[:-1])[same]
            found.append(_stretches(at[:-1][same], lag, size))
        recurs = np.append(same, False) | np.append(False, same)
        number[:] = -1
        number[at[recurs]] = np.cumsum(np.append(True, ~same))[recurs]
        at = np.flatnonzero((number >= 0) & (np.arange(len(words)) + 2 * size <= end))
        at = at[number[at + size] >= 0]
        keys = number[at] * (len(words) + 1) + number[at + size]
        size *= 2
    start, length, period = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _stretches(at: np.ndarray, lag: np.ndarray, size: int) -> np.ndarray:
    """Runs from the seeds of one size: positions ``at`` and distances to the next occurrence."""
    own = (lag <= size) & (lag > (size // 2 if size > SEED_WORDS else 0))
    at, lag = at[own], lag[own]
    order = np.lexsort((at, lag))
    at, lag = at[order], lag[order]
    opens = np.append(True, (np.diff(at) != 1) | (np.diff(lag) != 0))[:len(at)]
    first = np.flatnonzero(opens)
    last = np.append(first[1:], len(at))[:len(first)] - 1
    runs = np.stack([at[first], at[last] - at[first] + size + lag[first], lag[first]])
    return runs[:, runs[1] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs[2])]


def _strongest(length: np.ndarray, period: np.ndarray) -> int:
    """Index of the run with the most periods; of equal ones the first."""
    return max(range(len(length)), key=lambda i: (Fraction(int(length[i]), int(period[i])), -i))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for low, high in slices(batch.column("text")):
            part = batch.slice(low, high - low)
            words, offsets = split_words(part.column("text"))
            numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
            start, length, period = periodic_runs(numbers, offsets)
            # Of each run the first period stays.
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            kept = np.cumsum(change[:-1]) == 0
            kept_offsets = np.concatenate(([0], np.cumsum(kept)))[offsets]
            lists = pa.ListArray.from_arrays(pa.array(kept_offsets, pa.int32()), words.filter(pa.array(kept)))
            row = np.searchsorted(offsets, start, "right") - 1
            bounds = np.searchsorted(row, np.arange(len(part) + 1))
            runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - offsets[row], length, period)],
                                              ["start", "length", "period"])
            strongest = [a + _strongest(length[a:b], period[a:b]) if b > a else None
                         for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), runs),
                 runs.take(pa.array(strongest, pa.int64())), pc.binary_join(lists, " ")],
                ["row", "runs", "strongest", "collapsed_text"])


def find_periodic_runs(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut to its first period.

    A run is a longest stretch of words in which words one smallest period
    apart are the same, of at least 24 words and three periods.  Words are
    what stands between ASCII white space, compared as written.

    ``keep`` names the columns to carry along (``doc_id`` by default).  Added
    are ``runs``, with word number of the start (from 0), length and period
    in words, by start, then period; ``strongest``, the run with the most
    periods (the first of equals); and ``collapsed_text``, the words that no
    run drops, joined by one space.  A null or empty text has no run, a null
    ``strongest`` and an empty ``collapsed_text``.  Repeated rows are treated
    alike; an empty table gives an empty result.  Texts are searched whole, each by
    itself, so nothing is shuffled.
    """
    row = documents.select(F.struct(*[F.col(f"`{c}`") for c in keep or ["doc_id"]]).alias("row"), "text")
    schema = (f"row {row.schema['row'].dataType.simpleString()}, runs array<{RUN}>, strongest {RUN}, "
              "collapsed_text string")
    return map_batches(row, _find, schema).select("row.*", "runs", "strongest", "collapsed_text")


def run_digest(documents: DataFrame) -> DataFrame:
    """One row of figures per document: number of runs, the strongest one, and checksums of all runs and of the rest."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return find_periodic_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.*",
        F.expr("strongest.length * 1000 div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
