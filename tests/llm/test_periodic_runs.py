"""Periodic runs against brute force; all texts are made up."""

import random

import numpy as np

from pumpline.llm.periodic_runs import find_periodic_runs, periodic_runs


def plain_runs(words):
    runs = []
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length, whole = end - at + period, words[at:end + period]
            if length >= max(24, 3 * period) and not any(whole[p:] == whole[:-p] for p in range(1, period)):
                runs.append((at, length, period))
            at = max(end, at + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_brute_force():
    rnd = random.Random(1)
    for _ in range(150):
        texts = []
        for _ in range(rnd.randrange(1, 5)):
            kinds, words = rnd.choice([1, 2, 3, 30]), []
            while len(words) < rnd.choice([0, 30, 150]):
                block = [rnd.randrange(kinds) for _ in range(rnd.choice([1, 3, 8, 9, 16, 17, 33]))]
                words += (block * rnd.randrange(1, 7))[:rnd.randrange(1, 150)]
            texts.append(words)
        offsets = np.cumsum([0, *map(len, texts)])
        got = list(zip(*(x.tolist() for x in periodic_runs(np.array(sum(texts, []), np.int64), offsets)), strict=True))
        assert got == [(int(first) + at, length, period) for first, words in zip(offsets, texts, strict=False)
                       for at, length, period in plain_runs(words)]


def test_texts_are_cut_to_the_first_period(spark):
    rows = [(1, "a " + "x  Y\n" * 12 + "b", "r"), (2, None, "r"), (3, "", "r"), (3, "", "r"), (None, "x " * 24, "r"), (4, "x " * 23, "r")]
    table = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = [(r.doc_id, [tuple(x) for x in r.runs], r.strongest and tuple(r.strongest), r.collapsed_text)
           for r in find_periodic_runs(table).collect()]
    assert sorted(got, key=str) == sorted([
        (1, [(1, 24, 2)], (1, 24, 2), "a x Y b"), (2, [], None, ""), (3, [], None, ""), (3, [], None, ""),
        (None, [(0, 24, 1)], (0, 24, 1), "x"), (4, [], None, " ".join("x" * 23))], key=str)
    assert find_periodic_runs(table.where("doc_id < 0")).count() == 0
