"""Periodic runs against a search of all periods at all places; all texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np

from tessera.llm import periodic_runs as module
from tessera.llm.periodic_runs import find_runs, periodic_runs


def by_trial(words: list, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run, by comparing the words with themselves for each period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least, 3 * period):
                    found.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((start, size, period) for (start, size), period in found.items())


def odd_documents(seed: int) -> list[list[int]]:
    make = random.Random(seed)
    docs = [[], [0], [0] * 24, [0] * 23, [0, 1] * 30, [0] * 70 + [1] * 70]
    for _ in range(60):
        letters, text = make.randint(1, 4), []
        while len(text) < make.randint(0, 300):
            block = [make.randrange(letters) for _ in range(make.randint(1, 30))]
            text += block * make.choice([1, 1, 2, 3, 4, 9]) + block[:make.randint(0, len(block))]
        docs.append(text)
    return [*docs, docs[-1], docs[-2]]


def found_in(docs: list[list[int]], least: int) -> list[list[tuple[int, int, int]]]:
    sizes = np.array(list(map(len, docs)))
    runs = periodic_runs(np.array([word for doc in docs for word in doc], np.int32), sizes, least)
    rows = [(s, e - s, p) for s, e, p in zip(*(x.tolist() for x in runs))]
    ends = np.cumsum(sizes).tolist()
    return [[(s - end + len(doc), n, p) for s, n, p in rows if end - len(doc) <= s < end]
            for doc, end in zip(docs, ends)]


def test_all_runs_are_found(monkeypatch):
    monkeypatch.setattr(module, "PAIRS_AT_ONCE", 500)
    for seed in range(12):
        for least in (24, 9):
            docs = odd_documents(seed)
            assert found_in(docs, least) == [by_trial(doc, least) for doc in docs]


def test_a_sequence_without_cubes_has_no_runs():
    words = [bin(i).count("1") % 2 for i in range(1 << 14)]
    assert found_in([words], 24) == [[]]


def test_collapsed_text_keeps_one_period(spark, monkeypatch):
    rows = [(1, "a b\tc " * 9 + "d"), (2, None), (3, ""), (4, " \n"), (5, "one  two"), (5, "one  two"), (6, "x " * 30)]
    docs = spark.createDataFrame(rows, "id int, text string").withColumnRenamed("id", "start")
    out = sorted(find_runs(docs).collect(), key=lambda row: row.start)
    assert [row.collapsed for row in out] == ["a b c d", "", "", "", "one two", "one two", "x"]
    assert [[tuple(run) for run in row.runs] for row in out] == [[(0, 27, 3)], [], [], [], [], [], [(0, 30, 1)]]
    assert [row.n_words for row in out] == [28, 0, 0, 0, 2, 2, 30]


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "text string")).collect() == []
