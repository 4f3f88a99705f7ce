"""Runs of repeated words against a search of all periods. All texts are made up for these tests."""

import hashlib
import random

import numpy as np

from bytemeter.llm import periodic_runs as runs


def plain_runs(words):
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            size = j + q - i
            if size >= max(6, 4 * q) and not any(words[i:i + size - p] == words[i + p:i + size] for p in range(1, q)):
                found.append((i, size, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def some_words(rng):
    size = rng.randrange(60)
    words = [rng.randrange(rng.choice([1, 2, 3, 5])) for _ in range(size)]
    if rng.random() < 0.6 and size > 8:
        start, period = rng.randrange(size // 2), rng.randint(1, 6)
        words = words[:start] + [words[start + i % period] for i in range(size - start)]
    if words and rng.random() < 0.4:
        words[rng.randrange(len(words))] = 9
    return words * rng.choice([1, 1, 1, 4, 5])


def test_runs_equal_those_of_a_plain_search():
    rng = random.Random(5)
    for _ in range(3000):
        words = some_words(rng)
        assert [tuple(run) for run in runs.runs_of(np.array(words, np.int64)).tolist()] == plain_runs(words), words


def test_long_sequences():
    words = np.random.default_rng(1).integers(0, 3000, 30_000)
    assert runs.runs_of(words).tolist() == []
    assert runs.runs_of(words[np.arange(100_000) % 20_011]).tolist() == [[0, 100_000, 20_011]]
    assert runs.runs_of(np.zeros(100_000, np.int64)).tolist() == [[0, 100_000, 1]]


def test_report(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "one", "a a a a a a", "é é 1 é é 1 é é 1 é é 1 end", "x y " * 9 + "z " * 8 + "x y " * 9]
    texts += [" ".join(map(str, some_words(rng))) for _ in range(40)]
    docs = spark.createDataFrame([(i, text, "r", "c", 1) for i, text in enumerate(texts)], "doc_id long, text string, runs string, collapsed string, start int")
    got = {r.doc_id: r for r in runs.run_report(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        found, row = plain_runs(words), got[i]
        top = min(found, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=(None,) * 3)
        gone = {k for start, size, q in found for k in range(start + q, start + size)}
        assert (row.n_runs, row.start, row.length, row.period) == (len(found), *top)
        assert row.exponent_milli == (1000 * top[1] // top[2] if found else None)
        assert row.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in found).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(b" ".join(w for k, w in enumerate(words) if k not in gone)).hexdigest()
    assert runs.run_report(docs.limit(0)).count() == 0
