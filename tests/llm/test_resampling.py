"""Drawing documents by likeness to a target, against a plain count of features."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from turnstile.llm import shingles
from turnstile.llm.resampling import checksums, nth_pair, resample
from turnstile.sources.scratch import Scratch

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def expected(rows, target, percent=25):
    own = {k: features(t) for k, t in rows}
    s = Counter(b for _, x in own.values() for b in x)
    t = Counter(b for x in target for b in features(x)[1])
    s_all, t_all = sum(s.values()) + 10000, sum(t.values()) + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all)))
    out = {}
    for k, (words, found) in own.items():
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{k}".encode()).hexdigest()[:8], 16)
        out[k] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((k for k in own if len(own[k][0]) >= 20), key=lambda k: (-out[k][2], k))
    for rank, k in enumerate(able[:percent * len(able) // 100], 1):
        out[k][3] = rank
    return {k: tuple(v) for k, v in out.items()}


@pytest.mark.parametrize("few", [1, 1000])
def test_draw_matches_plain_count(spark, few):
    rnd = random.Random(2)
    word = ["".join(rnd.choices("abcdeé0Z", k=3)) for _ in range(200)]
    rows = [(k, " ".join(rnd.choices(word, k=rnd.randrange(5, 60)))) for k in range(120)]
    rows += [(200, None), (201, ""), (202, "--- !"), (203, "Über-Größe, 20%"), (204, "x" * 70 + " " + "y" * 65)]
    rows += [(205, ", ".join(rnd.choices(word, k=40_000)))]  # comes in several pieces
    target = [" ".join(rnd.choices(word[:40], k=30)) for _ in range(20)] + [None, ""]
    docs = spark.createDataFrame([(*r, "own") for r in rows], "doc_id long, text string, weight string").repartition(5)
    got = resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), few=few).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == expected(rows, target)


def test_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a " * 30), (1, "b " * 30), (1, "b " * 30), (2, "c")], "doc_id long, text string")
    target = spark.createDataFrame([("b",)], "text string")
    got = resample(docs, target, percent=34).collect()
    assert sorted((r.doc_id or 0, r.rank or 0) for r in got) in ([(0, 0), (1, 0), (1, 0), (2, 0)],)
    assert sorted((r.doc_id or 0, r.rank or 0) for r in resample(docs, target, percent=50).collect()) == [
        (0, 0), (1, 0), (1, 1), (2, 0)]
    assert resample(docs.where("false"), target).count() == 0
    assert [r.weight <= 0 for r in resample(docs, target.where("false")).collect()] == [True] * 4


def test_nth_pair_with_ties(spark):
    rnd = random.Random(4)
    rows = [(rnd.randrange(8), rnd.randrange(40)) for _ in range(500)]
    pairs = spark.createDataFrame(rows, "a long, b long").repartition(7)
    for n in (1, 250, 251, 500):
        assert nth_pair(pairs, n, Scratch(spark, "nth"), few=1) == sorted(rows)[n - 1]


def test_checksums_of_slices():
    data = np.frombuffer(bytes(range(97, 123)) * 9, np.uint8)
    starts, ends = np.array([0, 5, 7, 3]), np.array([3, 5, 200, 68])
    assert checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b]) for a, b in zip(starts, ends)]


@pytest.mark.parametrize("words", [1, 2, 5, 51])
def test_pieces_hold_each_run_once(monkeypatch, words):
    monkeypatch.setattr(shingles, "CHUNK_BYTES", 300)
    rnd = random.Random(words)
    text = "".join(rnd.choice(("a", "bc ", " ", "d" * rnd.randrange(1, 40))) for _ in range(3000)) + " " * 700 + "e" * 900
    data = np.frombuffer(text.encode(), np.uint8)
    runs = lambda w: [tuple(w[k:k + words]) for k in range(len(w) - words + 1)]
    cuts = list(shingles.pieces(data, words))
    assert len(cuts) > 5
    assert [r for a, b in cuts for r in runs(text[a:b].split())] == runs(text.split())
