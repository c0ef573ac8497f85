"""Secrets in texts; all of those here are made up for the tests."""

import random
import re
import string

from pyspark.sql import functions as F

from turnstile.llm.secret_scan import find_secrets, randomness, span_text, thresholds

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)


def by_pattern(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))


def test_patterns_match_plain_search(spark):
    rnd = random.Random(6)
    parts = ["token", "Api_Key", "SECRET", "passwd", "=", ": ", '"', "'", " ", "é😀", "\n", "AKIA", "AKIAABCDEFGHIJKLMN",
             "0123456789abcdef", "abc", "deadbeef" * 3, "x1-y2.z3", "short", "the words of a sentence"]
    texts = ["".join(rnd.choices(parts, k=rnd.randrange(1, 25))) for _ in range(400)]
    texts += [None, "", "secret: token :abcdefghijklmnop", "ſecret=abcdefghijklmnop", "0" * 3000, "password=" + "k" * 12]
    docs = spark.createDataFrame([(k, t, "own") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r.doc_id: r.s for r in find_secrets(docs, 0.0).select("doc_id", span_text(F.col("spans")).alias("s")).collect()}
    assert got == {k: by_pattern(t or "") for k, t in enumerate(texts)}


def test_random_keys_are_told_from_writing(spark):
    rnd = random.Random(7)
    key = lambda n, a=string.ascii_letters + string.digits: "".join(rnd.choices(a, k=n))
    names = ["".join(rnd.choice(("get", "User", "Account", "list", "Order", "Table", "from", "Index", "Value")) for _ in range(6))
             for _ in range(300)]
    keys = [key(n) for n in (48, 64, 64, 88)]
    rows = [(k, f"é the {x} of") for k, x in enumerate(names + keys)]
    rows += [(1000, f"token = {keys[0]}"), (1000, f"token = {keys[0]}"), (1001, "1234567-" * 9 + " " + "-" * 30)]
    found = find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    spans = {r.doc_id: [(s.kind, s.start, s.end) for s in r.spans] for r in found}
    assert len(found) == len(rows) and not any(spans[k] for k in range(300)) and not spans[1001]
    assert [spans[300 + k] for k in range(4)] == [[("random", 6, 6 + len(x))] for x in keys]
    assert spans[1000] == [("assign", 0, 8 + 48)]
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_longer_runs_give_more_evidence(spark):
    rows = [("aQ3x" * 5,), ("aQ3xZ7kP" * 10,), ("1234-5678-" * 3,), ("anotherLongFunctionName",)]
    a, b, none, name = [r[0] for r in spark.createDataFrame(rows, "t string").select(randomness(F.col("t"))).collect()]
    assert none is None and name < a < b


def test_thresholds_follow_the_number_of_runs():
    writing = [(0, -20, 500), (0, 0, 400), (0, 30, 100)]
    assert thresholds(writing) == {} and thresholds([*writing, (0, 120, 5)]) == {0: 6.0}
    assert thresholds([(1, 80, 1)]) == {1: 4.0} and thresholds([(1, 80, 1), (1, 0, 1000)]) == {}
