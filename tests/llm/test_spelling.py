"""Spelling variants against a comparison of all pairs of words."""

import itertools
import random
import re
from collections import Counter

import pytest

from turnstile.llm.spelling import group_spellings, text_slices


def near(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(texts, length, count, ratio):
    runs = re.findall("[A-Za-zÀ-ÿ]+", "\n".join(t or "" for t in texts))
    n = Counter("".join(c.lower() if c.isascii() else c for c in w) for w in runs)
    n = {w: k for w, k in n.items() if len(w) >= length and k >= count}
    links = {w: [] for w in n}
    for a, b in itertools.combinations(n, 2):
        if near(a, b):
            links[a].append(b)
            links[b].append(a)
    form = {}
    for w in n:
        best = min(links[w], key=lambda x: (-n[x], x), default=None)
        form[w] = best if best and n[best] >= ratio * n[w] else None
    out = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        out[w] = (form[w], root, n[w], len(links[w]), n.get(form[w]))
    return out


@pytest.mark.parametrize("few", [1, 16])
def test_variants_match_all_pairs(spark, few):
    rnd = random.Random(8)
    texts = [None, "", "x × y", "ÉTÉ été Été", "ab " * 40, "b " * 9]
    stems = ["".join(rnd.choices("abé", k=rnd.randrange(2, 9))) for _ in range(60)]
    for k, stem in enumerate(stems):  # made-up words with common beginnings and endings, and edits of them
        word = "pre" * (k % 3) + stem + "tion" * (k % 2)
        texts.append(f"{word} {word.upper()}, " * rnd.choice((1, 3, 40)))
        for _ in range(4):
            at = rnd.randrange(len(word) + 1)
            texts.append((word[:at] + rnd.choice(("", "a", "×")) + word[at + rnd.randrange(2):] + ".") * rnd.choice((1, 2, 6)))
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int").repartition(3)
    got = group_spellings(docs, 2, 2, 3, few).collect()
    want = expected(texts, 2, 2, 3)
    assert {r.word: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert any(root != form for form, root, *_ in want.values() if form)
    assert group_spellings(docs.where("text is null")).count() == 0


def test_slices_cut_no_word():
    text = "añb, cde  f" * 20 + "g" * 50
    assert list(text_slices("", 3)) == [] and "".join(text_slices(text, 7)) == text
    found = [w for part in text_slices(text, 7) for w in re.findall("[a-zÀ-ÿ]+", part)]
    assert found == re.findall("[a-zÀ-ÿ]+", text)
