"""Groups of spelling variants: words one edit apart, and for each the common form that it probably stands for.

Two words one edit apart share a half of the shorter one: an edit leaves either the half before it in place, or moves
the half behind it by one at most. So every word offers its two halves as chunks to words of its own length and of one
letter more, and to words of one letter less its grams at the chunks' places and a shift of one. Equal chunks
make a pair to verify. Where many words share a chunk, what is left of them is halved again, until few do or a letter
is left; so common beginnings and endings don't pair all words that have them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.sources.scratch import Scratch

LETTERS = "A-Za-zÀ-ÿ"
FEW = 16  # words that share what is left of them after a chunk's removal, to be paired outright
PART = 1 << 20  # characters of a text at a time
HELD = 100_000  # different words that a task counts before it passes them on


def text_slices(text: str, size: int = PART) -> Iterator[str]:
    """A text in slices of about `size` characters that cut no run of letters."""
    at, inside = 0, re.compile(f"[{LETTERS}]*")
    while at < len(text):
        end = inside.match(text, min(len(text), at + size)).end()
        yield text[at:end]
        at = end


def _counted(least_length: int):
    word = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                              ["word", "n"])
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                for part in text_slices(text.as_py() or ""):
                    counts.update(word.findall(part.encode().lower().decode()))  # bytes have only A to Z lowered
                if len(counts) > HELD:
                    yield out()
                    counts.clear()
        yield out()
    return run


def count_words(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """Runs of Latin letters in all texts with A to Z in lower case, and how often each occurs (word, n)."""
    return (docs.select("text").mapInArrow(_counted(least_length), "word string, n long").groupBy("word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))


def near_pairs(words: DataFrame, scratch: Scratch, few: int = FEW) -> DataFrame:
    """The pairs of `words` (word, n) that are one inserted, deleted or replaced code point apart, each once.

    Columns x, x_n, y, y_n. A row of the search stands for a word without `size` letters from `first` on, where the
    edit must lie; in the role of the longer word (`more` = 1), one letter more is left out.
    """
    length = F.length("word")
    left = words.where(length > 0).withColumn("more", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        "word", "n", "more", F.lit(0).alias("first"), (length - F.col("more")).alias("size"))
    found, rounds = None, 0
    while True:
        half = F.floor(F.col("size") / 2).cast("int")
        behind = F.struct((F.col("first") + half).alias("first"), (F.col("size") - half).alias("size"))
        before = F.struct(F.col("first"), half.alias("size"))
        chunks = left.withColumn("open", F.explode(F.array(behind, before))).select("word", "n", "more", "open.*")
        chunks = chunks.withColumn("key", F.concat_ws(
            "|", "first", "size", F.substring("word", F.lit(1), F.col("first")),
            F.substring("word", F.col("first") + F.col("size") + F.col("more") + 1, F.length("word"))))
        groups = chunks.groupBy("key").agg(F.count("*").alias("members"), F.min("more").alias("least"))
        shared = groups.where("members > 1 and least = 0").select("key", "members")
        chunks = scratch.keep(chunks.join(shared, "key"), f"chunks-{rounds}")
        last = (F.col("members") <= few) | (F.col("size") <= 1)
        ready = chunks.where(last)
        x = ready.where("more = 0").select("key", F.col("word").alias("x"), F.col("n").alias("x_n"))
        y = ready.select("key", "more", F.col("word").alias("y"), F.col("n").alias("y_n"))
        pairs = x.join(y, "key").where("(more = 1 or x < y) and levenshtein(x, y, 1) = 1").select("x", "x_n", "y", "y_n")
        found = pairs if found is None else found.unionByName(pairs)
        left = chunks.where(~last).select("word", "n", "more", "first", "size").distinct()
        if left.isEmpty():
            return found.distinct()
        rounds += 1


def group_spellings(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5,
                    few: int = FEW) -> DataFrame:
    """Words of `docs` (text: string) with the more common word that each seems to be a variant of.

    A row per word of `least_length` letters and `least_count` occurrences in all texts: word, form, root, n, n_near,
    form_n. n_near counts the words one edit away. The most common of them (ties: the smallest) is the
    word's form if it occurs `ratio` times as often or more, else form is null. root follows the forms to
    the last one, and is the word itself where it has none. Null and empty texts have no words; repeated rows count as
    often as they occur; other columns aren't read.
    """
    scratch = Scratch(docs.sparkSession, "spelling")
    words = scratch.keep(count_words(docs, least_length, least_count), "words")
    pairs = scratch.keep(near_pairs(words, scratch, few), "pairs")
    both = pairs.unionByName(pairs.selectExpr("y as x", "y_n as x_n", "x as y", "x_n as y_n"))
    best = both.groupBy("x").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("y_n")).alias("n"), "y")).alias("best"))
    named = words.join(best, words["word"] == best["x"], "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        *(F.when(-F.col("best.n") >= ratio * F.col("n"), c).alias(k) for k, c in (
            ("form", F.col("best.y")), ("form_n", -F.col("best.n")))))
    named = scratch.keep(named, "forms")
    # Each round doubles the steps that a root is away. Counts grow along the way, so it ends.
    roots, rounds = named.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = scratch.keep(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), f"roots-{rounds}")
        if roots.where("moved").isEmpty():
            break
        roots, rounds = roots.drop("moved"), rounds + 1
    return named.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
