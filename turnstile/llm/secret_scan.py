"""Finding passwords, keys and tokens in texts.

Secrets of known shapes are found by pattern. Others show by their randomness: keys are drawn evenly from an
alphabet, while words and program names repeat some characters, keep to one kind of character for a while, and mix
vowels with consonants. Three tests measure this for the encoding that a run of characters seems to have: a
chi-squared statistic of its characters' counts, the number of runs of one kind, and the correlation between
neighbours. Each is compared with what writing gives, and longer runs say more. How much evidence is enough
depends on all the runs of similar length: few of those reported may be mere writing.

All work is done by Spark's own functions.
"""

from __future__ import annotations

import math
import string
from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.sources.scratch import Scratch

# Kinds in their order among spans that start together. Of an assignment, the value has 12 characters or more.
ASSIGN = (r"""(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|"""
          r"""[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PATTERNS = {"assign": ASSIGN, "access": "AKIA[A-Z0-9]{14,}", "hex": "[0-9a-f]{16,}", "random": "[A-Za-z0-9+/_-]{20,1000}"}
BASE = ("assign", "access", "hex")
VALUE = 12
FALSE_SHARE = 0.001  # of the reported runs that may be writing
GROUPS = 6  # of runs by length, each twice as long as the one before
STEP = 20  # evidence is counted in twentieths of a standard deviation

# What ordinary writing and program names show in runs of 20 characters, and how much this varies, times the root of 19.
# By encoding: size of the alphabet; chance that two characters are equal; share of changes between kinds of
# character; correlation between neighbours, as vowels or not.
WRITING = {
    "letters": (26, (0.060, 0.10), None, (-0.40, 0.80)),
    "base36": (36, (0.055, 0.24), (0.34, 0.53), (-0.24, 0.84)),
    "base64": (64, (0.050, 0.20), (0.32, 0.43), (-0.38, 0.82)),
}
KIND_OF = string.ascii_letters + string.digits + "+/_-"
KINDS = "a" * 26 + "A" * 26 + "0" * 10 + "+" * 4
VOWELS = "".join("v" if c in "aeiouyAEIOUY" else "c" for c in KIND_OF)


def _changes(text: Column) -> Column:
    """How often neighbouring characters differ."""
    return F.length(F.regexp_replace(text, r"(.)\1*", "x")) - 1


def _count(text: Column, char: str | Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char) if isinstance(char, str) else char, F.lit("")))


def randomness(token: Column) -> Column:
    """By how many standard deviations a run of 20 characters or more is more random than writing (null: only digits or marks)."""
    n = F.length(token).cast("double")
    kinds, vowels = F.translate(token, KIND_OF, KINDS), F.translate(token, KIND_OF, VOWELS)
    squares = F.aggregate(F.array_distinct(F.split(token, "")), F.lit(0.0),
                          lambda total, c: total + F.when(c == "", 0.0).otherwise(F.pow(_count(token, c), F.lit(2))))
    share = _count(vowels, "v") / n
    linked = F.when((share > 0) & (share < 1), 1 - _changes(vowels) / (n - 1) / (2 * share * (1 - share))).otherwise(1.0)

    def evidence(size: int, equal: tuple[float, float], change: tuple[float, float] | None,
                 neighbours: tuple[float, float]) -> Column:
        scale = F.sqrt(n - 1)
        # chi-squared over the alphabet, less its mean for writing, in units of how it varies there
        chi2 = size * squares / n - n
        usual, spread = size - 1 + (n - 1) * (size * equal[0] - 1), size * equal[1] * scale
        tests = [(usual - chi2) / spread, (linked - neighbours[0]) * scale / neighbours[1]]
        if change:
            tests.append((_changes(kinds) / (n - 1) - change[0]) * scale / change[1])
        return sum(tests[1:], tests[0]) / math.sqrt(len(tests))

    one_case = ~(token.rlike("[a-z]") & token.rlike("[A-Z]")) & ~token.rlike("[+/_-]")
    return (F.when(~token.rlike("[A-Za-z]"), None).when(token.rlike("^([a-z]+|[A-Z]+)$"), evidence(*WRITING["letters"]))
            .when(one_case, evidence(*WRITING["base36"])).otherwise(evidence(*WRITING["base64"])))


def thresholds(counts: list[tuple[int, int, int]], false_share: float = FALSE_SHARE) -> dict[int, float]:
    """The least evidence to report, for each group of lengths, from rows of group, evidence in steps, and number of runs.

    By Benjamini and Hochberg's rule: if all runs of a group were writing, at most `false_share` of as many as are
    reported would reach it by chance. Groups without such evidence are left out.
    """
    groups = defaultdict(list)
    for group, steps, n in counts:
        groups[group].append((steps, n))
    out = {}
    for group, rows in groups.items():
        every, above = sum(n for _, n in rows), 0
        for steps, n in sorted(rows, reverse=True):
            above += n
            if every * math.erfc(steps / STEP / math.sqrt(2)) / 2 <= false_share * above:
                out[group] = steps / STEP
    return out


def find_secrets(docs: DataFrame, false_share: float = FALSE_SHARE) -> DataFrame:
    """Where the texts of `docs` (doc_id, text: string) hold secrets: doc_id, and spans in order of their start.

    A span has start and end in code points (end exclusive), kind (assign, access, hex or random) and number (the kind's,
    from 0). Spans of the first three kinds are all that the patterns give; random ones are added where none of
    those lies. A row per row of `docs`; a null or empty text has an empty list. A run of more than 1000
    characters is judged a thousand at a time. Other columns aren't read.
    """
    scratch = Scratch(docs.sparkSession, "secrets")
    text = F.coalesce("text", F.lit(""))

    def matches(number: int, kind: str) -> Column:
        """Each match with the length of the text between it and the one before."""
        found = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"),
                             F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)).alias("token"))
        return F.transform(F.filter(found, lambda m: m["token"].isNotNull()), lambda m, k: F.struct(
            F.lit(number).alias("number"), k.alias("place"), F.length(m["gap"]).alias("gap"), m["token"].alias("token")))

    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       F.concat(*(matches(k, kind) for k, kind in enumerate(PATTERNS))).alias("found"))
    rows = rows.select("row", "doc_id", F.inline_outer("found"))
    length = F.length("token")
    random = F.col("number") == len(BASE)
    value = F.length(F.regexp_extract("token", ASSIGN, 1))
    rows = rows.select("row", "doc_id", "number", "place", (F.col("gap") + length).alias("step"), length.alias("length"),
                       F.when(F.col("number") == 0, value >= VALUE).otherwise(F.col("number").isNotNull()).alias("valid"),
                       F.when(random, F.floor(randomness(F.col("token")) * STEP)).alias("evidence"))
    order = Window.partitionBy("row", "number").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("end", F.sum("step").over(order)).withColumn("start", F.col("end") - F.col("length"))
    rows = scratch.keep(rows.select(
        "row", "doc_id", "number", "start", "end", "valid", "evidence",
        F.least(F.floor(F.log2(F.col("length") / 20)), F.lit(GROUPS - 1)).cast("int").alias("group")), "matches")

    counts = rows.where("evidence is not null").groupBy("group", "evidence").count().collect()
    enough = F.lit(False)
    for group, least in thresholds([tuple(r) for r in counts], false_share).items():
        enough = enough | ((F.col("group") == group) & (F.col("evidence") >= round(least * STEP)))
    random = F.col("number") == len(BASE)
    reported = F.when(random, F.coalesce(enough, F.lit(False))).otherwise(F.col("valid"))
    span = F.struct("start", "number", "end", F.element_at(F.array(*map(F.lit, PATTERNS)), F.col("number") + 1).alias("kind"))
    spans = rows.groupBy("row", "doc_id").agg(F.sort_array(F.collect_list(F.when(reported, span))).alias("spans"))
    known = F.filter("spans", lambda s: s["number"] < len(BASE))
    free = lambda s: (s["number"] < len(BASE)) | ~F.exists(known, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
    return spans.select("doc_id", F.filter("spans", free).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
