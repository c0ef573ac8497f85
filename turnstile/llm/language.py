"""Language identification by string kernels.

Two texts are alike in so far as they share character n-grams of several lengths, each counted as
present or absent. The kernel sums this over the lengths (a blended spectrum) and is normalised, so long
texts don't outweigh short ones. A few landmark texts stand for all (Nyström's method), and kernel ridge
regression fits one score for each language against the rest. Texts are scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnstile.llm.shingles import in_slices

LENGTHS = (1, 2, 3, 4)
FEATURES = 1 << 13  # hashed n-grams
LANDMARKS = 384
PER_LANGUAGE = 1500
RIDGE = 1e-2
BATCH_CHARS = 1 << 17
UNKNOWN = "und"

_LETTER = np.array([chr(k).isalpha() for k in range(0x110000)])


def letters(text: str) -> np.ndarray:
    """Code points of a text in lower case, with one blank for each run of other characters than letters."""
    parts, blank = [], False
    for k in range(0, len(text) + 1, BATCH_CHARS):  # a long text takes no more room than its letters
        part = f"{' ' * (k == 0)}{text[k:k + BATCH_CHARS].lower()}{' ' * (k + BATCH_CHARS > len(text))}"
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), np.uint32)
        keep = _LETTER[codes]
        parts.append(np.where(keep, codes, 32)[keep | np.append(not blank, keep[:-1])].astype(np.uint32))
        blank = not keep[-1] if len(keep) else blank
    return np.concatenate(parts)


def presence(texts: list[np.ndarray]) -> np.ndarray:
    """One row per text, with a 1 for each hashed n-gram that occurs."""
    found = np.zeros((len(texts), FEATURES), np.float32)
    codes, rows, size = [], [], 0
    for row, text in enumerate(texts):
        for k in range(0, max(1, len(text) - LENGTHS[-1] + 1), BATCH_CHARS):  # parts share what an n-gram can reach over
            codes.append(text[k:k + BATCH_CHARS + LENGTHS[-1] - 1])
            rows.append(row)
            size += len(codes[-1])
            if size > BATCH_CHARS:
                _mark(found, codes, rows)
                codes, rows, size = [], [], 0
    if codes:
        _mark(found, codes, rows)
    return found


def weighted(found: np.ndarray) -> np.ndarray:
    """Rows of presence in place, scaled so that a text's kernel with itself is 1 and all lengths count alike."""
    share = FEATURES // len(LENGTHS)
    for k in range(len(LENGTHS)):
        block = found[:, k * share:(k + 1) * share]
        block /= np.sqrt(np.maximum(block.sum(axis=1, keepdims=True), 1) * len(LENGTHS))
    return found


def _mark(found: np.ndarray, texts: list[np.ndarray], rows: list[int]) -> None:
    """Set what occurs in parts of texts, in the texts' rows."""
    codes = np.concatenate(texts).astype(np.uint64)
    row, part = (np.repeat(x, [len(t) for t in texts]) for x in (rows, range(len(texts))))
    share = FEATURES // len(LENGTHS)
    rolled = np.zeros(len(codes), np.uint64)
    for k, n in enumerate(LENGTHS):
        rolled = (rolled[:len(codes) - n + 1] * np.uint64(0x9E3779B97F4A7C15)) ^ codes[n - 1:]
        slot = (rolled * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)).astype(np.int64) % share
        same = part[n - 1:] == part[:len(part) - n + 1]
        found[row[n - 1:][same], k * share + slot[same]] = 1


@dataclass
class LanguageModel:
    languages: list[str]
    landmarks: np.ndarray  # features x landmarks
    weights: np.ndarray  # landmarks x languages

    @classmethod
    def fit(cls, found: list[bytes], languages: list[str], landmarks: int = LANDMARKS,
            ridge: float = RIDGE) -> LanguageModel:
        """Learn from the packed rows of presence of labelled texts, in an order of chance: the first serve as landmarks."""
        if not found:
            return cls([], np.zeros((FEATURES, 0), np.float32), np.zeros((0, 0), np.float32))
        names = sorted(set(languages))
        rows = lambda a, b: weighted(np.unpackbits(np.frombuffer(b"".join(found[a:b]), np.uint8)).reshape(-1, FEATURES).astype(np.float32))
        marks = rows(0, landmarks).T
        kernel = np.concatenate([rows(k, k + 200) @ marks for k in range(0, len(found), 200)]).astype(np.float64)
        wanted = np.array([[1.0 if y == name else -1.0 for name in names] for y in languages])
        rare = 1 / np.sqrt([languages.count(name) for name in names])
        rare = np.array([rare[names.index(y)] for y in languages])[:, None]  # languages weigh alike
        kernel_rows, wanted = kernel * rare, wanted * rare
        penalty = ridge * (kernel[:len(marks.T)] + np.eye(len(marks.T)) * 1e-3)
        weights = np.linalg.solve(kernel_rows.T @ kernel_rows + penalty, kernel_rows.T @ wanted)
        return cls(names, np.ascontiguousarray(marks), weights.astype(np.float32))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Per text a language and its score from 0 to 1; `und` and 0 for a text without letters."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        rows, codes, size = [], [], 0
        for k, text in enumerate(texts):
            x = letters(text or "")
            if len(x) > 1 and self.languages:
                rows.append(k)
                codes.append(x)
                size += len(x)
            if rows and (size > BATCH_CHARS or len(rows) == 256 or k == len(texts) - 1):
                scores = weighted(presence(codes)) @ self.landmarks @ self.weights
                best = scores.argmax(axis=1)
                for at, b, s in zip(rows, best, scores[np.arange(len(rows)), best], strict=True):
                    out[at] = self.languages[b], float(np.clip((s + 1) / 2, 0, 1))
                rows, codes, size = [], [], 0
        return out


def fit_languages(labelled: DataFrame, per_language: int = PER_LANGUAGE, seed: int = 0) -> LanguageModel:
    """Fit on about `per_language` rows of each language of `labelled` (doc_id, text, lang: string).

    Which rows depends on `seed` and doc_id; a language with fewer gives all it has. Rows without text or
    language teach nothing, and without any labelled rows every text is `und`.
    """
    key = F.xxhash64(F.lit(seed), "doc_id")
    counts = labelled.where("lang is not null").groupBy("lang").count().collect()
    share = F.lit(0.0)  # of each language's rows; languages are few
    for r in counts:
        share = F.when(F.col("lang") == r["lang"], F.lit(per_language / r["count"])).otherwise(share)
    near = F.pmod(key, F.lit(1 << 40)) < share * F.lit(float(1 << 40))
    sample = labelled.where(near & F.col("text").isNotNull()).select("text", "lang", key.alias("key"))
    rows = sorted(sample.mapInArrow(_as_rows, "key long, found binary, lang string").collect())  # a kilobyte each
    return LanguageModel.fit([bytes(r["found"]) for r in rows], [r["lang"] for r in rows])


def _as_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's packed row of presence, without texts that have no letters."""
    for batch in batches:
        found = [np.packbits(presence([x]) > 0).tobytes() if len(x := letters(t.as_py())) > 1 else None
                 for t in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(found, pa.binary()), batch.column("lang")],
                                         ["key", "found", "lang"]).filter(pa.array([x is not None for x in found], pa.bool_()))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to `docs`, judging by the whole of each text alone.

    A null text, or one without letters, is `und` with score 0. Columns of these names are replaced.
    """
    columns = [c for c in docs.columns if c not in ("lang_pred", "score")]
    docs = docs.select(*columns)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found = shared.value.predict(batch.column("text").to_pylist())
            yield batch.append_column("lang_pred", pa.array([x for x, _ in found], pa.string())).append_column(
                "score", pa.array([s for _, s in found], pa.float64()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(predict, f"{schema}, lang_pred string, score double")
