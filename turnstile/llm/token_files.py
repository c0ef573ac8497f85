"""Files of raw token ids with a built-in index, for reading any document by its key.

A file holds the ids of some documents in ascending doc_id order, all of one width and each
document's followed by the end id, so training code can map the file and read on. Behind them
lies an index: the keys and starts in file order, and a minimal perfect hash that takes a key to
its place in them. Each slot keeps a fingerprint of its key, which tells absent keys apart.
Spark writes, commits and reads the files, so they can lie in any store that Spark reaches.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.shingles import mix
from turnstile.llm.tokens import encoder

TEXT_BYTES = 32 << 20  # of text for each file
FOOTER = struct.Struct("<8sQQQQ")  # mark, width of an id, ids, documents, buckets of the hash
MARK = b"TOKENIDS"


def perfect_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds by bucket, and the slot of each of the distinct keys; as many slots as keys.

    Buckets of several keys try seeds, largest bucket first, until their keys fall into free
    slots. Those of one key get a slot that is left, noted as a negative seed.
    """
    n, hashes = len(keys), mix(keys.astype(np.uint64))
    seeds = np.zeros(n // 3 + 1, np.int64)
    slots, taken = np.zeros(n, np.int64), np.zeros(n, bool)
    buckets = (hashes % np.uint64(len(seeds))).astype(np.int64)
    sizes = np.bincount(buckets, minlength=len(seeds))
    for size in range(sizes.max(initial=0), 1, -1):
        left, seed = np.flatnonzero(sizes[buckets] == size), 0
        while len(left):  # all open buckets of this size try one seed at a time
            found = _slots(hashes[left], seed, n)
            clash = taken[found]
            order = np.argsort(found, kind="stable")
            clash[order[1:]] |= found[order[1:]] == found[order[:-1]]
            fits = np.bincount(buckets[left], clash, len(seeds))[buckets[left]] == 0
            seeds[buckets[left[fits]]], slots[left[fits]] = seed, found[fits]
            taken[found[fits]] = True
            left, seed = left[~fits], seed + 1
    single = np.flatnonzero(sizes[buckets] == 1)
    slots[single] = np.flatnonzero(~taken)
    seeds[buckets[single]] = -slots[single] - 1
    return seeds, slots


def _slots(hashes: np.ndarray, seeds: int | np.ndarray, n: int) -> np.ndarray:
    return (mix(hashes ^ mix(np.atleast_1d(seeds + 1).astype(np.uint64))) % np.uint64(n)).astype(np.int64)


def _index(keys: list[int], sizes: list[int], width: int) -> bytes:
    """The bytes behind the ids: keys, starts, seeds, place and fingerprint by slot, footer."""
    keys, starts = np.array(keys, np.int64), np.cumsum([0, *sizes])
    distinct, first = np.unique(keys, return_index=True)
    seeds, slots = perfect_hash(distinct)
    places, prints = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.uint32)
    places[slots], prints[slots] = first, (mix(distinct.astype(np.uint64)) >> np.uint64(32)).astype(np.uint32)
    parts = (keys, starts.astype(np.int64), seeds, places, prints, np.array([len(distinct)], np.int64))
    return b"".join(x.tobytes() for x in parts) + FOOTER.pack(MARK, width, starts[-1], len(keys), len(seeds))


class TokenFile:
    """One file's content: ids of all its documents, and the place of any of them by key."""

    def __init__(self, content: bytes | memoryview, end: int):
        tail = len(content) - end - FOOTER.size
        mark, self.width, self.n_ids, n, buckets = FOOTER.unpack_from(content, tail)
        if mark != MARK:
            raise ValueError("not a file of token ids")
        self.ids = np.frombuffer(content, f"<u{self.width}", self.n_ids)
        at = self.n_ids * self.width

        def take(kind: str, count: int) -> np.ndarray:
            nonlocal at
            out = np.frombuffer(content, kind, count, at)
            at += out.nbytes
            return out

        self.keys, self.starts, self.seeds = take("<i8", n), take("<i8", n + 1), take("<i8", buckets)
        self.places, self.prints = take("<i8", n), take("<u4", n)
        self.slots = int(take("<i8", 1)[0])

    def document(self, place: int) -> np.ndarray:
        return self.ids[self.starts[place]:self.starts[place + 1]]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Documents' places by their keys, in constant time each; -1 where the file hasn't got one."""
        h = mix(keys.astype(np.uint64))
        seeds = self.seeds[(h % np.uint64(len(self.seeds))).astype(np.int64)]
        slots = np.where(seeds < 0, -seeds - 1, _slots(h, seeds, self.slots))
        places = self.places[slots]
        return np.where((self.prints[slots] == h >> np.uint64(32)) & (self.keys[places] == keys), places, -1)

    def all_places(self) -> np.ndarray:
        """Every document's place as the index gives it; those that share a key follow the first."""
        first = np.searchsorted(self.keys, self.keys)
        places = self.find(self.keys)
        if (places != first).any():
            raise ValueError("the index of a file of token ids doesn't lead to its documents")
        return places + np.arange(len(first)) - first


def _width(tokenizer: str, end_id: int) -> int:
    """Two bytes for an id if the vocabulary fits and the end id's last byte is plain text, else four."""
    width = encoder(tokenizer).type.itemsize
    return width if end_id < 1 << (8 * width - 1) else 4


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of `docs` (doc_id: integer, text: string) to a new folder.

    Files follow each other in doc_id order. A null or empty text is the end id alone. Rows that
    share a doc_id are all written, and the key finds the first. Rows without one are left out,
    since nothing could find them.
    """
    width = _width(tokenizer, end_id)
    end = end_id.to_bytes(width, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, keys, sizes = encoder(tokenizer), [], []
        for batch in batches:
            for some in (batch.slice(k, 500) for k in range(0, len(batch), 500)):
                ids = [x.astype(f"<u{width}").tobytes() + end[:-1] for x in words.encode(some.column("text"))]
                keys += some.column("doc_id").to_pylist()
                sizes += [(len(x) + 1) // width for x in ids]
                yield pa.RecordBatch.from_pydict({"value": pa.array(ids, pa.binary())})
        if keys:
            yield pa.RecordBatch.from_pydict({"value": pa.array([_index(keys, sizes, width)], pa.binary())})

    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # The writer ends every row with the separator, here the last byte of the end id.
    (docs.repartitionByRange(total // TEXT_BYTES + 1, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", end[-1:].decode()).text(folder))


def read_token_files(spark: SparkSession, folder: str, keys: list[int] | None = None) -> DataFrame:
    """Documents from files that write_token_files wrote: file, doc_id, start, n_tokens, ids.

    start counts the ids of the file before the document, ids are binary with four bytes each.
    Every document is reached through its file's index. With `keys` only those are looked up, each in
    constant time per file.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["file", "doc_id", "start", "n_tokens", "ids"]
        types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                if not len(content.as_buffer()):
                    continue
                file = TokenFile(content.as_buffer(), 1)
                places = file.all_places() if keys is None else file.find(np.array(keys, np.int64))
                places = places[places >= 0]
                for k in range(0, len(places), 500):
                    rows = [(path.as_py(), file.keys[p], file.starts[p], len(x := file.document(p)),
                             x.astype("<u4").tobytes()) for p in places[k:k + 500]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(
        read, "file string, doc_id long, start long, n_tokens long, ids binary")
