"""Token ids of whole texts, by the public tokenizer files of the `tokenizers` library."""

from __future__ import annotations

import functools
import os
import string
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from turnstile.llm.shingles import SPACE, text_parts

CACHED_WORDS = 250_000

# By byte: a text can be cut between two bytes that share a bit here. Bit 1 is for the start of a word, 2 for its end, and
# 4 for punctuation after a letter.
BEFORE, AFTER = np.where(SPACE, 1, 2).astype(np.uint8), np.where(SPACE, 2, 1).astype(np.uint8)
BEFORE[list(string.ascii_letters.encode())] |= 4
AFTER[list(string.punctuation.encode())] |= 4


class _Letters(dict):
    """What the tokenizer's own normalizer and splitter make of a single letter (a blank if not one piece)."""

    def __init__(self, tokenizer):
        self.tokenizer = tokenizer

    def __missing__(self, code: int) -> str:
        text = self.tokenizer.normalizer.normalize_str(chr(code))
        parts = [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        self[code] = parts[0] if len(parts) == 1 else " "
        return self[code]


class WordEncoder(dict):
    """Encode texts through a cache of words, for tokenizers that never join two words.

    This holds for tokenizers whose split pattern leaves white space out and takes a run of
    letters, or of punctuation, as one piece. Texts are cut at white space and before punctuation
    that follows a letter, and each different word of some texts is looked up once. A new word of
    letters, with or without punctuation after it, goes straight to the tokenizer's model; any
    other takes the whole way through the tokenizer. When the cache is full, words that were not
    needed since it was last half full are dropped.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.type = np.dtype("<u4" if self.tokenizer.get_vocab_size() > 1 << 16 else "<u2")
        self.letters = _Letters(self.tokenizer)
        self.older: dict[str, bytes] = {}
        self.ignores_case = all(self.letters[ord(x)] == self.letters[ord(x.lower())] for x in string.ascii_uppercase)
        # Cutting or lower case could break or make special tokens, and some letters only join a mark in lower case. The
        # marks are U+0300 to U+036F, which begin with these two bytes.
        special = (t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values())
        self.whole = (b"\xcc", b"\xcd", *special)

    def __missing__(self, word: str) -> bytes:
        found = self.older.get(word)
        if found is None:
            found = self._new(word)
        self[word] = found
        return found

    def _new(self, word: str) -> bytes:
        core = word.rstrip(string.punctuation)
        if core.isalpha() and unicodedata.is_normalized("NFC", core) and " " not in (
                letters := core.translate(self.letters)):
            found = array(self.type.char, [t.id for t in self.model.tokenize(letters)]).tobytes()
            return found + self[word[len(core):]] if len(core) < len(word) else found
        return array(self.type.char, self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _encode(self, data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
        """The ids of each text in data; bounds are where they start, and the end."""
        if len(self) > CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        text = data.tobytes()
        lower = text.lower()
        whole = any(x in lower for x in self.whole)
        before, after = (np.frombuffer(text.translate(x.tobytes()), np.uint8) for x in (BEFORE, AFTER))
        cuts = np.flatnonzero((before[:-1] & after[1:] & (3 if whole else 7)) != 0) + 1
        starts = np.concatenate([[0], cuts, [len(data)]]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(
            lower if self.ignores_case and not whole else text)).dictionary_encode()
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = pa.array([*map(self.__getitem__, different)], pa.binary())
        _, ends, ids = known.take(words.indices).buffers()
        ends = np.frombuffer(ends, np.int32)[np.searchsorted(starts, bounds)] // self.type.itemsize
        ids = np.frombuffer(ids or b"", self.type, ends[-1])
        return [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Each text's ids in order (null: none), of two bytes each if the vocabulary allows, else four."""
        last: list[np.ndarray] = []  # the parts of a text that may go on
        for data, bounds, _, at in text_parts(texts, 1):
            if last and not at:
                yield np.concatenate(last)
                last = []
            *done, end = self._encode(data, bounds)
            yield from done
            last.append(end)
        if last:
            yield np.concatenate(last)


@functools.cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each Python process, so that tasks go on with what earlier ones learnt."""
    return WordEncoder(path)
