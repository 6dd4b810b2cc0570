"""Token ids of whole texts from a public tokenizer file, for use inside Spark tasks."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# A private-use character that stands between words encoded in one call.
MARK = "\ue000"

# A letter and the sentence sign after it. The capital I with a dot turns into a letter and a mark, which joins signs.
SIGNS = r"([^\PL\x{130}])([.,:;!?*#%&])"

# Words remembered at once, which bounds a worker's memory; beyond that those met only once are forgotten.
REMEMBERED_WORDS = 600_000
# New words encoded in one call; the library's own notes on each token take far more memory than the ids.
CALL_WORDS = 2000


def tokenizer_json(path: str | None = None) -> str:
    """The tokenizer's definition, read on the driver and shipped with the job."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text(encoding="utf-8")


def _joined(lists: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """One flat array and the offsets of its parts."""
    ends = np.cumsum([0, *map(len, lists)])
    return np.concatenate([np.zeros(0, np.int32), *lists]).astype(np.int32), ends


def _gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``flat[start:start + size]`` one after another."""
    ends = np.cumsum(sizes)
    return flat[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)]


class TextEncoder:
    """Encodes texts as ``tokenizers`` does without special tokens.

    Some tokenizers drop white space and never join characters across it. For
    them each distinct word is encoded once and remembered, and a text is put
    together from its words' ids; for all others the whole text is encoded.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        a, b = self._ids("Ab's"), self._ids("b2.")
        self.by_word = self._ids("Ab's b2.") == self._ids("Ab's\n \nb2.") == a + b and not self._ids(" \n")
        # Sentence signs that never join the letters before them make words of their own, and so may capitals.
        self.apart = self._ids("Ab,") == self._ids("Ab ,") and self._ids("é.,:Ab") == self._ids("é .,:Ab")
        self.folds = self._ids("AB'S Ab") == self._ids("ab's ab")
        self.mark = np.asarray(self._ids(MARK), np.int32)
        self.known: dict[str, int] = {}
        self.flat, self.ends, self.met = np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0, np.int32)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        """Keep the words met in more than one batch, or none if they are too many."""
        keep = np.flatnonzero(self.met > 1)
        keep = keep[:0] if 2 * len(keep) > REMEMBERED_WORDS else keep
        words, sizes = list(self.known), np.diff(self.ends)[keep]
        self.known = {words[k]: i for i, k in enumerate(keep.tolist())}
        self.flat = _gather(self.flat, self.ends[keep], sizes)
        self.ends, self.met = np.append(0, np.cumsum(sizes)), np.ones(len(keep), np.int32)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids and offsets of each word, from one call over all of them joined by marks."""
        width = len(self.mark)
        if not width or any(MARK in w for w in words):
            return _joined([np.asarray(self._ids(w), np.int32) for w in words])
        joined = self.tokenizer.encode_batch_fast([f" {MARK} ".join(words)], add_special_tokens=False)[0]
        ids = np.asarray(joined.ids, np.int32)
        window = np.lib.stride_tricks.sliding_window_view(np.append(ids, np.full(width, -1, np.int32)), width)
        marks = np.flatnonzero((window == self.mark).all(axis=1))
        starts, ends = np.append(0, marks + width), np.append(marks, len(ids))
        return _gather(ids, starts, ends - starts), np.append(0, np.cumsum(ends - starts))

    def _numbers(self, words: list[str]) -> np.ndarray:
        """The number of each word; words not seen before are encoded first."""
        known = self.known
        new = list(dict.fromkeys(w for w in words if w not in known))
        for part in (new[i:i + CALL_WORDS] for i in range(0, len(new), CALL_WORDS)):
            flat, ends = self._encode_words(part)
            known.update(zip(part, range(len(known), len(known) + len(part)), strict=True))
            self.flat, self.ends = np.append(self.flat, flat), np.append(self.ends, ends[1:] + self.ends[-1])
            self.met = np.append(self.met, np.zeros(len(part), np.int32))
        numbers = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        self.met[numbers] += 1
        return numbers

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts in one flat array, with one offset more than texts; NULL counts as empty."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        if not self.by_word:
            return _joined([np.asarray(self._ids(x), np.int32) for x in texts.to_pylist()])
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        if self.apart:
            texts = pc.replace_substring_regex(texts, SIGNS, r"\1 \2")
        lists = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = lists.flatten().dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if self.folds:
            distinct = [w.lower() if w.isascii() else w for w in distinct]
        at = self._numbers(distinct)[words.indices.to_numpy()]
        sizes = self.ends[at + 1] - self.ends[at]
        upto = np.append(0, np.cumsum(sizes))
        bounds = np.append(0, np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)))
        return _gather(self.flat, self.ends[at], sizes), upto[bounds]


@lru_cache(maxsize=1)
def encoder(definition: str) -> TextEncoder:
    """One encoder per worker, kept with its words between tasks."""
    return TextEncoder(definition)


def with_end(ids: np.ndarray, ends: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Close every text's ids with ``end_id``."""
    return np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
