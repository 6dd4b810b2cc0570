"""The best segmentations of a text into SentencePiece pieces, and back.

The pieces that match parts of a text form a lattice. A forward Viterbi pass
gives every position the best score from the start; these scores are exact
heuristics for an A* search backward from the end, which so meets the
segmentations in order of score. No piece runs from one word into the next, so
the lattice falls apart into words: each distinct word is searched once, and a
text's best segmentations change only the words that lose least.
"""

from __future__ import annotations

import heapq
import os
import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from math import log
from pathlib import Path
from struct import pack

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
# Words remembered in each of two generations; a word that is met again moves to the younger one.
REMEMBERED_WORDS = 200_000
# Texts whose results a worker holds at once.
BATCH_TEXTS = 500
# New words of up to so many characters are searched side by side, so many at once.
SIDE_BY_SIDE, SHORT_WORD = 20_000, 48
# Above every code point; keys a step from a node of the tree of pieces by a character.
CODES = 0x110000


def piece_model(path: str | None = None) -> bytes:
    """The model's bytes, read on the driver and shipped with the job."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def _packed(ids: Sequence[int]) -> bytes:
    """Little-endian 32-bit ids."""
    return pack(f"<{len(ids)}i", *ids)


class Lattice:
    """Scored pieces of a model.

    Unigram models store log probabilities. Models of merged pairs store ranks
    instead; their pieces get the log probability that Zipf's law gives a rank.
    """

    def __init__(self, model: bytes):
        sp = SentencePieceProcessor(model_proto=model)
        size = sp.get_piece_size()
        own = [i for i in range(size) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        scores = {i: sp.get_score(i) for i in own}
        if all(x == int(x) for x in scores.values()):
            whole = sum(1 / (r + 1) for r in range(size))
            scores = {i: -log((min(-x, size) + 1) * whole) for i, x in scores.items()}
        self.pieces = {sp.id_to_piece(i): (i, scores[i]) for i in own}
        # What a piece can start with; a piece among them comes with its id and score.
        self.starts = {p[:i]: () for p in self.pieces for i in range(1, len(p))} | self.pieces
        nodes = {"": 0} | {p: i for i, p in enumerate(self.starts, 1)}
        steps = sorted((nodes[p[:-1]] * CODES + ord(p[-1]), i) for p, i in nodes.items() if p)
        self.steps, self.reached = (np.array(c, np.int64) for c in zip(*steps, strict=True))
        ends = [(-1, float("-inf")), *[found or (-1, float("-inf")) for found in self.starts.values()]]
        self.node_piece, self.node_score = np.array([e[0] for e in ends], np.int32), np.array([e[1] for e in ends])
        self.raw = {int(sp.id_to_piece(i)[3:5], 16): i for i in range(size) if sp.is_byte(i)}
        self.unknown, self.worst = sp.unk_id(), min(scores.values()) - 10
        self.texts = [b"" if sp.is_control(i) else sp.id_to_piece(i).replace(SPACE, " ").encode() for i in range(size)]
        for byte, i in self.raw.items():
            self.texts[i] = bytes([byte])
        # Words end before a space mark and around a line end, unless some piece runs across.
        crossing = any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in self.pieces)
        self.words = re.compile(r"(?s).+" if crossing else f"\n|{SPACE}+[^{SPACE}\n]*|[^{SPACE}\n]+")
        self.known: dict[str, tuple[bytes, float, float]] = {}
        self.older = self.known

    def _spelled(self, character: str) -> tuple[tuple[int, ...], float]:
        """The bytes of a character that no piece has, or unknown, with their score."""
        return tuple(self.raw.get(b, self.unknown) for b in character.encode("utf-8", "replace")), self.worst

    def _matches(self, word: str) -> Iterator[tuple[int, int, float, int | tuple[int, ...]]]:
        """Every piece that matches a part of ``word``: start, end, score and id, by start."""
        size, starts = len(word), self.starts
        for start in range(size):
            if not starts.get(word[start]):
                yield start, start + 1, self.worst, self._spelled(word[start])[0]
            for end in range(start + 1, size + 1):
                found = starts.get(word[start:end])
                if found is None:
                    break
                if found:
                    yield start, end, found[1], found[0]

    def best(self, word: str, n: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``n`` best segmentations of ``word`` with their scores, best first."""
        ahead, edges = [0.0] + [float("-inf")] * len(word), [[] for _ in range(len(word) + 1)]
        for start, end, gain, piece in self._matches(word):
            edges[end].append((ahead[start] + gain, start, gain, piece))
            ahead[end] = max(ahead[end], ahead[start] + gain)
        heap, out, number, met = [(-ahead[-1], 0, len(word), 0.0, None)], [], 0, [0] * (len(word) + 1)
        while heap and len(out) < n:
            total, _, at, behind, tail = heapq.heappop(heap)
            if not at:
                ids = []
                while tail:
                    ids.extend(tail[0] if isinstance(tail[0], tuple) else (tail[0],))
                    tail = tail[1]
                out.append((-total, tuple(ids)))
                continue
            # Only the n best ways to go on from a position can be part of the n best segmentations.
            met[at] += 1
            if met[at] > n:
                continue
            for reach, start, gain, piece in edges[at]:
                number += 1
                heapq.heappush(heap, (-(reach + behind), number, start, behind + gain, (piece, tail)))
        return out

    def _word(self, word: str) -> tuple[bytes, float, float]:
        """Ids of the best segmentation as bytes, its score, and what the second best loses.

        The search would go back along the best pieces first. The second best leaves that
        way once, where it loses least, so neither needs the queue.
        """
        entry = self.older.get(word)
        if not entry:
            least = float("-inf")
            ahead, second, back = [0.0] + [least] * len(word), [least] * (len(word) + 1), [(0, 0)] * (len(word) + 1)
            get, size = self.starts.get, len(word)
            for start in range(size):
                reach, end, found = ahead[start], start + 1, get(word[start])
                if not found:
                    found = self._spelled(word[start])
                while found is not None:
                    if found:
                        score = reach + found[1]
                        if score > ahead[end]:
                            second[end], ahead[end], back[end] = ahead[end], score, (start, found[0])
                        elif score > second[end]:
                            second[end] = score
                    end += 1
                    if end > size:
                        break
                    found = get(word[start:end])
            at, ids, loss = size, [], float("inf")
            while at:
                if ahead[at] - second[at] < loss:
                    loss = ahead[at] - second[at]
                at, piece = back[at]
                if isinstance(piece, tuple):
                    ids.extend(piece[::-1])
                else:
                    ids.append(piece)
            entry = _packed(ids[::-1]), ahead[-1], loss
        self.known[word] = entry
        return entry

    def _learn(self, words: list[str]) -> None:
        """Remember what ``_word`` finds for each of the short ``words``, from one pass over all of them."""
        words.sort(key=len, reverse=True)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        width, every = int(sizes[0]), np.arange(len(words))
        codes = np.array(words, f"<U{width}").view("<u4").reshape(len(words), width).astype(np.int64)
        ahead, second = (np.full((width + 1, len(words)), -np.inf) for _ in range(2))
        ahead[0] = 0
        back, by = (np.zeros((width + 1, len(words)), np.int32) for _ in range(2))
        spelled = np.zeros(len(words), bool)
        for start in range(width):
            rows = every[:np.searchsorted(-sizes, -start)]
            node = np.zeros(len(rows), np.int64)
            for end in range(start + 1, width + 1):
                longer = sizes[rows] >= end
                rows, key = rows[longer], node[longer] * CODES + codes[rows[longer], end - 1]
                at = np.minimum(np.searchsorted(self.steps, key), len(self.steps) - 1)
                found = self.steps[at] == key
                node = np.where(found, self.reached[at], 0)
                if end == start + 1:
                    spelled[rows[self.node_piece[node] < 0]] = True
                rows, node = rows[found], node[found]
                if not len(rows):
                    break
                score, best = ahead[start, rows] + self.node_score[node], ahead[end, rows]
                better = score > best
                second[end, rows] = np.maximum(second[end, rows], np.minimum(score, best))
                ahead[end, rows] = np.maximum(score, best)
                back[end, rows[better]], by[end, rows[better]] = start, self.node_piece[node[better]]
        at, loss, pieces = sizes.copy(), np.full(len(words), np.inf), []
        while at.any():
            with np.errstate(invalid="ignore"):
                loss = np.where(at > 0, np.fmin(loss, ahead[at, every] - second[at, every]), loss)
            pieces.append(np.where(at > 0, by[at, every], -1))
            at = back[at, every]
        grid = np.array(pieces[::-1], "<i4").T
        ids, ends = grid[grid >= 0].tobytes(), np.append(0, np.cumsum((grid >= 0).sum(axis=1)) * 4).tolist()
        for word, a, b, score, lost, odd in zip(words, ends[:-1], ends[1:], ahead[sizes, every].tolist(),
                                                loss.tolist(), spelled.tolist(), strict=True):
            # Characters that no piece has are spelled in bytes, which only the search of a single word does.
            if not odd:
                self.known[word] = ids[a:b], score, lost

    def segment_all(self, texts: Sequence[str | None], n: int) -> Iterator[list[tuple[float, bytes]]]:
        """The ``n`` best segmentations of each whole text, best first: score and little-endian 32-bit ids."""
        if len(self.known) > REMEMBERED_WORDS:
            self.older, self.known = self.known, {}
        split = [self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [] for text in texts]
        new = [w for w in set().union(*split) if w not in self.known]
        short = [w for w in new if len(w) <= SHORT_WORD and w not in self.older]
        for at in range(0, len(short), SIDE_BY_SIDE):
            self._learn(short[at:at + SIDE_BY_SIDE])
        for word in new:
            if word not in self.known:
                self._word(word)
        for words in split:
            yield self._segment(words, n)

    def segment(self, text: str | None, n: int) -> list[tuple[float, bytes]]:
        """The ``n`` best segmentations of one text."""
        return next(self.segment_all([text], n))

    def _segment(self, words: list[str], n: int) -> list[tuple[float, bytes]]:
        if not words:
            return [(0.0, b"")]
        ids, scores, losses = map(list, zip(*map(self.known.__getitem__, words), strict=True))
        score = sum(scores)
        # A segmentation among the n best differs from the best one only in the n - 1 words that lose least.
        easy = [i for _, i in heapq.nsmallest(n - 1, zip(losses, range(len(words)), strict=True))]
        ways: list[tuple[float, dict[int, bytes]]] = [(0.0, {})]
        for i in easy:
            options = self.best(words[i], n)
            ways = heapq.nsmallest(n, ((lost + options[0][0] - s, {**changed, i: _packed(p)})
                                       for lost, changed in ways for s, p in options), key=lambda x: x[0])
        out = []
        for lost, changed in ways:
            usual = {i: ids[i] for i in changed}
            for i, other in changed.items():
                ids[i] = other
            out.append((score - lost, b"".join(ids)))
            for i, own in usual.items():
                ids[i] = own
        return out

    def text(self, ids: bytes | None) -> str:
        """The text that ids stand for."""
        return b"".join(map(self.texts.__getitem__, np.frombuffer(ids or b"", "<i4").tolist())).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def lattice(model: bytes) -> Lattice:
    """One lattice per worker, kept with its words between tasks."""
    return Lattice(model)


def encode_nbest(df: DataFrame, text: str = "text", n: int = 3, model: str | None = None,
                 name: str = "_segmentations") -> DataFrame:
    """Add the ``n`` best segmentations of each whole text, best first.

    Fewer come back where a text has fewer; NULL and empty texts have one, without ids.
    """
    shared = df.sparkSession.sparkContext.broadcast(piece_model(model))

    @F.pandas_udf("array<struct<score: double, ids: binary>>")
    def encode(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = lattice(shared.value)
        for texts in parts:
            for at in range(0, len(texts), BATCH_TEXTS):
                yield pd.Series([[{"score": s, "ids": i} for s, i in found]
                                 for found in known.segment_all(texts[at:at + BATCH_TEXTS].tolist(), n)])

    return df.withColumn(name, encode(F.col(text)))


def decode(df: DataFrame, ids: str, model: str | None = None, name: str = "_decoded") -> DataFrame:
    """Add the text of little-endian 32-bit ``ids``; NULL ids give an empty text."""
    shared = df.sparkSession.sparkContext.broadcast(piece_model(model))

    @F.pandas_udf("string")
    def text(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = lattice(shared.value)
        for batch in parts:
            for at in range(0, len(batch), BATCH_TEXTS):
                yield batch[at:at + BATCH_TEXTS].map(known.text)

    return df.withColumn(name, text(F.col(ids)))
