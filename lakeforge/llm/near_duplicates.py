"""Near-duplicate documents by bottom-k sketches from one hash function.

A document is the set of its word shingles, each hashed once. Its sketch keeps
the smallest hashes. Inverted lists of retained values bring documents
together; the sketch of a pair's union estimates their similarity and filters;
full sets then decide exactly. Documents with equal sets are one class from the
start, so copies cost nothing, and large groups are compared in bounded blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.llm.links import Forest, components, in_blocks
from lakeforge.session import checkpoint_root

# Retained values that estimate a pair's similarity.
SKETCH = 128
# Lists are keyed by so many successive retained values, which keeps the lists of common passages short.
RUN = 3
# Largest chance that a pair at the threshold shares no list.
MISSED = 1e-7

REMEMBERED_WORDS = 100_000


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = _WordHashes()


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    with fewer than ``words`` words has one shingle, its whole sequence.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if len(_hashes) > REMEMBERED_WORDS:
        _hashes.clear()
    each = np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))
    if not len(each):
        return each
    width = min(words, len(each))
    mixed = np.full(len(each) - width + 1, width, np.uint64)
    for j in range(width):
        mixed = (mixed ^ each[j:len(each) - width + 1 + j]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


@lru_cache
def probes(similarity: float) -> int:
    """How many retained values must be keyed for a pair at the threshold to share a run.

    Each value of the union's sketch is common to both with the chance ``similarity``.
    """
    state, n = [1.0] + [0.0] * (RUN - 1), 0
    while sum(state) > MISSED:
        state, n = [sum(state) * (1 - similarity), *[x * similarity for x in state[:-1]]], n + 1
    return n


@lru_cache
def unsure(size: int, percent: int) -> bool:
    """Whether a set of ``size`` values can be similar enough to another without sharing a run."""
    for common in range(1, size + 1):
        # The most values that only one of both sets holds; each can part the common ones once.
        others = 100 * common // percent - common
        if others >= max(1, size - common) and common <= (RUN - 1) * (others + 1):
            return True
    return False


def _keys(values: np.ndarray, count: int, percent: int) -> np.ndarray:
    """One key for every run of successive values among the first ``count``, and for
    every single value of a set that is keyed whole and may share no run."""
    head = values[:count]
    width = min(RUN, len(head))
    keys = np.zeros(len(head) - width + 1 if width else 0, np.uint64)
    for j in range(width):
        keys = (keys ^ head[j:len(head) - width + 1 + j]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(31)
    if len(values) <= count and unsure(len(values), percent):
        keys = np.concatenate([keys, values])
    return keys.view(np.int64)


def _lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, arrays)]), pa.int32()),
                                    pa.array(np.concatenate([np.zeros(0, np.int64), *arrays]), kind))


class _Postings:
    """Documents of a block by the values they hold."""

    def __init__(self, sets: list[np.ndarray]):
        sizes = list(map(len, sets))
        values, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(values, kind="stable")
        self.values, self.owner, self.n = values[order], owner[order], len(sets)

    def overlaps(self, values: np.ndarray) -> np.ndarray:
        """How many of ``values`` each document holds."""
        a = np.searchsorted(self.values, values, "left")
        sizes = np.searchsorted(self.values, values, "right") - a
        ends = np.cumsum(sizes)
        return np.bincount(self.owner[np.arange(ends[-1]) + np.repeat(a - ends + sizes, sizes)], minlength=self.n)


def linked(sets: list[np.ndarray], first: np.ndarray, within: bool, percent: int) -> list[tuple[int, int]]:
    """Links that join the block's documents: one for every two groups they connect.

    Compares documents marked ``first`` with the others, or all of them if
    ``within``. A pair links when ``100 * intersection >= percent * union``.
    """
    t, sizes = percent / 100, np.fromiter(map(len, sets), np.int64, len(sets))
    least = t - 5 * (t * (1 - t) / SKETCH) ** 0.5
    sketches, full, forest, out = _Postings([s[:SKETCH] for s in sets]), None, Forest(len(sets)), []
    kept = np.minimum(sizes, SKETCH)
    for x in range(len(sets)) if within else np.flatnonzero(first).tolist():
        common = sketches.overlaps(sets[x][:SKETCH])
        maybe = common >= least * np.minimum(SKETCH, kept + kept[x] - common)
        maybe[x] = False
        maybe &= np.arange(len(sets)) > x if within else ~first
        open_ = [y for y in np.flatnonzero(maybe).tolist() if forest.root(y) != forest.root(x)]
        if open_:
            full = full or _Postings(sets)
            shared = full.overlaps(sets[x])
            out += [(x, y) for y in open_
                    if 100 * shared[y] >= percent * (sizes[x] + sizes[y] - shared[y]) and forest.join(x, y)]
    return out


def near_duplicates(df: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = 5,
                    percent: int = 80) -> DataFrame:
    """``_doc, n_shingles, component_id`` for every row of ``df``.

    ``component_id`` is the smallest id that the document reaches over links.
    Texts without words (NULL and empty ones too) link with nothing. Rows that
    share an id count as one document; a NULL id is never a component's id
    unless all its copies have none.
    """
    checkpoint_root(df.sparkSession)
    docs = df.select(F.col(doc_id).cast("long").alias("_doc"), F.col(text).alias("_text"))
    count = probes(percent / 100)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys = [], [], []
            for body in batch.column(1):
                values = shingles(body.as_py(), words)
                sizes.append(len(values))
                digests.append(xxhash.xxh3_128_digest(values) if len(values) else None)
                keys.append(_keys(values, count, percent))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), _lists(keys, pa.int64())],
                names=["_doc", "n_shingles", "_set", "_keys"])

    sketched = docs.mapInArrow(sketch, "_doc long, n_shingles long, _set binary, _keys array<long>").checkpoint()
    classes = (sketched.where("_set IS NOT NULL AND _doc IS NOT NULL").groupBy("_set")
               .agg(F.min("_doc").alias("_node"), F.any_value("_keys").alias("_keys")))
    keyed = classes.select("_node", F.explode(F.array_distinct("_keys")).alias("_key"))
    lists = (keyed.groupBy("_key").agg(F.min("_node").alias("_cell"), F.max("_node").alias("_last"))
             .where("_cell < _last").drop("_last"))
    # All lists with the same first document make one cell: whoever shares a list shares a cell.
    cells = keyed.join(lists, "_key").select("_cell", "_node").distinct().checkpoint()

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                sets = [shingles(body.as_py(), words).view(np.int64) for body in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(sets, pa.int64())], names=["_id", "_shingles"])

    needed = cells.select(F.col("_node").alias("_doc")).distinct()
    sets = docs.join(needed, "_doc", "left_semi").select("_doc", "_text").mapInArrow(
        full_sets, "_id long, _shingles array<long>")

    def compare(group: pa.Table) -> pa.Table:
        nodes = group["_node"].to_pylist()
        values = [np.asarray(x.values.to_numpy()).view(np.uint64) for x in group["_shingles"]]
        pairs = linked(values, group["_first"].to_numpy(), group["_lo"][0] == group["_hi"][0], percent)
        return pa.table({"a": pa.array([nodes[x] for x, _ in pairs], pa.int64()),
                         "b": pa.array([nodes[y] for _, y in pairs], pa.int64())})

    links = (in_blocks(cells, ["_cell"], "_node").join(sets, F.col("_node") == F.col("_id"))
             .select("_cell", "_lo", "_hi", "_first", "_node", "_shingles")
             .groupBy("_cell", "_lo", "_hi").applyInArrow(compare, "a long, b long"))
    found = components(links, "a", "b")
    named = (classes.select("_set", "_node").join(found, F.col("_node") == F.col("node"), "left")
             .select("_set", F.coalesce("component", "_node").alias("_component")))
    return (sketched.drop("_keys").join(named, "_set", "left")
            .select("_doc", "n_shingles", F.coalesce("_component", "_doc").alias("component_id")))
