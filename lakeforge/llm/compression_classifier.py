"""Text quality from compression: what good text explains better than bad text does.

Two Zstandard dictionaries are built, from texts labelled good and bad. Every
piece of a text is compressed with each and without one. The difference of the
first two sizes per byte shows which dictionary explains the text, the third how
repetitive it is; a logistic curve fitted on other labelled texts turns both into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVEL = 3
# Bytes compressed at once. Dictionaries help short pieces most, so long texts are compared piece by piece.
PIECE = 2048


def _packers(good: bytes, bad: bytes) -> list[zstandard.ZstdCompressor]:
    books = [zstandard.ZstdCompressionDict(x, dict_type=zstandard.DICT_TYPE_AUTO) for x in (good, bad)]
    for book in books:
        book.precompute_compress(level=LEVEL)
    options = {"write_content_size": False, "write_checksum": False, "write_dict_id": False}
    return [*(zstandard.ZstdCompressor(level=LEVEL, dict_data=b, **options) for b in books),
            zstandard.ZstdCompressor(level=LEVEL, **options)]


def _pieces(text: bytes) -> list[bytes]:
    return [text[i:i + PIECE] for i in range(0, len(text), PIECE)] or [b""]


def measures(text: bytes, packers: list[zstandard.ZstdCompressor]) -> list[float]:
    """Of a whole text: bytes that the good dictionary saves over the bad one, and plainly
    compressed bytes, both per byte of text; then the least of each over its longer pieces."""
    pieces = _pieces(text)
    sizes = np.array([[len(p.compress(x)) for p in packers] for x in pieces], float)
    # A few bytes more keep the headers of very short texts from ruling their ratios.
    length = np.array([len(x) for x in pieces], float) + 8
    saved, plain = sizes[:, 1] - sizes[:, 0], sizes[:, 2]
    long = length >= min(PIECE / 2, length.max())
    return [saved.sum() / length.sum(), plain.sum() / length.sum(), (saved / length)[long].min(), (plain / length)[long].min()]


@dataclass(frozen=True)
class Model:
    """Both dictionaries, and the curve's weights for the measures in units of their spread."""

    good: bytes
    bad: bytes
    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray

    def score(self, texts: list[str | None]) -> np.ndarray:
        packers = _packers(self.good, self.bad)
        x = np.array([measures((t or "").encode("utf-8", "replace"), packers) for t in texts]).reshape(-1, 4)
        return _curve(_with_one((x - self.mean) / self.spread) @ self.weights)


def _curve(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.hstack([x, np.ones((len(x), 1))])


def _logistic(x: np.ndarray, y: np.ndarray, pull: float = 0.1) -> np.ndarray:
    """Weights of the likeliest logistic curve, drawn a little towards zero."""
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = _curve(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * pull, x.T @ (p - y) + pull * w)
    return w


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "quality",
        sample: int = 4000, dictionary_bytes: int = 512 << 10) -> Model:
    """Learn from at most ``sample`` texts of each label, chosen by a hash of their ids.

    Half of them build the dictionaries, the other half fit the curve. With one
    label or none, all texts score near the share of good ones.
    """
    chosen = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_label")).where("_label IN (0, 1)")
    order = F.xxhash64("_id")
    picked = chosen.where("_label = 1").orderBy(order, "_id").limit(sample).unionByName(
        chosen.where("_label = 0").orderBy(order, "_id").limit(sample))
    found = (docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"))
             .join(F.broadcast(picked), F.col("_doc") == F.col("_id")).where("_text IS NOT NULL")
             .select("_label", F.encode("_text", "utf-8").alias("_text")).collect())
    # Copies would let the curve be fitted on texts that the dictionaries know.
    rows = sorted({(r["_label"], bytes(r["_text"])) for r in found}, key=lambda r: (r[0], crc32(r[1]), r[1]))
    learn, held = rows[::2], rows[1::2]
    good, bad = (_dictionary([t for k, t in learn if k == label], dictionary_bytes) for label in (1, 0))
    packers = _packers(good, bad)
    x = np.array([measures(t, packers) for _, t in held]).reshape(-1, 4)
    mean, spread = (x.mean(axis=0), x.std(axis=0) + 1e-9) if len(x) else (np.zeros(4), np.ones(4))
    return Model(good, bad, mean, spread, _logistic(_with_one((x - mean) / spread), np.array([k for k, _ in held], float)))


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few to train one."""
    try:
        return zstandard.train_dictionary(size, [x for t in texts for x in _pieces(t)], k=200, d=8, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:size]


def score(df: DataFrame, model: Model, text: str = "text", name: str = "_score") -> DataFrame:
    """Add the chance that each whole text is good; NULL counts as an empty text, and equal texts score alike."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series(shared.value.score(texts.tolist()))

    return df.withColumn(name, scored(F.col(text)))
