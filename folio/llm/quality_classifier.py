"""Quality classifier by compression.

Zstandard dictionaries are trained on text labelled good and on text labelled bad. Text like
the good examples compresses better with theirs, so the normalised difference of the two
compressed sizes tells which it resembles. Each text is compared in two views: as it is,
and as its shape, where runs of letters are one letter, which shows layout, shouting and
stray symbols in any language. A logistic curve fitted to other labelled texts turns the
differences, with how well the text compresses at all, into a probability.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folio.llm.tables import with_python

UPPER, LOWER = re.compile(b"[A-Z]+"), re.compile(b"[a-z]+")
NOT_ASCII = bytes(range(128, 256))


def _shape(text: str) -> bytes:
    ascii_only = text.encode().translate(None, NOT_ASCII)
    return re.sub(b"[0-9]", b"0", UPPER.sub(b"A", LOWER.sub(b"a", ascii_only)))


@dataclass(frozen=True)
class View:
    """How to write a text, the bytes compressed at a time, and the most that a dictionary has."""

    write: Callable[[str], bytes]
    block: int
    dictionary: int


# Short blocks: each meets the dictionary before the text's own repeats outweigh it.
VIEWS = (View(str.encode, 1500, 110_000), View(_shape, 500, 60_000))


def trained(view: View, texts: list[str]) -> bytes:
    """A dictionary of what is most common in all of ``texts``, or of them as they are if they fit."""
    data = b"\n".join(map(view.write, texts))
    if len(data) <= view.dictionary:
        return data
    blocks = [data[at : at + view.block] for at in range(0, len(data), view.block)]
    return zstandard.train_dictionary(view.dictionary, blocks, k=200, d=8).as_bytes()


@dataclass
class CompressionClassifier:
    """``examples[view]`` holds the bad and the good dictionary; without any, ``score`` is ``prior``."""

    examples: list[tuple[bytes, bytes]] = field(default_factory=list)
    center: np.ndarray | None = None
    scale: np.ndarray | None = None
    limits: tuple[np.ndarray, np.ndarray] | None = None
    weights: np.ndarray | None = None
    prior: float = 0.5

    def __post_init__(self):
        self._compressors = None

    def __getstate__(self):
        return self.__dict__ | {"_compressors": None}

    def _compressor(self, dictionary: bytes) -> zstandard.ZstdCompressor:
        data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        data.precompute_compress(level=3)
        return zstandard.ZstdCompressor(level=3, dict_data=data, write_content_size=False)

    def features(self, text: str) -> list[float]:
        """For each view the normalised size difference and the log of the compressed share."""
        if self._compressors is None:
            self._compressors = [tuple(map(self._compressor, pair)) for pair in self.examples]
        found = []
        for view, pair in zip(VIEWS, self._compressors):
            data = view.write(text)
            blocks = [data[at : at + view.block] for at in range(0, len(data), view.block)]
            bad, good = (sum(len(c.compress(b)) for b in blocks) for c in pair)
            found += [(bad - good) / max(bad, good), np.log(min(bad, good) / len(data))] if blocks else [0.0, 0.0]
        return found

    def _terms(self, features: np.ndarray) -> np.ndarray:
        # Texts that the dictionaries know by heart lie far outside what the curve was fitted to.
        x = (np.clip(features, *self.limits) - self.center) / self.scale
        first, second = np.triu_indices(x.shape[1])
        return np.hstack([np.ones((len(x), 1)), x, x[:, first] * x[:, second]])

    def calibrate(self, features: np.ndarray, good: np.ndarray) -> None:
        """Fits the probability of ``good`` by regularised logistic regression."""
        self.center, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-9
        self.limits = features.min(axis=0), features.max(axis=0)
        terms = self._terms(features)
        self.weights = np.zeros(terms.shape[1])
        for _ in range(30):
            p = 1 / (1 + np.exp(-terms @ self.weights))
            curve = terms.T @ (terms * (p * (1 - p))[:, None]) + np.eye(len(self.weights))
            self.weights += np.linalg.solve(curve, terms.T @ (good - p) - self.weights)

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probabilities that texts are good; 0 for texts without a word."""
        if self.weights is None:
            known = np.full(len(texts), self.prior)
        elif texts:
            terms = self._terms(np.array([self.features(t) for t in texts])) @ self.weights
            known = 1 / (1 + np.exp(-np.clip(terms, -30, 30)))
        else:
            known = np.zeros(0)
        return np.where([bool(t.split()) for t in texts], known, 0.0)

    def score(self, text: Column) -> Column:
        """``scores`` of a text column; null counts as empty."""
        return F.pandas_udf(lambda batch: pd.Series(self.scores(batch.fillna("").tolist())), "double")(text)


def fit_classifier(docs: DataFrame, labels: DataFrame, examples: int = 8000) -> CompressionClassifier:
    """Learns from ``docs`` (``doc_id``, ``text``) with ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Uses at most ``examples`` labelled rows, half of them at most of either class: one half
    for the dictionaries, the other to calibrate, whole texts in both. Null labels and texts are left out. With
    no example of one class, every text scores the share of good labels, or 0.5.
    """
    with_python(docs)
    known = labels.select("doc_id", F.col("quality").cast("int").alias("good")).where("good IN (0, 1)")
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("good") == q).orderBy(order, "doc_id").limit(examples // 2) for q in (0, 1)]
    sample = docs.select("doc_id", "text").where("text IS NOT NULL").join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id"  # at most `examples` rows
    ).withColumn("half", F.pmod(F.shiftright(order, 8), F.lit(2)))
    shown = sample.where("half = 0").select("doc_id", "good", "text")
    rows = sorted(shown.collect(), key=lambda r: (r.doc_id, r.text))
    texts = [[r.text for r in rows if r.good == q] for q in (0, 1)]
    if not all(texts):
        return CompressionClassifier(prior=len(texts[1]) / len(rows) if rows else 0.5)
    model = CompressionClassifier([tuple(trained(view, side) for side in texts) for view in VIEWS])
    features = F.pandas_udf(lambda batch: pd.Series([model.features(t) for t in batch]), "array<double>")
    fitted = sample.where("half = 1").select("good", features("text").alias("x")).toPandas()
    if len(fitted):
        model.calibrate(np.stack(fitted["x"]), fitted["good"].to_numpy(float))
    return model


def quality_scores(docs: DataFrame, model: CompressionClassifier) -> DataFrame:
    """``doc_id`` and ``score`` for every row of ``docs``; repeated rows score alike."""
    return with_python(docs).select("doc_id", model.score(F.col("text")).alias("score"))
