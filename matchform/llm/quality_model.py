"""Score documents for quality with attention over their passages.

A document is a set of passages with one label.  Every passage is encoded; a
gated attention gives each a weight, and the weighted mean of the encodings is
classified.  So a long text can be found bad for one passage, while no passage
needs a label of its own.

The model is fitted on the driver to a sample of labelled documents whose size is
a parameter.  Scoring reads whole texts on the executors.

Inputs: null and empty texts are one empty passage and get a score like any other.
Labels that are null are left out; without both labels every score is the share of
label 1, or 0.5.  Repeated rows each get their score.  Other columns are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.llm.quality_rules import CLASSES

PASSAGE_BYTES = 512
FEATURES = 66


def passage_features(text: str | None) -> np.ndarray:
    """A row per passage: shares of the pairs of neighbouring character classes, how well it compresses, its length."""
    raw = (text or "").encode()
    n = max(1, -(-len(raw) // PASSAGE_BYTES))
    classes = CLASSES[np.frombuffer(raw, np.uint8)].astype(np.int64)
    passage = np.arange(1, max(len(raw), 1)) // PASSAGE_BYTES
    pairs = np.bincount(passage * 64 + classes[:-1] * 8 + classes[1:] if len(raw) else [], minlength=n * 64).reshape(n, 64)
    parts = [raw[i * PASSAGE_BYTES : (i + 1) * PASSAGE_BYTES] for i in range(n)]
    packed = [len(zlib.compress(p, 1)) / (len(p) + 16) for p in parts]
    lengths = np.array([len(p) for p in parts])
    return np.column_stack([pairs / np.maximum(pairs.sum(axis=1, keepdims=True), 1), packed, lengths / PASSAGE_BYTES]).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(x / 2)


class AttentionModel:
    """Passage encoder, gated attention and classifier; documents are given as passages and where each begins."""

    def __init__(self, passages: np.ndarray, size: int = 16, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self.mean, self.spread = passages.mean(axis=0), passages.std(axis=0) + 0.02
        shapes = {"encode": (FEATURES, size), "shift": (size,), "gate": (size, size), "value": (size, size), "weigh": (size,), "judge": (size,), "base": (1,)}
        self.p = {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if k not in ("shift", "base") else np.zeros(s) for k, s in shapes.items()}

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> tuple:
        p, doc = self.p, np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(passages))))
        x = np.clip((passages - self.mean) / self.spread, -8, 8)
        h = np.tanh(x @ p["encode"] + p["shift"])
        value, gate = np.tanh(h @ p["value"]), _sigmoid(h @ p["gate"])
        e = (value * gate) @ p["weigh"]
        a = np.exp(e - np.maximum.reduceat(e, starts)[doc])
        a /= np.add.reduceat(a, starts)[doc]
        z = np.add.reduceat(a[:, None] * h, starts)
        return _sigmoid(z @ p["judge"] + p["base"]), doc, x, h, value, gate, a, z

    def scores(self, passages: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return self.forward(passages, starts)[0]

    def gradient(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray, decay: float) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        p = self.p
        y, doc, x, h, value, gate, a, z = self.forward(passages, starts)
        miss = (y - labels) / len(labels)
        to_z = (miss[:, None] * p["judge"])[doc]
        to_a = (h * to_z).sum(axis=1)
        to_e = a * (to_a - np.add.reduceat(a * to_a, starts)[doc])
        to_value = to_e[:, None] * p["weigh"] * gate * (1 - value**2)
        to_gate = to_e[:, None] * p["weigh"] * value * gate * (1 - gate)
        to_h = a[:, None] * to_z + to_value @ p["value"].T + to_gate @ p["gate"].T
        to_x = to_h * (1 - h**2)
        found = {
            "encode": x.T @ to_x, "shift": to_x.sum(axis=0), "value": h.T @ to_value, "gate": h.T @ to_gate,
            "weigh": (value * gate).T @ to_e, "judge": z.T @ miss, "base": miss.sum(keepdims=True),
        }
        return {k: g + decay * p[k] for k, g in found.items()}

    def fit(self, passages: np.ndarray, starts: np.ndarray, labels: np.ndarray, steps: int = 250, rate: float = 0.02, decay: float = 1e-5) -> None:
        """Adam over all given documents at each step."""
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for t in range(1, steps + 1):
            for k, g in self.gradient(passages, starts, labels, decay).items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g * g
                self.p[k] = self.p[k] - rate * (first[k] / (1 - 0.9**t)) / (np.sqrt(second[k] / (1 - 0.99**t)) + 1e-8)


def _documents(features: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(features), np.cumsum([0, *map(len, features[:-1])])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 6000) -> AttentionModel | float:
    """Fit to about ``sample`` labelled documents, chosen by a hash of their id; a constant if they have one label only.

    Of several labels for one document, the lowest counts.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    share = min(1.0, sample / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)).groupBy("doc_id").agg(F.min(label).cast("double").alias("label"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = [passage_features(t.as_py()).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(features, pa.binary()), batch.column(1)], ["features", "label"])

    # The sample is bounded, so it may be broadcast and collected.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
    rows = texts.mapInArrow(encode, "features binary, label double").toPandas().sort_values(["label", "features"])
    if rows["label"].nunique() < 2:
        return float(rows["label"].mean()) if len(rows) else 0.5
    passages, starts = _documents([np.frombuffer(f, np.float32).reshape(-1, FEATURES) for f in rows["features"]])
    model = AttentionModel(passages)
    model.fit(passages, starts, rows["label"].to_numpy())
    return model


def quality_score(docs: DataFrame, model: AttentionModel | float) -> Column:
    """A column for ``docs``: the probability of label 1."""
    if isinstance(model, float):
        return F.lit(model)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [texts.iloc[i : i + 500] for i in range(0, len(texts), 500)]
            yield pd.Series(np.concatenate([sent.value.scores(*_documents([passage_features(t) for t in part])) for part in parts] or [np.zeros(0)]))

    return score(F.col("text"))
