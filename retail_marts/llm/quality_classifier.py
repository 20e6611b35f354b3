"""Quality classifier by attention-based multiple-instance learning.

Only whole documents carry labels, yet a document may be bad in one place. Every
passage is encoded by itself; gated attention, learned from the document labels,
weighs the passages; and the weighted sum of their codes is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.llm.rows import map_documents

PASSAGE_WORDS = 64
#: Hashed byte pairs per passage, and the features that follow them.
PAIR_BINS = 256
FEATURES = PAIR_BINS + 10
#: Labelled documents to learn from, at most; the model has some 10,000 weights.
SAMPLE_DOCUMENTS = 2000
CODE, GATE = 32, 16
STEPS, RATE, DECAY = 250, 0.01, 1e-4

_KIND = np.zeros(256, np.int64)  # 0 white space, 1 lower case, 2 upper case, 3 digit, 4 other ASCII, 5 beyond ASCII
_KIND[33:128] = 4
_KIND[:9] = _KIND[14:32] = 4
_KIND[ord("a") : ord("z") + 1], _KIND[ord("A") : ord("Z") + 1], _KIND[ord("0") : ord("9") + 1] = 1, 2, 3
_KIND[128:] = 5


def passages(text: bytes) -> np.ndarray:
    """One row of features per passage of a whole text; an empty text is one passage of zeros."""
    raw = np.frombuffer(text, np.uint8)
    kind = _KIND[raw]
    solid = kind > 0
    starts = np.flatnonzero(solid & ~np.concatenate([[False], solid[:-1]]))
    if not len(starts):
        return np.zeros((1, FEATURES), np.float32)
    cuts = starts[::PASSAGE_WORDS]
    n = len(cuts)
    at = np.zeros(len(raw), np.int64)
    at[cuts[1:]] = 1
    at = np.cumsum(at)
    chars = np.bincount(at, minlength=n).astype(np.float64)
    words = np.bincount(at[starts], minlength=n)
    low = raw.astype(np.uint32) | ((kind == 2).astype(np.uint32) << np.uint32(5))
    pair = ((low[:-1] * np.uint32(40503) + low[1:] * np.uint32(30011)) >> np.uint32(5)) % np.uint32(PAIR_BINS)
    pairs = np.bincount(at[:-1] * PAIR_BINS + pair, minlength=n * PAIR_BINS).reshape(n, PAIR_BINS) / chars[:, None]
    kinds = np.bincount(at * 6 + kind, minlength=n * 6).reshape(n, 6) / chars[:, None]
    spread = (pairs**2).sum(axis=1)
    more = np.stack([np.log1p(words), chars / words / 10, np.sqrt(spread), -np.log(spread + 1e-4) / 8], axis=1)
    return np.concatenate([np.sqrt(pairs), kinds, more], axis=1).astype(np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights of the passage encoder, the attention and the score."""

    centre: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of documents whose passages begin at ``starts`` in the rows of ``x``, with all layers."""
        w = self.weights
        x = (x - self.centre) / self.scale
        code = np.tanh(x @ w["encode"] + w["encode0"])
        view, gate = np.tanh(code @ w["view"]), _sigmoid(code @ w["gate"])
        raw = (view * gate) @ w["attend"]
        sizes = np.diff([*starts, len(x)])
        share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), sizes))
        share /= np.repeat(np.add.reduceat(share, starts), sizes)
        pooled = np.add.reduceat(code * share[:, None], starts)
        score = _sigmoid(pooled @ w["score"] + w["score0"])
        return {"x": x, "code": code, "view": view, "gate": gate, "share": share, "pooled": pooled, "score": score}

    def score(self, text: bytes) -> float:
        """Probability of a good document, for one whole text."""
        return float(self.forward(passages(text), np.zeros(1, np.int64))["score"][0])


def fit(bags: list[np.ndarray], labels: np.ndarray, seed: int = 7) -> AttentionModel:
    """Learn a model from documents given as passage features, by Adam on the log loss.

    The same bags and labels give the same model.
    """
    random = np.random.default_rng(seed)
    x, starts = np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])])
    sizes = np.diff([*starts, len(x)])
    draw = lambda *shape: (random.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    rate = np.clip(labels.mean(), 0.01, 0.99)
    weights = {
        "encode": draw(FEATURES, CODE),
        "encode0": np.zeros(CODE, np.float32),
        "view": draw(CODE, GATE),
        "gate": draw(CODE, GATE),
        "attend": draw(GATE),
        "score": draw(CODE),
        "score0": np.array(np.log(rate / (1 - rate)), np.float32),
    }
    model = AttentionModel(x.mean(axis=0), x.std(axis=0) + np.float32(0.01), weights)
    first, second = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    for step in range(1, STEPS + 1):
        f = model.forward(x, starts)
        code, view, gate, share = f["code"], f["view"], f["gate"], f["share"]
        error = ((f["score"] - labels) / len(labels)).astype(np.float32)
        pooled = np.repeat(error[:, None] * weights["score"], sizes, axis=0)
        gain = (code * pooled).sum(axis=1)
        raw = share * (gain - np.repeat(np.add.reduceat(share * gain, starts), sizes))
        mixed = raw[:, None] * weights["attend"]
        d_view, d_gate = mixed * gate * (1 - view**2), mixed * view * gate * (1 - gate)
        inner = (share[:, None] * pooled + d_view @ weights["view"].T + d_gate @ weights["gate"].T) * (1 - code**2)
        slopes = {
            "encode": f["x"].T @ inner,
            "encode0": inner.sum(axis=0),
            "view": code.T @ d_view,
            "gate": code.T @ d_gate,
            "attend": (view * gate).T @ raw,
            "score": f["pooled"].T @ error,
            "score0": error.sum(),
        }
        for k, slope in slopes.items():
            slope = slope + DECAY * weights[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            change = RATE * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
            weights[k] = (weights[k] - change).astype(np.float32)
    return model


def learn(labelled: DataFrame, text: str = "text", label: str = "label", limit: int = SAMPLE_DOCUMENTS):
    """Fit the classifier on at most ``limit`` labelled documents, picked by a hash of their row.

    Labels are 0 and 1; rows with a null label are left out. Returns None where no label is left.
    The passages of the sample are encoded in the tasks; only their features reach the driver.
    """
    order = F.xxhash64(*labelled.columns).alias("order")
    rows = labelled.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), text, order)
    rows = rows.orderBy("order", "label").limit(limit).drop("order")
    encoded = map_documents(rows, text, lambda value: (passages(value).tobytes(),), "features binary").collect()
    if not encoded:
        return None
    encoded.sort(key=lambda row: (row.features, row.label))
    bags = [np.frombuffer(row.features, np.float32).reshape(-1, FEATURES) for row in encoded]
    return fit(bags, np.array([row.label for row in encoded], np.float32))


def classify(documents: DataFrame, model: AttentionModel | None, text: str = "text", threshold: float = 0.3) -> DataFrame:
    """Replace the text column by ``score`` (0 to 1, higher: better) and ``predicted`` (score >= threshold).

    Every whole text is scored, an empty or null one as a single blank
    passage. Without a model all scores are 0.5. Other columns and repeated rows stay.
    """
    measure = (lambda value: (model.score(value),)) if model else (lambda value: (0.5,))
    return map_documents(documents, text, measure, "score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
