"""Toxicity scores from a subsequence string kernel.

The kernel compares two words by the three-letter subsequences they share, each
discounted for its gaps, so ``id.iot`` still resembles ``idiot``. A linear
support vector machine works on the kernel's values at a few landmark words
(the Nyström method). Only texts carry labels, so each toxic text stands for its
most suspicious word, which is chosen anew after every fit. As the kernel is a
sum over subsequences, the fitted machine folds into one weight for each of
them, and scoring a text is a table lookup.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from creditflow.llm.words import chunks, read_words

#: Labelled texts to learn from, for each class. One task holds them all.
SAMPLE_PER_CLASS = 2500
LANDMARKS = 128
GAP_DISCOUNT = 0.6
#: A subsequence's letters lie at most this far apart.
SPAN = 5
ROUNDS = 3

_STEPS = [(a, b) for a in range(1, SPAN) for b in range(1, SPAN - a + 1)]
_LETTER = np.zeros(256, np.uint32)  # 0: not a letter, but may lie in a gap
_LETTER[97:123] = _LETTER[65:91] = np.arange(1, 27)
_LETTER[128:192] = 27 + np.arange(64) % 5


#: Letters that stand alone, one space apart: a word spelled out.
_SPELLED_OUT = re.compile(r"(?<!\S)[^\W\d_](?: [^\W\d_]){2,}(?!\S)")


def _joined_letters(texts: pa.Array) -> pa.Array:
    """The same texts with spelled-out words written together."""
    some = pc.fill_null(pc.match_substring_regex(texts, r"(^|\s)\pL \pL \pL(\s|$)"), False)
    if not pc.any(some).as_py():
        return texts
    joined = [_SPELLED_OUT.sub(lambda m: m[0].replace(" ", ""), t) for t in texts.filter(some).to_pylist()]
    return pc.replace_with_mask(texts, some, pa.array(joined, texts.type))


def _subsequences(words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each pair of gaps: where subsequences begin, which they are, and their discount."""
    letters = _LETTER[words.data]
    end = np.zeros(len(letters), np.int64)
    end[words.starts] = words.ends - np.concatenate([[0], words.ends])[: len(words.ends)]
    room = np.cumsum(end) - np.arange(len(letters))  # bytes up to the end of the word
    for a, b in _STEPS:
        n = len(letters) - a - b
        if n <= 0:
            continue
        first, second, third = letters[:n], letters[a : a + n], letters[a + b :]
        at = np.flatnonzero((room[:n] > a + b) & (first > 0) & (second > 0) & (third > 0))
        yield at, first[at] << 10 | second[at] << 5 | third[at], GAP_DISCOUNT ** (a + b - 2)


def _sums(values: np.ndarray, words) -> np.ndarray:
    """Sums of per-byte values over each word."""
    totals = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return totals[words.ends] - totals[words.starts]


class ToxicityModel:
    """Weights of subsequences, and how a text's words become its score."""

    def __init__(self, weights: np.ndarray, bias: float, scale: tuple[float, float, float]):
        self.weights, self.bias, self.scale = weights.astype(np.float32), bias, scale

    def margins(self, words) -> np.ndarray:
        """The machine's value for each word; above 0 it resembles insults."""
        values = np.zeros(len(words.data), np.float32)
        for at, which, discount in _subsequences(words):
            values[at] += self.weights[which] * np.float32(discount)
        return _sums(values, words) + self.bias

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text: the highest margin among its words, and the share of words above 0."""
        out = []
        for _, part in chunks(texts):
            words = read_words(_joined_letters(part))
            margins = np.append(self.margins(words), -3.0)
            begin, stop = words.bounds[:-1], words.bounds[1:]
            top = np.maximum.reduceat(margins, begin) if len(part) else margins[:0]
            above = np.concatenate([[0], np.cumsum(margins > 0)])
            share = (above[stop] - above[begin]) / np.maximum(1, stop - begin)
            out.append(np.stack([np.clip(np.where(stop > begin, top, -3.0), -3.0, 3.0), np.sqrt(share)], axis=1))
        return np.concatenate([*out, np.zeros((0, 2))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        a, b, c = self.scale
        found = self.evidence(texts)
        return 1 / (1 + np.exp(-(a + b * found[:, 0] + c * found[:, 1])))


def _kernel(words: list[str], landmarks: np.ndarray) -> np.ndarray:
    """Kernel values of words at landmarks, given as their subsequence weights (32768, landmarks)."""
    out = []
    for at in range(0, len(words), 5000):
        part = read_words(pa.array([" ".join(words[at : at + 5000])]))
        values = np.zeros((len(part.data), landmarks.shape[1]), np.float32)
        for place, which, discount in _subsequences(part):
            values[place] += landmarks[which] * np.float32(discount)
        out.append(_sums(values, part))
    return np.concatenate(out)


def _spelled(words: list[str]) -> np.ndarray:
    """The subsequence weights of each word, (32768, words)."""
    out = np.zeros((1 << 15, len(words)), np.float32)
    for k, word in enumerate(words):
        for _, which, discount in _subsequences(read_words(pa.array([word]))):
            np.add.at(out[:, k], which, discount)
    return out


def _separate(x: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 200) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, by accelerated gradient steps."""
    x = np.column_stack([x, np.ones(len(x))])
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(cost)[:, None], 2) ** 2 + 1e-3)
    w = ahead = np.zeros(x.shape[1])
    for k in range(steps):
        loss = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead - rate * (1e-3 * ahead - 2 * x.T @ (cost * y * loss))
        ahead, w = new + k / (k + 3) * (new - w), new
    return w[:-1], float(w[-1])


def fit(texts: list[str | None], toxic: list[int]) -> ToxicityModel:
    """Learn from labelled texts. Without texts of both classes, every score is the share of toxic ones."""
    labels = np.array(toxic, int)
    if len(set(toxic)) < 2:
        share = min(0.99, max(0.01, labels.mean() if len(labels) else 0.0))
        return ToxicityModel(np.zeros(1 << 15), -1.0, (float(np.log(share / (1 - share))), 0.0, 0.0))
    bags = [sorted(set((t or "").lower().split())) for t in texts]
    seen = [Counter(w for bag, y in zip(bags, toxic, strict=True) if y == side for w in bag) for side in (0, 1)]
    share = [seen[side].total() + 1 for side in (0, 1)]
    odds = {w: np.log((n + 0.5) / share[1]) - np.log((seen[0][w] + 0.5) / share[0]) for w, n in seen[1].items()}
    clean = [w for w, _ in sorted(seen[0].items(), key=lambda x: (-x[1], x[0]))]
    toxic_bags = [bag for bag, y in zip(bags, toxic, strict=True) if y == 1 and bag]
    suspects = Counter(max(bag, key=odds.get) for bag in toxic_bags)
    hard: list[str] = []
    model = None
    for _ in range(ROUNDS):
        chosen = [w for w, _ in suspects.most_common(LANDMARKS // 2)]
        landmarks = _spelled(chosen + clean[:: max(1, len(clean) // (LANDMARKS - len(chosen)))][: LANDMARKS - len(chosen)])
        inner = landmarks.T.astype(np.float64) @ landmarks
        size, turn = np.linalg.eigh(inner)
        root = turn[:, size > 1e-6 * size.max()] / np.sqrt(size[size > 1e-6 * size.max()])
        # Each suspect also counts with a mark inserted at every place.
        bad = [v for w in suspects for v in (w, *(f"{w[:k]}.{w[k:]}" for k in range(1, len(w))))]
        good = list(dict.fromkeys(hard + clean[:3000] + clean[3000 :: max(1, len(clean) // 4000)]))
        x = _kernel(bad + good, landmarks) @ root
        y = np.concatenate([np.ones(len(bad)), -np.ones(len(good))])
        weight = np.concatenate([np.full(max(1, len(w)), n / max(1, len(w))) for w, n in suspects.items()])
        cost = np.concatenate([weight / suspects.total(), np.full(len(good), 1 / len(good))])
        w, bias = _separate(x, y, cost * 1000)
        model = ToxicityModel(landmarks @ (root @ w), bias, (0.0, 0.0, 0.0))
        vocabulary = sorted(odds.keys() | set(clean))
        margin = dict(zip(vocabulary, model.margins(read_words(pa.array([" ".join(vocabulary)]))), strict=True))
        hard = sorted(seen[0], key=margin.get, reverse=True)[:3000]
        # A word that clean texts use as well is no evidence, whatever it resembles.
        suspects = Counter(max(bag, key=lambda v: margin[v] + 0.3 * odds[v]) for bag in toxic_bags)
    found = np.column_stack([np.ones(len(texts)), model.evidence(pa.array(texts, pa.string()))])
    scale = np.zeros(3)
    for _ in range(50):  # Newton steps of a logistic regression
        p = 1 / (1 + np.exp(-found @ scale))
        slope = found.T @ (labels - p) - 1e-1 * scale
        scale = scale + np.linalg.solve((found * (p * (1 - p))[:, None]).T @ found + 1e-1 * np.eye(3), slope)
    return ToxicityModel(model.weights, model.bias, tuple(scale))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic"
) -> ToxicityModel:
    """Fit a model on at most ``SAMPLE_PER_CLASS`` labelled texts of each class, chosen by a hash of their ids.

    Rows without a label are left out. Empty tables give a model that scores every text alike.
    """
    keys = labels.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("_toxic"))
    chosen = [
        keys.where(F.col("_toxic") == side).dropDuplicates(["_id"]).orderBy(F.xxhash64("_id"), "_id").limit(SAMPLE_PER_CLASS)
        for side in (0, 1)
    ]
    sample = F.broadcast(chosen[0].unionAll(chosen[1]))  # bounded by SAMPLE_PER_CLASS
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).cast("string").alias("_text"))

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        rows.sort(key=lambda r: (r[0], r[2], r[1] or ""))
        model = fit([r[1] for r in rows], [r[2] for r in rows])
        yield pa.RecordBatch.from_pylist([{"weights": model.weights.tobytes(), "bias": model.bias, "scale": list(model.scale)}])

    # One task learns from the sample, so that its texts never reach the driver.
    sampled = texts.join(sample, "_id").select("_id", "_text", "_toxic").repartition(1)
    model = sampled.mapInArrow(train, "weights binary, bias double, scale array<double>").first()
    if model is None:
        return fit([], [])
    return ToxicityModel(np.frombuffer(model.weights, np.float32), model.bias, tuple(model.scale))


def with_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "score") -> DataFrame:
    """Add the score, from 0 to 1, of every whole text. Null and empty texts get that of a text without insults."""
    place = docs.columns.index(text)
    schema = StructType([*docs.schema.fields, StructField(score, DoubleType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(model.scores(batch.column(place).cast(pa.string())), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores], schema.names)

    return docs.mapInArrow(add, schema)
