"""Text quality from how well texts compress.

One zstandard dictionary is built from good labelled texts and one from bad
ones.  A text that resembles the good ones compresses better with their
dictionary.  The normalised difference of the two compressed sizes, together
with the share of the text that compression saves, is calibrated to a
probability on labelled texts that the dictionaries have not seen.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import Compute, free_name, with_text_columns
from starmart.sources.erp import read_table

# Bounds of the labelled sample that a model is fitted on.
SAMPLE_PER_CLASS = 3_000
LONGEST_SAMPLE = 50_000  # characters of a text

# Texts are compressed in pieces, so that a dictionary helps all of a long text.
PIECE = 4_096
DICTIONARY = 112_640
LEVEL = 3
# A text is kept when it is good with at least this probability.
KEEP = 0.3


@dataclass
class QualityModel:
    """Dictionaries, and the weights of (1, size difference, compressed share)."""
    good: bytes
    bad: bytes
    weights: tuple[float, ...]

    def scorer(self) -> Callable[[list[bytes]], np.ndarray]:
        measure = _measure(self.good, self.bad)

        def score(texts: list[bytes]) -> np.ndarray:
            return _probability(np.array([measure(t) for t in texts]).reshape(-1, 3), np.array(self.weights))

        return score


def _pieces(text: bytes) -> list[bytes]:
    return [text[at:at + PIECE] for at in range(0, len(text), PIECE)] or [b""]


def _measure(good: bytes, bad: bytes) -> Callable[[bytes], tuple[float, float, float]]:
    def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
        shared = zstandard.ZstdCompressionDict(dictionary)
        shared.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared, write_checksum=False,
                                        write_content_size=False, write_dict_id=False)

    by_good, by_bad = compressor(good), compressor(bad)

    def measure(text: bytes) -> tuple[float, float, float]:
        pieces = _pieces(text)
        a = sum(len(by_good.compress(p)) for p in pieces)
        b = sum(len(by_bad.compress(p)) for p in pieces)
        return 1.0, (b - a) / (a + b), (a + b) / 2 / (len(text) + 32)

    return measure


def _probability(measures: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(measures @ weights, -50, 50)))


def _distinctive(texts: list[bytes], others: list[bytes]) -> list[bytes]:
    """Pieces of the texts without lines that occur in several of them or in the
    other class: such lines are boilerplate and say nothing about quality."""
    own = Counter(line for t in texts for line in set(t.split(b"\n")))
    foreign = {line for t in others for line in t.split(b"\n")}
    left = (b"\n".join(x for x in t.split(b"\n") if own[x] == 1 and x not in foreign) for t in texts)
    return [p for t in left for p in _pieces(t) if len(p) > 20]


def _dictionary(samples: list[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(DICTIONARY, samples, k=256, d=8, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too few samples for a trained one: use them as they are
        return b"".join(samples)[-DICTIONARY:] or b"\n" * 8


def fit(good: list[str], bad: list[str], good_share: float = 0.5) -> QualityModel | None:
    """A model from texts of both classes, or None where one has under four.

    Two fifths of each class go into the dictionaries, the rest into the
    calibration, weighted so that good texts have the share ``good_share``."""
    if min(len(good), len(bad)) < 4:
        return None
    texts = [[t.encode() for t in side] for side in (good, bad)]
    cut = [max(2, 2 * len(side) // 5) for side in texts]
    first = [side[:n] for side, n in zip(texts, cut, strict=True)]
    dictionaries = _dictionary(_distinctive(*first)), _dictionary(_distinctive(*first[::-1]))
    rest = [side[n:] for side, n in zip(texts, cut, strict=True)]
    measure = _measure(*dictionaries)
    x = np.array([measure(t) for side in rest for t in side])
    y = np.repeat([1.0, 0.0], [len(side) for side in rest])
    share = min(max(good_share, 0.01), 0.99)
    weight = np.where(y == 1, share / y.mean(), (1 - share) / (1 - y.mean()))
    return QualityModel(*dictionaries, tuple(_logistic(x, y, weight)))


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Weights of a logistic regression (first column 1), by Newton's method on
    standardised measures with a light penalty."""
    mean, spread = x.mean(0), x.std(0)
    mean[0], spread[spread == 0] = 0, 1
    z, w = (x - mean) / spread, np.zeros(x.shape[1])
    for _ in range(30):
        p = _probability(z, w)
        slope = z.T @ (weight * (y - p)) - ridge * w
        w = w + np.linalg.solve((z * (weight * p * (1 - p))[:, None]).T @ z + ridge * np.eye(len(w)), slope)
    out = w / spread
    out[0] -= (w * mean / spread)[1:].sum()
    return out


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """True for a fifth of the documents, which no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> QualityModel | None:
    """Fit on at most ``per_class`` labelled documents of each quality, taken in
    the order of a hash of their ids; held-out documents never take part."""
    usable = labels.where(~is_held_out() & F.col("quality").isin(0, 1)).select("doc_id", "quality").distinct()
    counts = {r[0]: r[1] for r in usable.groupBy("quality").count().collect()}
    sample = None
    for quality in (1, 0):
        some = usable.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        sample = some if sample is None else sample.unionAll(some)
    # At most 2 * per_class ids: small enough to broadcast at any scale.
    rows = (docs.select("doc_id", "text").where(F.length("text") <= LONGEST_SAMPLE)
            .join(F.broadcast(sample), "doc_id").orderBy(F.xxhash64("doc_id"), "text").collect())
    texts = [[r["text"] for r in rows if r["quality"] == q] for q in (1, 0)]
    return fit(*texts, good_share=counts.get(1, 0) / max(1, sum(counts.values())))


def with_score(docs: DataFrame, model: QualityModel | None, keep: list[str] | None = None,
               score: str = "score") -> DataFrame:
    """``docs`` with the column ``score``, the probability that ``text`` is good.  Null counts as
    empty.  Without a model every score is 0.5."""
    def prepare() -> Compute:
        probability = model.scorer() if model else lambda texts: np.full(len(texts), 0.5)
        return lambda texts: [pa.array(probability([(t or "").encode() for t in texts.to_pylist()]), pa.float64())]

    return with_text_columns(docs, "text", f"{score} double", prepare, keep, piece_bytes=1 << 21)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score reaches ``KEEP``, with their own columns."""
    score = free_name(docs, "score")
    return with_score(docs, fit_on_labels(docs, labels), score=score).where(F.col(score) >= KEEP).drop(score)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it is good enough to keep."""
    docs = read_table(spark, folder, "documents")
    model = fit_on_labels(docs, read_table(spark, folder, "labels"))
    return with_score(docs, model, ["doc_id"]).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= KEEP).cast("int").alias("predicted"))
