"""Text quality from compressed sizes under two zstandard dictionaries.

One dictionary holds pieces of good labelled texts, the other pieces of bad ones. A text that shares
more with one of them compresses better with it, so the difference of its two compressed sizes,
relative to its length, tells the classes apart; a logistic calibration turns it into a probability.

Fitting reads a bounded sample of the labelled rows; scoring is row-wise over whole texts, with the
two dictionaries (1 MB each at most) sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sample bounds: pieces per dictionary, code points per piece, rows for the calibration.
DICTIONARY_PIECES = 1000
PIECE_CHARS = 1000
CALIBRATION_ROWS = 10_000
LEVEL = 9


def _features(sizes: np.ndarray) -> np.ndarray:
    """Calibration inputs from rows of (bytes, size with the good, size with the bad dictionary)."""
    length, good, bad = sizes.astype(float).T
    ratio = good / (length + 20)
    return np.stack(
        [
            np.ones(len(sizes)),
            20 * (bad - good) / (length + 1),
            5 * (bad - good) / (bad + good),
            1 / (1 + length / 50),  # very short texts carry little evidence
            5 * np.minimum(ratio, 1),
            5 * np.minimum(5 * ratio, 1),  # texts that mostly repeat themselves
        ],
        axis=1,
    )


def _logistic_fit(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Newton's method for ridge-penalised logistic regression."""
    weights = np.zeros(x.shape[1])
    for _ in range(60):
        p = _probability(x, weights)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights += np.linalg.solve(hessian, x.T @ (y - p) - ridge * weights)
    return weights


def _probability(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))


class CompressionClassifier:
    """``score`` gives the probability that a text is good; null and empty texts are scored as empty."""

    def __init__(self, good: bytes, bad: bytes, weights: np.ndarray | None = None):
        self.good, self.bad, self.weights = good, bad, weights

    def sizes(self, text: Column | str) -> Column:
        """Bytes of the text and its compressed sizes with the good and the bad dictionary."""
        return self._column("array<bigint>", lambda sizes: pa.array(list(sizes), pa.list_(pa.int64())))(text)

    def score(self, text: Column | str) -> Column:
        weights = self.weights
        return self._column("double", lambda sizes: pa.array(_probability(_features(sizes), weights)))(text)

    def _column(self, kind: str, finish):
        contents = (self.good, self.bad)

        @F.arrow_udf(kind)
        def measured(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            compressors = [
                zstandard.ZstdCompressor(
                    level=LEVEL,
                    dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                    write_content_size=False,
                )
                for content in contents
            ]
            for texts in batches:
                sizes = np.zeros((len(texts), 3), np.int64)
                for row, text in enumerate(texts):
                    data = (text.as_py() or "").encode()
                    sizes[row] = (len(data), *(len(c.compress(data)) for c in compressors))
                yield finish(sizes)

        return measured


def fit_compression_classifier(
    documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "label"
) -> CompressionClassifier:
    """Learn from ``labels`` (``id_col``, ``label_col`` 1 for good and 0 for bad; null labels are left out).

    Both classes need labelled texts, unless there is no document at all. Sampled rows are those with the lowest hashes of their ids: half
    of the hash range feeds the dictionaries, the other half the calibration, so no text is judged by
    a dictionary that holds it.
    """
    half = F.xxhash64(F.lit("quality"), F.col(id_col))
    known = labels.where(F.col(label_col).isin(0, 1)).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), half.alias("hash")
    )
    even, odd = known.where("hash % 2 = 0"), known.where("hash % 2 != 0")
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))

    def sampled(rows: DataFrame, n: int) -> DataFrame:
        return texts.join(F.broadcast(rows.orderBy("hash", "id").limit(n)), "id")

    def dictionary(label: int) -> bytes:
        """Pieces from random places of the texts."""
        place = F.expr(f"int(pmod(hash, greatest(length(text) - {PIECE_CHARS}, 1))) + 1")
        pieces = sampled(even.where(F.col("label") == label), DICTIONARY_PIECES).select(
            "hash", F.substring("text", place, F.lit(PIECE_CHARS)).alias("piece")
        )
        return "\n".join(row["piece"] for row in sorted(pieces.collect())).encode()

    if texts.isEmpty():
        return CompressionClassifier(b" ", b" ", np.zeros(_features(np.ones((1, 3), np.int64)).shape[1]))
    model = CompressionClassifier(dictionary(1), dictionary(0))
    rows = sampled(odd, CALIBRATION_ROWS).select("label", model.sizes("text").alias("sizes")).collect()
    labelled = np.array([row["label"] for row in rows])
    if not model.good or not model.bad or len(set(labelled.tolist())) < 2:
        raise ValueError("the labels need texts of both classes")
    model.weights = _logistic_fit(_features(np.array([row["sizes"] for row in rows])), labelled)
    return model
