"""Language identification for texts that may mix languages.

Every language has a distribution over hashed byte 4-grams, counted over all labelled texts. A text is
seen as short spans, each drawn from one language; expectation-maximisation estimates the proportions
of the languages, and a penalised likelihood decides how many of them the text really needs.

Counting yields one row per task, language and n-gram, summed in a shuffle that grows with the number
of tasks and not with the length of their texts; prediction is row-wise with the counts broadcast.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N = 4
BUCKETS = 1 << 16
# Neighbouring n-grams that are taken to be in one language.
SPAN = 24
ROUNDS = 20
# Log-likelihood that one more language must add, for every doubling of the number of spans.
PENALTY = 1.0
UNDETERMINED = "und"

# Everything in ASCII but letters separates words.
_ASCII_WORDS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _ngrams(text: str) -> np.ndarray:
    """Hashed byte n-grams of the lower-cased words."""
    data = f" {text.lower()}   ".encode().translate(_ASCII_WORDS)
    codes = np.frombuffer(data, np.uint8)
    codes = codes[np.append(True, (codes[1:] != 32) | (codes[:-1] != 32))].astype(np.uint32)
    codes = np.append(codes, np.full(max(0, N - len(codes)), 32, np.uint32))
    grams = codes[:-3] | codes[1:-2] << 8 | codes[2:-1] << 16 | codes[3:] << 24
    return (grams * np.uint32(2654435761)) >> np.uint32(16)


def _mixture(likelihood: np.ndarray) -> tuple[np.ndarray, float]:
    """Proportions of the columns that maximise the likelihood of the rows, and its logarithm."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(ROUNDS):
        before = shares
        shares = shares * ((1 / (likelihood @ shares)) @ likelihood) / len(likelihood)
        if max(abs(shares - before)) < 1e-3:
            break
    return shares, float(np.log(likelihood @ shares).sum())


class LanguageModel:
    """``predict`` names the main language of a text and the share of the text that is in it.

    ``counts`` has a row of n-gram counts per language; texts without a letter are ``und``. Of languages
    that fit a text equally well, the first in alphabetical order is taken.
    """

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smooth = counts + 0.5
        self.log_likelihood = np.log(smooth / smooth.sum(axis=1, keepdims=True)).T.astype(np.float32)
        totals = counts.sum(axis=1) + 1.0
        self.log_prior = np.log(totals / totals.sum())

    def languages_of(self, text: str) -> dict[str, float]:
        """The languages a text needs, the main one first, with their shares."""
        if not self.languages or not any(map(str.isalpha, text)):
            return {UNDETERMINED: 0.0}
        grams = self.log_likelihood[_ngrams(text)]
        # Each byte lies in N n-grams, so their sum counts it N times.
        spans = np.add.reduceat(grams, np.arange(0, len(grams), SPAN), axis=0).astype(float) / N
        best = spans.max(axis=1, keepdims=True)
        likelihood = np.exp(np.maximum(spans - best, -50))
        alone = np.log(likelihood).sum(axis=0) + self.log_prior
        if len(self.languages) == 1:
            return {self.languages[0]: 1.0}
        shares, _ = _mixture(likelihood)
        main = int(alone.argmax())
        chosen, chosen_shares = [main], np.ones(1)
        reached = float(np.log(likelihood[:, main]).sum())
        step = PENALTY * np.log2(1 + len(spans))
        for extra in np.argsort(-shares):
            if extra == main:
                continue
            wider, total = _mixture(likelihood[:, [*chosen, extra]])
            if total - reached <= step:
                break
            chosen, chosen_shares, reached = [*chosen, int(extra)], wider, total
        if len(chosen) == 1:  # how sure the choice between the single languages is
            chosen_shares = np.array([1 / np.exp(np.clip(alone - alone[main], -50, 0)).sum()])
        order = np.argsort(-chosen_shares, kind="stable")
        return {self.languages[chosen[k]]: float(min(chosen_shares[k], 1.0)) for k in order}

    def predict(self, text: Column | str) -> Column:
        """``struct<lang: string, score: double, languages: map<string, double>>``."""
        model = self

        @F.arrow_udf("lang string, score double, languages map<string,double>")
        def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in batches:
                found = [model.languages_of(text.as_py() or "") for text in texts]
                main = [next(iter(languages.items())) for languages in found]
                yield pa.StructArray.from_arrays(
                    [
                        pa.array([lang for lang, _ in main], pa.string()),
                        pa.array([score for _, score in main], pa.float64()),
                        pa.array([list(languages.items()) for languages in found], pa.map_(pa.string(), pa.float64())),
                    ],
                    names=["lang", "score", "languages"],
                )

        return predicted(text)


def fit_languages(texts: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Count the n-grams of every text that has a language; rows without text or language add nothing.

    The driver gets one count per language and n-gram, so there should be at most some hundred languages.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(BUCKETS, np.int64))
        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1), strict=True):
                np.add.at(totals[lang.as_py()], _ngrams(text.as_py()), 1)
        for lang, counts in totals.items():
            grams = counts.nonzero()[0]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int32)), pa.array(counts[grams])],
                ["lang", "gram", "n"],
            )

    labelled = texts.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counted = labelled.mapInArrow(count, "lang string, gram int, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rows = counted.toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, rows["lang"]), rows["gram"]] = rows["n"]
    return LanguageModel(languages, counts)
