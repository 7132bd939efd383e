"""Document scores from a masked word network: how well each word follows from the words on both sides.

A text is cut into words, signs and white space, so that the pieces give the whole text. A small network sees
the ``WINDOW`` pieces on either side of a masked one and predicts its class; the piece then has its share of
its class. A document's score is the sum of the logarithms of these conditional probabilities (its
pseudo-log-likelihood, Salazar et al. 2020).

All pieces of all documents are counted. With n pieces in total, the square root of n most frequent ones make
up the vocabulary, and each has a learned vector; so the model grows with the corpus, to some millions of
vectors of ``DIMENSIONS`` numbers for 100 TB. Other pieces are spelled by a model of bytes. Frequent pieces
have a class of their own, the others are grouped by their endings.

Training goes in rounds, each over its share of the texts, so that every position of every text is predicted
once a pass. Every task trains a copy of the network on its texts, and Spark averages the copies.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.runtime import checkpoint_root

# Letters of scripts that put no space between words (Thai, Lao, Burmese, Khmer, Chinese, Japanese) stand alone.
_ALONE = "฀-໿က-႟ក-៿぀-ヿ㐀-鿿豈-﫿\U00020000-\U0003ffff"
_PIECES = re.compile(rf" ?[^\W{_ALONE}]{{1,32}}| ?[^\w\s]| ?[{_ALONE}]|\s{{1,32}}")

WINDOW = 3
DIMENSIONS, HIDDEN, CLASSES = 16, 32, 64
# Numbers of the edge of a text and of spelled pieces, then those of the vocabulary.
EDGE, SPELLED, FIRST = 0, 1, 2
# The most frequent pieces, which have a class of their own; class 0 is that of spelled pieces.
SINGLE = 39
ROUNDS = 4
STEP = 0.05
# Positions per step of training and of scoring; pieces of short texts taken together; characters cut at once;
# kinds of pieces that a task counts before it passes them on.
_BATCH = 1024
_TOGETHER = 16 * _BATCH
_SPAN = 1 << 20
_HELD = 500_000
_PLACES = [place for place in range(2 * WINDOW + 1) if place != WINDOW]
_BESIDE = np.full(WINDOW, EDGE, np.int32)
_ONES = np.ones(CLASSES, np.float32)
_NUMBERS = [f"t{k}" for k in range(DIMENSIONS)]


def cut(text: str) -> Iterator[list[str]]:
    """The pieces of a text, a bounded number at a time."""
    for at in range(0, len(text), _SPAN):
        yield _PIECES.findall(text[at : at + _SPAN])


def _count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = Counter()

    def rows() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())], ["piece", "n"])

    for batch in batches:
        for text in batch.column(0):
            for pieces in cut(text.as_py()):
                totals.update(pieces)
            if len(totals) > _HELD:
                yield rows()
                totals.clear()
    yield rows()


def _triples_of(pieces: Iterable[str]) -> np.ndarray:
    """Every byte of every piece, and a zero for its end, after the two bytes before it."""
    codes = np.frombuffer("\0\0".join(["", *pieces, ""]).encode(), np.uint8).astype(np.int32)
    triples = codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]
    return triples[triples & 0xFFFF != 0]


def _byte_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        triples, n = np.unique(_triples_of(batch.column(0).to_pylist()).astype(np.int64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(triples), pa.array(n)], ["place", "n"])


class Spelling:
    """Probability of pieces from their bytes, each given the two before it; all bytes are possible."""

    def __init__(self, triples: np.ndarray, n: np.ndarray):
        single = np.bincount(triples & 255, n, 256) + 1.0
        single /= single.sum()
        before, row = np.unique(triples >> 8, return_inverse=True)
        counts = np.zeros((len(before) + 1, 256))
        counts[row + 1, triples & 255] = n
        # Row 0 answers for pairs of bytes never seen.
        self.row = np.zeros(1 << 16, np.int32)
        self.row[before] = np.arange(1, len(before) + 1)
        self.log = np.log((counts + 5 * single) / (counts.sum(axis=1, keepdims=True) + 5)).astype(np.float32)

    def log_probability(self, pieces: list[str]) -> float:
        if not pieces:
            return 0.0
        triples = _triples_of(pieces)
        return float(self.log[self.row[triples >> 8], triples & 255].sum(dtype=np.float64))


class Network(NamedTuple):
    """Views of one matrix of parameters, ``DIMENSIONS`` numbers a row."""

    output: np.ndarray
    output_bias: np.ndarray
    window: np.ndarray
    window_bias: np.ndarray
    vectors: np.ndarray

    @staticmethod
    def shapes() -> list[tuple[int, int]]:
        return [(HIDDEN, CLASSES), (1, CLASSES), (len(_PLACES) * DIMENSIONS, HIDDEN), (1, HIDDEN)]

    @classmethod
    def of(cls, parameters: np.ndarray) -> Network:
        views, at = [], 0
        for rows, columns in cls.shapes():
            size = rows * columns // DIMENSIONS
            views.append(parameters[at : at + size].reshape(rows, columns))
            at += size
        return cls(*views, parameters[at:])

    def forward(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What is seen around each position, the hidden layer, and the probabilities of the classes.

        ``numbers`` has ``WINDOW`` more pieces on either side than there are positions.
        """
        n = len(numbers) - 2 * WINDOW
        vectors = self.vectors.take(numbers, axis=0)
        seen = np.concatenate([vectors[place : place + n] for place in _PLACES], axis=1)
        hidden = seen @ self.window
        hidden += self.window_bias
        np.tanh(hidden, out=hidden)
        chances = hidden @ self.output
        chances += self.output_bias
        # Much faster than taking off the highest value of each position, and as safe.
        np.clip(chances, -40, 40, out=chances)
        np.exp(chances, out=chances)
        chances *= (1 / (chances @ _ONES))[:, None]
        return seen, hidden, chances


# Rows of parameters that every position shares.
SHARED = sum(rows * columns for rows, columns in Network.shapes()) // DIMENSIONS


class Trainer:
    """A copy of the network that learns by gradient descent with a step per parameter (Adagrad)."""

    def __init__(self, parameters: np.ndarray, class_of: np.ndarray):
        self.parameters, self.class_of = parameters.copy(), class_of
        self.network = Network.of(self.parameters)
        self.steepness = Network.of(np.full_like(parameters, 1e-6))
        self.met = np.zeros(len(parameters))
        self.loss = 0.0

    def gradients(self, numbers: np.ndarray) -> tuple[float, Network]:
        """Loss summed over the positions, and its gradients; those of vectors are one row per number given."""
        net, n = self.network, len(numbers) - 2 * WINDOW
        seen, hidden, error = net.forward(numbers)
        target = numbers[WINDOW : WINDOW + n]
        edges = np.flatnonzero(target == EDGE)
        at = np.arange(n), self.class_of[target]
        chance = error[at]
        chance[edges] = 1
        loss = -float(np.log(chance).sum(dtype=np.float64))
        error[at] -= 1
        error[edges] = 0
        below = error @ net.output.T
        below *= 1 - hidden * hidden
        around = below @ net.window.T
        vectors = np.zeros((len(numbers), DIMENSIONS), np.float32)
        for k, place in enumerate(_PLACES):
            vectors[place : place + n] += around[:, k * DIMENSIONS : (k + 1) * DIMENSIONS]
        return loss, Network(hidden.T @ error, error.sum(axis=0, keepdims=True), seen.T @ below, below.sum(axis=0, keepdims=True), vectors)

    def learn(self, numbers: np.ndarray) -> None:
        """Predict every piece but the ``WINDOW`` first and last ones, a batch at a time."""
        for start in range(0, len(numbers) - 2 * WINDOW, _BATCH):
            some = numbers[start : start + _BATCH + 2 * WINDOW]
            loss, slopes = self.gradients(some)
            self.loss += loss
            for value, steep, slope in zip(self.network[:-1], self.steepness, slopes[:-1], strict=False):
                steep += slope * slope
                value -= STEP * slope / np.sqrt(steep)
            order = np.argsort(some, kind="stable")
            ordered = some[order]
            first = np.flatnonzero(np.diff(ordered, prepend=-1))
            found = ordered[first]
            slope = np.add.reduceat(slopes.vectors[order], first)
            steep = self.steepness.vectors[found] + slope * slope
            self.steepness.vectors[found] = steep
            self.network.vectors[found] -= STEP * slope / np.sqrt(steep)
            self.met[SHARED + found] += np.diff(np.append(first, len(some)))
            self.met[:SHARED] += np.count_nonzero(some[WINDOW:-WINDOW] != EDGE)


class MaskedModel:
    """``score`` gives the pseudo-log-likelihood of a text, 0 for null and empty texts.

    ``numbers`` numbers the vocabulary; ``class_of`` and ``within`` hold the class of every number and the
    logarithm of its share of the class. ``losses`` has the mean loss of a position in every round, measured
    before it was learned from, and ``n_positions`` counts the positions learned from in the last pass.
    """

    def __init__(self, pieces: list[str], counts: np.ndarray, n_spelled: int, spelling: Spelling):
        self.numbers = {piece: number for number, piece in enumerate(pieces, FIRST)}
        self.spelling, self.losses, self.n_positions = spelling, [], 0
        single = min(SINGLE, len(pieces))
        classes = np.arange(1, len(pieces) + 1)
        # Pieces with the same ending stand together, and are cut into classes of about the same weight.
        others = sorted(range(single, len(pieces)), key=lambda k: pieces[k][::-1])
        weight = np.cumsum(counts[others])
        if len(others):
            classes[others] = SINGLE + 1 + (weight - counts[others]) * (CLASSES - SINGLE - 1) // weight[-1]
        self.class_of = np.concatenate([[0, 0], classes]).astype(np.int64)
        of_class = np.bincount(classes, counts, CLASSES)
        self.within = np.concatenate([[0.0, 0.0], np.log(counts / of_class[classes])])
        of_class[0] = n_spelled
        rng = np.random.default_rng(0)
        self.parameters = rng.normal(scale=0.1, size=(SHARED + FIRST + len(pieces), DIMENSIONS)).astype(np.float32)
        network = Network.of(self.parameters)
        network.output[:] = 0
        network.output_bias[:] = np.log((of_class + 1) / (of_class + 1).sum())

    def numbered(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self.numbers.get, pieces, repeat(SPELLED)), np.int32, len(pieces))

    def log_likelihood(self, text: str) -> float:
        return float(self.log_likelihoods([text])[0])

    def log_likelihoods(self, texts: Iterable[str | None]) -> np.ndarray:
        """One score per text; short texts go through the network together, long ones in parts."""
        totals, held, owners, size = [], [_BESIDE], [], 0
        for number, text in enumerate(texts):
            totals.append(0.0)
            for pieces in cut(text or ""):
                numbers = self.numbered(pieces)
                totals[-1] += self.spelling.log_probability([pieces[at] for at in np.flatnonzero(numbers == SPELLED)])
                held.append(numbers)
                owners.append((number, len(numbers)))
                size += len(numbers)
            held.append(_BESIDE)
            owners.append((number, WINDOW))
            if size >= _TOGETHER:
                self._add_chances(totals, held, owners)
                held, owners, size = [_BESIDE], [], 0
        self._add_chances(totals, held, owners)
        return np.array(totals)

    def _add_chances(self, totals: list[float], held: list[np.ndarray], owners: list[tuple[int, int]]) -> None:
        if not owners:
            return
        numbers = np.concatenate([*held, _BESIDE])
        network, found = Network.of(self.parameters), self.within[numbers[WINDOW:-WINDOW]]
        for start in range(0, len(found), _BATCH):
            some = numbers[start : start + _BATCH + 2 * WINDOW]
            chances, pieces = network.forward(some)[2], some[WINDOW:-WINDOW]
            logs = np.log(chances[np.arange(len(chances)), self.class_of[pieces]])
            logs[pieces == EDGE] = 0
            found[start : start + _BATCH] += logs
        ends = np.cumsum([length for _, length in owners])
        for (number, length), end in zip(owners, ends, strict=True):
            totals[number] += float(found[end - length : end].sum())

    def score(self, text: Column | str) -> Column:
        shared = SparkSession.active().sparkContext.broadcast(self)

        @F.arrow_udf("double")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model = shared.value
            for texts in batches:
                yield pa.array(model.log_likelihoods(text.as_py() for text in texts), pa.float64())

        return scored(text)

    def train(self, texts: DataFrame) -> None:
        """One round: every task learns from its texts, and each parameter becomes the mean of its copies.

        Copies count by how often they met the parameter, so vectors of rare pieces are not watered down.
        """
        shared = texts.sparkSession.sparkContext.broadcast(self)

        def learned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared.value
            trainer = Trainer(model.parameters, model.class_of)
            held, size = [_BESIDE], 0
            for batch in batches:
                for text in batch.column(0):
                    for pieces in cut(text.as_py()):
                        held.append(model.numbered(pieces))
                        size += len(pieces)
                    held.append(_BESIDE)
                    if size >= _TOGETHER:
                        trainer.learn(np.concatenate(held))
                        held, size = [_BESIDE], 0
            trainer.learn(np.concatenate(held))
            met = np.flatnonzero(trainer.met)
            sums = trainer.parameters[met] * trainer.met[met, None]
            # The loss comes along as a row of its own.
            rows, weights = np.append(met, -1), np.append(trainer.met[met], trainer.met[0])
            sums = np.vstack([sums, np.full(DIMENSIONS, trainer.loss)])
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(weights), *map(pa.array, sums.T)], ["row", "weight", *_NUMBERS])

        kinds = ", ".join(f"{name} double" for name in ("weight", *_NUMBERS))
        sums = [F.sum(name).alias(name) for name in ("weight", *_NUMBERS)]
        found = texts.mapInArrow(learned, f"row long, {kinds}").groupBy("row").agg(*sums).where("weight > 0").toArrow()
        rows, weight = found.column("row").to_numpy(), found.column("weight").to_numpy()
        means = np.stack([found.column(name).to_numpy() for name in _NUMBERS], axis=1) / weight[:, None]
        real = rows >= 0
        self.parameters[rows[real]] = means[real]
        if len(rows):
            self.losses.append(float(means[~real][0, 0]))
            self.n_positions += int(weight[~real][0])
        shared.unpersist()


def fit_masked_model(documents: DataFrame, text_col: str = "text", passes: int = 1) -> MaskedModel:
    """Learn from every position of all texts, ``passes`` times.

    Null and empty texts are left out; without any text, all bytes are equally likely.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col(text_col).alias("text")).where("length(text) > 0")
    counted = texts.mapInArrow(_count_pieces, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n")).checkpoint()
    total = counted.agg(F.sum("n")).first()[0] or 0
    triples = counted.select("piece").mapInArrow(_byte_triples, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    spelling = Spelling(*(column.to_numpy() for column in triples.columns))
    # A piece seen once is spelled, as it says nothing of the company it keeps.
    known = counted.where("n > 1").orderBy(F.desc("n"), "piece").limit(math.isqrt(total)).toArrow()
    counts = known.column("n").to_numpy().astype(np.float64)
    model = MaskedModel(known.column("piece").to_pylist(), counts, total - int(counts.sum()), spelling)
    for _ in range(passes):
        model.n_positions = 0
        for share in range(ROUNDS):
            model.train(texts.where(F.pmod(F.xxhash64("text"), F.lit(ROUNDS)) == share))
    return model
