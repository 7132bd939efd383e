"""Exact n-gram Jaccard join of texts, by partitioning the universe of shingles.

A text is the set of hashes of its word n-grams. Two sets that are similar enough differ in at most H
elements, with H set by their sizes. The hash range is cut into segments, each with an allowance of 0
or 1 differences; if the allowances plus one sum to more than H, two linked sets keep within the
allowance in some segment (pigeonhole). A segment without allowance is indexed by its elements, one
with an allowance of 1 also by its elements with any one of them deleted. A cost estimate per size band
chooses how many segments get an allowance.

Index entries that meet only nominate texts. The steps, none of which lists all pairs of a group:

1. Texts with equal sets form a class; only its representative goes on.
2. Entries are sorted by key. Within a key, pairs whose sizes or parity sketches rule out a link are
   dropped, and a spanning forest of the rest is kept.
3. The components of these forests are clusters: texts of different clusters cannot be linked. Large
   clusters go through steps 2 and 3 again with longer sketches.
4. Each text's most nominated partner is compared with it exactly. In a group of near copies this joins
   nearly all of them.
5. What is still apart within a cluster meets the rest of it and is compared exactly; a large cluster is
   cut into blocks, and every pair of blocks with something apart is a group of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.clusters import Columns, clusters, compare, connected, nominated_links, small, still_apart
from tally.runtime import checkpoint_root

# Upper set sizes of neighbouring bands grow by this factor.
BAND_GROWTH = 1.5
# Index entries that one falsely nominated text costs, and the share of n-grams that unlinked but
# related texts are taken to have in common, for choosing the allowances.
NOMINATION_COST, COMMON_SHARE = 20.0, 0.5
# 64-bit words of the parity sketches that every index entry carries, at first and in crowded clusters.
SKETCH_WORDS, LONG_SKETCH_WORDS = 4, 8
# Chance of a miss, like that of two n-grams sharing a hash, that is taken for never.
NEGLIGIBLE = 1e-12

_U64 = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> _U64(30))) * _U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U64(27))) * _U64(0x94D049BB133111EB)
    return x ^ (x >> _U64(31))


@lru_cache(maxsize=1)
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """A number per byte, equal for A-Z and a-z, and which bytes are white space."""
    codes = np.arange(256)
    codes[65:91] += 32
    return codes, (codes == 32) | ((codes >= 9) & (codes <= 13))


def shingles(text: str, width: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text is one n-gram, one without words none.

    A word's hash adds up a random number for each of its bytes and their places in it.
    """
    data = np.frombuffer(text.encode(), np.uint8)
    codes, is_space = _letters()
    edges = np.flatnonzero(np.diff(is_space[data], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, _U64)
    places = np.arange(len(data)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(data)]])))
    sums = np.zeros(len(data) + 1, _U64)
    np.cumsum(_mix(((places << 8) + codes[data] + 1).astype(_U64)), out=sums[1:])
    words = _mix(sums[ends] - sums[starts])
    width = min(width, len(words))
    count = len(words) - width + 1
    grams = np.full(count, width, _U64)
    for k in range(width):
        grams = _mix(grams * _U64(3) + words[k : k + count])
    return np.unique(grams)


def _fingerprint(elements: np.ndarray) -> tuple[int, int, int]:
    """Size of a set and two independent sums over its elements, which tell different sets apart."""
    return len(elements), *(int(_mix(elements + _U64(k)).sum(dtype=_U64) >> _U64(1)) for k in (1, 2))


def _most_different(percent: int, size: int) -> int:
    """Most elements in which two linked sets of at most this size differ."""
    return (100 - percent) * 2 * size // (100 + percent)


@lru_cache(maxsize=None)
def _allocation(percent: int, size: int) -> tuple[int, int]:
    """Number of segments and how many of them, the first, have an allowance of 1."""
    needed = _most_different(percent, size) + 1

    def cost(allowed: int) -> float:
        segments = needed - allowed
        each = size / segments
        same = COMMON_SHARE**each
        nearly = same + each * (1 - COMMON_SHARE) * COMMON_SHARE ** max(each - 1, 0)
        return segments + allowed * each + NOMINATION_COST * ((segments - allowed) * same + allowed * nearly)

    allowed = min(range(needed // 2 + 1), key=cost)
    return needed - allowed, allowed


@lru_cache(maxsize=None)
def _bands(percent: int, size: int) -> tuple[int, ...]:
    """Upper sizes of the bands in which a set of this size can have a partner at least as large."""
    upper, bands = 1, []
    largest = 100 * size // percent
    while True:
        if upper >= size:
            bands.append(upper)
        if upper >= largest:
            return tuple(bands)
        upper = max(upper + 1, int(upper * BAND_GROWTH))


def _segment_keys(elements: np.ndarray, percent: int, band: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the index entries of a set in one band, and the keys of its empty segments."""
    segments, allowed = _allocation(percent, band)
    values = np.sort(_mix(elements + _U64(seed)))
    cuts = np.append(np.searchsorted(values, np.arange(segments, dtype=_U64) * _U64(((1 << 64) - 1) // segments)), len(values))
    scrambled = _mix(values)
    sums = np.append(_U64(0), np.cumsum(scrambled, dtype=_U64))
    labels = _mix(np.arange(segments, dtype=_U64) + _U64((band << 20) + (seed << 60)))
    sums = sums[cuts[1:]] - sums[cuts[:-1]] + labels
    filled = cuts[1:] > cuts[:-1]
    keys = [_mix(sums[filled])]
    if allowed:
        segment = np.repeat(np.arange(segments), np.diff(cuts))
        some = segment < allowed
        keys.append(_mix(sums[segment[some]] - scrambled[some]))
        # An emptied segment must also meet the entries of sets that have nothing there.
        keys.append(_mix(sums[:allowed][~filled[:allowed]]))
        filled = filled | (np.arange(segments) < allowed)
    return np.concatenate(keys), _mix(sums[~filled])


@lru_cache(maxsize=None)
def _needs_empty_segments(percent: int, band: int) -> bool:
    """Whether linked sets might agree in empty segments only.

    With many segments they do not: the chance over the hash function, for any two linked sets, that
    no segment holds common elements alone is then below ``NEGLIGIBLE``.
    """
    segments, _ = _allocation(percent, band)
    different = _most_different(percent, band) / segments
    common = band / BAND_GROWTH * percent / 100 / segments
    return (1 - math.exp(-different) * (1 - math.exp(-common))) ** segments > NEGLIGIBLE


def band_keys(elements: np.ndarray, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Bands of a set and the keys under which each indexes it: two linked sets have at least one in common.

    Many small sets have nothing in some segment. Such entries say little, so each is combined with all
    entries of a second, independent partition, of which linked sets share one as well.
    """
    for band in _bands(percent, len(elements)):
        own, empty = _segment_keys(elements, percent, band, 0)
        if len(empty) and _needs_empty_segments(percent, band):
            second = np.concatenate(_segment_keys(elements, percent, band, 1))
            own = np.append(own, _mix(empty[:, None] * _U64(3) + second).ravel())
        yield band, np.unique(own)


def index_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """The keys of all bands of a set."""
    return np.unique(np.concatenate([keys for _, keys in band_keys(elements, percent)]))


def _most_sampled(mean: np.ndarray) -> np.ndarray:
    """What a sum of independent draws with this mean exceeds with a chance below ``NEGLIGIBLE`` (Bernstein)."""
    exponent = -math.log(NEGLIGIBLE)
    return mean + exponent / 3 + np.sqrt(exponent**2 / 9 + 2 * exponent * mean)


@lru_cache(maxsize=None)
def _sampled_share(percent: int, band: int, words: int) -> float:
    """Share of the elements that go into the sketches of a band.

    Unrelated sets differ in nearly half of all bits, linked ones must stay below that. Sets so large that
    linked ones may differ in more elements are sketched by a sample of their elements.
    """
    most, different = 24 * words, _most_different(percent, band)
    if different <= most:
        return 1.0
    exponent = -math.log(NEGLIGIBLE)
    root = math.sqrt(most + exponent / 6) - math.sqrt(exponent / 2)  # _most_sampled(root**2) is about most
    return root**2 / different


def _parity(elements: np.ndarray, words: int, share: float = 1.0) -> list[int]:
    """64 bits per word, each the parity of the elements that fall on it: two sets differ in no fewer elements
    than bits. A share below 1 takes only the lowest of the sorted elements, as far as that share of their range."""
    if share < 1:
        elements = elements[: np.searchsorted(elements, _U64(int(share * (1 << 64))))]
    places = (elements >> _U64(13)).astype(np.int64) & (64 * words - 1)
    bits = np.bincount(places, minlength=64 * words) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64).tolist()


def _may_link(percent: int, words: int):
    """Whether sizes and parity sketches leave a link between two sets of one band possible."""

    def judge(a: Columns, b: Columns) -> np.ndarray:
        bits = sum(np.bitwise_count((a[f"parity_{k}"] ^ b[f"parity_{k}"]).view(_U64)).astype(np.int32) for k in range(words))
        different = (100 - percent) * (a["size"] + b["size"]) / (100 + percent)
        most = np.where(a["share"] < 1, _most_sampled(a["share"] * different), different + 1e-6)
        return (np.abs(a["size"] - b["size"]) <= different + 1e-6) & (bits <= most)

    return judge


def _confirmed(texts: DataFrame, partners: DataFrame, width: int, percent: int) -> DataFrame:
    """``src, dst``: the ``id, partner`` pairs whose texts are linked."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partner, other = None, np.empty(0, _U64)  # a text with many partners comes with them in a row
        for batch in batches:
            linked = []
            for at, new in enumerate(batch.column("partner").to_pylist()):
                if new != partner:
                    partner, other = new, shingles(batch.column("other")[at].as_py(), width)
                own = shingles(batch.column("text")[at].as_py(), width)
                common = len(np.intersect1d(own, other, assume_unique=True))
                linked.append((100 + percent) * common >= percent * (len(own) + len(other)))
            pairs = [batch.column(name).filter(pa.array(linked, pa.bool_())) for name in ("partner", "id")]
            yield pa.RecordBatch.from_arrays(pairs, ["src", "dst"])

    others = texts.join(small(partners.select(F.col("partner").alias("id")).distinct()), "id", "left_semi")
    pairs = texts.join(small(partners), "id").join(others.select(F.col("id").alias("partner"), F.col("text").alias("other")), "partner")
    return pairs.select("id", "partner", "text", "other").mapInArrow(judge, "src long, dst long").checkpoint()


def _links(width: int, percent: int):
    """Exact links among some texts, from the sizes of the intersections of their sets."""

    def links_of(group: pa.Table) -> np.ndarray:
        sets = [shingles(value.as_py(), width) for value in group.column("text")]
        sizes = np.array([len(elements) for elements in sets])
        _, place, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        shared = count[place] > 1  # elements of one set alone are in no intersection
        column = (np.cumsum(count > 1) - 1)[place[shared]]
        order = np.argsort(column, kind="stable")
        row, column = row[shared][order], column[order]
        common = np.zeros((len(sets), len(sets)), np.float32)
        at_once = 1 + 4_000_000 // len(sets)
        for start in range(0, int((count > 1).sum()), at_once):
            low, high = np.searchsorted(column, [start, start + at_once])
            part = np.zeros((len(sets), int(column[high - 1]) + 1 - start), np.float32)
            part[row[low:high], column[low:high] - start] = 1
            common += part @ part.T
        # 100 * common >= percent * union, with the union written as sizes less common.
        return (100 + percent) * common.astype(np.int64) >= np.add.outer(percent * sizes, percent * sizes)

    return links_of


def jaccard_components(
    documents: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col, n_shingles, component_id`` per text: its component under links of similar texts.

    Two texts are linked when their sets of ``width``-word n-grams have at least ``percent`` percent of
    their union in common; a component is named by its smallest id. Words are separated by ASCII white
    space and compared with A-Z in lower case. Null texts and texts without words are linked with
    nothing. Ids are integers and should not repeat; rows that share an id are one text's rows with
    one component, and rows without an id keep a null component.
    """
    checkpoint_root(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts = np.array([_fingerprint(shingles(text.as_py() or "", width)) for text in batch.column(1)], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, facts.reshape(-1, 3).T.copy())],
                ["id", "n_shingles", "print_1", "print_2"],
            )

    summary = texts.mapInArrow(summarise, "id long, n_shingles long, print_1 long, print_2 long").checkpoint()
    same = ["n_shingles", "print_1", "print_2"]
    filled = summary.where("n_shingles > 0 AND id IS NOT NULL")
    classes = small(filled.groupBy(*same).agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last"))
    copies = small(filled.join(classes, same).where("id > first").select("id", "first"))

    def nominated(some: DataFrame, words: int) -> DataFrame:
        sketch = [f"parity_{k}" for k in range(words)]

        def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                    elements = shingles(text.as_py(), width)
                    for band, keys in band_keys(elements, percent) if len(elements) else ():
                        share = _sampled_share(percent, band, words)
                        constants = (doc, len(elements), share, *_parity(elements, words, share))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(keys.view(np.int64)), *(pa.array(np.full(len(keys), value)) for value in constants)],
                            ["key", "id", "size", "share", *sketch],
                        )

        columns = ", ".join(["key long, id long, size long, share double", *(f"{name} long" for name in sketch)])
        links = nominated_links(some.mapInArrow(entries, columns), _may_link(percent, words))
        partners = links.groupBy(F.col("dst").alias("id")).agg(F.max_by("src", F.struct("n_keys", -F.col("src"))).alias("partner"))
        return clusters(links).join(partners, "id", "left").checkpoint()

    representatives = texts.dropna().join(copies, "id", "left_anti")
    rough = nominated(representatives, SKETCH_WORDS)
    # Longer texts with a passage in common may have run together; a longer sketch tells them apart.
    crowded = small(rough.where("blocks > 1").select("id"))
    fine = nominated(representatives.join(crowded, "id", "left_semi"), LONG_SKETCH_WORDS)
    together = small(rough.where("blocks = 1").union(fine))

    confirmed = _confirmed(representatives, together.where("partner IS NOT NULL").select("id", "partner"), width, percent)
    apart = small(still_apart(together.select("id", "cluster"), confirmed))
    met = compare(
        representatives.join(apart, "id").withColumn("weight", F.lit(1).cast("long")), _links(width, percent)
    )
    links = confirmed.union(met.where("id != first").select("first", "id")).checkpoint()
    components = small(connected(links).select(F.col("id").alias("first"), "component"))
    return (
        summary.join(copies.groupBy("id").agg(F.min("first").alias("first")), "id", "left")
        .withColumn("first", F.coalesce("first", "id"))
        .join(components, "first", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "first").alias("component_id"))
    )
