"""Token ids of documents in binary files with random access.

A file holds one zstandard frame per document (its ids as little-endian unsigned 32-bit integers,
with the frame's own checksum) and ends with a seek table, so a reader decompresses only the
documents it wants. Layout, all integers little-endian::

    frame, separator, frame, separator, ..., seek table, separator

    separator   50 2A 4D 18 00 00 00 00, an empty skippable frame
    seek table  a skippable frame (5E 2A 4D 18, payload length): one ENTRY per document, then FOOTER

Because the separator and the seek table are skippable frames, any zstandard decoder reads the whole
file as one stream of ids. The separator is also the record separator of Spark's text sink, which
writes the files: they land in any store Spark can write, and a task that is repeated after a lost
executor leaves no half-written file.

Documents are dealt to files by ranges of their id and lie in ascending order, within a file and from
file to file. The session's ``spark.sql.shuffle.partitions`` and adaptive execution set how many files
there are; a reading task holds one file in memory.
"""

from __future__ import annotations

import io
import json
import os
import re
import struct
import zlib
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEPARATOR = b"P*M\x18" + bytes(4)
SEEK_TABLE = b"\x5e*M\x18"
# Document id and whether it has one, length of its frame, number of ids, CRC-32 of the ids.
ENTRY = np.dtype([("doc_id", "<i8"), ("known", "?"), ("size", "<u4"), ("n_tokens", "<u4"), ("crc32", "<u4")])
# Number of the file in document order, number of entries.
FOOTER = "<qq"

# Documents whose frames leave a task together, and characters that are encoded together.
_FRAMES_AT_ONCE = 200
_CHARS_AT_ONCE = 1_000_000

# Stretches remembered per Python worker, and the longest of them in characters.
REMEMBERED_STRETCHES = 500_000
_LONGEST_REMEMBERED = 40

# Cuts a text where no token of a byte-level tokenizer can cross: before a space that begins a word, and
# after Latin letters that an ASCII character other than a letter follows.
_LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u024f"
_stretches = re.compile(
    rf" ?[{_LATIN}]++(?=[\x00-@\[-`{{-\x7f]|\Z)|.[^ ]*(?: (?!\S)[^ ]*)*", re.DOTALL
).findall


def _whole(text: str) -> list[str]:
    return [text]


def _can_be_cut(definition: str) -> bool:
    """Whether the definition encodes the stretches of a text to the ids of the whole text."""
    parts = json.loads(definition)
    splitter = parts["pre_tokenizer"] or {}
    return (
        (splitter.get("type"), splitter.get("use_regex", True), splitter.get("add_prefix_space"))
        == ("ByteLevel", True, False)
        and not any(parts.get(name) for name in ("normalizer", "truncation", "padding"))
        and all(token["special"] for token in parts["added_tokens"])
    )


class TextEncoder:
    """Ids of texts by a ``tokenizers`` definition, as little-endian unsigned 32-bit integers.

    Words repeat a lot, and the library takes far longer to encode one than to look it up. So a table of
    bounded size remembers the ids of short stretches of text, and the library encodes the others.
    Definitions whose tokens may cross the cuts get whole texts.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_STRETCHES):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # the strings of special tokens are ordinary text
        self.cut = _stretches if _can_be_cut(definition) else _whole
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        known, cut = self.known, [self.cut(text) for text in texts]
        new = list({stretch for stretches in cut for stretch in stretches if stretch not in known})
        short = [stretch for stretch in new if len(stretch) <= _LONGEST_REMEMBERED]
        long = [stretch for stretch in new if len(stretch) > _LONGEST_REMEMBERED]
        # Long ones go one at a time: the library keeps over 100 bytes per token until it returns.
        for some in [*(short[k : k + 1000] for k in range(0, len(short), 1000)), *([stretch] for stretch in long)]:
            for stretch, encoding in zip(
                some, self.tokenizer.encode_batch_fast(some, add_special_tokens=False), strict=True
            ):
                ids = encoding.ids
                known[stretch] = struct.pack(f"<{len(ids)}I", *ids)
        encoded = [b"".join(map(known.__getitem__, stretches)) for stretches in cut]
        full = len(known) > self.remembered
        if full and len(new) > sum(map(len, cut)) // 5:
            known.clear()  # the texts have changed, other words are common now
        else:
            for stretch in new if full else long:
                del known[stretch]
        return encoded


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def _together(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in lists of at most ``_CHARS_AT_ONCE`` characters, or of one longer text."""
    some, size = [], 0
    for text in texts:
        if some and size + len(text) > _CHARS_AT_ONCE:
            yield some
            some, size = [], 0
        some.append(text)
        size += len(text)
    yield some


def write_token_files(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text with a ``tokenizers`` definition, append ``end_id`` and write the files.

    A null text counts as empty and has the end id alone. Documents without an id come first, and
    rows that share an id lie side by side, in the order of their texts. An empty table gives a
    folder without token files. ``path`` must not exist yet.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(definition.value), struct.pack("<I", end_id)
        compress = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        entries = []
        for batch in batches:
            for start in range(0, batch.num_rows, _FRAMES_AT_ONCE):
                part, out = batch.slice(start, _FRAMES_AT_ONCE), []
                texts = (text.as_py() or "" for text in part.column(1))
                encoded = (ids + end for some in _together(texts) for ids in encoder.encode(some))
                for doc_id, ids in zip(part.column(0).to_pylist(), encoded, strict=True):
                    out.append(compress(ids))
                    entries.append((doc_id or 0, doc_id is not None, len(out[-1]), len(ids) // 4, zlib.crc32(ids)))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["frame"])
        if entries:
            payload = np.array(entries, ENTRY).tobytes() + struct.pack(
                FOOTER, TaskContext.get().partitionId(), len(entries)
            )
            table = SEEK_TABLE + struct.pack("<I", len(payload)) + payload
            yield pa.RecordBatch.from_arrays([pa.array([table], pa.binary())], ["frame"])

    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    # The text sink writes the bytes of a string as they are.
    (
        ordered.mapInArrow(frames, "frame binary")
        .select(F.col("frame").cast("string"))
        .write.option("lineSep", SEPARATOR.decode("ascii"))
        .option("compression", "none")
        .text(path)
    )


class TokenFile:
    """Random access to one token file: ``entries`` is its seek table, ``ids(k)`` its k-th document."""

    def __init__(self, file: BinaryIO):
        self.file = file
        footer = struct.calcsize(FOOTER)
        tail = footer + len(SEPARATOR)
        file.seek(-tail, io.SEEK_END)
        self.number, count = struct.unpack(FOOTER, file.read(footer))
        file.seek(-tail - count * ENTRY.itemsize, io.SEEK_END)
        self.entries = np.frombuffer(file.read(count * ENTRY.itemsize), ENTRY)
        sizes = self.entries["size"].astype(np.int64) + len(SEPARATOR)
        self.offsets = np.cumsum(sizes) - sizes
        self.starts = np.cumsum(self.entries["n_tokens"], dtype=np.int64) - self.entries["n_tokens"]

    def ids(self, k: int) -> bytes:
        """Ids of the k-th document as little-endian unsigned 32-bit integers; a damaged frame fails."""
        entry = self.entries[k]
        self.file.seek(self.offsets[k])
        frame = self.file.read(int(entry["size"]))
        ids = zstandard.ZstdDecompressor().decompress(frame)
        if zlib.crc32(ids) != entry["crc32"]:
            raise ValueError(f"document {entry['doc_id']}: the ids do not match their checksum")
        return ids


def read_token_files(spark: SparkSession, path: str, doc_ids: Collection[int] | None = None) -> DataFrame:
    """``doc_id, start, ids`` of the documents in the files, or only of those with the given ids.

    ``start`` counts the ids of all documents before this one in the whole folder; ``ids`` is binary
    (``numpy.frombuffer(ids, "<u4")``). Only the frames of wanted documents are decompressed.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("content")

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [TokenFile(io.BytesIO(content.as_py())) for content in batch.column(0)]
            yield pa.RecordBatch.from_pydict(
                {"number": [f.number for f in read], "total": [int(f.entries["n_tokens"].sum()) for f in read]}
            )

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(io.BytesIO(content.as_py()))
                wanted = np.arange(len(file.entries))
                if doc_ids is not None:
                    wanted = wanted[file.entries["known"] & np.isin(file.entries["doc_id"], list(doc_ids))]
                for some in np.array_split(wanted, len(wanted) // 1000 + 1):
                    entries = file.entries[some]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(some), file.number)),
                            pa.array(entries["doc_id"], mask=~entries["known"]),
                            pa.array(file.starts[some]),
                            pa.array([file.ids(k) for k in some], pa.binary()),
                        ],
                        ["number", "doc_id", "within", "ids"],
                    )

    # One row per file, so the running total over all files stays small.
    before = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.mapInArrow(totals, "number long, total long").select(
        "number", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first")
    )
    return (
        files.mapInArrow(documents, "number long, doc_id long, within long, ids binary")
        .join(starts, "number")
        .select("doc_id", (F.col("first") + F.col("within")).alias("start"), "ids")
    )
