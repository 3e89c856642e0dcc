"""Long byte strings that repeat across documents, found with suffix arrays.

A byte is removed if a string of LENGTH bytes that covers it also starts in a
document with a smaller id. Only suffixes' first LENGTH bytes matter, so the
arrays order suffixes by a 64-bit fingerprint of these bytes.

Documents are cut into pieces by content: equal strings always have the same
anchor (the smallest hash of their short substrings) and so meet in the same
part, wherever they stand. A part is indexed like a log: each incoming batch of
pieces becomes a sorted array, arrays of similar size are merged, and the arrays
are scanned in order for the smallest document of each suffix. Memory holds one
part's suffixes, eight bytes each, and parts stay small as data grow.

Anchors of very common passages would fill a part. A sample of the documents
names them, and their suffixes are dealt out one by one, by fingerprint. Of each,
only the smallest document of a batch is sent; for all others the batch itself
shows that the suffix repeats.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.llm.shingles import mix, text_bytes
from gridfleet.llm.tables import read_corpus

LENGTH = 50
_ANCHOR = 12
#: Bytes of text hashed together, bytes of pieces held before they are sent, and text per part.
_SLICE, _HELD, PART_BYTES = 1 << 20, 48 << 20, 4 << 20
#: Arrays of one size that merge into the next level, and bits of the table of repeated keys.
_FAN, _TABLE = 8, 23
_BLOCK = 1 << 14
#: One document in SAMPLE is searched for common anchors, which have COMMON pieces and more in this sample.
SAMPLE, COMMON = 512, 32

_random = np.random.default_rng(50)
_CODES = _random.integers(1 << 63, size=256, dtype=np.uint64)
_FACTORS = _random.integers(1 << 62, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def hash_windows(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from each position on."""
    n = max(len(data) - size + 1, 0)
    out = np.empty(n, np.uint64)
    for at in range(0, n, _BLOCK):  # what a block needs fits the processor's cache
        stop = min(at + _BLOCK, n)
        out[at:stop] = _hash_block(data[at:stop + size - 1], size)
    return out


def _hash_block(data: np.ndarray, size: int) -> np.ndarray:
    """The same, by joining pieces of doubling width."""
    block, width = _CODES[data], 1
    out, covered = np.uint64(0), 0
    while True:
        if size & width:
            n = len(data) - covered - width + 1
            out = (out[:n] if covered else out) * _FACTORS[width.bit_length()] + block[covered:covered + n]
            covered += width
        if covered == size:
            return mix(out)
        block = block[:-width] * _FACTORS[32 + width.bit_length()] + block[width:]
        width *= 2


def anchors(data: np.ndarray) -> np.ndarray:
    """For each window of LENGTH bytes, the smallest hash of its substrings of _ANCHOR bytes."""
    least, width, span = hash_windows(data, _ANCHOR), 1, LENGTH - _ANCHOR + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = span - width
    return np.minimum(least[:-rest], least[rest:]) if rest else least


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def cut_pieces(data: np.ndarray, limits: np.ndarray, docs: np.ndarray,
               offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces (anchor, doc, start in doc, number of windows, start in data) of the texts between ``limits``.

    ``offsets`` tells where in its document each text begins.
    """
    sizes = np.maximum(np.diff(limits) - LENGTH + 1, 0)
    if not sizes.sum():
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(4))
    at = _ranges(limits[:-1], sizes)
    anchor, owner = anchors(data)[at], np.repeat(np.arange(len(docs)), sizes)
    first = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])))
    windows = np.diff(np.append(first, len(at)))
    start, owner = at[first], owner[first]
    return anchor[first], docs[owner], offsets[owner] + start - limits[owner], windows, start


def _deal(hashes: np.ndarray, parts: int) -> np.ndarray:
    return (mix(hashes) % np.uint64(parts)).astype(np.int64)


def _deal_pieces(data: np.ndarray, pieces: tuple[np.ndarray, ...], parts: int) -> tuple[np.ndarray, ...]:
    """The pieces as (part, doc, start in doc, number of windows, bytes), sorted by part."""
    part = _deal(pieces[0], parts)
    order = np.argsort(part, kind="stable")
    docs, places, windows, start = (v[order] for v in pieces[1:])
    return part[order], docs, places, windows, data[_ranges(start, windows + LENGTH - 1)]


def _piece_keys(text: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Suffix keys of pieces whose bytes follow each other in ``text``."""
    ends = np.cumsum(windows + LENGTH - 1)
    return hash_windows(text, LENGTH)[_ranges(ends - windows - LENGTH + 1, windows)]


def _piece_windows(text: np.ndarray, docs: np.ndarray, places: np.ndarray,
                   windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(suffix keys, their docs, their places in the docs) of pieces whose bytes follow each other in ``text``."""
    return _piece_keys(text, windows), np.repeat(docs, windows), _ranges(places, windows)


def _runs(docs: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, ...]:
    """Byte runs (doc, first, stop) that the windows at these places cover; neighbours in order are joined."""
    first = np.flatnonzero(np.append(True, (docs[1:] != docs[:-1]) | (places[1:] != places[:-1] + 1))[:len(docs)])
    last = np.append(first[1:], len(docs))[:len(first)] - 1
    return docs[first], places[first], places[last] + LENGTH


def split_repeats(keys: np.ndarray, docs: np.ndarray,
                  places: np.ndarray) -> tuple[tuple[np.ndarray, ...], tuple[np.ndarray, ...]]:
    """The windows in the smallest document of their key, and the byte runs of all others."""
    order = np.lexsort((docs, keys))
    new = np.append(True, np.diff(keys[order]) != 0)[:len(keys)]
    least = np.empty(len(keys), np.int64)
    least[order] = docs[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    own = docs == least
    return (keys[own], docs[own], places[own]), _runs(docs[~own], places[~own])


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """The batch's texts as (data, limits, docs, offsets), about _SLICE bytes each; long texts overlap."""
    data, limits = text_bytes(batch["text"])
    docs = batch["doc_id"].to_numpy()
    row = 0
    while row < len(docs):
        upto = max(row + 1, int(np.searchsorted(limits, limits[row] + _SLICE, side="right")) - 1)
        low, high = int(limits[row]), int(limits[upto])
        for at in range(low, max(high - LENGTH + 1, low + 1), _SLICE if upto == row + 1 else high - low + 1):
            stop = min(high, at + _SLICE + LENGTH - 1) if upto == row + 1 else high
            own = limits[row:upto + 1] - at if upto > row + 1 else np.array([0, stop - at])
            yield data[at:stop], own, docs[row:upto], np.full(upto - row, at - low if upto == row + 1 else 0)
        row = upto


def _send(held: list[tuple[np.ndarray, ...]], parts: int) -> pa.RecordBatch:
    """One compressed row for each part with pieces."""
    pack = zstandard.ZstdCompressor(level=3)
    cuts = []
    for part, _, _, windows, _ in held:
        pieces = np.searchsorted(part, np.arange(parts + 1))
        cuts.append((pieces, np.append(0, np.cumsum(windows + LENGTH - 1))[pieces]))
    used = np.unique(np.concatenate([h[0] for h in held]))
    rows = []
    for p in used.tolist():
        own = [(*(v[c[p]:c[p + 1]] for v in h[1:4]), h[4][b[p]:b[p + 1]]) for h, (c, b) in zip(held, cuts)]
        docs, starts, windows, text = (np.concatenate(v) for v in zip(*own))
        rows.append(pack.compress(pickle.dumps((
            "pieces", np.diff(docs, prepend=0), starts.astype(np.uint32), windows.astype(np.uint32), text.tobytes()))))
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array(rows, pa.binary())], names=["part", "pieces"])


def _send_common(held: list[tuple[np.ndarray, ...]], runs: list[tuple[np.ndarray, ...]],
                 parts: int) -> Iterator[pa.RecordBatch]:
    """Rows with the windows of common anchors, dealt out by key, and with the runs that are known to repeat."""
    pack = zstandard.ZstdCompressor(level=3)
    windows, more = split_repeats(*(np.concatenate(v) for v in zip(*held)))
    runs = tuple(np.concatenate(v) for v in zip(*runs, more))
    for kind, part, columns in (("windows", _deal(windows[0], parts), windows),
                                ("runs", _deal(runs[0].astype(np.uint64), parts), runs)):
        order = np.argsort(part, kind="stable")
        used, first = np.unique(part[order], return_index=True)
        rows = [pack.compress(pickle.dumps((kind, *(c[own] for c in columns))))
                for own in np.split(order, first[1:])] if len(used) else []
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(rows, pa.binary())],
                                         names=["part", "pieces"])


def _cut_batches(batches: Iterator[pa.RecordBatch], parts: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows (part, pieces) of all texts; ``common`` has the anchors whose windows are dealt out one by one."""
    held, windows, runs, size = [], [], [], 0

    def send() -> Iterator[pa.RecordBatch]:
        if held:
            yield _send(held, parts)
        if windows:
            yield from _send_common(windows, runs, parts)

    for batch in batches:
        for data, *texts in _slices(batch):
            pieces = cut_pieces(data, *texts)
            if len(common) and (often := np.isin(pieces[0], common)).any():
                _, docs, places, n, start = (v[often] for v in pieces)
                text = data[_ranges(start, n + LENGTH - 1)]
                own, repeated = split_repeats(*_piece_windows(text, docs, places, n))
                windows.append(own)
                runs.append(repeated)
                size += 24 * (len(own[0]) + len(repeated[0]))
                pieces = tuple(v[~often] for v in pieces)
            if len(pieces[0]):
                held.append(_deal_pieces(data, pieces, parts))
                size += len(held[-1][4])
            if size > _HELD:
                yield from send()
                held, windows, runs, size = [], [], [], 0
    yield from send()


def _count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in _slices(batch):
            anchor, n = np.unique(cut_pieces(*texts)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64)), pa.array(n)], names=["anchor", "n"])


def common_anchors(texts: DataFrame) -> np.ndarray:
    """Anchors with very many pieces, from a sample of (doc_id, text); which ones are found changes no result."""
    rows = (texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE)) == 0)
            .mapInArrow(_count_anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= COMMON).select("anchor").collect())
    return np.array([r[0] for r in rows], np.int64).view(np.uint64)


class SuffixLevels:
    """Sorted arrays of suffix keys, in levels that merge once they hold enough arrays of one size."""

    def __init__(self) -> None:
        self.levels: list[list[np.ndarray]] = []
        self.repeated: list[np.ndarray] = []

    def add(self, keys: np.ndarray, level: int = 0) -> None:
        """Index one batch as a sorted array, or the merged arrays of the level below."""
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(self._scan(keys))
        if len(self.levels[level]) == _FAN:
            full, self.levels[level] = self.levels[level], []
            self.add(np.concatenate(full), level + 1)

    def _scan(self, keys: np.ndarray) -> np.ndarray:
        keys = np.sort(keys)
        new = np.append(True, keys[1:] != keys[:-1])
        self.repeated.append(keys[~new])
        return keys[new]

    def repeats(self) -> np.ndarray:
        """All keys that were added more than once, sorted."""
        if rest := [array for level in self.levels for array in level]:
            self._scan(np.concatenate(rest))
        keys = np.sort(np.concatenate([np.zeros(0, np.uint64), *self.repeated]))
        return keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]


def _windows(kind: str, *sent: np.ndarray | bytes) -> tuple[np.ndarray, ...]:
    """(suffix keys, docs, places, number of windows) of one sent row; the last three are by piece."""
    if kind == "windows":
        return *sent, np.ones(len(sent[0]), np.int64)
    docs, starts, windows, text = sent
    windows = windows.astype(np.int64)
    return (_piece_keys(np.frombuffer(text, np.uint8), windows), np.cumsum(docs), starts.astype(np.int64), windows)


def _unpack(pieces: bytes) -> tuple:
    return pickle.loads(zstandard.ZstdDecompressor().decompress(pieces))


def _run_batch(runs: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column) for column in runs], names=["doc", "first", "stop"])


def _repeated_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((part, pieces) for b in batches for part, pieces in zip(b["part"].to_pylist(), b["pieces"].to_pylist()))
    for _, own in groupby(rows, key=lambda r: r[0]):
        sent, index = [], SuffixLevels()
        for _, pieces in own:
            row = _unpack(pieces)
            if row[0] == "runs":
                yield _run_batch(row[1:])
            else:
                sent.append(_windows(*row))
                index.add(sent[-1][0])
        repeats = index.repeats()
        del index
        if not len(repeats):
            continue
        # Most suffixes occur once; a small table tells most of them without a search.
        likely = np.zeros(1 << _TABLE, dtype=bool)
        likely[repeats >> np.uint64(64 - _TABLE)] = True
        least = np.full(len(repeats), np.iinfo(np.int64).max)
        found = []
        for keys, docs, places, windows in sent:
            near = np.flatnonzero(likely[keys >> np.uint64(64 - _TABLE)])
            at = np.minimum(np.searchsorted(repeats, keys[near]), len(repeats) - 1)
            same = repeats[at] == keys[near]
            near, at = near[same], at[same]
            ends = np.cumsum(windows)
            piece = np.searchsorted(ends, near, side="right")
            np.minimum.at(least, at, docs[piece])
            found.append((at, docs[piece], places[piece] + near - (ends - windows)[piece]))
        for at, docs, places in found:
            hit = least[at] < docs
            yield _run_batch(_runs(docs[hit], places[hit]))


def deal_texts(texts: DataFrame) -> DataFrame:
    """Rows (part, pieces) of (doc_id, text), in which equal strings of LENGTH bytes have the same part."""
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    parts, common = size // PART_BYTES + 1, common_anchors(texts)
    return texts.mapInArrow(lambda b: _cut_batches(b, parts, common), "part long, pieces binary")


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Byte runs (doc, first, stop) that repeat text of documents with a smaller id; they may overlap."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where(
        F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    return (deal_texts(texts).repartition("part").sortWithinPartitions("part")
            .mapInArrow(_repeated_batches, "doc long, first long, stop long"))


def _pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    pack = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        packed = [pack.compress((t or "").encode()) for t in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], names=["doc_id", "packed"])


def _remove_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor()
    for batch in batches:
        kept, counts = [], []
        for packed, runs in zip(batch["packed"], batch["runs"].to_pylist()):
            text = unpack.decompress(packed.as_py())
            parts, end, spans = [], 0, 0
            for run in sorted((r["first"], r["stop"]) for r in runs or ()):
                if run[0] > end or not spans:
                    spans += 1
                    parts.append(text[end:run[0]])
                end = max(end, run[1])
            kept.append(b"".join([*parts, text[end:]]))
            counts.append((len(text), len(text) - len(kept[-1]), spans))
        columns = zip(*counts) if counts else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (doc_id, n_bytes, n_removed, n_spans, kept).

    ``kept`` is what remains of the text's UTF-8 bytes, ``n_spans`` the number of
    runs removed from it. Null texts are empty, and texts under LENGTH bytes stay
    whole. Rows that repeat an id are one document; rows without an id stay whole.
    """
    runs = (repeated_runs(docs, id_col, text_col).groupBy("doc")
            .agg(F.collect_list(F.struct("first", "stop")).alias("runs")))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _pack_batches, "doc_id long, packed binary")
    return (texts.join(runs, texts["doc_id"] == runs["doc"], "left").select("doc_id", "packed", "runs")
            .mapInArrow(_remove_batches, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document once text of earlier documents is removed."""
    return remove_repeats(read_corpus(spark, root, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
