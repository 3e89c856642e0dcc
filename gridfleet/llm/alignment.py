"""How the tokens of two vocabularies match, text by text and over the whole corpus.

Both tokenizers encode the same bytes. Wherever tokens of both end, the text is cut;
the pieces are groups of tokens that stand for each other, and the last tokens
of a group are linked. Most groups are one token on either side with the same
bytes. They need no pair: the vocabulary itself tells the partner, and a count
for each token of the first vocabulary is enough. Only the links of other groups
are shuffled as pairs.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.llm.tables import BROADCAST_ROWS, read_corpus, small_batches
from gridfleet.session import job_dir

RANKS, PIECES = "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"

#: How the byte-level vocabulary splits a text before it merges.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Counted pairs that are sent to all tasks; 16 bytes each.
PAIRS_SENT = 20 * BROADCAST_ROWS


class Vocabularies(NamedTuple):
    first: bytes  # ranks of a byte-level vocabulary
    second: bytes  # a sentence-piece model


class _Side(NamedTuple):
    token: list[bytes]
    size: np.ndarray
    digits: np.ndarray  # each id in decimal, padded with zero bytes to equal width


class _Tokenizers(NamedTuple):
    encoder: tiktoken.Encoding
    pieces: sentencepiece.SentencePieceProcessor
    a: _Side
    b: _Side
    same: np.ndarray  # for each token of the first vocabulary the one with equal bytes in the second, or -1


def _side(tokens: list[bytes]) -> _Side:
    width = len(str(len(tokens)))
    digits = np.array([str(i).encode() for i in range(len(tokens))], dtype=f"S{width}")
    return _Side(tokens, np.array([len(t) for t in tokens]), digits.view(np.uint8).reshape(-1, width))


@cache
def _tokenizers(files: Vocabularies) -> _Tokenizers:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, files.first.splitlines())}
    encoder = tiktoken.Encoding("first", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    pieces = sentencepiece.SentencePieceProcessor(model_proto=files.second)
    a = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        a[rank] = token
    b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
         for i, p in enumerate(map(pieces.id_to_piece, range(pieces.get_piece_size())))]
    # A byte's own token is a fall-back; where a piece has the same bytes, the piece is the partner.
    partner = {t: i for i, t in enumerate(b) if pieces.is_byte(i)} | {
        t: i for i, t in enumerate(b) if not pieces.is_byte(i)}
    return _Tokenizers(encoder, pieces, _side(a), _side(b), np.array([partner.get(t, -1) for t in a]))


class Alignment(NamedTuple):
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[bytes]
    links: list[np.ndarray]  # for each text, its links as first id * size of the second vocabulary + second id
    regular: list[np.ndarray]  # whether each link's group is one token on either side with equal bytes


def _written(a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, t: _Tokenizers) -> bytes:
    """Groups as ``a1,a2|b1;a3|b2,b3``."""
    # A token stands behind all tokens of earlier groups, and those of b behind their own group's a.
    place_a = np.arange(len(a)) + np.searchsorted(group_b, group_a)
    place_b = np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")
    width = max(t.a.digits.shape[1], t.b.digits.shape[1]) + 1
    out = np.zeros((len(a) + len(b), width), dtype=np.uint8)
    for place, ids, side, group, end in ((place_a, a, t.a, group_a, b"|"), (place_b, b, t.b, group_b, b";")):
        rows = np.zeros((len(ids), width), dtype=np.uint8)
        rows[:, :side.digits.shape[1]] = side.digits[ids]
        rows[:, -1] = np.where(np.append(group[1:] != group[:-1], True), end[0], b","[0])
        out[place] = rows
    return out[out != 0].tobytes()[:-1]


def align_texts(texts: Sequence[str | None], files: Vocabularies) -> Alignment:
    """Token groups and links of whole texts.

    Both vocabularies see a text behind one space. Null and empty texts have no
    tokens, nor do texts whose tokens don't spell them out byte by byte.
    """
    t = _tokenizers(files)
    counts = np.zeros((3, len(texts)), dtype=np.int64)
    groups, none = [b""] * len(texts), np.zeros(0, dtype=np.int64)
    links, regular = [none] * len(texts), [none.astype(bool)] * len(texts)
    some = [i for i, text in enumerate(texts) if text]
    for i, b in zip(some, t.pieces.encode([texts[i] for i in some], num_threads=1)):
        text = " " + texts[i]
        raw = text.encode("utf-8", "replace")
        a = t.encoder.encode_ordinary(text)
        if b"".join(map(t.a.token.__getitem__, a)) != raw or b"".join(map(t.b.token.__getitem__, b)) != raw:
            continue
        a, b = np.array(a), np.array(b)
        ends_a, ends_b = np.cumsum(t.a.size[a]), np.cumsum(t.b.size[b])
        at = np.searchsorted(ends_b, ends_a)
        last_a = np.flatnonzero(ends_b[at] == ends_a)
        last_b = at[last_a]
        alone = (np.diff(last_a, prepend=-1) == 1) & (np.diff(last_b, prepend=-1) == 1)
        counts[:, i] = len(a), len(b), len(last_a)
        groups[i] = _written(a, b, np.searchsorted(last_a, np.arange(len(a))),
                             np.searchsorted(last_b, np.arange(len(b))), t)
        links[i] = a[last_a] * len(t.b.token) + b[last_b]
        regular[i] = alone & (t.same[a[last_a]] == b[last_b])
    return Alignment(*counts, groups, links, regular)


def load_vocabularies(first: str | None = None, second: str | None = None) -> Vocabularies:
    """Both vocabulary files; by default those in the folder TOKENIZER_DIR."""
    def read(path: str | None, name: str) -> bytes:
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
            return f.read()

    return Vocabularies(read(first, RANKS), read(second, PIECES))


def align_documents(docs: DataFrame, files: Vocabularies, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: (doc_id, n_a, n_b, n_groups, groups, regular, links).

    ``groups`` lists the ids of each group, as ``a1,a2|b1;a3|b2,b3``. ``regular`` holds the linked
    ids of the first vocabulary whose partner has the same bytes, and ``links`` the other linked pairs, each
    as (link, times).
    """
    sent = docs.sparkSession.sparkContext.broadcast(files)
    pairs = pa.list_(pa.struct([("link", pa.int64()), ("times", pa.int64())]))

    def counted(values: list[np.ndarray]) -> pa.Array:
        found = [np.unique(v, return_counts=True) for v in values]
        link, times = (np.concatenate([f[i] for f in found]) for i in (0, 1))
        ends = np.cumsum([0, *(len(f[0]) for f in found)])
        return pa.ListArray.from_arrays(
            pa.array(ends, pa.int32()), pa.StructArray.from_arrays([pa.array(link), pa.array(times)], ["link", "times"]),
        ).cast(pairs)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(_tokenizers(sent.value).b.token)
        for batch in batches:
            for rows in small_batches(batch):
                found = align_texts(rows["text"].to_pylist(), sent.value)
                yield pa.RecordBatch.from_arrays(
                    [rows["doc_id"], *map(pa.array, found[:3]), pa.array(found.groups, pa.binary()).cast(pa.string()),
                     counted([v[r] // size for v, r in zip(found.links, found.regular)]),
                     counted([v[~r] for v, r in zip(found.links, found.regular)])],
                    names=["doc_id", "n_a", "n_b", "n_groups", "groups", "regular", "links"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(step, f"doc_id {id_type}, n_a long, n_b long, n_groups long, groups string, "
                                 "regular array<struct<link: long, times: long>>, "
                                 "links array<struct<link: long, times: long>>")


def _sum_times(aligned: DataFrame, column: str) -> DataFrame:
    """(link, times) over all rows; each task adds up its own first."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch[column].flatten()
            link, at = np.unique(held.field("link").to_numpy(), return_inverse=True)
            times = np.bincount(at, held.field("times").to_numpy(), len(link)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(link), pa.array(times)], names=["link", "times"])

    return (aligned.select(column).mapInArrow(step, "link long, times long")
            .groupBy("link").agg(F.sum("times").alias("times")))


def score_links(aligned: DataFrame, files: Vocabularies, pairs_sent: int = PAIRS_SENT) -> DataFrame:
    """``aligned`` (with ``regular`` and ``links``, cheap to read again) with n_links, n_best and count_sum in their place.

    A pair's count is how often it is linked in all texts. ``n_best`` counts the links whose pair has the
    highest count of all pairs with its second id, ``count_sum`` adds up the counts over all links.
    """
    spark = aligned.sparkSession
    t = _tokenizers(files)
    size, same = len(t.b.token), t.same
    # One count for each token of the first vocabulary, whatever the number of texts.
    regular = np.zeros(len(same), dtype=np.int64)
    held = _sum_times(aligned, "regular").toArrow()
    regular[held["link"].to_numpy()] = held["times"].to_numpy()
    ids = np.flatnonzero(regular)
    partners = spark.createDataFrame(pa.table({"link": ids * size + same[ids], "times": regular[ids]}))
    path = job_dir(spark, "token-links")
    _sum_times(aligned, "links").unionByName(partners).groupBy("link").agg(F.sum("times").alias("count")).write.parquet(path)
    counts = spark.read.parquet(path)
    top = counts.groupBy((F.col("link") % size).alias("second")).agg(F.max("count").alias("top"))
    # At most one row for each token of the second vocabulary.
    highest = np.zeros(size, dtype=np.int64)
    held = top.toArrow()
    highest[held["second"].to_numpy()] = held["top"].to_numpy()

    kept = [c for c in aligned.columns if c not in ("regular", "links")]
    if counts.count() > pairs_sent:
        return _joined(aligned, counts.join(F.broadcast(top), F.col("link") % size == F.col("second")), kept,
                       spark.createDataFrame(pa.table({"a": np.arange(len(same)), "partner": np.arange(len(same)) * size + same})))
    held = counts.toArrow().sort_by("link")
    sent = spark.sparkContext.broadcast((held["link"].to_numpy(), held["count"].to_numpy(), highest, same))

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, totals, highest, same = sent.value
        for batch in batches:
            sums = np.zeros((3, batch.num_rows), dtype=np.int64)
            for column in ("regular", "links"):
                pairs = batch[column].flatten()
                link, times = pairs.field("link").to_numpy(), pairs.field("times").to_numpy()
                link = link * size + same[link] if column == "regular" else link
                row = np.repeat(np.arange(batch.num_rows), batch[column].value_lengths().to_numpy())
                total = totals[np.searchsorted(links, link)] if len(link) else link
                for at, values in enumerate((times, times * (total == highest[link % size]), times * total)):
                    np.add.at(sums[at], row, values)
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, sums)],
                                             names=[*kept, "n_links", "n_best", "count_sum"])

    schema = ", ".join(f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in kept)
    return aligned.mapInArrow(step, f"{schema}, n_links long, n_best long, count_sum long")


def _joined(aligned: DataFrame, counts: DataFrame, kept: list[str], partners: DataFrame) -> DataFrame:
    """The same by joins, where there are too many pairs to send to all tasks."""
    rows = aligned.withColumn("row", F.struct(*kept))
    regular = (rows.select("row", F.inline("regular")).join(F.broadcast(partners), F.col("link") == F.col("a"))
               .select("row", F.col("partner").alias("link"), "times"))
    found = regular.unionByName(rows.select("row", F.inline("links"))).join(counts, "link")
    none = rows.select("row", *[F.lit(0).cast("long").alias(c) for c in ("n_links", "n_best", "count_sum")])
    each = found.select("row", F.col("times").alias("n_links"),
                        F.when(F.col("count") == F.col("top"), F.col("times")).otherwise(0).alias("n_best"),
                        (F.col("times") * F.col("count")).alias("count_sum"))
    return (each.unionByName(none).groupBy("row")
            .agg(*[F.sum(c).alias(c) for c in ("n_links", "n_best", "count_sum")])
            .select("row.*", "n_links", "n_best", "count_sum"))


def document_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How well two vocabularies agree on every document, and how common its token pairs are in all documents."""
    files = load_vocabularies()
    path = job_dir(spark, "aligned-tokens")
    (align_documents(read_corpus(spark, root, "documents"), files)
     .withColumn("groups_sha256", F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))).drop("groups")
     .write.parquet(path))
    return score_links(spark.read.parquet(path), files).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
