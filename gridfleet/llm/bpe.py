"""Byte-pair encoding of whole documents with a lower-casing, word-end vocabulary.

Words are encoded speculatively: the longest vocabulary entry at each place is
taken, left to right. The result is what merging in order would give exactly if
every two adjacent tokens are compatible, that is, if no merge would ever have
crossed their border. One vectorised pass checks all pairs of all new words;
only words with a failing pair are merged step by step.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import re
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridfleet.llm.tables import read_corpus, small_batches

VOCABULARY = "word_bpe_49k.json"

#: Words, as the vocabulary's own pre-tokenizer splits them.
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
#: str.split() also splits at these separators, which the vocabulary treats as signs.
_SIGNS = re.compile("[\x1c-\x1f]")
_BETWEEN = regex.compile(r"\s+")
_NEVER = np.iinfo(np.int64).max

#: Characters of text looked at together.
_SLICE = 1_000_000
#: Words that a Python worker remembers; longer ones than _SHORT characters are encoded each time.
_REMEMBERED, _SHORT = 200_000, 40
#: Longer words (in bytes) are merged one by one.
_ROW = 64


def _byte_letters() -> list[str]:
    """The visible character that vocabularies of this kind write for each byte."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class WordEncoder:
    """Token ids of single words, and the texts that tokens stand for."""

    def __init__(self, vocabulary: bytes) -> None:
        spec = json.loads(vocabulary)
        vocab = spec["model"]["vocab"]
        end = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        self.size = max(texts) + 1
        self.text = [texts.get(i, "") for i in range(self.size)]

        # Single bytes: their tokens inside a word, then those at its end.
        letters = _byte_letters()
        self.single = np.array([vocab[c] for c in letters] + [vocab[c + end] for c in letters])
        code = {c: b for b, c in enumerate(letters)}

        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        sides = np.array([(vocab[x], vocab[y]) for x, y in pairs], dtype=np.int64).reshape(-1, 2)
        self.merged = np.array([vocab[x + y] for x, y in pairs] + [0])
        # For each token: the step that makes it (-1: a single byte) and its two halves.
        self.made = np.full(self.size, -1)
        self.halves = np.zeros((self.size, 2), dtype=np.int64)
        self.made[self.merged[:-1]], self.halves[self.merged[:-1]] = np.arange(len(sides)), sides
        keys = sides[:, 0] * self.size + sides[:, 1]
        self.by_key = np.append(np.argsort(keys), 0)
        self.keys = np.append(np.sort(keys), _NEVER)

        # Prefix tree of all tokens over byte codes, where 256 + b is byte b at a word's end.
        tree: dict[tuple[int, int], int] = {}
        complete = {}
        for token, i in vocab.items():
            codes = [code[c] for c in token.removesuffix(end)]
            if token.endswith(end) and codes:
                codes[-1] += 256
            node = 0
            for c in codes:
                node = tree.setdefault((node, c), len(tree) + 1)
            complete[node] = i
        edges = np.array([node * 512 + c for node, c in tree], dtype=np.int64)
        by_edge = np.argsort(edges)
        self.edges, self.below = np.append(edges[by_edge], _NEVER), np.append(by_edge + 1, 0)
        self.complete = np.full(len(tree) + 1, -1)
        self.complete[list(complete)] = list(complete.values())

    def step_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of merging each pair of tokens, _NEVER if they don't merge."""
        key = left * self.size + right
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.by_key[at], _NEVER)

    def longest_matches(self, codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(tokens, word of each) by longest match from the left; words lie in ``codes`` up to ``ends``.

        All words take one step down the prefix tree at a time.
        """
        word = np.arange(len(ends))
        at = np.append(0, ends[:-1])
        node, best, back = np.zeros_like(at), np.zeros_like(at), at.copy()
        found: list[tuple[np.ndarray, ...]] = []
        while word.size:
            inside = at < ends[word]
            edge = node * 512 + codes[np.where(inside, at, 0)]
            place = np.searchsorted(self.edges, edge)
            deeper = inside & (self.edges[place] == edge)
            node = np.where(deeper, self.below[place], 0)
            at = at + deeper
            token = self.complete[node]
            whole = deeper & (token >= 0)
            best, back = np.where(whole, token, best), np.where(whole, at, back)
            stuck = np.flatnonzero(~deeper)
            found.append((word[stuck], back[stuck], best[stuck]))
            at[stuck] = back[stuck]
            if (back[stuck] == ends[word[stuck]]).any():
                go = deeper | (back < ends[word])
                word, at, node, best, back = (v[go] for v in (word, at, node, best, back))
        words, stops, tokens = (np.concatenate(v) for v in zip(*found))
        order = np.argsort(stops)
        return tokens[order], words[order]

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging in order leaves each ``left``, ``right`` pair as two tokens.

        Both tokens are taken apart again, latest merge first. A merge of the two
        pieces that meet at the border would have come first if it ranks before
        the steps that used up these pieces (of equal steps the left one is first).
        """
        fine, live = np.ones(len(left), dtype=bool), np.arange(len(left))
        x, y = left, right
        used_x, used_y = np.full(len(x), _NEVER), np.full(len(y), _NEVER)
        while live.size:
            step = self.step_of(x, y)
            crossed = (step < used_x) & (step <= used_y)
            fine[live[crossed]] = False
            made_x, made_y = self.made[x], self.made[y]
            go = ~crossed & ((made_x >= 0) | (made_y >= 0))
            live, x, y, used_x, used_y, made_x, made_y = (
                v[go] for v in (live, x, y, used_x, used_y, made_x, made_y))
            late_x = made_x > made_y
            used_x, used_y = np.where(late_x, made_x, used_x), np.where(late_x, used_y, made_y)
            x, y = np.where(late_x, self.halves[x, 1], x), np.where(late_x, y, self.halves[y, 0])
        return fine

    def merge_rows(self, rows: np.ndarray) -> np.ndarray:
        """Merge in order of rank, then from the left; a row is a word, closed by -1 to equal width."""
        out = np.full_like(rows, -1)
        live = np.arange(len(rows))
        column = np.arange(rows.shape[1])
        steps = np.full(rows.shape, _NEVER)
        steps[:, :-1] = np.where(rows[:, 1:] >= 0, self.step_of(rows[:, :-1], rows[:, 1:]), _NEVER)
        while live.size:
            at = steps.argmin(axis=1)
            row = np.arange(len(live))
            step = steps[row, at]
            done = step == _NEVER
            if done.any():
                out[live[done]] = rows[done]
                live, rows, steps, at, step = (v[~done] for v in (live, rows, steps, at, step))
                row = np.arange(len(live))
            # Close the gap behind each merged pair, then look at its two new neighbours.
            after = column[:-1] > at[:, None]
            rows[:, :-1] = np.where(after, rows[:, 1:], rows[:, :-1])
            steps[:, :-1] = np.where(after, steps[:, 1:], steps[:, :-1])
            rows[:, -1], steps[:, -1] = -1, _NEVER
            rows[row, at] = self.merged[step]
            for left in (at - 1, at):
                right = np.minimum(left + 1, len(column) - 1)
                there = (left >= 0) & (right > left) & (rows[row, right] >= 0)
                steps[row[there], left[there]] = self.step_of(
                    rows[row[there], left[there]], rows[row[there], right[there]])
                last = (left >= 0) & ~there
                steps[row[last], left[last]] = _NEVER
        return out

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same for one word of any length, by a queue of merges."""
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(places: list[tuple[int, int]]) -> None:
            x, y = (np.array([parts[p[side]] for p in places]) for side in (0, 1))
            for step, (i, _), a, b in zip(self.step_of(x, y).tolist(), places, x.tolist(), y.tolist()):
                if step != _NEVER:
                    heapq.heappush(queue, (step, i, a, b))

        offer(list(zip(range(len(parts) - 1), range(1, len(parts)))))
        while queue:
            step, i, x, y = heapq.heappop(queue)
            j = after[i]
            if j >= len(parts) or (parts[i], parts[j]) != (x, y):
                continue
            parts[i], parts[j] = int(self.merged[step]), -1
            after[i] = after[j]
            if after[j] < len(parts):
                before[after[j]] = i
            if near := [(a, b) for a, b in ((before[i], i), (i, after[i])) if a >= 0 and b < len(parts)]:
                offer(near)
        return [p for p in parts if p >= 0]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(tokens of all words in order, where each word's tokens end); no word may be empty."""
        raw = [w.encode() for w in words]
        sizes = np.array([len(r) for r in raw])
        ends = np.cumsum(sizes)
        codes = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64)
        codes[ends - 1] += 256
        tokens, word = self.longest_matches(codes, ends)
        inner = np.flatnonzero(word[1:] == word[:-1])
        wrong = np.unique(word[inner[~self.compatible(tokens[inner], tokens[inner + 1])]])

        fixed_tokens, fixed_words = [], []
        for low, width in ((0, 12), (12, 24), (24, _ROW)):
            own = wrong[(sizes[wrong] > low) & (sizes[wrong] <= width)]
            column = np.arange(width)
            there = column < sizes[own, None]
            rows = np.where(there, self.single[codes[np.where(there, (ends - sizes)[own, None] + column, 0)]], -1)
            rows = self.merge_rows(rows)
            fixed_tokens.append(rows[rows >= 0])
            fixed_words.append(np.repeat(own, (rows >= 0).sum(axis=1)))
        for i in wrong[sizes[wrong] > _ROW]:
            fixed_tokens.append(np.array(self.merge_long(self.single[codes[ends[i] - sizes[i]:ends[i]]].tolist())))
            fixed_words.append(np.full(len(fixed_tokens[-1]), i))

        right = ~np.isin(word, wrong)
        tokens = np.concatenate([tokens[right], *fixed_tokens])
        word = np.concatenate([word[right], *fixed_words])
        return tokens[np.argsort(word, kind="stable")], np.cumsum(np.bincount(word, minlength=len(words)))

    def encode_chunks(self, chunks: list[str]) -> dict[str, bytes]:
        """Packed ids of texts without white space."""
        plain = unicodedata.normalize("NFC", " ".join(chunks)).replace("Σ", "σ").lower().split(" ")
        words = [[c] if c.isalpha() else _WORD.findall(c) for c in plain]
        place = {w: i for i, w in enumerate({w for ws in words for w in ws})}
        tokens, ends = self.encode_words(list(place))
        packed = tokens.astype("<u4").tobytes()
        ids = [packed[4 * a:4 * b] for a, b in pairwise([0, *ends.tolist()])]
        return {c: ids[place[ws[0]]] if len(ws) == 1 else b"".join([ids[place[w]] for w in ws])
                for c, ws in zip(chunks, words)}

    def decode(self, packed: bytes) -> str:
        """Token texts with one space between them, as this vocabulary has no decoder of its own."""
        return " ".join(map(self.text.__getitem__, np.frombuffer(packed, "<u4").tolist()))


_encoders: dict[str, tuple[WordEncoder, dict[str, bytes]]] = {}


def _encoder(vocabulary: bytes) -> tuple[WordEncoder, dict[str, bytes]]:
    """This worker's encoder, and the ids of the chunks that it remembers."""
    key = hashlib.sha256(vocabulary).hexdigest()
    if key not in _encoders:
        _encoders[key] = (WordEncoder(vocabulary), {})
    return _encoders[key]


def _chunks(text: str) -> list[str]:
    return [c for c in _BETWEEN.split(text) if c] if _SIGNS.search(text) else text.split()


def _slices(text: str) -> Iterator[str]:
    """The text in slices of about _SLICE characters, cut where white space stands."""
    at = 0
    while len(text) - at > 2 * _SLICE and (gap := _BETWEEN.search(text, at + _SLICE)):
        yield text[at:gap.start()]
        at = gap.end()
    yield text[at:] if at else text


def _pieces(text: str | None, special: re.Pattern) -> Iterator[tuple[str | None, list[str]]]:
    """A text in order as (None, its next chunks) and (a special token, [])."""
    text, at = text or "", 0
    # Special tokens are found in the text as written, before anything else.
    for mark in special.finditer(text):
        yield from ((None, _chunks(s)) for s in _slices(text[at:mark.start()]))
        yield mark[0], []
        at = mark.end()
    yield from ((None, _chunks(s)) for s in _slices(text[at:] if at else text))


def encode_texts(texts: Sequence[str | None], vocabulary: bytes) -> list[bytes]:
    """Packed ids of each whole text, in order; new words of all texts are encoded together."""
    encoder, known = _encoder(vocabulary)
    special = re.compile("|".join(map(re.escape, encoder.special)) or "(?!)")
    if len(known) > _REMEMBERED:
        known.clear()
    new = {c for text in texts for _, chunks in _pieces(text, special) for c in chunks if c not in known}
    found = encoder.encode_chunks(list(new)) if new else {}
    known.update((c, ids) for c, ids in found.items() if len(c) <= _SHORT)
    found = {c: ids for c, ids in found.items() if len(c) > _SHORT}

    out = []
    for text in texts:
        packed: list[bytes] = []
        for mark, chunks in _pieces(text, special):
            packed += [np.uint32(encoder.special[mark]).tobytes()] if mark else [
                known[c] if c in known else found[c] for c in chunks]
        out.append(b"".join(packed))
    return out


def load_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """The vocabulary file (by default in the folder TOKENIZER_DIR), read once and sent to all tasks."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _encode_batches(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast,
                    decode: bool) -> Iterator[pa.RecordBatch]:
    for rows in (rows for batch in batches for rows in small_batches(batch)):
        packed = encode_texts(rows["text"].to_pylist(), vocabulary.value)
        columns = {"doc_id": rows["doc_id"], "packed_ids": pa.array(packed, pa.binary())}
        if decode:
            columns["decoded"] = pa.array(map(_encoder(vocabulary.value)[0].decode, packed), pa.string())
        yield pa.RecordBatch.from_pydict(columns)


def _decode_batches(batches: Iterator[pa.RecordBatch], vocabulary: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        encoder = _encoder(vocabulary.value)[0]
        texts = [encoder.decode(ids or b"") for ids in batch["packed_ids"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], pa.array(texts, pa.string())], names=["doc_id", "decoded"])


def _map(df: DataFrame, step: Callable, vocabulary: Broadcast, columns: str) -> DataFrame:
    id_type = df.schema["doc_id"].dataType.simpleString()
    return df.mapInArrow(partial(step, vocabulary=vocabulary), f"doc_id {id_type}, {columns}")


def encode_documents(docs: DataFrame, vocabulary: Broadcast, id_col: str = "doc_id",
                     text_col: str = "text", decode: bool = True) -> DataFrame:
    """One row per input row: (doc_id, packed_ids, decoded), the last only if ``decode``.

    ``packed_ids`` holds the token ids as little-endian unsigned 32-bit integers,
    ready for a training file, and ``decoded`` the text that they stand for. Null
    and blank texts have no tokens. Repeated rows are encoded each.
    """
    return _map(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")),
                partial(_encode_batches, decode=decode), vocabulary,
                "packed_ids binary" + ", decoded string" * decode)


def decode_documents(encoded: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """(doc_id, decoded) from rows with ``doc_id`` and ``packed_ids``; null ids give an empty text."""
    return _map(encoded.select("doc_id", "packed_ids"), _decode_batches, vocabulary, "decoded string")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return encode_documents(read_corpus(spark, root, "documents"), load_vocabulary(spark)).select(
        "doc_id", (F.octet_length("packed_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
