"""Token groups of two vocabularies against a plain loop over the libraries' own output."""

from __future__ import annotations

import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from gridfleet.llm.alignment import align_documents, load_vocabularies, score_links

TEXTS = [
    "It's 42 naïve cafés, isn't it?", "It's 42 naïve cafés, isn't it?", None, "", " ", "  two  spaces\n\nand lines ",
    "日本語 и русский 🙂🙂", "<|endoftext|><s> plain", "a" * 3000, "x" + " " * 50 + "y", "\x00\x1f", "ﬁ ½ Å b",
    "unbelievable internationalisation " * 200, "▁ mark",
]
#: The visible character that the byte-level vocabulary file writes for each byte.
_PLAIN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PLAIN} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*_PLAIN}))}


def expected() -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    one = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))

    def spell_one(i: int) -> bytes:
        return bytes(_BYTES[c] for c in one.id_to_token(i))

    def spell_two(i: int) -> bytes:
        piece = two.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if two.is_byte(i) else piece.replace("▁", " ").encode()

    found = []
    for text in TEXTS:
        raw = (" " + text).encode() if text else b""
        ends = []
        for ids, spell in ((one.encode(raw.decode(), add_special_tokens=False).ids, spell_one),
                           (two.encode(text or ""), spell_two)):
            at, own = 0, {}
            for i in ids:
                at += len(spell(i))
                own[at] = i
            ends.append(own if text and b"".join(map(spell, ids)) == raw else {})
        a, b = ends if all(ends) else ({}, {})
        groups, start = [], 0
        for stop in sorted(a.keys() & b.keys()):
            groups.append([[i for end, i in side.items() if start < end <= stop] for side in (a, b)])
            start = stop
        found.append((len(a), len(b), groups))
    counts = Counter((a[-1], b[-1]) for _, _, groups in found for a, b in groups)
    top = Counter()
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    return [(i, n_a, n_b, len(groups), ";".join("|".join(",".join(map(str, s)) for s in g) for g in groups), len(groups),
             sum(counts[a[-1], b[-1]] == top[b[-1]] for a, b in groups), sum(counts[a[-1], b[-1]] for a, b in groups))
            for i, (n_a, n_b, groups) in enumerate(found)]


@pytest.mark.parametrize("pairs_sent", [10**6, 0])
def test_groups_and_counts(spark, pairs_sent):
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, links string, link string").repartition(3)
    files = load_vocabularies()
    got = score_links(align_documents(docs, files).cache(), files, pairs_sent)
    assert sorted(map(tuple, got.collect())) == expected()
    assert score_links(align_documents(docs.where("false"), files), files, pairs_sent).count() == 0
