"""Aligned tokens against a plain version on random text made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from sensorframe.llm import token_alignment

LETTERS = "aaabth theing 0123½²Ⅷ \t\n\r\x0b\x1c\x85  'sdéñß中文🙂%%***--=...▁ <|endoftext|>"


@pytest.fixture(scope="module")
def folder():
    found = os.environ.get("TOKENIZER_DIR")
    if not found:
        pytest.skip("TOKENIZER_DIR is not set")
    return found


def made_texts():
    rng = random.Random(7)
    made = ["".join(rng.choices(LETTERS, k=rng.choice([1, 3, 30, 300]))) for _ in range(300)]
    return [*made, made[3], "", None, " ", "  a", "the end  of it ", "a" * 3000, " " * 99, "\x00", "word " * 5000,
            "<s> hi </s>", "<|endoftext|>", "one▁two"]


def plain_tokens(tokenizers, text):
    """(ids, bytes) of both tokenizers on the whole text."""
    letters = token_alignment.byte_letters()
    first = tokenizers.byte_level.encode(f" {text}", add_special_tokens=False)
    a = [(i, bytes(letters[c] for c in t)) for i, t in zip(first.ids, first.tokens)]
    b = []
    for i in tokenizers.pieces.encode(text):
        piece = tokenizers.pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if tokenizers.pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = f" {text}".encode()
    return (a, b) if b"".join(t for _, t in a) == b"".join(t for _, t in b) == whole else ([], [])


def plain_groups(a, b):
    """Groups of ids that cover the same bytes."""
    groups, a, b = [], a[:], b[:]
    while a:
        left, right = [a.pop(0)], [b.pop(0)]
        while (x := sum(len(t) for _, t in left)) != (y := sum(len(t) for _, t in right)):
            (left if x < y else right).append((a if x < y else b).pop(0))
        groups.append(([i for i, _ in left], [i for i, _ in right]))
    return groups


def test_report_equals_a_plain_version(spark, folder):
    texts = made_texts()
    tokenizers = token_alignment.read_tokenizers(folder)
    tokens = [plain_tokens(tokenizers, t) if t else ([], []) for t in texts]
    groups = [plain_groups(*t) for t in tokens]
    counts = Counter((a[-1], b[-1]) for own in groups for a, b in own)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, pair int")
    found = token_alignment.alignment_report(docs.repartition(3), folder).collect()
    assert len(found) == len(texts)
    for row in found:
        own, (a, b) = groups[row["doc_id"]], tokens[row["doc_id"]]
        written = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in own)
        digest = hashlib.sha256(written.encode()).hexdigest() if own else ""
        used = [counts[x[-1], y[-1]] for x, y in own]
        best = sum(n == most[y[-1]] for n, (_, y) in zip(used, own))
        assert tuple(row)[1:] == (len(a), len(b), len(own), len(own), best, sum(used), digest), texts[row["doc_id"]]


def test_empty_table(spark, folder):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.alignment_report(docs, folder).count() == 0
