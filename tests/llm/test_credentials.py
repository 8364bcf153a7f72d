"""Places of credentials against Python's regular expressions."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from sensorframe.llm import credentials

ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
KINDS = {"assign": (ASSIGN, 1, 6), "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20), "hex": (re.compile("[0-9a-f]+"), 0, 24)}


def plain_spans(text: str) -> str:
    found = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, group, least)) in enumerate(KINDS.items())
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_places_of_few_and_many_credentials(spark):
    # All credentials here are made up for the test.
    rng = random.Random(6)
    parts = ["password=", "Token: '", "api_key = ", "passwd:x ", "AKIA", "ABCDEFGH01234567", "0123456789abcdef", "é🙂", " ",
             "\n", "secret", "=abcdefg", "AKIAKIA", "word", ""]
    texts = ["".join(rng.choices(parts, k=k)) for k in [*range(40)] * 3 + [3000, 6000]]
    texts += ["", None, "token=abcdef", "password=secret1 " * 128, "password=secret1 " * 129 + "end", "a" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = credentials.find_credentials(docs).select("doc_id", credentials.spans_as_text(F.col("strong")).alias("spans"))
    assert dict(map(tuple, found.collect())) == {i: plain_spans(t or "") for i, t in enumerate(texts)}


def test_a_text_of_very_many_credentials(spark):
    # Made up for the test.
    docs = spark.range(1).select("id", F.repeat(F.lit("token=abcdef "), 100_000).alias("text"))
    row = credentials.find_credentials(docs, "id").select(F.size("strong"), F.element_at("strong", -1)["end"]).first()
    assert tuple(row) == (100_000, 13 * 100_000 - 1)
