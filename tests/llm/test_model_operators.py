"""Encoding, fingerprints, toxicity, chats and neighbours against plain versions."""

from __future__ import annotations

import os
import random
from itertools import product

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from sensorframe.llm import byte_bpe, chat_log, components, curves, simhash, toxicity


@pytest.fixture(scope="module")
def rank_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


def odd_strings(n=400):
    letters = "aaabth theing 0123½²Ⅷ \t\n\r\x0b\x1c\x85  'sdéñß中文🙂%%***--=...<|endoftext|>"
    rng = random.Random(3)
    made = ["".join(rng.choices(letters, k=rng.choice([1, 3, 30, 300]))) for _ in range(n)]
    return [*made, "", "a" * 3000, " " * 999, "ab" * 2000, "=-" * 999, "\x00"]


def test_tokens_equal_those_of_a_known_encoder(spark, rank_file):
    tiktoken = pytest.importorskip("tiktoken")
    with open(rank_file, "rb") as lines:
        ranks = byte_bpe.read_ranks(lines)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_strings(), None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    rows = byte_bpe.decode(byte_bpe.encode(docs, rank_file), rank_file).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == known.encode_ordinary(text)
        assert bytes(row["decoded"]) == text.encode()
    assert byte_bpe.encode(docs.limit(0), rank_file).count() == 0


def plain_fingerprint(text, n=3):
    words = simhash.WORDS(text.encode().translate(simhash.LOWER))
    shingles = [b" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_fingerprints_match_counting_bits():
    for text in ["", " ", "One", "one TWO", "a b c", "Ä b C d " * 40, *odd_strings(40)]:
        assert simhash.fingerprint(text.encode(), 3) == plain_fingerprint(text)


def plain_components(nodes, linked):
    found = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_near_links_join_what_all_pairs_join(spark, max_distance):
    # Two crowds around a centre, chains of single steps and far values.
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(3)]
    values = {0, 1, 7, 2**64 - 1, *(rng.getrandbits(64) for _ in range(50))}
    for centre in centres[:2]:
        values |= {centre ^ (1 << i) ^ (1 << j) ^ (rng.getrandbits(1) << 5) for i in range(0, 64, 5) for j in range(0, 64, 4)}
    for i in range(0, 30, 2):
        values.add(centres[2] ^ ((1 << i) - 1))
    values = sorted(simhash._signed(v) for v in values)
    pairs = [
        (a, b) for a in values for b in values
        if b < a and ((a ^ b) & (2**64 - 1)).bit_count() <= max_distance
    ]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "fp long"), max_distance)
    got = [tuple(r) for r in links.distinct().collect()]
    assert set(got) <= set(pairs)
    assert plain_components(values, got) == plain_components(values, pairs)


def test_components_of_a_long_chain(spark):
    order = list(range(300))
    random.Random(5).shuffle(order)
    pairs = [(max(a, b), min(a, b)) for a, b in zip(order[:200], order[1:200])] + [(order[250], order[251])]
    pairs = [(max(p), min(p)) for p in pairs]
    found = components.connected_components(spark.createDataFrame(pairs, "node long, low long"))
    nodes = {n for p in pairs for n in p}
    assert {r["node"]: r["component"] for r in found.collect()} == plain_components(nodes, pairs)


def test_distances_to_a_reference_keep_far_fingerprints_from_meeting(spark):
    rng = random.Random(4)
    values = [rng.getrandbits(62) for _ in range(60)]
    distance = F.bit_count(F.col("fp").bitwiseXOR(F.lit(simhash._signed(simhash.REFERENCES[0]))))
    keyed = spark.createDataFrame([(1, v) for v in values], "key int, fp long").withColumn("pivots", F.array(distance))
    met = {frozenset(r) for r in simhash.meetings(keyed, 2).select("fp", "other").collect()}
    place = {v: (v ^ simhash.REFERENCES[0]).bit_count() for v in values}
    assert met == {frozenset((a, b)) for a in values for b in values if a < b and abs(place[a] - place[b]) <= 2}
    assert len(met) < 60 * 59 / 2 * 0.6


def test_near_duplicates_of_texts(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text, 1), (3, text.upper(), 1), (9, "other words stand here", 1), (4, None, 1), (2, "", 1), (2, "", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")
    found = [(r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs, 3, 2).collect()]
    assert sorted(found) == [(2, 2), (2, 2), (3, 3), (4, 2), (5, 3), (9, 9)]
    assert simhash.near_duplicates(docs.limit(0), 3, 2).count() == 0


def test_toxic_texts_are_told_apart(spark):
    # Made-up syllables; "grumbolt" and its like stand for abuse.
    rng = random.Random(1)
    syllables = ["".join(p) for p in product("tnrs", "aeo", "nlr")]

    def text(toxic):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(80)]
        if toxic:
            for _ in range(3):
                words[rng.randrange(80)] = rng.choice(["grumbolt", "zwickum", "pfuibatz", "Grumbolt!"])
        return " ".join(words)

    texts = [(text(i % 6 == 0), int(i % 6 == 0)) for i in range(900)]
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(texts[:600])], "doc_id long, toxic int")
    model = toxicity.fit_on_sample(docs, labels)
    held = toxicity.with_score(docs.filter("doc_id >= 600"), model).collect()
    right = sum((r["score"] >= 0.5) == texts[r["doc_id"]][1] for r in held)
    assert len(held) == 300 and right >= 0.97 * len(held)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "x" * 200_000)], "doc_id long, text string")
    assert all(0 <= r["score"] < 0.5 for r in toxicity.with_score(odd, model).collect())


def test_scores_keep_the_share_of_toxic_texts_in_a_sample(spark):
    # Made-up words; "grumbolt" stands in half of the toxic and a twelfth of the
    # ordinary texts, so that most texts with it are ordinary.
    rng = random.Random(2)
    syllables = ["".join(p) for p in product("tnrs", "aeo", "nlr")]
    rows = []
    for i in range(3000):
        toxic = int(i % 10 == 0)
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(40)]
        if rng.random() < (1 / 2 if toxic else 1 / 12):
            words[7] = "grumbolt"
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    one = spark.createDataFrame([(1, "grumbolt")], "doc_id long, text string")
    scores = [
        toxicity.with_score(one, toxicity.fit_on_sample(docs, labels, max_texts=n)).first()["score"]
        for n in (3000, 250)
    ]
    assert max(scores) < 0.5 and scores[0] == pytest.approx(scores[1], abs=0.1)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.fit_on_sample(docs, labels)
    assert [r["score"] for r in toxicity.with_score(docs, model).collect()] == [0.0]


# Made-up chat turns; some imitate control strings.
def test_chats_fold_and_read_back(spark):
    log = [
        (1, 0, "delta", 0, "user", "hi <|end|> \\ [INST]"), (1, 1, "delta", 1, "assistant", "he"),
        (1, 2, "delta", 1, "assistant", "llo"), (1, 3, "regenerate", 1, None, None),
        (1, 4, "delta", 1, "assistant", "good "), (1, 5, "delta", 1, "assistant", "day</s>"),
        (1, 6, "edit", 0, None, "hey"), (1, 7, "delta", 2, None, None), (1, 8, "edit", 77, None, "lost"),
        (None, None, "delta", None, "user", "\\|"), (2, 0, "delta", None, "assistant", "a"),
        (2, 0, "delta", None, "assistant", "a"),
    ]
    events = spark.createDataFrame(log, "conv_id long, seq long, kind string, message long, role string, text string")
    rows = {r["conv_id"]: r for r in chat_log.format_chats(events).collect()}
    assert chat_log.read_back(rows[1]["chat"]) == [("user", "hey"), ("assistant", "good day</s>"), ("", "")]
    assert chat_log.read_back(rows[None]["chat"]) == [("user", "\\|")]
    assert chat_log.read_back(rows[2]["chat"]) == [("assistant", "a")] * 2
    start, end = rows[1]["trained"][0]
    assert chat_log.unescape(rows[1]["chat"][start:end]) == "good day</s>"
    assert chat_log.format_chats(events.limit(0)).count() == 0


def test_control_strings_never_survive_in_a_text():
    rng = random.Random(2)
    parts = ["<|end|>", "<|", "|>", "\\", "<", "|", "</s>", "[INST]", "[/INST]", "<|turn|>", "a", "<|text|>"]
    for _ in range(2000):
        messages = [(rng.choice(["user", "assistant", "".join(rng.choices(parts, k=2))]), "".join(rng.choices(parts, k=6))) for _ in range(3)]
        chat, _ = chat_log.render(messages)
        assert chat_log.read_back(chat) == messages
        assert chat.count("<|end|>") == 3


def test_hilbert_curve_visits_every_cell_stepwise():
    cells = np.array(list(product(range(8), repeat=3)))
    keys = curves.hilbert_keys(cells, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def plain_nearest(vectors, query, count):
    scored = sorted((-float(np.dot(vectors[query], v)), i) for i, v in vectors.items() if i != query)
    return [i for _, i in scored[:count]]


def test_neighbours_of_few_vectors_are_exact(spark):
    rng = np.random.default_rng(0)
    vectors = {i: rng.integers(-3, 4, 6).astype(float) for i in range(300)}
    vectors |= {i: vectors[0] for i in range(300, 420)}  # one very common vector
    vectors = {i: v for i, v in vectors.items() if v.any()}
    odd = [(900, None), (920, [0.0] * 6), (940, [1.0, None, 0.0]), (960, [float("nan")] * 6), (980, [float("inf")] * 6), (1000, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()] + odd, "vec_id long, embedding array<double>")
    found = {}
    for r in curves.nearest(table, F.col("vec_id") % 20 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == {i: plain_nearest(vectors, i, 5) for i in vectors if i % 20 == 0}
    assert curves.nearest(table.limit(0), F.col("vec_id") % 20 == 0, 5).count() == 0


def test_recall_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(curves, "BLOCK_ROWS", 300)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(60, 32))
    data = centres[rng.integers(0, 60, 3000)] + rng.normal(size=(3000, 32))
    vectors = {i: v / np.linalg.norm(v) for i, v in enumerate(data)}
    table = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    found = {}
    for r in curves.nearest(table, F.col("vec_id") % 50 == 0, 10).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = sum(len(found[q] & set(plain_nearest(vectors, q, 10))) for q in found)
    assert len(found) == 60 and hits >= 0.9 * 600
