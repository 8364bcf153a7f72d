"""Text operators against plain Python versions, on rows that the tests make up."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sensorframe.llm import credentials, line_frequency, mixing, shard_packing, tag_paths
from sensorframe.llm.common import count_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LINE = "one two three four five six seven"
WORDS = re.compile(r"[^\x20\x09-\x0D]+").findall


def documents(spark, texts, sources=None):
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [
    None, "", " \n\t ", "a", "a b c a b c", f"{LINE}\n{LINE}\n{LINE}", "x " * 30_000, "é ü 中文 🙂 " * 9,
    "# $ % <b>|&*", "\x1f not\x1fa space", *[f"{LINE} {i} {i * 7} word{i} w{i}x" * 9 for i in range(5)],
]


def repeated_words(words):
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    return len({k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)})


def test_text_rules_match_counting(spark):
    rows = line_frequency.text_rules(documents(spark, ODD_TEXTS)).collect()
    assert len(rows) == len(ODD_TEXTS)
    for row in rows:
        text = ODD_TEXTS[row["doc_id"]] or ""
        words = WORDS(text)
        lines = [x for x in text.split("\n") if WORDS(x)]
        repeated = repeated_words(words)
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["n_repeat_words"] == repeated
        assert row["base_failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words))


def own_lines(i, n=8):
    """Lines that no other text has, digits apart, which lines are compared without."""
    lines = "\n".join(" ".join(f"w{i}x{k}x{j}" for j in range(9)) for k in range(n))
    return lines.translate(str.maketrans("0123456789", "abcdefghij"))


def test_lines_common_on_a_host_are_removed_and_depleted_documents_rejected(spark):
    menu = "\n".join(f"menu {k} " + " ".join(f"m{k}x{j}" for j in range(9)) for k in range(12))
    texts = [own_lines(i) for i in range(4)] + [f"{menu}\n{own_lines(i, 2)}" for i in range(4, 9)]
    docs = documents(spark, [*texts, texts[-1]], ["h"] * 8 + ["other", "other"])
    kept = {r["doc_id"]: r["kept"] for r in line_frequency.screen_documents(docs, most_documents=3).collect()}
    assert kept == {i: not 4 <= i < 8 for i in range(10)}
    cleaned = line_frequency.drop_common_lines(docs, most_documents=3)
    found = {r["doc_id"]: r["text"] for r in cleaned.collect()}
    assert found[0] == texts[0] and found[5] == own_lines(5, 2) and found[8] == texts[8]
    assert cleaned.columns == docs.columns


def test_copies_of_a_line_in_one_document_count_once(spark):
    text = "\n".join([LINE] * 3 + [own_lines(1)])
    rows = line_frequency.screen_documents(documents(spark, [text, None, ""]), most_documents=1).collect()
    assert [r["lost_share"] for r in sorted(rows, key=lambda r: r["doc_id"])] == [0, 0, 0]


def page(body):
    return f"<!DOCTYPE html><html><head><title>t</title><style>p{{}}</style></head><body>{body}</body></html>"


PARAGRAPH = "A sentence, with punctuation, that is long enough to read as content. " * 3


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("plain words &amp; more", "plain words & more"), (page(""), ""),
    (page(f"<nav><ul><li><a href='/'>Home</a></ul></nav><div class='ad'>Buy now, today.</div><article><h1>T</h1>"
          f"<p><b>{PARAGRAPH}<br><p>Short.</p><div class='comments'><p>{PARAGRAPH}</p></div></article>"
          "<footer>&copy; me</footer>"), f"T\n\n{PARAGRAPH.strip()}\n\nShort."),
    (page(f"<div id='sidebar'>Links.</div><div><p>{PARAGRAPH}</p><form>Mail: <input></form>"
          f"<p>two\n  words</p><script>var t='</p>';</script></div>"), f"{PARAGRAPH.strip()}\n\ntwo words"),
])
def test_main_text_of_a_page(html, text):
    assert tag_paths.main_text(html or "") == text


LONG = PARAGRAPH.strip()
MENU = "<div><b>Topics</b><ul><li><a href='/a'>First topic</a><li><a href='/b'>Second topic</a></ul></div>"


@pytest.mark.parametrize(("body", "text"), [
    (f"<article><h1>Title</h1><div><p>{PARAGRAPH * 3}</div><div>Short end</div></article>", ["Title", (PARAGRAPH * 3).strip(), "Short end"]),
    (f"{MENU}<main><h1>Title</h1><article><section><p>{PARAGRAPH * 3}</section><section><h2>Notes</h2>None</section></article></main>",
     ["Title", (PARAGRAPH * 3).strip(), "Notes", "None"]),
    (f"<article><p>Intro<ul><li>{PARAGRAPH}<li>{PARAGRAPH}</ul></article>", ["Intro", LONG, LONG]),
    (f"<article><p>Intro<table><tr><td>{PARAGRAPH}<td>{PARAGRAPH}</table></article>", ["Intro", LONG, LONG]),
    (f"<article><p>{PARAGRAPH * 9}</article><article><h2>Second</h2><p>{PARAGRAPH}</article>", [(PARAGRAPH * 9).strip(), "Second", LONG]),
    (f"{MENU}<h1>Title</h1><article><p>{PARAGRAPH}</article>", ["Title", LONG]),
    (f"{MENU}<h1>Title</h1><div><div><p>{PARAGRAPH * 3}</div><section>Short end</section></div>", ["Title", (PARAGRAPH * 3).strip(), "Short end"]),
    (f"{MENU}<div><p>Intro<ul><li>{PARAGRAPH}<li><a href='/c'>More</a></ul></div>", ["Intro", LONG, "More"]),
])
def test_main_text_keeps_titles_intros_and_short_sections(body, text):
    assert tag_paths.main_text(page(body)) == "\n\n".join(text)


def test_page_operator_keeps_other_columns(spark):
    pages = spark.createDataFrame([(1, None, "old"), (2, page(f"<p>{PARAGRAPH}"), "old")], "page_id long, html string, text string")
    found = tag_paths.extract_text(pages)
    assert found.columns == ["page_id", "text"]
    assert [tuple(r) for r in found.orderBy("page_id").collect()] == [(1, ""), (2, PARAGRAPH.strip())]


def fill_levels(sizes, weights, most):
    """Targets by sharing again and again until no source is over its limit."""
    names = sorted(s for s in sizes if s is not None) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, free, found = sum(sizes.values()), set(names), {}
    while free:
        total = sum(weight[s] for s in free)
        over = [s for s in free if left * weight[s] / total > most * sizes[s]]
        if not over:
            return found | {s: left * weight[s] / total for s in free}
        for s in over:
            found[s] = most * sizes[s]
            left -= found[s]
            free.discard(s)
    return found


def test_mix_reaches_targets_and_repeats_itself(spark):
    sources = ["a", "b", "é", None, "c"]
    rows = [(i, sources[min(4, i % 9)], (i * 37) % 90 + (400 if i % 9 == 4 else 0)) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (None, "b", None)], "doc_id long, source string, size long")
    plan = mixing.plan_mix(docs)
    mixed = mixing.with_copies(docs, plan).collect()
    sizes = Counter()
    for _, source, size in rows:
        sizes[source] += size
    targets = fill_levels(dict(sizes), (5, 2, 1), 3)
    taken = Counter()
    for r in mixed:
        assert r["copies"] <= 3 and r["target"] == pytest.approx(targets[r["source"]])
        taken[r["source"]] += (r["size"] or 0) * r["copies"]
    assert len(mixed) == len(rows) + 1
    for source, target in targets.items():
        assert taken[source] == pytest.approx(target, rel=0.02)
    again = mixing.with_copies(docs, mixing.plan_mix(docs))
    assert sorted(map(str, again.collect())) == sorted(map(str, mixed))
    assert mixing.repeat_rows(again).count() == sum(r["copies"] for r in mixed)


def test_shards_balance_and_keep_equal_texts_together(spark):
    texts = [f"text {i} " * (i % 40 + 1) for i in range(600)] + [None, "", "same text"] + ["hot text, copied"] * 900
    docs = documents(spark, texts)
    rows = shard_packing.shard_documents(docs, 4).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(range(len(texts)))
    loads, slots, groups = Counter(), {}, {}
    for r in rows:
        body = (texts[r["doc_id"]] or "").encode()
        assert (r["size"], r["text_crc32"]) == (len(body) + 1, zlib.crc32(body))
        loads[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
        groups.setdefault(body, set()).add(r["shard"])
    assert max(loads.values()) < 1.1 * min(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    # Only the group that is too large for a shard is split.
    assert [b for b, s in groups.items() if len(s) > 1] == [b"hot text, copied"]


def test_copies_that_fill_half_a_shard_stay_together(spark):
    texts = [f"text {i} " * (i % 40 + 1) for i in range(600)] + ["half a shard " * 15] * 85
    rows = shard_packing.shard_documents(documents(spark, texts), 4).collect()
    loads, groups = Counter(), {}
    for r in rows:
        loads[r["shard"]] += r["size"]
        groups.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    half = 85 * len(texts[-1]) / (sum(loads.values()) / 4)
    assert len(rows) == len(texts) and 0.4 < half < 0.6
    assert all(len(s) == 1 for s in groups.values())
    assert max(loads.values()) < 1.1 * min(loads.values())


# Made-up credentials in the forms that the patterns look for.
KEY = "AKIA" + "QWERTYUIOPASDFGH"
BARE = "abcdefghijKLMNOPQRST0123456789uvwxyzABCD"
CREDENTIAL_TEXTS = {
    0: None, 1: "", 2: f"é {KEY} x", 3: "Password: 'abc123' and token=abc",
    4: "secret: token: abcdef", 5: "f" * 24 + " " + "f" * 23, 6: "AKIA123", 7: f"only {BARE} here",
    8: f"id {KEY} with {BARE} there", 9: f"{KEY} {'x ' * 500} {BARE}", 10: "api_KEY = \"a-b.c=d/\" https://h.example/x",
}


def test_credentials_and_linked_parts(spark):
    docs = spark.createDataFrame(list(CREDENTIAL_TEXTS.items()), "doc_id long, text string")
    found = {
        r["doc_id"]: [(credentials.KINDS[s["kind"]], CREDENTIAL_TEXTS[r["doc_id"]][s["start"] : s["end"]])
                      for s in [*r["strong"], *r["linked"]]]
        for r in credentials.find_credentials(docs).collect()
    }
    assert found == {
        0: [], 1: [], 2: [("access", KEY)], 3: [("assign", "Password: 'abc123")], 4: [],
        5: [("hex", "f" * 24)], 6: [], 7: [], 8: [("access", KEY), ("bare", BARE)], 9: [("access", KEY)],
        10: [("assign", "api_KEY = \"a-b.c=d/"), ("endpoint", "https://h.example/x")],
    }


def test_credentials_are_covered(spark):
    docs = spark.createDataFrame(list(CREDENTIAL_TEXTS.items()), "doc_id long, text string")
    found = docs.join(credentials.find_credentials(docs), "doc_id")
    covered = {r[0]: r[1] for r in found.select("doc_id", credentials.redact(F.col("text"), F.col("linked"))).collect()}
    assert covered[0] is None and covered[7] == CREDENTIAL_TEXTS[7]
    assert covered[8] == "id [access removed] with [credential removed] there"
    assert covered[3] == "[assign removed]' and token=abc"


def test_one_row_of_each_group_of_copies_stays(spark):
    texts = [" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "blue", "green")]
    rows = [(1, texts[0]), (1, texts[0]), (4, texts[0]), (None, texts[0]), (4, texts[1]), (None, texts[2]), (None, texts[2])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter(map(tuple, kept.collect())) == Counter([(1, texts[0]), (4, texts[1]), (None, texts[2])])


def test_linked_credentials_are_covered_whatever_the_id(spark):
    # Made-up credentials at different places of texts that share an id or have none.
    texts = [f"id {KEY} with {BARE} there", f"another id {KEY} with {BARE} there", f"no id {KEY} with {BARE} there", None]
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip((1, 1, None, None), texts)], "doc_id long, text string, n_chars long")
    covered = {r["text"] for r in corpus_pipeline.cover_credentials(spark, docs, "").collect()}
    assert covered == {None, *(
        f"{start} [access removed] with [credential removed] there" for start in ("id", "another id", "no id")
    )}


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert line_frequency.screen_documents(docs).count() == 0
    assert shard_packing.shard_documents(docs, 4).count() == 0
    assert credentials.find_credentials(docs).count() == 0
    sized = docs.withColumn("size", count_words(F.col("text")))
    assert mixing.with_copies(sized, mixing.plan_mix(sized)).count() == 0
