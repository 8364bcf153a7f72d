"""Finding credentials, also those whose parts stand apart in a text.

Passwords and keys that are assigned to a name, access key ids and long hex
strings are reported wherever they stand.  A bare secret or an endpoint is weak
evidence by itself: it is reported only if a complementary part of a credential
lies within the same scope, a stretch of characters around it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.common import cut_lineage

# Pattern, group whose length counts, and its least length.  An assignment too
# short to be a secret still takes up its text, so its length is checked after.
ASSIGN = (
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
STRONG = {
    "assign": (ASSIGN, 1, 6),
    "access": (r"(AKIA[A-Z0-9]{16,}+)", 1, 20),
    "hex": (r"([0-9a-f]{24,}+)", 1, 24),
}
WEAK = {
    # Forty characters of base64 with capitals, small letters and digits.
    "bare": (
        r"(?<![A-Za-z0-9+/])((?=[A-Z0-9+/]*[a-z])(?=[a-z0-9+/]*[A-Z])(?=[A-Za-z+/]*[0-9])"
        r"[A-Za-z0-9+/]{40})(?![A-Za-z0-9+/])", 1, 40,
    ),
    "endpoint": (r"((?:https?|s3|jdbc:[a-z]+|ftp)://[A-Za-z0-9._~:/?#@!$&*+,;=%-]+)", 1, 8),
}
KINDS = [*STRONG, *WEAK]
# What each kind is a part of a credential as.
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "bare": "secret", "endpoint": "endpoint"}
SCOPE = 400
# Matches whose places are added up together.
BLOCK = 128
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _spans(text: Column, kind: str) -> Column:
    """Start, kind and end of each match, in characters; the end is exclusive.

    The pieces between the matches and the matches, laid end to end, give the
    places.  They are added up in blocks, so that the work grows with the matches
    and not with their square.
    """
    pattern, group, least = {**STRONG, **WEAK}[kind]
    matches = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
        lambda whole, value: F.struct(F.length(whole).alias("all"), F.length(value).alias("value")),
    )
    lengths = F.zip_with(
        F.split(text, pattern, -1), matches,
        lambda gap, match: F.struct(
            F.length(gap).alias("gap"), match["all"].alias("match"), match["value"].alias("value")
        ),
    )
    number = F.lit(KINDS.index(kind))

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["match"], F.lit(0))
        span = F.struct(start.alias("start"), number.alias("kind"), end.alias("end"))
        found = F.when(x["value"] >= least, F.concat(state["spans"], F.array(span)))
        return F.struct(end.alias("at"), found.otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def blocks(pieces: Column) -> Column:
        last = F.floor((F.size(pieces) - 1) / BLOCK).cast("int")
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.aggregate(
            F.slice(pieces, i * BLOCK + 1, F.lit(BLOCK)), start, step))

    def joined(found: Column) -> Column:
        starts = F.aggregate(found, F.array(F.lit(0)), lambda at, block: F.concat(
            at, F.array(F.element_at(at, -1) + block["at"])))
        return F.flatten(F.zip_with(found, F.slice(starts, F.lit(1), F.size(found)), lambda block, at: F.transform(
            block["spans"], lambda s: F.struct((s["start"] + at).alias("start"), s["kind"].alias("kind"),
                                               (s["end"] + at).alias("end")))))

    return F.when(text.rlike(pattern), _once(_once(lengths, blocks), joined)).otherwise(F.array().cast(SPANS))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that it names several times but that is computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_parts(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(row, id, strong, weak): each text's spans by strength.  A null text has none."""
    body = F.coalesce(F.col(text), F.lit(""))
    return documents.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("id"),
        F.concat(*(_spans(body, k) for k in STRONG)).alias("strong"),
        F.concat(*(_spans(body, k) for k in WEAK)).alias("weak"),
    )


def link_parts(parts: DataFrame, scope: int = SCOPE) -> DataFrame:
    """(row, linked): the weak spans that a complementary part backs.

    Parts are complementary if their roles differ: identifier, secret and
    endpoint.  They meet in an interval join: each part is looked up in the
    stretch of its text where it starts and in the two beside it.
    """
    roles = F.create_map(*(F.lit(x) for i, k in enumerate(KINDS) for x in (i, ROLES[k])))
    spans = parts.filter(F.size("weak") > 0).select(
        "row", F.posexplode(F.concat("strong", "weak")).alias("n", "span"), F.size("strong").alias("strong")
    ).select(
        "row", "span", roles[F.col("span.kind")].alias("role"), (F.col("n") >= F.col("strong")).alias("weak"),
        F.floor(F.col("span.start") / scope).alias("stretch"),
    )
    backing = spans.select(
        F.col("row").alias("other_row"), F.col("role").alias("other_role"), F.col("span").alias("other"),
        F.explode(F.array(F.col("stretch") - 1, F.col("stretch"), F.col("stretch") + 1)).alias("near"),
    )
    near = (
        (F.col("row") == F.col("other_row")) & (F.col("stretch") == F.col("near"))
        & (F.col("role") != F.col("other_role"))
        & (F.abs(F.col("span.start") - F.col("other.start")) <= scope)
        # A part inside another is the same text twice.
        & ((F.col("span.end") <= F.col("other.start")) | (F.col("other.end") <= F.col("span.start")))
    )
    return (
        spans.filter("weak").join(backing, near, "left_semi")
        .groupBy("row").agg(F.collect_list("span").alias("linked"))
    )


def find_credentials(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", scope: int = SCOPE
) -> DataFrame:
    """(id, strong, linked) for every row of ``documents``, spans sorted by start.

    A span has start, kind (its place in KINDS) and end in characters.
    """
    parts = cut_lineage(find_parts(documents, doc_id, text))
    return parts.join(link_parts(parts, scope), "row", "left").select(
        F.col("id").alias(doc_id), F.array_sort("strong").alias("strong"),
        F.array_sort(F.coalesce("linked", F.array().cast(SPANS))).alias("linked"),
    )


def spans_as_text(spans: Column) -> Column:
    """``kind:start:end`` of all spans, joined by commas."""
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ","
    )


def redact(text: Column, linked: Column) -> Column:
    """The text with a mark in the place of every credential.

    ``linked`` holds the text's linked spans, or null.  Assignments too short to
    be a secret stay as they are.
    """
    # Spans may overlap: what an earlier one covers is neither written again nor marked twice.
    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        mark = F.concat(done["out"], gap, F.lit("[credential removed]"))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], mark).otherwise(done["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    covered = F.when(F.size(linked) > 0, F.aggregate(
        F.array_sort(linked), start, step,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))),
    )).otherwise(text)
    patterns = {k: STRONG[k][0] for k in STRONG} | {"assign": ASSIGN.replace("=-]+)", "=-]{6,}+)")}
    return reduce(lambda t, k: F.regexp_replace(t, patterns[k], f"[{k} removed]"), patterns, covered)
