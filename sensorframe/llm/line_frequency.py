"""Quality rules: repetition inside a text, and lines that many texts share.

Lines are normalised and hashed, and the distinct documents that hold each line
are counted per host.  Lines above the limit are boilerplate; a document that
loses too much of its text with them is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorframe.llm.common import WORD, count_words, cut_lineage

SYMBOLS = r"[#*$%&|<>]"
# A line is boilerplate if more documents of its host hold it, and a document is
# depleted if it loses more than this share of its words.
MOST_DOCUMENTS = 10
MOST_LOST = 0.5
LEAST_WORDS = 50


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Sorted by hash, equal windows are neighbours; each then covers three words,
    less where the next one starts earlier.
    """
    windows = F.slice(
        F.transform(words, lambda w, i: F.struct(
            F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")
        )),
        F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)),
    )
    return F.sort_array(windows)


def _covered(windows: Column) -> Column:
    def repeats(w: Column, k: Column) -> Column:
        before = F.when(k > 0, F.get(windows, k - 1)["h"] == w["h"])
        return F.coalesce(before, F.lit(False)) | F.coalesce(
            F.get(windows, k + 1)["h"] == w["h"], F.lit(False)
        )

    return F.sort_array(F.transform(F.filter(windows, repeats), lambda w: w["i"]))


def text_rules(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules inside a text use, and ``base_failed``.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier line), n_repeat_words (words in three-word
    windows that occur at least twice).  A text fails with under 50 words or if
    over half of them repeat.  A null text counts as empty.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n", -1), lambda x: x.rlike(WORD))
    own = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    found = documents.drop(*own).withColumns({
        "__words": F.regexp_extract_all(body, F.lit(WORD), F.lit(0)), "__lines": lines,
    })
    # Each step uses the one before more than once, so that it is computed once.
    found = found.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": F.regexp_count(body, F.lit(SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "__windows": _repeated_words(F.col("__words")),
    }).drop("__words", "__lines")
    found = found.withColumn("__covered", _covered(F.col("__windows"))).drop("__windows")
    covered = F.col("__covered")
    steps = F.transform(
        covered, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(covered, k + 1) - i, F.lit(3)))
    )
    repeated = F.aggregate(steps, F.lit(0), lambda total, x: total + x).cast("long")
    return found.withColumn("n_repeat_words", repeated).drop("__covered").withColumn(
        "base_failed",
        (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")),
    )


def line_key(line: Column) -> Column:
    """Hash of a line in lower case, with one digit for every number."""
    return F.xxhash64(F.regexp_replace(F.regexp_replace(F.lower(F.trim(line)), r"\d+", "0"), r"\s+", " "))


def document_lines(documents: DataFrame, text: str = "text") -> Column:
    """The hash and the words of every line that has a word."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1), lambda x: x.rlike(WORD))
    return F.transform(lines, lambda x: F.struct(line_key(x).alias("line"), count_words(x).alias("words")))


def common_lines(lines: DataFrame, most_documents: int = MOST_DOCUMENTS) -> DataFrame:
    """(host, line) that more than ``most_documents`` distinct documents hold.

    ``lines`` has a row for each document id, host and line.  Copies of a line
    combine before they are shuffled, so that no line is too frequent.
    """
    return (
        lines.select("host", "line", "id").distinct()
        .groupBy("host", "line").agg(F.count("*").alias("documents"))
        .filter(F.col("documents") > most_documents)
        .select("host", "line")
    )


def screen_documents(
    documents: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text",
    most_documents: int = MOST_DOCUMENTS, most_lost: float = MOST_LOST,
) -> DataFrame:
    """Counts of ``text_rules``, lost_share and kept for every document.

    ``lost_share`` is the share of words in lines that are common on the host;
    ``kept`` is false if the text fails its own rules or loses more than
    ``most_lost``.  Documents without a host share one; rows with equal ids and
    equal texts are one document.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    slim = text_rules(documents.select(
        F.col(doc_id).alias("id"), F.coalesce(F.col(host), F.lit("")).alias("host"), body.alias("text"),
    ))
    slim = cut_lineage(slim.select(
        "*", document_lines(slim).alias("lines"), F.xxhash64("id", "text").alias("row")
    ).drop("text"))
    lines = slim.select("row", "id", "host", F.explode("lines").alias("x")).select(
        "row", "id", "host", "x.line", "x.words"
    )
    common = common_lines(lines, most_documents).withColumn("common", F.lit(True))
    removed = (
        lines.join(common, ["host", "line"])
        .groupBy("row").agg(F.sum("words").alias("removed"), F.count("*").alias("n"))
    )
    copies = slim.groupBy("row").agg(F.count("*").alias("copies"))
    lost = removed.join(copies, "row").select("row", (F.col("removed") / F.col("copies")).alias("removed"))
    share = F.coalesce(F.col("removed") / F.col("n_words"), F.lit(0.0))
    return (
        slim.drop("lines").join(lost, "row", "left")
        .withColumn("lost_share", share)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= most_lost))
        .drop("row", "host", "removed").withColumnRenamed("id", doc_id)
    )


def drop_common_lines(
    documents: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text",
    most_documents: int = MOST_DOCUMENTS,
) -> DataFrame:
    """The documents without the lines that are common on their host.

    Every document stays, in the worst case with an empty text; a null text
    stays null.  Other lines keep their order.
    """
    rows = documents.withColumn("__row", F.xxhash64(doc_id, text))
    lines = rows.select(
        "__row", F.col(doc_id).alias("id"), F.coalesce(F.col(host), F.lit("")).alias("host"),
        F.explode(document_lines(rows, text)).alias("x"),
    ).select("__row", "id", "host", "x.line")
    found = lines.join(common_lines(lines, most_documents), ["host", "line"])
    found = found.groupBy("__row").agg(F.collect_set("line").alias("__common"))
    kept = F.array_join(
        F.filter(F.split(F.col(text), "\n", -1), lambda x: ~F.array_contains("__common", line_key(x))), "\n"
    )
    cleaned = F.when(F.col("__common").isNull(), F.col(text)).otherwise(kept)
    return rows.join(found, "__row", "left").withColumn(text, cleaned).select(documents.columns)
