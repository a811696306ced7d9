"""Quality rules for documents, with lines that repeat across the documents of a host.

Everything is built from DataFrame functions and runs inside the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookguard.sources.io import stage_result
from bookguard.sources.tables import read_source

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineRules:
    """``max_documents``: distinct texts of a host that may share a line before it counts as boilerplate.
    ``min_left``: share of a document's line characters that must stay once such lines are removed.
    ``min_words`` and ``max_repeated``: fewest words, and largest percentage of words in repeated 3-word windows."""

    max_documents: int = 100
    min_left: float = 0.1
    min_words: int = 50
    max_repeated: int = 50


def _word_array(text: Column) -> Column:
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")


def _text_key(host: Column, text: Column) -> Column:
    return F.struct(F.xxhash64(host, text).alias("k1"), F.xxhash64(text, F.lit(1), host).alias("k2"))


def _line_key(host: Column, line: Column) -> Column:
    """Equal for lines of a host that differ only in case, digits and spaces."""
    return F.xxhash64(host, F.trim(F.regexp_replace(F.lower(line), f"[0-9{SPACE}]+", " ")))


def _is_blank(line: Column) -> Column:
    return F.translate(line, SPACE, "") == ""


def measure(docs: DataFrame) -> DataFrame:
    """Replace column text by the measures of the single document: n_words, word_chars,
    n_symbols, n_dup_lines and n_repeat_words, and the hashes and lengths of its normalised lines.

    A 3-word window counts as repeated if the text has it twice or more; all words
    such windows cover are counted once, those of the first window included.
    """
    # Windows are compared by a 64-bit hash within one text; only texts with equal ones sort them with their places.
    out = docs.withColumn("words", _word_array(F.col("text")))
    out = out.withColumn(
        "windows",
        F.when(
            F.size("words") >= 3,
            F.transform(F.sequence(F.lit(1), F.size("words") - 2), lambda i: F.xxhash64(F.element_at("words", i), F.element_at("words", i + 1), F.element_at("words", i + 2))),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    out = out.withColumn("n_words", F.size("words").cast("long")).drop("words")
    out = out.withColumn(
        "sorted",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    ).drop("windows")
    near = lambda x, j: F.coalesce(F.get("sorted", j)["h"] == x["h"], F.lit(False))
    out = out.withColumn("starts", F.transform("sorted", lambda x, j: F.when(near(x, j - 1) | near(x, j + 1), x["i"])))
    out = out.withColumn("starts", F.sort_array(F.filter("starts", lambda i: i.isNotNull()))).drop("sorted")
    covered = F.transform("starts", lambda i, j: F.least(F.lit(3), F.get("starts", j + 1) - i))
    out = out.withColumn("n_repeat_words", F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(0).cast("long")))
    out = out.drop("starts").withColumn("lines", F.filter(F.split("text", "\n"), lambda x: ~_is_blank(x)))
    lines = F.transform("lines", lambda x: F.struct(_line_key(F.col("source"), x).alias("line"), F.length(x).alias("size")))
    return out.select(
        *[c for c in out.columns if c not in ("text", "lines")],
        F.length(F.translate("text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        lines.alias("lines"),
    )


def frequent_lines(measured: DataFrame, rules: LineRules) -> DataFrame:
    """Each text with lines that are frequent on its host: its key, these lines (column removed), and whether too little is left without them (depleted).

    Equal texts of a host count once, so copies of one document never make its
    lines frequent.  The first text (by key) that holds a frequent line keeps it,
    so at least one bearer of each line stays whole.
    """
    texts = measured.groupBy("key").agg(F.first("lines").alias("lines"))
    texts = stage_result(texts, "host-texts")
    holders = texts.select("key", F.explode(F.array_distinct("lines.line")).alias("line"))
    frequent = holders.groupBy("line").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("first_key")).where(F.col("n") > rules.max_documents)
    frequent = stage_result(frequent.select("line", "first_key"), "frequent-lines")
    each = texts.select("key", F.explode("lines").alias("x"), F.aggregate("lines.size", F.lit(0).cast("long"), lambda a, x: a + x).alias("total"))
    removed = each.select("key", "total", "x.line", "x.size").join(frequent, "line").where("key <> first_key")
    left = removed.groupBy("key").agg(F.first("total").alias("total"), F.sum("size").alias("gone"), F.collect_set("line").alias("removed"))
    return left.select("key", "removed", (F.col("total") - F.col("gone") < rules.min_left * F.col("total")).alias("depleted"))


def without_lines(text: Column, host: Column, removed: Column) -> Column:
    """``text`` without the lines whose keys are in ``removed``; unchanged if that is null."""
    left = F.filter(F.split(text, "\n"), lambda x: _is_blank(x) | ~F.array_contains(removed, _line_key(host, x)))
    return F.when(removed.isNull(), text).otherwise(F.array_join(left, "\n"))


def _failed(rules: LineRules) -> Column:
    return (F.col("n_words") < rules.min_words) | (100 * F.col("n_repeat_words") > rules.max_repeated * F.col("n_words"))


def judge_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text, source): doc_id, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept, depleted, clean_text.

    The measures are those of the whole text; clean_text is a kept text without the
    lines frequent on its host, and null for others.  Null texts count as empty and
    null sources as one host.  Other columns are ignored.  Repeated rows get equal verdicts.
    """
    measured = _measured(docs)
    # Equal texts of a host have equal measures, so texts are only read again and joined once, never stored.
    verdicts = measured.groupBy("key").agg(*[F.first(c).alias(c) for c in MEASURES]).join(frequent_lines(measured, rules), "key", "left")
    verdicts = verdicts.withColumn("depleted", F.coalesce("depleted", F.lit(False))).withColumn("base_failed", _failed(rules))
    verdicts = stage_result(verdicts.withColumn("kept", ~F.col("base_failed") & ~F.col("depleted")), "text-verdicts")
    rows = _texts(docs).withColumn("key", _text_key(F.col("source"), F.col("text")))
    clean = F.when(F.col("kept"), without_lines(F.col("text"), F.col("source"), F.col("removed")))
    return rows.join(verdicts, "key").select("doc_id", *MEASURES, "base_failed", "kept", "depleted", clean.alias("clean_text"))


def _texts(docs: DataFrame) -> DataFrame:
    """doc_id, text and source of ``docs``, null texts and sources as empty ones."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("source"))


def _measured(docs: DataFrame) -> DataFrame:
    """The measures with each text's key, written once because several passes read them."""
    return stage_result(measure(_texts(docs).withColumn("key", _text_key(F.col("source"), F.col("text")))).drop("source"), "measured")


def keep_good_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, without the lines frequent on their host.

    Columns other than text stay as they are, except that n_chars, if there is one, follows the new text.
    """
    measured = _measured(docs)
    none = F.lit(None).cast("array<bigint>")
    failed = measured.where(_failed(rules)).select("key", none.alias("removed"), F.lit(True).alias("rejected"))
    changed = failed.union(frequent_lines(measured, rules)).groupBy("key").agg(F.first("removed", ignorenulls=True).alias("removed"), F.max("rejected").alias("rejected"))
    changed = stage_result(changed, "changed-texts")
    host = F.coalesce(docs["source"], F.lit(""))
    key = _text_key(host, F.coalesce(docs["text"], F.lit("")))
    kept = docs.join(changed, key == changed["key"], "left").where(~F.coalesce(changed["rejected"], F.lit(False)))
    new = {"text": without_lines(docs["text"], host, changed["removed"])}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(changed["removed"].isNull(), docs["n_chars"]).otherwise(F.length(new["text"])).cast(docs.schema["n_chars"].dataType)
    return kept.select(*[new.get(c, docs[c]).alias(c) for c in docs.columns])


def judge_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality verdicts for the table ``documents``."""
    return judge_documents(read_source(spark, source_dir, "documents"))
