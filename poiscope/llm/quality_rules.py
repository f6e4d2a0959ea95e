"""Quality rules: counts over a text's words and lines, and a decision list that
is learned from labelled documents and applied as one SQL condition.

Sequential covering learns one rule at a time: a conjunction of thresholds grows
by the condition that raises its precision most, is pruned while that costs no
precision, and the documents that it covers leave the training set.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscope.llm.mixing import word_count
from poiscope.llm.storage import saved

SYMBOLS = "#*$%&|<>"
WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What rules may look at, as SQL over the counts: rates, so that length alone condemns no text.
MEASURES = {
    "symbols_a_word": "n_symbols / greatest(n_words, 1)", "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "chars_a_word": "word_chars / greatest(n_words, 1)", "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "capitals": "n_capitals / greatest(word_chars, 1)", "marks": "n_marks / greatest(word_chars, 1)",
    "digits": "n_digits / greatest(word_chars, 1)",
}


def text_counts(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with the counts that rules are made of.

    ``n_repeat_words`` counts the words in any 5-word window that occurs twice or more in the text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    plain = F.trim(F.translate(text, "\t\n\x0b\f\r", "     "))
    lines = F.filter(F.split(F.translate(text, "\t\x0b\f\r", "    "), "\n"), lambda x: F.length(F.trim(x)) > 0)
    raw = F.filter(F.split(text, "\n"), lambda x: F.length(F.trim(F.translate(x, "\t\x0b\f\r", "    "))) > 0)
    without = lambda chars: F.length(text) - F.length(F.translate(text, chars, ""))
    out = docs.select(
        *(F.col(f"`{c}`") for c in docs.columns if c != "text"), word_count(F.col("text")).alias("n_words"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        without(SYMBOLS).cast("long").alias("n_symbols"), F.size(lines).alias("n_lines"),
        (F.size(raw) - F.size(F.array_distinct(raw))).cast("long").alias("n_dup_lines"),
        without("ABCDEFGHIJKLMNOPQRSTUVWXYZ").alias("n_capitals"), without("!?").alias("n_marks"), without("0123456789").alias("n_digits"),
        F.when(F.length(plain) > 0, F.split(plain, " +")).otherwise(F.array().cast("array<string>")).alias("__words"))
    windows = F.when(F.size("__words") >= WINDOW, F.transform(
        F.sequence(F.lit(0), F.size("__words") - WINDOW),
        lambda i: F.xxhash64(*(F.get("__words", i + k) for k in range(WINDOW))))).otherwise(F.array().cast("array<long>"))
    out = out.withColumn("__windows", windows)
    # Hashes in order with their places: equal neighbours are windows found again.
    placed = F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn("__placed", F.when(F.size(F.array_distinct("__windows")) < F.size("__windows"), placed))
    again = F.sort_array(F.transform(F.filter("__placed", lambda x, j: (
        F.get("__placed", j - 1)["h"].eqNullSafe(x["h"]) | F.get("__placed", j + 1)["h"].eqNullSafe(x["h"]))), lambda x: x["i"]))
    out = out.withColumn("__again", again)
    covered = F.aggregate(F.transform("__again", lambda x, j: F.least(F.lit(WINDOW), F.coalesce(F.get("__again", j + 1) - x, F.lit(WINDOW)))),
                          F.lit(0), lambda a, b: a + b)
    return out.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("__words", "__windows", "__placed", "__again")


def learn_rules(examples: DataFrame, precision: float = 0.95, least: int = 5, most_conditions: int = 3, most_rules: int = 8) -> list[list[str]]:
    """Rules that pick out bad documents, in order; a rule is a list of SQL conditions that all must hold.

    ``examples`` has the columns of ``text_counts`` and ``bad`` (boolean; rows where
    it is null are left out).  A rule must reach ``precision`` and cover ``least`` bad
    documents.  Thresholds are quantiles; each step is one aggregate over all examples,
    and only its counts reach the driver.
    """
    rows = saved(examples.where("bad is not null").select("bad", *(F.expr(e).cast("double").alias(k) for k, e in MEASURES.items())), "examples")
    bad_cuts = rows.groupBy("bad").agg(F.array(*(F.percentile_approx(k, [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99, 0.999, 1.0], 10000) for k in MEASURES)).alias("q")).collect()
    conditions = sorted({f"{k} {op} {c!r}D" for r in bad_cuts for k, cuts in zip(MEASURES, r["q"]) for c in cuts or [] for op in (">", "<")})

    def counts(where: list[str], among: DataFrame) -> list[tuple[int, int]]:
        hits = [F.count(F.when(F.expr(c) & (F.col("bad") if b else ~F.col("bad")), 1)) for c in where for b in (True, False)]
        found = among.agg(*hits).first() if where else ()
        return list(zip(found[::2], found[1::2]))

    rules: list[list[str]] = []
    while len(rules) < most_rules and conditions:
        left = rows.where(" and ".join(f"not ({' and '.join(r)})" for r in rules) or "true")
        rule, best = [], (0.0, 0)
        while len(rule) < most_conditions:
            among = left.where(" and ".join(rule) or "true")
            scored = [((p + 1) / (p + n + 2) if best[1] else (p - 9 * n) / (p + n + 1), p, n, c) for c, (p, n) in zip(conditions, counts(conditions, among)) if p >= least]
            if not scored:
                break
            _, p, n, c = max(scored)
            if rule and p / (p + n) <= best[0]:
                break
            rule, best = [*rule, c], (p / (p + n), p)
            if best[0] >= precision:
                break
        while len(rule) > 1:  # prune: leave out a condition if the rule stays as precise
            shorter = [[c for c in rule if c != out] for out in rule]
            kept = [(p, r) for r, (p, n) in zip(shorter, counts([" and ".join(r) for r in shorter], left)) if p and p / (p + n) >= max(precision, best[0])]
            if not kept:
                break
            rule = max(kept)[1]
        if not rule or best[0] < precision:
            break
        rules.append(rule)
    return rules


def base_failed() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def verdict(rules: list[list[str]]) -> Column:
    """The decision list as one expression: false at the first rule that holds, else true."""
    expanded = lambda c: F.expr(f"({MEASURES[c.split()[0]]}) {c.split(' ', 1)[1]}")
    steps = [reduce(lambda a, b: a & b, map(expanded, r)) for r in rules]
    return reduce(lambda rest, step: F.when(step, F.lit(False)).otherwise(rest), reversed(steps), F.lit(True))


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without text, with its counts, ``base_failed`` and ``kept``.

    Rules are learned from all documents with a non-null ``labels.quality`` (0: bad).
    A null text has no words, so it fails; rows that repeat are judged alike."""
    counted = saved(text_counts(docs), "counts")
    marks = labels.where("quality is not null").groupBy(F.col("doc_id").alias("__id")).agg(F.min("quality").alias("__quality"))
    rules = learn_rules(counted.where(~base_failed()).join(marks, F.col("doc_id") == F.col("__id")).withColumn("bad", F.col("__quality") == 0))
    return counted.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return judged(docs, spark.read.parquet(f"{folder}/labels.parquet")).select("doc_id", *COUNTS, "base_failed", "kept")
