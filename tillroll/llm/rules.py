"""Quality rules kept as a ledger: every rule is judged once, policies are applied afterwards.

``measure`` reads each text once and counts what the rules need.  ``judge`` adds ``failures``, one bit
per rule that the document fails.  A policy is a named set of rules that reject; choosing another one,
or asking what a single rule costs, reads only the ledger, never a text again.

All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
GAPS = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: Each rule by name, in bit order, with the condition under which a document fails it.  Append only:
#: stored ledgers rely on the order.
RULES: dict[str, str] = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "capitals": "2 * n_capitals > word_chars",
    "repeated_lines": "n_lines > 3 AND 2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}
BASE = ("few_words", "repeated_words")
#: Rules that reject, by policy version.
POLICIES: dict[str, tuple[str, ...]] = {
    "base-1": BASE,
    "clean-text-1": (*BASE, "symbols", "capitals", "repeated_lines", "short_words", "long_words"),
}


def rule_bits(rules: tuple[str, ...]) -> int:
    """The bit mask of some rules."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def measure(docs: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines and n_repeat_words to ``docs``.

    Words are runs of anything but ASCII white space; a null text has none.  Lines count if they hold
    a word; a line is a duplicate if an earlier one equals it.  n_repeat_words counts the words inside
    windows of five words that occur twice or more in the text, the first included.

    Windows are compared by their 64-bit hashes.  Where some are equal, sorting by hash and position
    brings equal windows together; their positions, in order, then cover the words.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.split(F.regexp_replace(text, rf"\A{GAPS}|{GAPS}\z", ""), GAPS)
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^\x20\x09-\x0D]")))
    found = docs.withColumns({"_words": words, "_lines": lines}).withColumn("_joined", F.array_join("_words", ""))

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace("_joined", pattern, ""))

    length = F.length("_joined")
    found = found.withColumns(
        {
            "n_words": F.when(length == 0, 0).otherwise(F.size("_words")).cast("bigint"),
            "word_chars": length.cast("bigint"),
            "n_symbols": (length - without(f"[{SYMBOLS}]+")).cast("bigint"),
            "n_capitals": (length - without(r"\p{Lu}+")).cast("bigint"),
            "n_lines": F.size("_lines").cast("bigint"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "_windows": F.slice(
                F.transform("_words", lambda w, i: F.xxhash64(w, *(F.get("_words", i + k) for k in range(1, WINDOW)))),
                F.lit(1),
                F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0)),
            ),
        }
    )
    some_equal = F.size("_windows") > F.size(F.array_distinct("_windows"))
    keys = F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.cast("bigint").alias("at")))
    found = found.withColumn("_keys", F.when(some_equal, F.sort_array(keys)))

    def same(key: Column, other: Column) -> Column:
        return F.coalesce(key["hash"] == other["hash"], F.lit(False))

    repeated = F.filter("_keys", lambda k, i: same(k, F.get("_keys", i - 1)) | same(k, F.get("_keys", i + 1)))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda k: k["at"])),
        F.struct(F.lit(0).cast("bigint").alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda seen, at: F.struct(
            (at + WINDOW).alias("end"), (seen.n + F.least(F.lit(WINDOW), at + WINDOW - seen.end)).alias("n")
        ),
        lambda seen: seen.n,
    )
    found = found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("bigint")))
    return found.drop("_words", "_joined", "_lines", "_windows", "_keys")


def judge(measured: DataFrame) -> DataFrame:
    """Add ``failures``: for each rule, in the order of ``RULES``, the bit that is set if it fails."""
    bits = [F.when(F.expr(failed), 1 << bit).otherwise(0) for bit, failed in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("bigint"))


def apply_policy(ledger: DataFrame, version: str) -> DataFrame:
    """Add ``kept``: whether the document passes all rules of a policy."""
    return ledger.withColumn("kept", F.col("failures").bitwiseAND(rule_bits(POLICIES[version])) == 0)


def ablations(ledger: DataFrame, version: str) -> DataFrame:
    """What each rule of a policy rejects: all documents that fail it, and those that only it rejects.

    Documents are counted by their failure bits first, so the rules work on a few rows.
    """
    mask = rule_bits(POLICIES[version])
    counts = ledger.groupBy(F.col("failures").bitwiseAND(mask).alias("failures")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(rule_bits((r,))).alias("bit")) for r in POLICIES[version])))
    failed = counts.select("*", rules.alias("r")).select("failures", "n", "r.*")
    return failed.groupBy("rule").agg(
        F.coalesce(F.sum(F.when(F.col("failures").bitwiseAND(F.col("bit")) != 0, F.col("n"))), F.lit(0)).alias("rejected"),
        F.coalesce(F.sum(F.when(F.col("failures") == F.col("bit"), F.col("n"))), F.lit(0)).alias("rejected_alone"),
    )


def quality_ledger(docs: DataFrame, version: str = "clean-text-1") -> DataFrame:
    """Measurements, failure bits and verdicts of all documents.

    ``docs`` has doc_id and text; other columns are ignored.  Repeated rows and null ids are judged
    like any other row.  Returned per row: doc_id, the counts of ``measure``, failures, base_failed
    (under the base policy) and kept (under policy ``version``).
    """
    ledger = judge(measure(docs.select("doc_id", "text")).drop("text"))
    base = F.col("failures").bitwiseAND(rule_bits(BASE)) != 0
    return apply_policy(ledger.withColumn("base_failed", base), version)


def passing(docs: DataFrame, version: str = "clean-text-1") -> DataFrame:
    """The documents that pass a policy, with all their columns."""
    judged = judge(measure(docs.select(F.struct("*").alias("doc"), "text")))
    # a condition on an exploded column stays behind the counts; otherwise Spark would repeat them inside it
    ledger = judged.select("doc", F.explode(F.array("failures")).alias("failures"))
    return apply_policy(ledger, version).where("kept").select("doc.*")
