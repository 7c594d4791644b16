"""Quality rules as a bitmask ledger.

Every rule is evaluated once per document.  The ledger keeps what was measured and one failure bit per rule; a
policy is a set of rules under a version name.  Applying a policy, or asking what a rule adds to it, is bit
arithmetic on the ledger and never reads the texts again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateau.llm.common import read

SPACE = r"[\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

# Rule name -> the condition that fails a document.  The position in the table is the rule's bit, so new rules go last.
RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "capitals": "10 * n_capitals > 3 * word_chars",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
}
BIT = {name: 1 << at for at, name in enumerate(RULES)}
# Policy version -> the rules it applies.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    return sum(BIT[rule] for rule in POLICIES[policy])


def _let(value: Column, body) -> Column:
    """Evaluate `value` once and use it several times in `body`."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    trimmed = F.regexp_replace(text, f"^{SPACE}+", "")
    parts = F.split(trimmed, f"{SPACE}+")
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def _covered(starts: Column) -> Column:
    """Words covered by three-word windows that start at the given ascending positions."""
    steps = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
    return F.aggregate(steps, F.lit(0), lambda a, b: a + b)


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the document.

    Windows are compared by a 64-bit hash; only documents with a repeated hash are sorted.
    """
    def of_hashes(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(pairs: Column) -> Column:
            same = F.filter(pairs, lambda x, k: (x["h"] == F.get(pairs, k - 1)["h"]) | (x["h"] == F.get(pairs, k + 1)["h"]))
            return _let(F.sort_array(F.transform(same, lambda x: x["i"])), _covered)

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(ordered, repeated))

    def of_words(w: Column) -> Column:
        windows = F.transform(F.slice(w, 1, F.size(w) - 2), lambda x, i: F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)))
        return F.when(F.size(w) < 4, 0).otherwise(_let(windows, of_hashes))

    return _let(words, of_words)


def rule_ledger(documents: DataFrame) -> DataFrame:
    """Measurements and failure bits, one row per row of `documents` (doc_id, text).

    A null text has no words and no lines: every count is 0 and `few_words` fails.  Repeated rows are judged each
    on its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = documents.select("doc_id", text.alias("text")).select("doc_id", "text", _words(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = measured.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("d"))).alias("lines"),
        _repeat_words(F.col("words")).cast("long").alias("n_repeat_words"),
    ).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_capitals", F.col("lines.n").cast("long").alias("n_lines"),
        (F.col("lines.n") - F.col("lines.d")).cast("long").alias("n_dup_lines"), "n_repeat_words",
    )
    bits = reduce(lambda a, b: a.bitwiseOR(b), (F.when(F.expr(rule), BIT[name]).otherwise(0) for name, rule in RULES.items()))
    return counted.withColumn("failed_rules", bits.cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row fails no rule of the policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and documents that only it rejects.

    Ledger rows are first counted by their failure bits, so the rules are compared over a few combinations.
    """
    mask = policy_mask(policy)
    combinations = ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(BIT[name]).alias("bit")) for name in POLICIES[policy]))
    each = combinations.select("bits", "count", F.explode(rules).alias("r"))
    return each.groupBy("r.rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("n_failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("n_only_this"),
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, the base rules' verdict and the current policy's verdict for every document."""
    ledger = rule_ledger(read(spark, folder, "documents", "doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failed_rules",
    )


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that pass the current policy, with all their columns.

    The verdict is computed beside the row itself, so rows that share a doc_id are judged one by one.
    """
    row = F.struct(*(F.col(f"`{name}`") for name in documents.columns))
    judged = rule_ledger(documents.select(row.alias("doc_id"), F.col("text")))
    return judged.filter(passes("v1")).select("doc_id.*")
