"""Rule bitmask ledger: every quality rule evaluated once per document, policies applied afterwards.

``measure`` computes what the rules look at, ``ledger`` stores one failure bit
per rule beside the measurements, ``apply_policy`` keeps the documents that
fail none of a policy's rules, and ``ablation`` tells from the stored bits what
each rule of a policy removes.  Policies change without reading texts again.
All of it is DataFrame expressions; each document is judged inside its own row.

Null and empty texts have no words: all measurements are 0 and ``few_words``
fails.  Repeated rows are judged each for itself.  An empty table gives an
empty ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

BLANK = r"[\x20\x09-\x0D]+"

#: Function words of English, German, French and Spanish.
STOP_WORDS = ["the", "of", "and", "to", "in", "that", "is", "with", "der", "die", "und", "das", "ist", "den", "von",
              "le", "la", "les", "de", "et", "des", "que", "el", "los", "en", "un", "une", "y"]

#: Name of each rule, in bit order, and when a document fails it.
RULES: dict[str, Column | str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "capitals": "2 * n_capitals > n_letters",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "no_function_words": "n_stop_words < 2",
}

#: The rules that each policy version enforces.
POLICIES = {
    1: ["few_words", "repeated_phrases"],
    2: ["few_words", "repeated_phrases", "symbols", "repeated_lines", "capitals", "word_length", "few_letters"],
    3: list(RULES),
}

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals",
            "n_letters", "n_stop_words"]


def _count(text: str, kept: str) -> Column:
    """Characters of ``text`` in the class ``kept``."""
    return F.length(F.regexp_replace(text, f"[^{kept}]+", "")).cast("long")


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Attach the columns of MEASURES to ``docs``; columns of those names are replaced.

    ``n_repeat_words`` counts words inside three-word windows that occur twice
    or more in the document; windows are compared by 64-bit hash.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    docs = docs.drop(*[m for m in MEASURES if m != text])
    docs = docs.withColumn("__text", body)
    docs = docs.withColumn("__words", F.array_remove(F.split("__text", BLANK), ""))
    docs = docs.withColumn("__lines", F.filter(F.split("__text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    docs = docs.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_symbols": _count("__text", "#*$%&|<>"),
        "n_lines": F.size("__lines").cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_capitals": _count("__text", r"\p{Lu}"),
        "n_letters": _count("__text", r"\p{L}"),
        "n_stop_words": F.size(F.array_intersect("__words", F.array(*map(F.lit, STOP_WORDS)))).cast("long"),
        "__windows": F.when(F.size("__words") >= 3, F.expr(
            "slice(transform(__words, (w, i) -> xxhash64(w, get(__words, i + 1), get(__words, i + 2))), 1, size(__words) - 2)")),
    }).drop("__text", "__lines", "__words")
    # Sorted by hash, equal windows are neighbours; documents without any skip the sort.
    docs = docs.withColumn("__sorted", F.when(
        F.size(F.array_distinct("__windows")) < F.size("__windows"),
        F.sort_array(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    docs = docs.withColumn("__places", F.expr(
        "filter(__sorted, (x, k) -> x.h <=> get(__sorted, k - 1).h OR x.h <=> get(__sorted, k + 1).h).i"))
    covered = F.array_distinct(F.flatten(F.transform("__places", lambda i: F.array(i, i + 1, i + 2))))
    docs = docs.withColumn("n_repeat_words", F.coalesce(F.size(covered), F.lit(0)).cast("long"))
    return docs.withColumn("n_repeat_words", F.greatest("n_repeat_words", F.lit(0).cast("long"))) \
               .drop("__windows", "__sorted", "__places")


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the measurements and ``failed``, a long whose bit k is set when rule k fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)).cast("long") for k, rule in enumerate(RULES.values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    return measure(docs, text).withColumn("failed", total)


def policy_mask(version: int) -> int:
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def passes(version: int, failed: Column | str = "failed") -> Column:
    """True where none of the policy's bits is set."""
    failed = F.col(failed) if isinstance(failed, str) else failed
    return failed.bitwiseAND(F.lit(policy_mask(version)).cast("long")) == 0


def ablation(entries: DataFrame, version: int) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it removes."""
    names, mask = list(RULES), policy_mask(version)
    held = F.col("failed").bitwiseAND(F.lit(mask).cast("long"))
    counts = entries.groupBy(held.alias("held")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit"))
                                for r in POLICIES[version]])).alias("r")
    n_if = lambda test: F.coalesce(F.sum(F.when(test, F.col("n"))), F.lit(0))
    return (counts.select("held", "n", rules).groupBy("r.rule")
            .agg(n_if(F.col("held").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
                 n_if(F.col("held") == F.col("r.bit")).alias("n_only")))


def keep_good(docs: DataFrame, version: int = 2, text: str = "text") -> DataFrame:
    """The rows of ``docs``, with their own columns, that pass the policy."""
    own = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("own")
    judged = ledger(docs.select(own, F.col(f"`{text}`").alias("text")))
    # A filter is not pushed below explode; pushed down, it would measure every text once more per rule.
    return judged.select("own", F.explode(F.array("failed")).alias("failed")).where(passes(version)).select("own.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the current policy for every document."""
    entries = ledger(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base = F.expr(f"({RULES['few_words']}) OR ({RULES['repeated_phrases']})")
    return entries.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                          base.alias("base_failed"), passes(2).alias("kept"), "failed")
