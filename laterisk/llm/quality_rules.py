"""Keeps documents that pass a list of quality rules, tried in the order that rejects fastest.

A rule is a condition that rejects a document. On a sample, each rule's time and the share of documents
it rejects are measured; rules run in order of rejections per second. They stand in one CASE expression,
so a document that one rule rejects isn't tried on the next. The order changes the time, never the result.
"""

from __future__ import annotations

from time import perf_counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laterisk.operators.joins import materialize

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
SAMPLE_ROWS = 5_000

# Conditions over the text and the columns of ``with_text_statistics`` that reject a document.
RULES = {
    "many symbols": "n_symbols > 0.1 * n_words",
    "words of odd length": "word_chars not between 3 * n_words and 12 * n_words",
    "repeated lines": "n_dup_lines > 0.5 * n_lines",
    "many exclamation marks": "length(text) - length(replace(text, '!', '')) > 0.1 * n_words",
    "mostly capitals": r"length(text) - length(regexp_replace(text, '\\p{Lu}', '')) > 0.3 * word_chars",
    "many digits": "length(text) - length(translate(text, '0123456789', '')) > 0.3 * word_chars",
}
BASE_RULE = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def without(text: str, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Adds counts of ``text``: n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Words are divided by blanks (those of ASCII). Lines count if they have a word; a duplicate equals an
    earlier line. A repeated word lies in a window of three words found at least twice in the text. A
    null text counts 0 everywhere. All work on a text stays in its row.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "*",
        F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    # Windows sorted by their hash, so that equal ones are neighbours.
    window = F.when(F.size("_words") >= 3, F.slice("_words", F.lit(1), F.size("_words") - 2))
    hashed = F.transform(
        F.coalesce(window, F.array().cast("array<string>")),
        lambda w, i: F.struct(F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("hash"), i.alias("at")),
    )
    sorted_ = split.withColumn("_windows", F.sort_array(hashed))
    equal = F.filter(
        "_windows",
        lambda w, i: F.coalesce(w.hash == F.get("_windows", i - 1).hash, F.lit(False))
        | F.coalesce(w.hash == F.get("_windows", i + 1).hash, F.lit(False)),
    )
    repeated = sorted_.withColumn("_repeated", F.sort_array(F.transform(equal, lambda w: w["at"])))
    # A repeated window adds its words up to the next repeated window.
    new_words = F.transform("_repeated", lambda at, i: F.coalesce(F.least(F.get("_repeated", i + 1) - at, F.lit(3)), F.lit(3)))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.coalesce(without("text", BLANKS), F.lit(0)),
        "n_symbols": F.coalesce(F.length("text") - without("text", SYMBOLS), F.lit(0)),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.aggregate(new_words, F.lit(0), lambda total, n: total + n),
    }
    # Generated from an array of one struct: conditions on the counts then aren't pushed into the
    # functions above, which would work out each text's arrays anew for each of their elements.
    one = F.struct(*[c.cast("long").alias(name) for name, c in counts.items()])
    return repeated.select(*docs.columns, F.inline(F.array(one)))


def fastest_order(sample: DataFrame, rules: dict[str, str]) -> list[str]:
    """Names of the rules, the one with most rejections per second first."""

    def seconds(condition: str) -> tuple[float, int]:
        start = perf_counter()
        rejected = sample.agg(F.count_if(F.expr(condition))).first()[0]
        return perf_counter() - start, rejected

    seconds("true")
    overhead = min(seconds("true")[0] for _ in range(2))
    gain = {}
    for name, condition in rules.items():
        tries = [seconds(condition) for _ in range(2)]
        gain[name] = tries[0][1] / max(1e-3, min(t for t, _ in tries) - overhead)
    return sorted(rules, key=lambda name: -gain[name])


def passes(rules: dict[str, str], order: list[str]) -> Column:
    """Whether no rule rejects a document; a condition that is null doesn't."""
    verdict = F.when(F.expr(rules[order[0]]), False) if order else F.when(F.lit(False), False)
    for name in order[1:]:
        verdict = verdict.when(F.expr(rules[name]), False)
    return verdict.otherwise(True)


def with_verdict(docs: DataFrame, rules: dict[str, str] = RULES, base_rule: str = BASE_RULE) -> DataFrame:
    """Adds the text statistics, ``base_failed`` and ``kept`` to documents with a column ``text``.

    ``base_rule`` is tried first; documents that it rejects aren't tried on the others. Null and empty
    texts fail it. Every row gets its own verdict, so repeated rows share theirs; an empty table stays
    empty. Columns of ``docs`` named like an added one must be renamed before.
    """
    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    sample = materialize(with_text_statistics(docs.select("text").sample(share, seed=1)))
    order = fastest_order(sample.where(f"not ({base_rule})"), rules)
    failed = with_text_statistics(docs).withColumn("base_failed", F.expr(base_rule))
    return failed.withColumn("kept", F.when(F.col("base_failed"), False).otherwise(passes(rules, order)))
