"""Quality rules for documents: fixed limits, then a decision list learned from labels.

Every document gets a few counts over its whole text (`text_counts`). A
document with too few words, or with too many words in repeated passages,
fails outright. For the others a learned decision list decides: an ordered list
of conjunctions such as `symbol_share > 0.01 and word_length > 6.2`, each of
which rejects what it covers, and a final "keep".

Learning is sequential covering. Cut points come from quantiles of the labelled
documents; the labelled documents are then counted by the cell of the grid that
these cuts form. The grid has a fixed number of cells, so the table that the
learner reads is bounded at any size of the corpus. Rules grow on two thirds of
the documents, and lose conditions again where the last third, unseen so far,
is separated better without them. The result is a plain Spark expression.

Null text counts as empty (no words, so it fails). Without labels of both kinds
the list is empty and only the fixed limits decide. Labels may repeat, be null
or name unknown documents; such rows teach nothing new or nothing at all.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paysentry.llm.words import ASCII_SPACE, bound, split_words, window_hashes
from paysentry.session import materialize
from paysentry.sources.tables import read_table

WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

# What the rules may test: each a ratio, so that it means the same for short and long texts.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "shout_share": "n_exclaims / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}
# Cut points: quantiles of the accepted and of the rejected labelled documents.
CUT_QUANTILES = {1: [0.001, 0.01, 0.99, 0.999], 0: [0.1, 0.5, 0.9]}
MAX_RULES, MAX_CONDITIONS, MIN_PRECISION, MIN_COVERED = 12, 3, 0.9, 5


def _repeated_words(hashes: Column) -> Column:
    """Words that lie in a window whose content occurs at two or more positions."""
    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, s: total + s)

    def repeated_starts(ranked: Column) -> Column:
        marked = F.transform(ranked, lambda x, k: F.when(
            x["h"].eqNullSafe(F.get(ranked, k - 1)["h"]) | x["h"].eqNullSafe(F.get(ranked, k + 1)["h"]), x["at"]))
        return F.sort_array(F.filter(marked, lambda at: at.isNotNull()))

    def count(h: Column) -> Column:
        ranked = F.sort_array(F.transform(h, lambda x, k: F.struct(x.alias("h"), k.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), bound(bound(ranked, repeated_starts), covered)).otherwise(0)

    return bound(hashes, count)


def text_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and n_exclaims of the whole text."""
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(ASCII_SPACE)) != "")
    counted = bound(split_words(F.col(text)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(window_hashes(w, WINDOW)).cast("long").alias("n_repeat_words")))
    return docs.withColumn("_counts", counted).withColumns({
        "n_words": F.col("_counts.n_words"),
        "word_chars": F.col("_counts.word_chars"),
        "n_symbols": F.regexp_count(body, F.lit("[#*$%&|<>]")).cast("long"),
        "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": F.col("_counts.n_repeat_words"),
        "n_exclaims": F.regexp_count(body, F.lit("!")).cast("long"),
    }).drop("_counts")


def base_failed() -> Column:
    """The fixed limits, over the columns of `text_counts`."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.cut if self.above else value <= self.cut


Rule = tuple[Condition, ...]


def as_expression(rules: list[Rule]) -> Column:
    """The ordered rules as one conditional: false at the first rule that covers a row, else true."""
    verdict = None
    for rule in rules:
        covers = reduce(Column.__and__, (c.column() for c in rule))
        verdict = F.when(covers, False) if verdict is None else verdict.when(covers, False)
    return F.lit(True) if verdict is None else verdict.otherwise(True)


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Learn from rows with the columns of `text_counts`, doc_id and `good` (1 keep, 0 reject)."""
    labelled = labelled.where(F.col("good").isin(0, 1)).select(
        "doc_id", "good", *(F.expr(f).alias(name) for name, f in FEATURES.items()))
    found = labelled.groupBy("good").agg(*(F.percentile_approx(n, CUT_QUANTILES[0] + CUT_QUANTILES[1], 1000).alias(n)
                                           for n in FEATURES)).collect()
    if len(found) < 2:
        return []
    cuts = {name: sorted({value for row in found for value, q in
                          zip(row[name], CUT_QUANTILES[0] + CUT_QUANTILES[1]) if q in CUT_QUANTILES[row["good"]]})
            for name in FEATURES}
    cell = [reduce(Column.__add__, ((F.col(n) > cut).cast("int") for cut in cuts[n])).alias(n) for n in FEATURES]
    held_back = (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("held_back")
    cells = labelled.groupBy(*cell, "good", held_back).count().collect()
    return _cover(cells, cuts)


def _cover(cells: list, cuts: dict[str, list[float]]) -> list[Rule]:
    """Sequential covering over the counted cells."""
    tests = [(name, above, k) for name in FEATURES for k in range(len(cuts[name])) for above in (True, False)]

    def holds(test: tuple, cell) -> bool:
        name, above, k = test
        return (cell[name] > k) == above

    def tally(rows: list, held_back: bool) -> tuple[int, int]:
        rows = [r for r in rows if r["held_back"] == held_back]
        return sum(r["count"] for r in rows if not r["good"]), sum(r["count"] for r in rows if r["good"])

    def precision(bad: int, good: int) -> float:
        return (bad + 1) / (bad + good + 2)

    def matching(rule: list, rows: list) -> list:
        return [r for r in rows if all(holds(t, r) for t in rule)]

    rules, left = [], list(cells)
    while len(rules) < MAX_RULES:
        rule: list = []
        while len(rule) < MAX_CONDITIONS:
            inside = matching(rule, left)
            bad, good = tally(inside, False)
            now = precision(bad, good)

            def gain(test: tuple) -> float:
                b, g = tally(matching([test], inside), False)
                return b * (precision(b, g) - now)

            best = max(tests, key=gain)
            if good == 0 or gain(best) <= 0:
                break
            rule.append(best)
        # prune: the shortest beginning of the rule that does best on the documents held back
        rule = max((rule[:n] for n in range(1, len(rule) + 1)),
                   key=lambda r: precision(*tally(matching(r, left), True)), default=[])
        bad, good = map(sum, zip(*(tally(matching(rule, left), fold) for fold in (False, True))))
        if not rule or bad < MIN_COVERED or bad < MIN_PRECISION * (bad + good):
            break
        rules.append(tuple(Condition(name, above, cuts[name][k]) for name, above, k in rule))
        left = list(itertools.filterfalse(lambda r: all(holds(t, r) for t in rule), left))
    return rules


def _labelled(counts: DataFrame, labels: DataFrame) -> DataFrame:
    known = labels.groupBy("doc_id").agg(F.min("quality").alias("good"))
    return counts.where(~base_failed()).join(known, "doc_id")


def judge(counts: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add base_failed and kept to rows that have the columns of `text_counts`."""
    return counts.withColumns({"base_failed": base_failed(), "kept": ~base_failed() & as_expression(rules)})


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The counts and the verdict for every document, with rules learned from `labels`."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    counts = materialize(text_counts(docs).drop("text"))
    rules = learn_rules(_labelled(counts, read_table(spark, base_dir, "labels")))
    return judge(counts, rules).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                       "n_repeat_words", "base_failed", "kept")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns.

    The texts are read twice, once to learn and once to judge, rather than
    shuffled to meet their labels or verdicts: only their counts are joined.
    """
    counts = materialize(text_counts(docs.select("doc_id", "text")).drop("text"))
    rules = learn_rules(materialize(_labelled(counts, labels)))
    judged = judge(text_counts(docs.select(F.struct("*").alias("_row"), "text")), rules)
    return judged.where("kept").select("_row.*")
