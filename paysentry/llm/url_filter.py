"""Judge URLs: listed rules first, a character language model for the rest.

A rule names a host and the beginning of a path, and covers the host's
subdomains too; of several that fit, the longest decides. URLs under no rule are
compared with two variable-order Markov models of characters, one of allowed and
one of blocked URLs. The difference of the two log-likelihoods per character is
held against a limit that is calibrated on URLs the models have not seen.

The models learn from all different URLs that rules decide: three of four are counted, and
the others calibrate the limit. Spark adds up the counts. They are kept in `SLOTS` slots by a
hash, so a model has the same size for any number of URLs. Without URLs of both verdicts to
learn from, the rest is allowed. A null URL, or one without "://", has an empty host and path.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from paysentry.llm.batches import add_struct
from paysentry.llm.shingle_sets import mix
from paysentry.session import materialize
from paysentry.sources.tables import read_table

ALLOW, BLOCK = "allow", "block"
RULES = {"com/": ALLOW, "example.com/en/": BLOCK, "www.example.com/en/": ALLOW, "net/es/": BLOCK, "net/fr/": BLOCK}
SLOTS = 1 << 18
ORDER = 5
STEPS = 1000  # the limit is looked for in steps of a thousandth


def host_of(url: Column) -> Column:
    """The lower-case text between the first "://" and the next "/", "?", "#" or the end."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to "?", "#" or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that covers the URL, or null."""
    found = None
    for rule in sorted(rules, key=len, reverse=True):
        rule_host, _, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith("/" + rule_path)
        found = F.when(fits, rule) if found is None else found.when(fits, rule)
    return F.lit(None).cast("string") if found is None else found


def _slots(url: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For contexts of 0 to ORDER characters: the slot of each context, and of it with the next character."""
    codes = np.frombuffer(f"\n{url}\n".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    context = np.zeros(len(codes), np.uint64)
    for n in range(min(ORDER, len(codes) - 1) + 1):
        longer = mix(context[:len(codes) - n] * np.uint64(0x9E3779B97F4A7C15) + codes[n:] + np.uint64(1))
        first = 1 if n == 0 else 0  # the leading line break is never predicted
        yield ((context[first:len(longer)] % np.uint64(SLOTS)).astype(np.int64), (longer[first:] % np.uint64(SLOTS)).astype(np.int64))
        context = longer


def count_slots(urls: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of slots in the URLs, and how often each comes."""
    pairs = [context * SLOTS + longer for url in urls for context, longer in _slots(url)]
    found, n = np.unique(np.concatenate([np.empty(0, np.int64), *pairs]), return_counts=True)
    return found // SLOTS, found % SLOTS, n


class CharacterModel:
    """Markov model whose order follows the data: longer contexts count as far as they have been seen."""

    def __init__(self, contexts: np.ndarray, longer: np.ndarray, n: np.ndarray):
        """From pairs of slots, each given once."""
        self.seen = np.bincount(longer, n, SLOTS)
        self.totals = np.bincount(contexts, n, SLOTS)
        self.kinds = np.bincount(contexts, minlength=SLOTS)

    @classmethod
    def of_sums(cls, longer: pa.Table, contexts: pa.Table) -> CharacterModel:
        """From the sums over such pairs: (longer, n) and (context, n, kinds)."""
        model = cls.__new__(cls)
        model.seen = np.bincount(longer["longer"], longer["n"], SLOTS)
        model.totals, model.kinds = (np.bincount(contexts["context"], contexts[c], SLOTS) for c in ("n", "kinds"))
        return model

    def log_likelihood(self, url: str) -> float:
        """Per character, with Witten-Bell smoothing from the empty context up to the longest one seen."""
        p = np.full(len(url) + 1, 1 / 0x110000)
        known = np.ones(len(p), bool)
        for n, (context, longer) in enumerate(_slots(url)):
            at = slice(max(n - 1, 0), None)
            total, kinds = self.totals[context], self.kinds[context]
            known[at] &= total > 0
            p[at] = np.where(known[at], (self.seen[longer] + kinds * p[at]) / np.maximum(total + kinds, 1), p[at])
        return float(np.log(p).mean())


class UrlJudge:
    """Two models and the limit between them."""

    def __init__(self, allowed: list[str], blocked: list[str]):
        self.allowed, self.blocked = (CharacterModel(*count_slots(urls[len(urls) // 4:])) for urls in (allowed, blocked))
        self.calibrate([(self.difference(u), 1, 0) for u in allowed[:len(allowed) // 4]]
                       + [(self.difference(u), 0, 1) for u in blocked[:len(blocked) // 4]])

    @classmethod
    def of_models(cls, allowed: CharacterModel, blocked: CharacterModel) -> UrlJudge:
        judge = cls.__new__(cls)
        judge.allowed, judge.blocked, judge.limit = allowed, blocked, 0.0
        return judge

    def difference(self, url: str) -> float:
        return self.allowed.log_likelihood(url) - self.blocked.log_likelihood(url)

    def calibrate(self, unseen: list[tuple[float, int, int]]) -> None:
        """Set the limit with the best mean of the two classes' accuracies; 0 if one has no unseen URL.

        unseen has differences, each with its numbers of allowed and of blocked URLs.
        """
        unseen = sorted(unseen)
        good, bad = sum(g for _, g, _ in unseen), sum(b for _, _, b in unseen)
        self.limit = 0.0
        if not good or not bad:
            return
        best, kept, dropped = 1.0, good, 0
        self.limit = unseen[0][0] - 1e-9
        for k, (value, g, b) in enumerate(unseen[:-1]):
            kept, dropped = kept - g, dropped + b
            if unseen[k + 1][0] > value and kept / good + dropped / bad > best:
                best, self.limit = kept / good + dropped / bad, (value + unseen[k + 1][0]) / 2


def held_out() -> Column:
    """Whether a URL calibrates the limit instead of being counted."""
    return F.pmod(F.xxhash64("url"), F.lit(4)) == 0


def _models(urls: DataFrame) -> dict[str, CharacterModel]:
    """A model for each verdict in (url, verdict)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            verdicts = np.array(batch.column("verdict").to_pylist(), object)
            texts = np.array(batch.column("url").to_pylist(), object)
            for verdict in set(verdicts):
                found = count_slots(texts[verdicts == verdict].tolist())
                yield pa.RecordBatch.from_arrays([pa.array([verdict] * len(found[0]), pa.string()), *map(pa.array, found)],
                                                 ["verdict", "context", "longer", "n"])

    pairs = materialize(urls.mapInArrow(count, "verdict string, context long, longer long, n long")
                        .groupBy("verdict", "context", "longer").agg(F.sum("n").alias("n")))
    models = {}
    for verdict in (ALLOW, BLOCK):
        own = pairs.where(F.col("verdict") == verdict)
        # At most SLOTS rows each, however many URLs there are.
        longer = own.groupBy("longer").agg(F.sum("n").alias("n")).toArrow()
        contexts = own.groupBy("context").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
        if len(longer):
            models[verdict] = CharacterModel.of_sums(longer, contexts)
    return models


def learn(ruled: DataFrame) -> UrlJudge | None:
    """From rows (url, verdict); None without both verdicts."""
    urls = materialize(ruled.where("url IS NOT NULL AND verdict IS NOT NULL").select("url", "verdict").distinct().withColumn("held_out", held_out()))
    models = _models(urls.where("NOT held_out"))
    if len(models) < 2:
        return None
    judge = UrlJudge.of_models(models[ALLOW], models[BLOCK])
    shared = ruled.sparkSession.sparkContext.broadcast(judge)

    def compute():
        return lambda texts: {"step": pa.array([round(shared.value.difference(u) * STEPS) for u in texts], pa.int64())}

    compared = add_struct(urls.where("held_out"), "url", "model", StructType.fromDDL("step long"), compute)
    steps = compared.groupBy("model.step").agg(F.count_if(F.col("verdict") == ALLOW).alias("good"), F.count_if(F.col("verdict") == BLOCK).alias("bad"))
    judge.calibrate([(r["step"] / STEPS, r["good"], r["bad"]) for r in steps.collect()])
    return judge


def judge(pages: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """Rows (page_id, host, path, rule, verdict, score); a rule leaves the model's score null."""
    split = pages.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = split.withColumn("rule", rule_of(F.col("host"), F.col("path"), rules))
    of_rule = F.when(F.col("rule").isin([r for r, verdict in rules.items() if verdict == ALLOW]), ALLOW)
    ruled = ruled.withColumn("verdict", of_rule.when(F.col("rule").isNotNull(), BLOCK))
    ruled = ruled.withColumn("left", F.when(F.col("rule").isNull(), F.coalesce("url", F.lit(""))))
    shared = pages.sparkSession.sparkContext.broadcast(learn(ruled))  # its size is bounded by SLOTS

    def compute():
        model = shared.value

        def of_urls(urls: list) -> dict[str, pa.Array]:
            return {"score": pa.array([None if u is None or model is None else model.difference(u) - model.limit
                                       for u in urls], pa.float64())}
        return of_urls

    scored = add_struct(ruled, "left", "model", StructType.fromDDL("score double"), compute)
    by_model = F.when(F.col("model.score") < 0, BLOCK).otherwise(ALLOW)
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "model.score")


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict on the URL of each of `pages`."""
    return judge(read_table(spark, base_dir, "pages"))
