"""Label the languages of texts, span by span where a text changes its language.

A word is scored under each language by its letter triples, learned from
labelled documents. The word's script narrows the candidates first: a language
takes part only where it uses the script itself. A Viterbi pass over the words'
scores then finds the best sequence of languages, in which each change of
language costs `SWITCH_PENALTY`; so a foreign name stays in its sentence and a
quoted paragraph gets a span of its own.

The language of a text is the one whose spans hold most letters, and its score
their share. Null texts and texts without letters are `und` with score 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from paysentry.llm.batches import add_struct
from paysentry.sources.tables import read_table

# About so many different labelled documents of each language are learned from, or all if it has fewer; they are drawn by a hash.
TRAINING_DOCUMENTS = 4000
SWITCH_PENALTY = 12.0
WORST_WORD = -12.0
SMOOTHING = 0.5
CACHED_WORDS = 1 << 18
WORDS_AT_ONCE = 1 << 21
UNDETERMINED = "und"
FIELDS = "lang_pred string, score double, spans array<struct<lang: string, first_word: int, n_words: int>>"

# First code points of script ranges; a letter belongs to the last range that starts at or before it.
SCRIPTS = [(0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
           (0x0600, "Arabic"), (0x0900, "Indic"), (0x0E00, "Thai"), (0x0E80, "Other"), (0x1100, "Hangul"), (0x1200, "Other"),
           (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Other"), (0x3040, "Kana"), (0x3100, "Other"), (0x3400, "Han"),
           (0xA000, "Other"), (0xAC00, "Hangul"), (0xD7B0, "Other"), (0xF900, "Han"), (0xFB00, "Other"), (0x20000, "Han")]
_STARTS = np.array([start for start, _ in SCRIPTS])
_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """The runs of letters, lower-cased."""
    found = _WORD.findall((text or "").lower())
    if not found or "".join(found).isalpha():
        return found
    # Rare: number signs such as superscripts count as \w, but not as \d.
    return "".join(c if c.isalpha() else " " for c in " ".join(found)).split()


def script_of(word: str) -> str:
    """The script of the first letter."""
    return SCRIPTS[int(np.searchsorted(_STARTS, ord(word[0]), "right")) - 1][1]


def _triples(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + 3] for i in range(len(padded) - 2)]


class WordModel:
    """Log-probabilities of letter triples by language, and the languages of each script."""

    def __init__(self, counts: list[tuple[str, str, int]]):
        """counts: (language, triple or script name, occurrences); script names are longer than triples."""
        self.languages = sorted({lang for lang, _, _ in counts})
        place = {lang: k for k, lang in enumerate(self.languages)}
        triples, scripts = {}, {}
        for lang, what, n in counts:
            of = triples if len(what) <= 3 else scripts
            of.setdefault(what, np.zeros(len(place)))[place[lang]] += n
        totals = sum(triples.values(), np.zeros(len(place))) + SMOOTHING * (len(triples) + 1)
        self.unseen = np.log(SMOOTHING / totals)
        self.triples = {t: np.log((n + SMOOTHING) / totals) for t, n in triples.items()}
        words = sum(scripts.values(), np.zeros(len(place)))
        self.uses = {s: n >= 0.01 * words for s, n in scripts.items()}

    def scores(self, word: str) -> np.ndarray:
        """The log-probability of each language given the word, not below WORST_WORD."""
        found = sum((self.triples.get(t, self.unseen) for t in _triples(word)), np.zeros(len(self.languages)))
        uses = self.uses.get(script_of(word))
        if uses is not None and uses.any():
            found = np.where(uses, found, found.max() + 2 * WORST_WORD)
        found = found - found.max()
        return np.maximum(found - np.log(np.exp(found).sum()), WORST_WORD)


def best_sequences(scores: np.ndarray, of_word: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The best language of every word, for texts that lie one behind the other.

    scores: a row per different word; of_word: each word's row; lengths: words per text.
    All texts advance together, a word at each step, the longest texts first.
    """
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    if not len(of_word):
        return np.zeros(0, np.int16)
    steps = int(lengths[0])
    active = np.searchsorted(-lengths, -np.arange(steps), "left")  # texts with more words than the step's number
    value = np.zeros((len(lengths), scores.shape[1]))
    best_before = np.zeros(len(of_word), np.int16)
    switched = np.zeros((len(of_word), scores.shape[1]), bool)
    for step in range(steps):
        n = active[step]
        at, now = starts[:n] + step, value[:n]
        if step:
            best = now.argmax(1)
            change = now[np.arange(n), best][:, None] - SWITCH_PENALTY
            best_before[at], switched[at] = best, change > now
            np.maximum(now, change, out=now)
        now += scores[of_word[at]]
    path, state = np.zeros(len(of_word), np.int16), value.argmax(1).astype(np.int16)
    for step in reversed(range(steps)):
        n = active[step]
        at, now = starts[:n] + step, state[:n]
        path[at] = now
        if step:
            state[:n] = np.where(switched[at, now], best_before[at], now)
    return path


class Labeller:
    def __init__(self, model: WordModel):
        self.model, self.rows, self.scores, self.letters = model, {}, np.zeros((0, len(model.languages))), np.zeros(0)

    def _number(self, words: list[list[str]]) -> np.ndarray:
        """Each word's row in `scores`, which grows by the words that are new."""
        if len(self.rows) > CACHED_WORDS:
            self.rows, self.scores, self.letters = {}, self.scores[:0], self.letters[:0]
        new = list(set().union(*words).difference(self.rows))
        if new:
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.scores = np.concatenate([self.scores, [self.model.scores(w) for w in new]])
            self.letters = np.concatenate([self.letters, [len(w) for w in new]])
        return np.fromiter((self.rows[w] for ws in words for w in ws), np.int64)

    def _label_some(self, words: list[list[str]]) -> Iterator[dict]:
        rows, lengths = self._number(words), np.array([len(w) for w in words])
        path = best_sequences(self.scores, rows, lengths)
        letters, ends = self.letters[rows], np.cumsum(lengths)
        for start, end in zip(ends - lengths, ends):
            if start == end:
                yield {"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}
                continue
            own = path[start:end]
            share = np.bincount(own, letters[start:end], len(self.model.languages)) / letters[start:end].sum()
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(own)) + 1, [len(own)]]).tolist()
            yield {"lang_pred": self.model.languages[int(share.argmax())], "score": float(share.max()), "spans": [
                {"lang": self.model.languages[own[a]], "first_word": a, "n_words": b - a} for a, b in zip(cuts, cuts[1:])]}

    def label(self, texts: list) -> Iterator[dict]:
        words, size = [], 0
        for text in texts:
            words.append(words_of(text) if self.model.languages else [])
            size += len(words[-1])
            if size > WORDS_AT_ONCE:
                yield from self._label_some(words)
                words, size = [], 0
        yield from self._label_some(words)


def learn(labelled: DataFrame) -> WordModel:
    """From rows with text and lang; rows without either teach nothing."""
    labelled = labelled.where("text is not null and lang is not null").select("text", "lang", F.xxhash64("text").alias("draw"))
    shares = labelled.select("lang", "draw").distinct().groupBy("lang").agg((TRAINING_DOCUMENTS / F.count("*")).alias("share"))
    # One row for each language; the documents' side must not be dealt out by language.
    chosen = labelled.join(F.broadcast(shares), "lang").where(F.col("draw") / 2.0**64 + 0.5 <= F.col("share")).select("text", "lang").distinct()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                words.setdefault(lang, Counter()).update(words_of(text))
        found: dict[str, Counter] = {lang: Counter() for lang in words}
        for lang, seen in found.items():
            for word, n in words[lang].items():
                seen[f"script {script_of(word)}"] += n
                for triple in _triples(word):
                    seen[triple] += n
        rows = [(lang, what, n) for lang, seen in found.items() for what, n in seen.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                                         ["lang", "what", "n"])

    counts = chosen.mapInArrow(count, "lang string, what string, n long").groupBy("lang", "what").agg(F.sum("n").alias("n"))
    return WordModel([tuple(r) for r in counts.collect()])


def identify(docs: DataFrame, model: WordModel, text: str = "text", into: str = "language") -> DataFrame:
    """Add the struct `into` with lang_pred, score and spans (counted in words of letters)."""
    fields = StructType.fromDDL(FIELDS)
    span = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size follows the languages' letter triples, not the corpus

    def compute():
        labeller = Labeller(shared.value)

        def of_texts(texts: list) -> dict[str, pa.Array]:
            found = list(labeller.label(texts))
            return {"lang_pred": pa.array([r["lang_pred"] for r in found], pa.string()),
                    "score": pa.array([r["score"] for r in found], pa.float64()),
                    "spans": pa.array([r["spans"] for r in found], span)}
        return of_texts

    return add_struct(docs, text, into, fields, compute)


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, from which nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each of `documents`, learned from three quarters of them."""
    docs = read_table(spark, base_dir, "documents")
    model = learn(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*")


def keep_known_languages(docs: DataFrame, training: DataFrame, least_share: float = 0.5) -> DataFrame:
    """The documents of which one learned language holds at least `least_share`, with their own columns."""
    found = identify(docs, learn(training), into="_language")
    return found.where((F.col("_language.lang_pred") != UNDETERMINED) & (F.col("_language.score") >= least_share)).drop("_language")
