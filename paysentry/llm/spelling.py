"""Group the spelling variants of a corpus's words: each word points to a much more frequent one that is one edit away.

The vocabulary is counted in Spark. Two words one edit apart share their first
or their last half, so words meet in groups of equal halves and never all in one
task. A group is a stretch of the sorted vocabulary, and all its words are
searched in it at once by dynamic programming: of each edit matrix only the band
around its diagonal is kept, words with a common prefix share the rows of that
prefix, and a stretch whose prefix is already more than one edit away from the
searched word is skipped as a whole. For last halves, words are read backwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paysentry.session import materialize
from paysentry.sources.tables import read_table

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST = 5     # code points
RAREST = 3       # occurrences
DOMINANCE = 2    # how many times more frequent a word's form is
TYPO_EVERY = 97  # one in so many words of the corpus loses a letter
AT_ONCE = 20_000  # words that are searched together


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, all else as it is."""
    capitals = "".join(map(chr, range(65, 91)))
    others_change = text.rlike("[^\\x00-\\x7Fß-ÿ]")  # such letters may have a lower case too
    return F.when(others_change, F.translate(text, capitals, capitals.lower())).otherwise(F.lower(text))


def with_typos(doc_id: Column, run: Column) -> Column:
    """The run, or for one in `TYPO_EVERY` pairs of document and run, the run without one letter."""
    draw = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    cut = F.pmod(draw, F.char_length(run)).cast("int")
    return F.when(draw % TYPO_EVERY == 0, F.concat(F.substr(run, F.lit(1), cut), F.substr(run, cut + 2))).otherwise(run)


def vocabulary(words: DataFrame) -> DataFrame:
    """Rows (word, n) of the words that are long and frequent enough, from a row `word` for each occurrence."""
    return (words.where(F.char_length("word") >= SHORTEST).groupBy("word").agg(F.count("*").alias("n"))
            .where(F.col("n") >= RAREST))


def _halves(vocab: DataFrame) -> DataFrame:
    """Rows (spelt, n, backwards, half): every word in each group that may hold a near one.

    Words of 2 * half to 2 * half + 2 letters meet by their first `half` letters.
    """
    spelt = vocab.select("n", F.explode(F.array(F.struct(F.col("word").alias("spelt"), F.lit(False).alias("backwards")),
                                                F.struct(F.reverse("word").alias("spelt"), F.lit(True).alias("backwards")))).alias("w")).select("w.*", "n")
    length = F.char_length("spelt")
    return spelt.withColumn("half", F.explode(F.array_distinct(F.array((length / 2).cast("int"), ((length - 1) / 2).cast("int")))))


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] numbers), then the same for the next start."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def near_pairs(words: list[str], group: np.ndarray, half: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs of words of a group that are one edit apart, as two arrays of places.

    words are distinct and sorted within a group, whose words share their first `half` letters.
    """
    sizes = np.array([len(w) for w in words])
    letters = np.full((len(words), int(sizes.max()) + 3), -1, np.int64)
    letters[np.repeat(np.arange(len(words)), sizes), _runs(np.zeros(len(words), np.int64), sizes)] = np.frombuffer(
        "".join(words).encode("utf-32-le"), np.uint32)
    differs = letters[1:] != letters[:-1]
    common = np.append(-1, np.where(group[1:] == group[:-1], differs.argmax(axis=1), -1))
    first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    last = np.append(first[1:], len(words))
    own = np.cumsum(np.append(True, group[1:] != group[:-1])) - 1
    # A search: the word, a stretch low..high of the list with a common prefix, and three cells of the prefix's matrix row.
    word, low, high = np.arange(len(words)), first[own], last[own]
    cells = np.tile(np.array([[1, 0, 1]], np.int64), (len(words), 1))
    depth_of = half.copy()
    found_a, found_b = [], []
    for depth in range(int(half.min()), letters.shape[1]):
        here = depth_of <= depth
        if not here.any():
            continue
        # A listed word that ends with the prefix comes first in its stretch.
        q, w = word[here], low[here]
        place = sizes[q] - depth + 1
        ends = (sizes[w] == depth) & (place >= 0) & (place <= 2)
        hit = ends & (cells[here][np.arange(len(q)), np.clip(place, 0, 2)] == 1)
        found_a.append(q[hit])
        found_b.append(w[hit])
        # Longer prefixes: a new stretch begins wherever a word shares no more than `depth` letters with the one before it.
        begins = np.flatnonzero((common <= depth) & (sizes > depth))
        from_, to = np.searchsorted(begins, low[here]), np.searchsorted(begins, high[here])
        parts = to - from_
        source, part = np.repeat(np.flatnonzero(here), parts), _runs(from_, parts)
        new_low = begins[part]
        follows = np.append(begins, len(words))[part + 1]
        new_high = np.minimum(follows, high[source])
        q, before, letter = word[source], cells[source], letters[new_low, depth]
        row = np.empty_like(before)
        row[:, 0] = np.minimum(before[:, 0] + (letters[q, depth - 1] != letter), before[:, 1] + 1)
        row[:, 1] = np.minimum(np.minimum(before[:, 1] + (letters[q, depth] != letter), before[:, 2] + 1), row[:, 0] + 1)
        row[:, 2] = np.minimum(before[:, 2] + (letters[q, depth + 1] != letter), row[:, 1] + 1)
        close = row.min(axis=1) <= 1
        later = ~here
        word, low, high, cells, depth_of = (np.concatenate([old[later], new[close]]) for old, new in (
            (word, q), (low, new_low), (high, new_high), (cells, row), (depth_of, np.full(len(q), depth + 1))))
        if not len(word):
            break
    return np.concatenate(found_a), np.concatenate(found_b)


def _search(groups: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by group and word: (word, n, n_near, form, form_n), counting each near word in one group only."""
    def search(part: pa.Table) -> pa.RecordBatch:
        words, n = part["spelt"].to_pylist(), part["n"].to_numpy()
        backwards, half, group = part["backwards"].to_numpy(), part["half"].to_numpy().astype(np.int64), part["group"].to_numpy()
        a, b = near_pairs(words, group, half)
        sizes = np.array([len(w) for w in words])
        text = np.array([w[::-1] if back else w for w, back in zip(words, backwards)], object)
        begins = np.unique([w[:h] for w, h in zip(text, half)], return_inverse=True)[1]
        rank = np.argsort(np.argsort(text))
        # Pairs of two longest words belong to the next half; backwards, pairs that share their first half too were found forwards.
        keep = (np.minimum(sizes[a], sizes[b]) <= 2 * half[a] + 1) & ~(backwards[a] & (begins[a] == begins[b]))
        a, b = a[keep], b[keep]
        n_near = np.bincount(a, minlength=len(words))
        order = np.lexsort((rank[b], -n[b], a))
        with_near, best = np.unique(a[order], return_index=True)
        form = np.full(len(words), -1)
        form[with_near] = b[order][best]
        return pa.RecordBatch.from_arrays([
            pa.array(text, pa.string()), pa.array(n), pa.array(n_near, pa.int64()),
            pa.array(text[form], pa.string(), mask=form < 0), pa.array(n[form], mask=form < 0)], ["word", "n", "n_near", "form", "form_n"])

    waiting, number, previous = [], 0, None
    held = 0
    for batch in groups:
        if not len(batch):
            continue
        halves, back, words = batch["half"].to_pylist(), batch["backwards"].to_pylist(), batch["spelt"].to_pylist()
        ids, cuts = [], []
        for k, key in enumerate((b, h, w[:h]) for b, h, w in zip(back, halves, words)):
            if key != previous:
                number, previous = number + 1, key
                cuts.append(k)
            ids.append(number)
        table = pa.Table.from_batches([batch]).append_column("group", pa.array(ids, pa.int64()))
        start = 0
        for cut in cuts:
            if held + cut - start >= AT_ONCE:
                waiting.append(table.slice(start, cut - start))
                yield search(pa.concat_tables(waiting))
                waiting, held, start = [], 0, cut
        waiting.append(table.slice(start))
        held += len(table) - start
    if held:
        yield search(pa.concat_tables(waiting))


def near_words(vocab: DataFrame) -> DataFrame:
    """Rows (word, n, n_near, form, form_n) for every word: how many are one edit away, and the most frequent of them.

    Ties go to the smallest word in code-point order.
    """
    halves = _halves(vocab)
    dealt = halves.repartition("backwards", "half", F.substr("spelt", F.lit(1), F.col("half")))
    parts = dealt.sortWithinPartitions("backwards", "half", "spelt").mapInArrow(
        _search, "word string, n long, n_near long, form string, form_n long")
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form")))
    return (parts.groupBy("word").agg(F.first("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))


def with_roots(forms: DataFrame) -> DataFrame:
    """Add `root`: the word at the end of the chain of forms, or the word itself.

    Each turn doubles the length of the chains followed. A form is at least
    `DOMINANCE` times as frequent as its word, so chains are short and have no rings.
    """
    steps = materialize(forms.where("form is not null").select("word", F.col("form").alias("root")))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if steps.join(further, "root", "left_semi").isEmpty():
            return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))
        steps = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))


def variants(vocab: DataFrame) -> DataFrame:
    """Rows (word, form, root, n, n_near, form_n) for a vocabulary (word, n) of distinct words of two letters or more.

    A word's form is the most frequent word one edit away, if that is at least
    `DOMINANCE` times as frequent; else form and form_n are null.
    """
    near = near_words(vocab)
    is_form = F.col("form_n") >= DOMINANCE * F.col("n")
    forms = materialize(near.select("word", "n", "n_near", F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")))
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")


def document_words(docs: DataFrame) -> DataFrame:
    """A row `word` for each run of letters in docs (doc_id, text) that may be long enough; null texts have none.

    Some words lose a letter: the slips whose grouping shows how well variants are found.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), F.lit(f"[{LETTERS}]{{{SHORTEST},}}"), F.lit(0))).alias("run"))
    return runs.select(with_typos(F.col("doc_id"), F.col("run")).alias("word"))


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The spelling variants among the words of `documents`."""
    return variants(materialize(vocabulary(document_words(read_table(spark, base_dir, "documents")))))
