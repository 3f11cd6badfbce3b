"""Document counts against plain Python, and the verdicts of the learned rules."""

import re

from paysentry.llm import quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")

ODD_TEXTS = [None, "", "   \n\t", "one", "a b c d e", "a a a a a a", "x y z w v x y z w v", "é ñ | $$$ !!\n\nsame\nsame \nsame",
             "a b c d e f\r\na b c d e f\r\n", "word " * 3000, "w" * 200_000, "p q r s t u p q r s t v p q r s t"]


def plain_counts(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)"""
    text = text or ""
    words = WORD.findall(text)
    seen, covered = {}, set()
    for i in range(len(words) - 4):
        seen.setdefault(tuple(words[i:i + 5]), []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            covered.update(i + k for i in starts for k in range(5))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def counts_of(df):
    return {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in df.collect()}


def test_counts_of_odd_texts(spark):
    docs = spark.createDataFrame(list(enumerate(ODD_TEXTS)), "doc_id long, text string")
    assert counts_of(quality_rules.text_counts(docs)) == {i: plain_counts(t) for i, t in enumerate(ODD_TEXTS)}


def test_verdicts_on_labelled_documents(spark, sf001):
    result = quality_rules.document_quality(spark, sf001)
    texts = dict(spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect())
    assert counts_of(result) == {i: plain_counts(t) for i, t in texts.items()}
    rows = {r["doc_id"]: r for r in result.collect()}
    for row in rows.values():
        assert row["base_failed"] == (row["n_words"] < 10 or 100 * row["n_repeat_words"] > 20 * row["n_words"])
        assert not (row["base_failed"] and row["kept"])
    labels = [(r["quality"], rows[r["doc_id"]]) for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()]
    good = [row["kept"] for quality, row in labels if quality == 1 and not row["base_failed"]]
    bad = [row["kept"] for quality, row in labels if quality == 0 and not row["base_failed"]]
    assert sum(good) >= 0.97 * len(good)
    assert sum(bad) <= 0.3 * len(bad)


def test_rules_need_both_kinds_of_labels(spark):
    docs = spark.createDataFrame([(i, f"these are just some quite ordinary words in document number {i} ok") for i in range(9)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (1, None, None), (77, 0, 0)], "doc_id long, quality int, toxic int")
    kept = quality_rules.keep_good_documents(docs.selectExpr("*", "1 as n_words", "'x' as kept"), labels)
    assert kept.columns == ["doc_id", "text", "n_words", "kept"]
    assert kept.count() == 9
    assert quality_rules.keep_good_documents(docs.limit(0), labels).count() == 0


def test_texts_stay_where_they_are_with_many_labels(spark, monkeypatch):
    plans, write = [], quality_rules.materialize

    def watched(table):
        plans.append(spark._jvm.PythonSQLUtils.explainString(table._jdf.queryExecution(), "formatted"))
        return write(table)

    monkeypatch.setattr(quality_rules, "materialize", watched)
    docs = spark.createDataFrame([(i, f"these are just some quite ordinary words in document number {i} ok") for i in range(9)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(9)], "doc_id long, quality int, toxic int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with more labels than fit into a broadcast
    try:
        watched(quality_rules.keep_good_documents(docs, labels))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [columns for plan in plans for columns in re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)]
    assert moved and not any("text#" in columns or "_row#" in columns for columns in moved)
