"""Hosts, paths and rules against plain Python; the model on URLs it has not seen."""

import random

from paysentry.llm import url_filter as uf


def plain(url, rules=uf.RULES):
    """(host, path, rule)"""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        cut = min([rest.index(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
    fits = [r for r in rules if (host == r.split("/", 1)[0] or host.endswith("." + r.split("/", 1)[0]))
            and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_rules_on_odd_urls(spark):
    urls = [None, "", "no scheme", "http://", "http://COM/", "http://com", "http://a.com/x?y=/en/", "https://example.com/en/1",
            "https://WWW.Example.com/en/1#a", "https://www.example.com/EN/1", "http://x.net/es/", "http://net/fr/a?b", "http://xnet/es/",
            "http://a.b/c://d.com/", "http://É.com/ü\nz?q", "http://a.com?x/y", "://host.com/", "http://user@example.com/en/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as score", "1 as model")
    rows = {r["page_id"]: r for r in uf.judge(pages).collect()}
    for k, url in enumerate(urls):
        assert (rows[k]["host"], rows[k]["path"], rows[k]["rule"]) == plain(url), url
        assert rows[k]["verdict"] == uf.RULES.get(rows[k]["rule"], rows[k]["verdict"])
        assert (rows[k]["score"] is None) == (rows[k]["rule"] is not None)
    assert uf.judge(pages.limit(0)).count() == 0
    assert {r["verdict"] for r in uf.judge(pages, {}).collect()} == {"allow"}


def test_model_separates_unseen_urls():
    draw = random.Random(2)
    good = [f"https://news.example.org/{draw.choice(['world', 'science', 'local'])}/{draw.randint(0, 9999)}" for _ in range(400)]
    bad = [f"http://{draw.choice(['cheap', 'free', 'win'])}-{draw.choice(['pills', 'cash'])}{draw.randint(0, 99)}.example.org/buy?id={draw.randint(0, 9999)}"
           for _ in range(400)]
    judge = uf.UrlJudge(good[:300], bad[:300])
    assert all(judge.difference(u) > judge.limit for u in good[300:])
    assert all(judge.difference(u) < judge.limit for u in bad[300:])


def test_repeated_urls_are_learned_once(spark):
    rows = spark.range(60_000).selectExpr("concat('http://a.org/', id % 24000) as url", "if(id % 2 = 0, 'allow', 'block') as verdict")
    judge = uf.learn(rows)
    for verdict, model in (("allow", judge.allowed), ("block", judge.blocked)):
        different = rows.where((rows.verdict == verdict) & ~uf.held_out()).distinct()
        urls = [r["url"] for r in different.collect()]
        plain = uf.CharacterModel(*uf.count_slots(urls))
        assert len(urls) == len(set(urls)) > 8000  # all of them, each once
        assert (model.seen == plain.seen).all() and (model.totals == plain.totals).all() and (model.kinds == plain.kinds).all()


def test_every_page_is_judged(spark, sf001):
    urls = dict(spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url").collect())
    rows = uf.page_verdicts(spark, sf001).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in rows} == {k: plain(u) for k, u in urls.items()}
    assert {r["verdict"] for r in rows if r["rule"] is None} <= {"allow", "block"}
