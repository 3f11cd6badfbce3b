"""The cut against trying all labellings, and texts of made-up and given pages."""

import html
import itertools
import random
import re

import pytest

from paysentry.llm import main_text as mt

# made up for the test
STORY = ["A title", "The first paragraph has some words, and more of them follow here.", "Short one.", "The last paragraph, too, is a sentence of usual length."]
PARAGRAPHS = "".join(f"<p>{t}</p>" for t in STORY[1:])


def test_cut_equals_the_best_of_all_labellings():
    draw = random.Random(8)
    for _ in range(300):
        n = draw.randint(1, 8)
        scores = [draw.randint(-9, 9) for _ in range(n)]
        edges = [(a, b, draw.randint(0, 9)) for a in range(n) for b in range(a) if draw.random() < 0.5]

        def cost(label):
            return sum(abs(s) for s, x in zip(scores, label) if (s > 0) != x and s) + sum(w for a, b, w in edges if label[a] != label[b])
        assert cost(mt.minimum_cut(scores, edges)) == min(map(cost, itertools.product([False, True], repeat=n)))


def test_cut_of_many_unclear_blocks_is_the_best_along_a_row():
    draw = random.Random(3)
    scores = [draw.randint(-30, 30) for _ in range(20_000)]
    weights = [draw.randint(10, 40) for _ in scores[1:]]
    label = mt.minimum_cut(scores, [(k, k + 1, w) for k, w in enumerate(weights)])
    found = sum(abs(s) for s, x in zip(scores, label) if (s > 0) != x) + sum(w for w, x, y in zip(weights, label, label[1:]) if x != y)
    other, content = max(scores[0], 0), max(-scores[0], 0)  # the least cost so far with the last block labelled so
    for s, w in zip(scores[1:], weights):
        other, content = min(other, content + w) + max(s, 0), min(content, other + w) + max(-s, 0)
    assert found == min(other, content)


@pytest.mark.parametrize("page", [
    f"<body><nav><a href=/>Home</a></nav><article><h1>{STORY[0]}</h1>{PARAGRAPHS}</article><footer>(c) Some company, all rights are reserved.</footer>",
    f"<header><h2>Site name</h2></header><main><h1>{STORY[0]}</h1>{PARAGRAPHS}<section class='comments'><p>I liked this article very much, thank you.</p></section></main>",
    f"<article><header><h1>{STORY[0]}</h1></header>{PARAGRAPHS}<form><label>Your mail address, please</label><input></form></article><aside>Other news of today, and more.</aside>",
    f"<div class=ad>Buy it now, it is cheap and good.<article><h1>{STORY[0]}<p>{STORY[1]}<p>{STORY[2]}<div id='cookie-notice'>We use cookies. Read more.</div><p>{STORY[3]}</article>",
    f"<article><h1>{STORY[0]}</h1><!-- <p>no</p> --><script>var t='<p>no</p>'</script>{PARAGRAPHS}</article><style>p{{}}",
])
def test_boilerplate_is_left_out(page):
    assert mt.main_text(page).split("\n") == STORY


@pytest.mark.parametrize("page", [
    f"<article class='post comments-open'><h1>{STORY[0]}</h1>{PARAGRAPHS}</article>",
    f"<body class='right-sidebar sidebar'><div><h1>{STORY[0]}</h1>{PARAGRAPHS}</div><div class='sidebar'>Other news of today, and more.</div>",
    f"<div id='content'><h1>{STORY[0]}</h1>{PARAGRAPHS}</div><div class='comments-area'><p>{'I liked this article, very much. ' * 9}</p></div>",
])
def test_only_whole_names_mark_a_container(page):
    found = mt.main_text(page).split("\n")
    assert found[-3:] == STORY[1:] and set(found) <= set(STORY)


@pytest.mark.parametrize("name", """related-posts ad-slot cookie-bar comment-body share-buttons promo-card newsletter-form sidebar-inner left-sidebar
blog-comments top-banner ad_unit sponsored-link social-icons breadcrumb-trail signup-box footer-links user-comments cookie_popup_v2 popup-window""".split())
def test_common_names_of_boilerplate(name):
    other = f"<div class='{name}'><p>This is one ordinary sentence, as they stand there.</p></div>"
    for page in (f"<article><h1>{STORY[0]}</h1>{PARAGRAPHS}{other}</article>", f"<div><h1>{STORY[0]}</h1>{PARAGRAPHS}</div>{other}",
                 f"{other}<main><h1>{STORY[0]}</h1>{PARAGRAPHS}</main>"):
        assert mt.main_text(page).split("\n")[-3:] == STORY[1:] and "ordinary" not in mt.main_text(page)


@pytest.mark.parametrize("name", """comments-open has-sidebar no-sidebar with-comments sidebar-right ads-enabled layout-sidebar header-fixed
share-enabled cookie-accepted related-off page-with-ads""".split())
def test_the_same_words_in_names_of_layout(name):
    for page in (f"<div class='{name}'><h1>{STORY[0]}</h1>{PARAGRAPHS}</div><footer>(c) A company.</footer>",
                 f"<div class='post {name}'><h1>{STORY[0]}</h1>{PARAGRAPHS}</div>", f"<div class='{name}'><div>{PARAGRAPHS}</div></div><p><a href=/>More</a>"):
        assert mt.main_text(page).split("\n")[-3:] == STORY[1:]


def test_an_articles_own_header_stays():
    assert mt.main_text(f"<article><div class='entry-header'><h1>{STORY[0]}</h1></div>{PARAGRAPHS}</article>").split("\n") == STORY


def test_good_text_among_content_outweighs_its_mark():
    long = "This notice tells, in many words, what happened next; it belongs to the story. " * 3
    for text, kept in ((long.strip(), True), ("Subscribe now.", False)):
        page = f"<article>{PARAGRAPHS}<p class='notice'>{text}</p>{PARAGRAPHS}</article>"
        assert (text in mt.main_text(page).split("\n")) == kept


def test_text_without_containers():
    assert mt.main_text(f"<ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul><div>{PARAGRAPHS}</div>").split("\n") == STORY[1:]


def test_odd_pages():
    assert mt.main_text("") == mt.main_text("<") == mt.main_text("<!-- <p>x") == mt.main_text("<script>") == ""
    assert mt.main_text("<article><p>a &lt;b&gt; &amp;amp; &#233;&nbsp;\n\t c<br>d <b>e</b>f</article>") == "a <b> &amp; é c d ef"
    assert mt.main_text('<article><p title="a > b">x < y, "z"</p></article></div></p>') == 'x < y, "z"'
    long = "<article>" + "<p>Some words.</p>" * 20_000 + "<div>" * 3000 + "end"
    assert mt.main_text(long).count("\n") == 20_000


def test_looks_are_learned_from_named_containers(spark):
    # made up for the test: stories in short lines without marks, and long notices
    line, notice = "so the wind went over the hill", "We, the owners, tell you: all of this is ours, and nobody may copy it. " * 2
    named = f"<article>{f'<p>{line}</p>' * 9}</article><footer>{f'<p>{notice}</p>' * 9}</footer>"
    unnamed = f"<div><p>{line}</p><p>{line}</p></div><div><div><p>{notice}</p></div></div>"
    pages = spark.createDataFrame([(k, named, 0) for k in range(60)] + [(None, named, 0), (60, None, 0), (61, "", 0), (61, unnamed, 0)],
                                  "page_id long, html string, words int")
    learned = mt.learn_looks(pages)
    assert mt.main_text(unnamed, learned) == f"{line}\n{line}"
    assert mt.main_text(unnamed).endswith(notice.strip())
    assert mt.main_text(named, learned) == "\n".join([line] * 9)
    assert mt.learn_looks(pages.limit(0)) == {}
    assert mt.extract(pages.limit(0), learned=learned).collect() == []


def test_learned_scores_begin_at_the_fixed_ones():
    for looks in itertools.product((1, 5, 30), (0, 4), (False, True)):
        assert mt.learned_score(looks, 0, 0) == max(mt.LOOKS_LEAST, 2 * looks[0] + 8 * looks[1] - 20)
        assert mt.learned_score(looks, 9999, 0) == mt.LOOKS_MOST and mt.learned_score(looks, 0, 9999) == mt.LOOKS_LEAST


def test_texts_of_pages(spark, sf001):
    pages = {r["page_id"]: r["html"] or "" for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    rows = mt.page_texts(spark, sf001).collect()
    assert len(rows) == len(pages)
    for r in rows:
        article = re.search(r"<article>(.*?)</article>", pages[r["page_id"]], re.S)
        if article:  # in these pages the article is all of its text
            blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>|<br>", "", article[1]))
            assert r["text"].split("\n") == [" ".join(html.unescape(b).split()) for b in blocks if b.strip()]
        assert r["n_chars"] == len(r["text"])
