"""Extract the main text of web pages by a minimum cut.

A page is read as a row of text blocks. Each block gets a score for how much it
looks like content. The innermost container that says what it is for (an article,
a menu, an advert, comments ...) counts most. A class, id or role that is made up of
such words says so. One that merely begins or ends with such a word (`ad-slot`,
`related-posts`, but also `comments-open`) says so only if the container has no
heading or article in it and less than half of the page's text; else it describes
the layout. On `html` and `body` it always does.

Then comes a classifier's verdict on the text itself, by its length, its sentence
marks and whether it is mostly links. It learns from the blocks of a sample of
pages whose containers do say what they are for, and so judges those on pages made
of unnamed containers. Where few such blocks are known, fixed odds decide.

The scores are the terminal capacities of a flow network: what it costs to label a
block against its looks. Edges between neighbouring blocks and between blocks under
the same parent cost something too when their labels differ. The minimum cut is the
cheapest labelling, so a short paragraph follows the text around it and a lone long
notice does not. Good text among content is kept even if its own container is
marked as something else.

Blocks are separated by block-level tags; `<br>` is white space. A null or empty
page has no text. Broken markup is read as browsers roughly do: unclosed
paragraphs end with the next block, stray end tags are ignored, and an unclosed
comment or script reaches to the end.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from paysentry.llm.batches import add_struct
from paysentry.sources.tables import read_table

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|title|textarea|template|noscript|iframe|svg|select)\b[^>]*+>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"|</?[a-z!?][^>]*+(?:>|\Z)", re.S | re.I)
MARKED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
BLOCK_TAGS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th thead tr ul""".split())
CONTENT_TAGS = frozenset(["article", "main"])
OTHER_TAGS = frozenset(["nav", "footer", "aside", "form", "button", "dialog", "menu", "fieldset", "head"])
PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre li dt dd".split())  # their text belongs to the container around them
# Names in class, id or role that mark a container as something else than the article. A name may join several listed words.
OTHER_MARKS = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar
comment comments disqus reply replies cookie cookies consent gdpr notice notices notification alert newsletter subscribe subscription
signup login share sharing social related recommended breadcrumb breadcrumbs pagination pager menu nav navbar navigation footer
header masthead topbar toolbar widget popup modal overlay copyright legal disclaimer""".split())
CONTENT_MARKS = frozenset("article main content post entry story articlebody".split())
PLACE_WORDS = frozenset("site page list area section box block container wrapper".split())  # add nothing to a name's meaning
NAME_PARTS = re.compile("[-_]+")

DEEPEST = 20  # doubtful containers within each other that are told apart
IN_CONTENT, IN_OTHER, IN_LINKS = 40, -60, -40
SAME_PARENT, NEXT_BLOCK = 12, 6
MOST_WORDS, MOST_MARKS = 30, 4        # longer texts look alike to the classifier
LOOKS_LEAST, LOOKS_MOST = -18, 72     # less than what a container says, so that neither decides alone
LOOKS_SCALE = 20                      # score for each unit of log-odds
KNOWN_BLOCKS = 50                     # blocks that weigh as much as the fixed odds
SAMPLE_PAGES = 2000                   # pages to learn from

Looks = tuple[int, int, bool]  # words, sentence marks, mostly links


@dataclass(slots=True)
class Block:
    text: str
    parent: int
    purpose: int
    linked: float
    within: tuple[int, ...]  # containers whose names begin or end with a word for something else

    def looks(self) -> Looks:
        marks = sum(map(self.text.count, ".,;:!?"))
        return min(self.text.count(" ") + 1, MOST_WORDS), min(marks, MOST_MARKS), self.linked > 0.5

    def score(self, learned: dict[Looks, int]) -> int:
        """Above 0: looks like content."""
        looks = self.looks()
        shape = learned.get(looks, _usual_score(looks))
        return self.purpose + (IN_LINKS if looks[2] else 0) + (shape if not self.purpose else shape // 2)


def _usual_score(looks: Looks) -> int:
    """The score of a text's looks before anything is learned."""
    return 2 * looks[0] + 8 * looks[1] - 20


def learned_score(looks: Looks, content: int, other: int) -> int:
    """The score of a text's looks after so many blocks of content and of something else had them."""
    usual = KNOWN_BLOCKS / (1 + math.exp(-_usual_score(looks) / LOOKS_SCALE))
    odds = (content + usual) / (other + KNOWN_BLOCKS - usual)
    return max(LOOKS_LEAST, min(LOOKS_MOST, round(LOOKS_SCALE * math.log(odds))))


def _purpose(name: str, attributes: str, within: int) -> tuple[int, bool]:
    """What a container says about its text: content, something else, or what the one around it says.

    And whether one of its names may mean something else.
    """
    if name in ("html", "body"):
        return within, False
    marks, doubtful = set(), False
    for value in MARKED.findall(attributes or ""):
        for words in map(NAME_PARTS.split, value.strip("\"'").lower().split()):
            if all(word in OTHER_MARKS or word in CONTENT_MARKS or word in PLACE_WORDS for word in words):
                if not (words[-1] == "header" and CONTENT_MARKS.intersection(words)):  # an article's own header
                    marks.update(words)
            else:
                doubtful |= words[0] in OTHER_MARKS or words[-1] in OTHER_MARKS
    if name in OTHER_TAGS or marks & OTHER_MARKS or (name == "header" and within <= 0):
        return IN_OTHER, False
    return (IN_CONTENT, False) if name in CONTENT_TAGS or marks & CONTENT_MARKS else (within, doubtful)


def blocks_of(page: str) -> list[Block]:
    """The page's blocks of text in order."""
    found: list[Block] = []
    open_tags: list[tuple[str, int, int, tuple[int, ...]]] = [("", 0, 0, ())]  # name, number of the container, purpose, doubtful containers
    layout: set[int] = set()  # doubtful containers with an article or a heading in them
    lengths: Counter[int] = Counter()
    parts: list[str] = []
    number, in_link, linked, at = 0, False, 0, 0

    def finish() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            _, parent, purpose, within = open_tags[-1]
            found.append(Block(text, parent, purpose, linked / len(text), within))
            for container in (0, *within):
                lengths[container] += len(text)
        parts.clear()
        linked = 0

    for tag in TAG.finditer(page):
        if tag.start() > at:
            parts.append(page[at:tag.start()])
            linked += in_link * (tag.start() - at)
        at = tag.end()
        name = (tag["name"] or "").lower()
        if name == "a":
            in_link = not tag["end"]
        elif name == "br":
            parts.append(" ")
        elif name in BLOCK_TAGS:
            finish()
            if open_tags[-1][0] == "p":  # a block ends an open paragraph
                open_tags.pop()
            if not tag["end"]:
                number += 1
                if name != "hr":
                    _, parent, purpose, within = open_tags[-1]
                    purpose, doubtful = _purpose(name, tag["attributes"], purpose)
                    if name == "h1" or name in CONTENT_TAGS:
                        layout.update(within)
                    if doubtful and len(within) < DEEPEST:
                        within = (*within, number)
                    open_tags.append((name, parent if name in PARAGRAPH_TAGS else number, purpose, within))
            elif any(name == other[0] for other in open_tags):
                while open_tags.pop()[0] != name:
                    pass
    parts.append(page[at:])
    finish()
    for block in found:
        if any(container not in layout and 2 * lengths[container] < lengths[0] for container in block.within):
            block.purpose = IN_OTHER
    return found


def minimum_cut(scores: list[int], edges: list[tuple[int, int, int]]) -> list[bool]:
    """The labelling with the least cost: |score| for each node labelled against its sign, and an edge's weight where labels differ."""
    near: list[dict[int, int]] = [{} for _ in scores]
    for a, b, weight in edges:
        near[a][b] = near[b][a] = near[a].get(b, 0) + weight
    scores, label = list(scores), [None] * len(scores)
    # A score that outweighs all its edges settles its node; the edges then add to the neighbours' scores.
    settled = deque(range(len(scores)))
    while settled:
        a = settled.popleft()
        if label[a] is None and abs(scores[a]) >= sum(near[a].values()):
            label[a] = scores[a] > 0
            for b, weight in near[a].items():
                scores[b] += weight if label[a] else -weight
                del near[b][a]
                settled.append(b)
    # The rest by a maximum flow from nodes with capacity left from the source to ones with some left to the sink.
    # Each turn sends all that fits along paths on which the distance from the source grows with every step.
    rest = [a for a, known in enumerate(label) if known is None]
    while True:
        sources = [a for a in rest if scores[a] > 0]
        far, queue, reached = dict.fromkeys(sources, 0), deque(sources), False
        while queue:
            a = queue.popleft()
            reached |= scores[a] < 0
            for b, capacity in near[a].items():
                if capacity > 0 and b not in far:
                    far[b] = far[a] + 1
                    queue.append(b)
        if not reached:
            break
        onward = {a: [b for b in near[a] if far.get(b) == far[a] + 1] for a in far}
        for source in sources:
            path = [source]
            while path and scores[source] > 0:
                a = path[-1]
                if scores[a] < 0:
                    steps = list(zip(path, path[1:]))
                    flow = min(scores[source], -scores[a], *(near[x][y] for x, y in steps))
                    scores[source] -= flow
                    scores[a] += flow
                    for x, y in steps:
                        near[x][y] -= flow
                        near[y][x] += flow
                    path = [source]
                    continue
                while onward[a] and near[a][onward[a][-1]] <= 0:
                    onward[a].pop()
                if onward[a]:
                    path.append(onward[a][-1])
                else:  # a dead end
                    path.pop()
                    if path:
                        onward[path[-1]].pop()
    for a in rest:
        label[a] = a in far
    return label


def main_text(page: str, learned: dict[Looks, int] | None = None) -> str:
    """The page's main text; `learned` comes from `learn_looks`."""
    blocks = blocks_of(page)
    edges, last_under = [], {}
    for k, block in enumerate(blocks):
        sibling = last_under.get(block.parent)
        if k:
            edges.append((k - 1, k, NEXT_BLOCK))
        if sibling is not None:
            edges.append((sibling, k, SAME_PARENT))
        last_under[block.parent] = k
    is_content = minimum_cut([b.score(learned or {}) for b in blocks], edges)
    return "\n".join(b.text for b, kept in zip(blocks, is_content) if kept)


def learn_looks(pages: DataFrame, key: str = "page_id", page: str = "html", sample: int = SAMPLE_PAGES) -> dict[Looks, int]:
    """Scores of texts' looks, from blocks whose containers say what they are for.

    They come from the pages of up to `sample` different keys, drawn by hash. Only
    counts leave the tasks, a few for each of the few hundred looks.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter((*block.looks(), block.purpose > 0) for batch in batches for text in batch.column("page").to_pylist()
                       for block in blocks_of(text) if block.purpose)
        yield pa.RecordBatch.from_pylist(
            [{"words": words, "marks": marks, "linked": linked, "content": n * is_content, "other": n * (not is_content)}
             for (words, marks, linked, is_content), n in seen.items()],
            pa.schema([("words", pa.int32()), ("marks", pa.int32()), ("linked", pa.bool_()), ("content", pa.int64()), ("other", pa.int64())]))

    pages = pages.select(F.col(key).alias("key"), F.col(page).alias("page")).where("key is not null and page is not null")
    drawn = pages.select("key").distinct().orderBy(F.xxhash64("key"), "key").limit(sample)
    counts = (pages.join(F.broadcast(drawn), "key", "left_semi").select("page")
              .mapInArrow(count, "words int, marks int, linked boolean, content long, other long")
              .groupBy("words", "marks", "linked").agg(F.sum("content").alias("content"), F.sum("other").alias("other")))
    return {looks: learned_score(looks, r["content"], r["other"])
            for r in counts.collect() for looks in [(r["words"], r["marks"], r["linked"])]}


def extract(pages: DataFrame, page: str = "html", into: str = "main", learned: dict[Looks, int] | None = None) -> DataFrame:
    """Add the struct `into` with `text`, the page's main text."""
    def compute():
        return lambda pages: {"text": pa.array([main_text(p or "", learned) for p in pages], pa.string())}

    return add_struct(pages, page, into, StructType.fromDDL("text string"), compute)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of each of `pages`."""
    pages = read_table(spark, base_dir, "pages").select("page_id", "url", "html")
    return extract(pages, learned=learn_looks(pages)).select(
        "page_id", "url", "main.text", F.length("main.text").cast("long").alias("n_chars"))
