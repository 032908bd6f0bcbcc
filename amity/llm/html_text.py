"""Main text of web pages, without what the pages of a site repeat.

Markup decides where it can: text inside a page's article stays even if other
pages repeat it, and menus, forms and the like go.  Pages that mark no article,
or only a main part, which may hold notices too, leave blocks undecided.  For these, runs of words are hashed and counted
over all pages of the host; runs that pages with different contents share are
boilerplate, and the rest is the page's text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from amity.llm.tables import load, slices, stored, utf8
from amity.llm.words import BY_SPACE, grams, split_words

BLOCKS_RUN = 6      # words in the shortest run of whole blocks that can be boilerplate
RUN = 20            # words in the shortest run that can be boilerplate wherever it starts
LEAST_PAGES = 3     # different contents that make a run boilerplate

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|noscript|template|textarea|iframe)(?=[\s/>])[^>]*>.*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^"'>]|"[^"]*"|'[^']*')*+)>|<[!?][^>]*>""", re.I | re.S)
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[^\W\d_A-Za-z]+")
#: Page parts that aren't the article, by the words that sites use in class and id.
_PARTS = set("ad ads advert adverts advertisement advertisements advertising banner sponsor sponsored sponsors promo promos "
             "promotion sidebar menu nav navbar navigation breadcrumb breadcrumbs footer cookie cookies consent notice notices popup modal "
             "newsletter subscribe signup login comment comments disqus respond replies related share sharing social widget "
             "widgets complementary contentinfo".split())
_COMMENTS = {"comment", "comments", "replies", "respond"}
_SITE_HEADER = {"header", "masthead"}
#: Words that may stand beside these without changing what the name means.
_NEUTRAL = set("area bar block body box button buttons container global group icons inner item items links list main media "
               "panel post posts articles stories primary secondary section site slot top unit wrap wrapper".split())
#: Tags that hold the text itself: their names say what it is about or how it looks.
_TEXT = {"html", "body", "article", "main", "p", "h1", "h2", "h3", "h4", "h5", "h6"}
_CONTROLS = {"button", "object", "select", "svg"}  # they can stand inside a sentence
_DROPPED = {"nav", "footer", "aside", "form", "dialog", "menu"}
_BLOCKS = set("address article aside blockquote body br caption center dd details div dl dt fieldset figcaption figure footer "
              "form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
_VOID = {"br", "hr", "img", "input", "link", "meta", "source", "wbr", "area", "base", "col", "embed", "track"}
_CONTAINERS = {"main": 1, "article": 2}


def closings(tags: list[re.Match]) -> dict[int, int]:
    """For each tag that is closed, by position, its closing tag."""
    still: dict[str, list[int]] = {}
    out = {}
    for i, m in enumerate(tags):
        name = (m[3] or "").lower()
        if m[2]:
            if still.get(name):
                out[still[name].pop()] = i
        elif name and name not in _VOID and not m[4].endswith("/"):
            still.setdefault(name, []).append(i)
    return out


def blocks(page: str, forms: bool = False) -> list[tuple[int, str]]:
    """Texts of the page's blocks, by place: 2 inside an article, 1 inside ``main``, 0 outside, -1 in dropped parts.

    Forms outside articles are -2, or like any part of the page with ``forms``.
    Parts that are never closed aren't dropped, as nobody knows where they end.
    """
    out: list[tuple[int, str]] = []
    parts: list[str] = []
    open_tags = {"article": 0, "main": 0}
    tags = list(_TAG.finditer(page))
    closed = closings(tags)
    dropped, until, last, i = 0, -1, 0, -1  # the level of a dropped part, and the tag that ends it

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            out.append((dropped or (2 if open_tags["article"] else 1 if open_tags["main"] else 0), text))

    while (i := i + 1) < len(tags):
        m = tags[i]
        if m.start() > last:
            parts.append(page[last:m.start()])
        last = m.end()
        name = (m[3] or "").lower()
        if not name:
            continue
        if name in _CONTROLS and not m[2] and i in closed:
            i = closed[i]
            last = tags[i].end()
            if until <= i and dropped:
                close()
                dropped = 0
            continue
        if name in _BLOCKS or i == until:
            close()
        if i == until:
            dropped = 0
        elif m[2]:
            if not dropped and open_tags.get(name):
                open_tags[name] -= 1
        else:
            inside = any(open_tags.values())
            if dropped and name in _CONTAINERS and not inside and not _named(m[4], _COMMENTS):
                dropped, until = 0, -1  # an article or main part isn't a piece of a menu or form
            if dropped or name in _VOID or m[4].endswith("/"):
                continue
            if name in _CONTAINERS:
                open_tags[name] += 1
            elif i in closed and not (forms and name == "form") and (
                    name in _DROPPED or name not in _TEXT and _named(m[4], _PARTS)
                    or not inside and (name == "header" or name not in _TEXT and _named(m[4], _SITE_HEADER))):
                close()
                dropped, until = -2 if name == "form" and not inside else -1, closed[i]
    parts.append(page[last:])
    close()
    return out


def _named(attributes: str, words: set[str]) -> bool:
    """Whether a whole class, id or role is made of ``words``, as ``ad-box`` is of ``ad``, but ``share-price`` not of ``share``."""
    for value in _NAMES.findall(attributes) if attributes else ():
        for name in value.strip("\"'").split():
            own = {w.lower() for w in _WORD.findall(name)}
            if own & words and own <= words | _PARTS | _NEUTRAL:
                return True
    return False


def parted(page: str) -> tuple[int, str, str]:
    """The level of the page's text, the text, and what else is outside it; blocks are lines.

    An article is the page's text unless ``main`` holds more beside its articles,
    which are teasers then.  A form that holds most of a page is the page itself.
    """
    found = blocks(page)
    size = lambda *levels: sum(len(text) for level, text in found if level in levels)
    if not size(1, 2) and size(-2) > size(0, -1):
        found = blocks(page, forms=True)
    best = 2 if size(2) and size(2) >= size(1) else 1 if size(1) else 0
    return (best if any(level >= 0 for level, _ in found) else -1, "\n".join(text for level, text in found if level >= best),
            "\n".join(text for level, text in found if level < best))


def marked_text(page: str) -> str | None:
    """The text of the page's article, or none if the page doesn't mark one."""
    level, text, rest = parted(page)
    return text if level > 0 or not text and not rest else None


def runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of words that may be boilerplate: text, hash, first word, end, and whether it is one block.

    Words count from the first text on.  Runs of whole blocks are the shortest
    from each block on, and up to each block, that have ``BLOCKS_RUN`` words.
    """
    lines = [x.split(b"\n") for x in texts]
    words = split_words([x for own in lines for x in own], BY_SPACE)
    edges = words.first
    text_edges = edges[np.cumsum([0, *map(len, lines)])]
    one, two = edges[:-1], edges[1:]
    long = two - one >= BLOCKS_RUN  # these are a run by themselves
    ahead = edges[np.minimum(np.searchsorted(edges, one + BLOCKS_RUN), len(edges) - 1)]
    back = edges[np.maximum(np.searchsorted(edges, two - BLOCKS_RUN, "right") - 1, 0)]
    start, end = np.concatenate([one, back[~long]]), np.concatenate([ahead, two[~long]])
    enough = end - start >= BLOCKS_RUN
    start, end, single = start[enough], end[enough], np.concatenate([long, np.zeros(len(start) - len(long), bool)])[enough]
    hashes = np.concatenate([words.span_hash(words.starts[start], words.ends[end - 1]), grams(words.hashes, RUN)])
    anywhere = np.arange(len(hashes) - len(start))
    single = np.concatenate([single, np.zeros(len(anywhere), bool)])
    start, end = np.concatenate([start, anywhere]), np.concatenate([end, anywhere + RUN])
    text = np.searchsorted(text_edges, start, "right") - 1
    inside = end <= text_edges[text + 1]
    return text[inside], hashes.view(np.int64)[inside], start[inside], end[inside], single[inside]


def without(text: str, gone: set[int]) -> str:
    """``text`` without the runs whose hash is in ``gone``."""
    _, hashes, start, end, _ = runs([text.encode()])
    hit = np.isin(hashes, np.fromiter(gone, np.int64, len(gone)))
    lines = [x.split(" ") for x in text.split("\n")]
    edge = np.zeros(sum(map(len, lines)) + 1, np.int64)
    np.add.at(edge, start[hit], 1)
    np.add.at(edge, end[hit], -1)
    covered = iter((np.cumsum(edge) > 0).tolist())
    kept = (" ".join([w for w in line if not next(covered)]) for line in lines)
    return "\n".join(x for x in kept if x)


def _boilerplate(pages: DataFrame) -> DataFrame:
    """``key, gone``: the hashes of the runs that each undecided page shares with others of its host."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in slices(whole, "text"):
                text, hashes, start, end, single = runs(utf8(b["text"]))
                rows = b.select(["key", "host", "open", "content"]).take(pa.array(text))
                yield pa.record_batch({**{c: rows[c] for c in rows.schema.names}, "run": pa.array(hashes),
                                       "words": pa.array(np.where(single, end - start, 0))})

    def shared(found: DataFrame, content: str) -> DataFrame:
        return (found.select("host", "run", content).distinct().groupBy("host", "run").agg(F.count("*").alias("n"))
                .where(F.col("n") >= LEAST_PAGES))

    # Only hosts with undecided pages need counts; there, the surroundings of articles count too.
    outside = F.explode(F.array(F.when(F.col("open"), F.col("text")), "rest"))
    texts = pages.select("key", "host", "open", "content", outside.alias("text"))
    found = stored(texts.where("text != ''").join(pages.where("open").select("host").distinct(), "host", "left_semi")
                   .select("key", "host", "open", "content", "text")
                   .mapInArrow(run, "key long, host string, open boolean, content long, run long, words long"), "page-runs")
    often = stored(shared(found, "content"), "frequent-runs")
    # An article under several addresses is one content, even if a date or a menu differs: an undecided page
    # counts by its main block, the one with the most words for each page that has it.
    main = (found.where("open and words > 0").join(often, ["host", "run"], "left")
            .groupBy("key").agg(F.max(F.struct(F.col("words") / F.coalesce("n", F.lit(1)), "run")).alias("main")))
    named = stored(found.join(often, ["host", "run"], "left_semi").join(main, "key", "left")
                   .select("key", "host", "open", "run", F.coalesce("main.run", "content").alias("main")), "repeated-runs")
    return (named.where("open").join(shared(named, "main"), ["host", "run"], "left_semi")
            .groupBy("key").agg(F.collect_set("run").alias("gone")))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` of each row of ``pages`` (``page_id, url, html``).

    Blocks are joined by newlines, and white space inside a block is one space.
    A null or empty page has an empty text; pages with a null URL share a host;
    repeated rows are all returned; other columns are ignored.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = [parted(x or "") for x in b["html"].to_pylist()]
            yield pa.record_batch({
                "page_id": b["page_id"], "url": b["url"], "key": b["key"], "host": b["host"],
                "open": pa.array([level < _CONTAINERS["article"] and text != "" for level, text, _ in found], pa.bool_()),
                "text": pa.array([text for _, text, _ in found], pa.string()),
                "rest": pa.array([rest for _, _, rest in found], pa.string())})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = [without(text, set(gone)) if gone else text for text, gone in zip(b["text"].to_pylist(), b["gone"].to_pylist())]
            yield pa.record_batch({"page_id": b["page_id"], "url": b["url"], "text": pa.array(texts, pa.string())})

    keyed = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("key"),
                         F.coalesce(F.regexp_extract(F.lower("url"), "^[a-z]+://([^/?#]*)", 1), F.lit("")).alias("host"))
    found = stored(keyed.mapInArrow(
        parse, "page_id long, url string, key long, host string, open boolean, text string, rest string"), "page-parts")
    gone = _boilerplate(found.withColumn("content", F.xxhash64("text")))
    undecided = (found.where("open").select("page_id", "url", "key", "text").join(gone, "key", "left")
                 .select("page_id", "url", "text", "gone").mapInArrow(cut, "page_id long, url string, text string"))
    return found.where("not open").select("page_id", "url", "text").unionByName(undecided)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return extract_text(load(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
