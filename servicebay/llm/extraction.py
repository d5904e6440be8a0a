"""Main text of web pages, found where most pages of their host keep it.

Every page scores its containers by the prose below them and votes for the path
of the best one, written as tags and classes without numbers. Votes are counted
per host; then each page is read again and the text is taken from the host's
winning path. A page that lacks the path uses its own best container. Where titles,
leads or further parts stand beside that container, the article around them is taken.

Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and
reader comments are left out wherever they stand; a header goes with all it holds, also
one inside an article. Forms around a page's elements, and elements whose names only mention furniture
(``content-sidebar-wrap``, ``has-sidebar``), stay if most of the page's text and prose lies in them.

Defined results: a null or empty page, or one without text, gives an empty text;
pages without a host share one vote; repeated rows are read alike; an empty table
gives an empty table.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from servicebay.llm.tables import read_corpus

# Elements without content of their own.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that never hold main text.
FURNITURE = frozenset("aside button canvas footer head header iframe menu nav noscript object select svg "
                      "template textarea dialog".split())
# Elements inside a line of text; any other tag begins a new block.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
# Elements that the next one of their kind closes.
SELF_CLOSING = {"p": ("p",), "li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
                "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
BLOCKS_IN_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main "
                        "nav ol p pre section table ul".split())
# Elements that hold text rather than other blocks of an article.
PROSE = frozenset("blockquote dd dl dt h1 h2 h3 h4 h5 h6 li ol p pre table tbody td th thead tr ul".split())
# Words in classes, ids and roles that mark furniture.
FURNITURE_NAMES = frozenset("ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments consent "
                            "contentinfo cookie cookies copyright disqus footer masthead menu modal nav navbar navigation "
                            "newsletter notice pagination popup promo promoted related replies respond share sharing "
                            "sidebar social sponsor sponsored subscribe toolbar widget".split())

# Of these, the ones that mark text by or for readers, however the rest of the name reads.
READERS_NAMES = frozenset("comment comments disqus related replies respond".split())
# Words by which a name describes its element or what it lacks instead of naming it.
DESCRIBING = frozenset("category closed format has no open tag with without".split())
# Elements of whole pages: a form around one of these wraps a page.
OF_PAGES = frozenset("article footer h1 header main nav".split())
# Parts among which the pages of one host are dealt.
PARTS = 32

TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(script|style)\b.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*(?:\"|$)|'[^']*(?:'|$))*)(?:>|$)|<[!?/][^>]*(?:>|$)",
                   re.DOTALL | re.IGNORECASE)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
NAME = re.compile(r"[a-z]+")


@lru_cache(1 << 14)
def furniture_in(names: str) -> tuple[bool, bool]:
    """Whether classes, ids or roles name furniture, and whether they at least mention it."""
    named = mentioned = False
    for name in names.split():
        words = NAME.findall(name)
        if not FURNITURE_NAMES.isdisjoint(words):
            mentioned = True
            named |= DESCRIBING.isdisjoint(words) and (FURNITURE_NAMES.issuperset(words) or not READERS_NAMES.isdisjoint(words))
    return named, mentioned


@lru_cache(1 << 14)
def path_step(tag: str, classes: str) -> str:
    return f"{tag}.{'.'.join(sorted(re.sub('[0-9]+', '', classes).split()))}"


def blocks(html: str) -> list[tuple[tuple[str, ...], str, int]]:
    """(path, text, characters in links) of each block of text outside the furniture, in page order.

    The path holds the open block elements as ``tag.class``, digits removed.
    """
    # tag, path step, whether it lies in furniture, the elements around it that may be furniture
    stack: list[tuple[str, str, bool, tuple[int, ...]]] = []
    found: list[tuple[tuple[str, ...], str, int]] = []
    around: list[tuple[int, ...]] = []
    mere_forms: set[int] = set()
    parts: list[str] = []
    at = links = in_link = 0

    def block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((tuple(step for tag, step, _, _ in stack if tag not in INLINE), text, links))
            around.append(stack[-1][3] if stack else ())

    def close(k: int) -> None:
        nonlocal in_link
        in_link -= sum(e[0] == "a" for e in stack[k:])
        del stack[k:]

    for token in TOKEN.finditer(html):
        if token.start() > at and not (stack and stack[-1][2]):
            parts.append(html[at:token.start()])
            links += (token.start() - at) * (in_link > 0)
        at = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            block()
            links = 0
        if token[2]:
            open_tags = [e[0] for e in stack]
            if tag in open_tags:
                close(len(stack) - 1 - open_tags[::-1].index(tag))
            continue
        if tag in VOID:
            continue
        ends = SELF_CLOSING.get(tag, ()) + (("p",) if tag in BLOCKS_IN_P else ())
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in ends:
                close(k)
                break
            if stack[k][0] not in INLINE:
                break
        step, furniture, doubtful = tag, tag in FURNITURE or bool(stack and stack[-1][2]), tag == "form"
        if token[4]:
            for name, *values in ATTRIBUTE.findall(token[4]):
                words = "".join(values).lower()
                if tag not in ("html", "body"):
                    named, mentioned = furniture_in(words)
                    furniture |= named
                    doubtful |= mentioned
                if name.lower() == "class" and words.strip():
                    step = path_step(tag, words)
        outer = stack[-1][3] if stack else ()
        if tag in OF_PAGES:
            mere_forms.difference_update(outer)
        elif tag == "form":
            mere_forms.add(token.start())
        stack.append((tag, step, furniture, (*outer, token.start()) if doubtful else outer))
        in_link += tag == "a"
    if at < len(html) and not (stack and stack[-1][2]):
        parts.append(html[at:])
    block()
    if not any(around):
        return found
    # text counts too, so that a form outweighs no short text of links, and no menu outweighs prose
    size: Counter[int] = Counter()
    prose: Counter[int] = Counter()
    for (_, text, linked), elements in zip(found, around):
        for element in (-1, *elements):
            size[element] += len(text)
            prose[element] += max(0, len(text) - 2 * linked)
    return [f for f, elements in zip(found, around)
            if mere_forms.isdisjoint(elements) and all(2 * size[e] > size[-1] and 2 * prose[e] > prose[-1] for e in elements)]


def best_path(found: list[tuple[tuple[str, ...], str, int]]) -> str:
    """The container with the most prose: blocks count fully for the nearest container and half for the next."""
    scores: dict[tuple[str, ...], float] = {}
    for path, text, links in found:
        prose = max(0, len(text) - 2 * links)
        holder = path
        while holder and holder[-1].split(".")[0] in PROSE:
            holder = holder[:-1]
        for weight in (1, 0.5):
            scores[holder] = scores.get(holder, 0) + weight * prose
            holder = holder[:-1]
    return "/".join(max(scores, key=lambda p: (scores[p], p))) if scores else ""


def widened(found: list[tuple[tuple[str, ...], str, int]], start: tuple[str, ...]) -> tuple[str, ...]:
    """The highest container around ``start`` that adds mostly prose or headings.

    That is an article or main element at most, or where there is neither, the nearest container with a h1.
    """
    tags = [step.split(".")[0] for step in start]
    top = next((k + 1 for k, tag in enumerate(tags) if tag in ("article", "main")), 0)
    if not top:
        top = max((next((k for k, (a, b) in enumerate(zip(path, start)) if a != b), min(len(path), len(start)))
                   for path, _, _ in found if "h1" in (step.split(".")[0] for step in path)), default=len(start))
        if not top or tags[top - 1] in ("html", "body"):
            return start
    for n in range(top, len(start)):
        size = prose = 0
        for path, text, links in found:
            if path[:n] == start[:n] and path[:len(start)] != start:
                size += len(text)
                if path[-1].split(".")[0] in PROSE:
                    prose += max(0, len(text) - 2 * links)
        if 2 * prose > size:
            return start[:n]
    return start


def main_text(html: str | None, path: str | None) -> str:
    """The text of all blocks of the article around ``path``, or around the page's own best container where it has none there."""
    found = blocks(html or "")
    for start in (path, best_path(found)):
        steps = tuple(start.split("/")) if start else ()
        if start is not None and any(p[:len(steps)] == steps for p, _, _ in found):
            steps = widened(found, steps)
            return " ".join(text for p, text, _ in found if p[:len(steps)] == steps)
    return ""


def host(url: Column | str) -> Column:
    """The host of a URL in lower case, empty where there is none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the container path that most pages of each host vote for."""
    @F.arrow_udf("string")
    def vote(pages: pa.Array) -> pa.Array:
        return pa.array([best_path(blocks(p.as_py() or "")) for p in pages], pa.string())

    votes = (pages.select(host("url").alias("host"), vote("html").alias("path")).where("path != ''")
             .groupBy("host", "path").agg(F.count(F.lit(1)).alias("votes")))
    return votes.groupBy("host").agg(F.max(F.struct("votes", "path"))["path"].alias("path"))


def extract(pages: DataFrame) -> DataFrame:
    """(page_id, url, text) of ``pages`` (page_id, url, html)."""
    @F.arrow_udf("string")
    def read(pages: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array([main_text(p.as_py(), path.as_py()) for p, path in zip(pages, paths)], pa.string())

    # a host may have a third of all pages: its path goes to every part, its pages to one each
    paths = host_paths(pages).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    part = F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)).cast("int")
    return (pages.select("page_id", "url", "html", host("url").alias("host"), part.alias("part")).join(paths, ["host", "part"], "left")
            .select("page_id", "url", read.asNondeterministic()("html", "path").alias("text")))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page, with its length."""
    return extract(read_corpus(spark, root, "pages", "page_id", "url", "html")).withColumn(
        "n_chars", F.char_length("text").cast("long"))
