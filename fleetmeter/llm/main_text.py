"""Main text of web pages, by minimum cut.

A page is read into blocks of text. A classifier looks at each block by itself: its
place in the page, names of the elements around it, length, links, punctuation. What it
says becomes the price of calling the block content or boilerplate. Blocks that follow
each other, or share a container, are tied: parting them costs something too. The
cheapest labelling as a whole is a minimum cut between the two labels, so a short line
inside an article stays with it, and a long one inside a menu doesn't.
"""

from __future__ import annotations

import re
from collections import deque
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmeter.llm.batches import map_batches

# Elements whose contents are never text of the page.
_SILENT = frozenset("script style title noscript template textarea select option button svg math iframe object canvas audio video head".split())
# Elements that run within a line of text.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark meter output "
                    "progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr nobr picture source".split())
# Elements without an end tag.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>""", re.S)
_NAMES = re.compile(r"""(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")  # siteFooter is two words

# What containers say of the blocks within them: below zero boilerplate, above it content.
_TAG_SAYS = {"nav": -60, "footer": -60, "aside": -60, "menu": -60, "form": -60, "dialog": -60, "header": -40, "article": 50, "main": 30}
_COMMENTS = "comment comments discussion disqus replies reply respond kommentar kommentare commentaires comentarios".split()
_NAME_SAYS = {
    **dict.fromkeys("ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs consent cookie "
                    "cookies disclaimer footer gdpr masthead menu modal nav navbar navigation newsletter notice pagination pager "
                    "popup promo promoted promotion related share sharing sidebar signup social sponsor sponsored "
                    "subscribe toolbar widget fusszeile seitenleiste werbung anzeige publicite publicidad".split(), -60),
    **dict.fromkeys(_COMMENTS, -60),
    **dict.fromkeys("article content entry main post story".split(), 15),
}
# Names that begin or end so tell what a container has, or its state or topic, not what it is: has-sidebar, comments-open, tag-social.
_HAS = frozenset("has have with without no not is hide show category tag".split())
_STATE = frozenset("open closed enabled disabled visible hidden".split())
# Elements around all of the page's content, whatever their names say.
_WHOLE = frozenset(("html", "body", "main"))
# What the owner of a site puts under each page.
_LEGAL = re.compile(r"\W*(?:©|\(c\)|copyright\b)|.*\b(?:all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados)", re.I)


RUNNING = 80  # characters from which a block is running text


@dataclass
class Block:
    text: str
    container: int
    says: int  # above zero: content


def _name_says(name: str) -> list[int]:
    """What the words of one class or id say.

    Of boilerplate, only the first and the last word tell, as in share-buttons or siteFooter; page builders
    put the others, and their own kind of widget, around any text: elementor-widget-container.
    """
    words = [w.lower() for w in _WORD.findall(name)]
    if not words or words[0] in _HAS or len(words) > 1 and words[-1] in _STATE:
        return []
    ends = {words[0], words[-1]} - ({"widget"} if words[0] != "widget" else set())
    return [_NAME_SAYS[w] for w in words if w in _NAME_SAYS and (w in ends or _NAME_SAYS[w] > 0)]


def _container_says(tag: str, attributes: str, in_article: bool) -> int:
    own = _TAG_SAYS.get(tag, 0)
    if tag == "header" and in_article:
        own = 0
    named = [says for name in " ".join(_NAMES.findall(attributes)).replace('"', " ").replace("'", " ").split() for says in _name_says(name)] if attributes else []
    if min(named, default=0) < 0 and tag not in _WHOLE:
        return min([own, *named])
    return own + max(0, max(named, default=0))


def _comments(attributes: str) -> bool:
    return any(w.lower() in _COMMENTS for name in _NAMES.findall(attributes) for w in _WORD.findall(name))


def _judge(text: str, linked: int, outer: int, heading: bool) -> int:
    """Content or boilerplate, by the block alone and what its containers say."""
    length = len(text)
    own = min(12, length // 12) - 6
    own += 4 if text[-1] in ".!?…:;\"'”»" else 0
    own += 6 if heading else 0
    own -= 20 * linked // length
    own -= 60 if outer < _TAG_SAYS["article"] and length < 300 and _LEGAL.match(text) else 0
    return outer + own


def read_blocks(page: str) -> list[Block]:
    """Blocks of text in page order, with what the classifier says of each."""
    blocks, wrappers = _read(page, frozenset())
    return _read(page, wrappers)[0] if wrappers else blocks


def _read(page: str, wrappers: frozenset[int]) -> tuple[list[Block], frozenset[int]]:
    """The blocks, if the containers numbered in ``wrappers`` say nothing, and the containers that should be such.

    A form, or another container named like boilerplate, only wraps the page if it holds most of the text, and
    has an article in it or most of the running text, and no article stands outside of such containers. Comments never do.
    """
    blocks: list[Block] = []
    # Name, number, what it says, inside an article, innermost container that may be a wrapper.
    stack: list[tuple[str, int, int, bool, int]] = [("", 0, 0, False, 0)]
    around, held, prose, with_article = {0: 0}, {0: 0}, {0: 0}, set()  # by possible wrapper: the next one outside, length of text
    comments: set[int] = set()
    free_article = False
    parts: list[str] = []
    numbers = linked = at = 0
    in_link = False

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split()) if parts else ""
        if text:
            name, number, says, _, wrapper = stack[-1]
            held[wrapper] += len(text)
            prose[wrapper] += len(text) if len(text) >= RUNNING and 3 * linked < len(text) else 0
            heading = len(name) == 2 and name[0] == "h" and name[1].isdigit()
            own = stack[-2][1] if heading or name in ("p", "li") else number
            blocks.append(Block(text, own, _judge(text, min(linked, len(text)), says, heading)))
        parts.clear()
        linked = 0

    while (m := _TAG.search(page, at)) is not None:
        if m.start() > at:
            parts.append(page[at:m.start()])
            linked += (m.start() - at) * in_link
        at = m.end()
        if m[2] is None:
            continue
        closing, name = m[1], m[2].lower()
        if name in _SILENT and name != "head":
            if not closing and not m[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\b[^>]*>", re.I).search(page, at)
                at = end.end() if end else (len(page) if name in ("script", "style", "title", "textarea") else at)
            if name not in ("button", "svg", "math"):
                flush()
            continue
        if name in _INLINE:
            if name == "a":
                in_link = not closing
            elif name == "br":
                parts.append(" ")
            continue
        flush()
        in_link = False
        if closing:
            if any(s[0] == name for s in stack[1:]):
                while stack.pop()[0] != name:
                    pass
        elif name not in _VOID:
            if stack[-1][0] == "p" or name == "li" and stack[-1][0] == "li":
                stack.pop()
            numbers += 1
            _, _, outer, in_article, wrapper = stack[-1]
            own = 0 if numbers in wrappers else _container_says(name, m[3], in_article)
            if own < 0 and (name == "form" or name not in _TAG_SAYS):
                around[numbers], held[numbers], prose[numbers], wrapper = wrapper, 0, 0, numbers
                if _comments(m[3]):
                    comments.add(numbers)
                if name == "form":
                    with_article.add(numbers)
            elif own > 0 and name in ("article", "main"):
                with_article.add(wrapper)
                free_article |= name == "article" and not wrapper
            says = min(outer, own) if own < 0 or outer < 0 else max(outer, own)
            stack.append((name, numbers, says, in_article or name == "article", wrapper))
    if at < len(page):
        parts.append(page[at:])
    flush()
    for inner in sorted(around, reverse=True)[:-1]:
        held[around[inner]] += held[inner]
        prose[around[inner]] += prose[inner]
        if inner in with_article:
            with_article.add(around[inner])
    if free_article:
        return blocks, frozenset()
    return blocks, frozenset(n for n in around if n and 2 * held[n] > held[0] and (
        n in with_article or n not in comments and 4 * prose[n] > 3 * prose[0]))


ADJACENT, TOGETHER = 4, 3


def _ties(blocks: list[Block]) -> list[dict[int, int]]:
    """What parting two nodes costs. A container of several blocks is a node too, tied to each of them."""
    ties: list[dict[int, int]] = [{} for _ in blocks]

    def tie(a: int, b: int, cost: int) -> None:
        ties[a][b] = ties[a].get(b, 0) + cost
        ties[b][a] = ties[b].get(a, 0) + cost

    members: dict[int, list[int]] = {}
    for i, b in enumerate(blocks):
        members.setdefault(b.container, []).append(i)
        if i:
            tie(i - 1, i, ADJACENT)
    for inside in members.values():
        if len(inside) > 1:
            ties.append({})
            for i in inside:
                tie(i, len(ties) - 1, TOGETHER)
    return ties


def cheapest_labels(says: list[int], ties: list[dict[int, int]]) -> list[bool]:
    """True for the nodes on the content side of a minimum cut.

    ``says`` is what a node pays for boilerplate (above zero) or content (below).
    Nodes that pay at least all their ties together are settled first, and pull on
    their neighbours; only what is left goes through the flow search.
    """
    pull, ties = list(says), [dict(t) for t in ties]
    label: list[bool | None] = [None] * len(pull)
    left = [sum(t.values()) for t in ties]
    queue = deque(range(len(pull)))
    while queue:
        v = queue.popleft()
        if label[v] is not None or abs(pull[v]) < left[v] or pull[v] == 0 and left[v]:
            continue
        label[v] = pull[v] > 0
        for u, cost in ties[v].items():
            if label[u] is None:
                del ties[u][v]
                left[u] -= cost
                pull[u] += cost if label[v] else -cost
                queue.append(u)
    rest = [v for v in range(len(pull)) if label[v] is None]
    if rest:
        content = _source_side(rest, pull, ties)
        for v in rest:
            label[v] = v in content
    return [bool(x) for x in label]


def _source_side(nodes: list[int], pull: list[int], ties: list[dict[int, int]]) -> set[int]:
    """Maximum flow from content to boilerplate by shortest paths; the nodes still reached from content."""
    source, sink = -1, -2
    room: dict[int, dict[int, int]] = {source: {}, sink: {}}
    for v in nodes:
        room[v] = {u: c for u, c in ties[v].items()}
    for v in nodes:
        a, b = (source, v) if pull[v] > 0 else (v, sink)
        room[a][b] = abs(pull[v])
        room[b][a] = 0
    while True:
        level, queue = {source: 0}, deque([source])
        while queue:
            v = queue.popleft()
            for u, free in room[v].items():
                if free > 0 and u not in level:
                    level[u] = level[v] + 1
                    queue.append(u)
        if sink not in level:
            return set(level) - {source}
        edges = {v: iter(list(room[v])) for v in level}
        path = [source]
        while path:
            v = path[-1]
            if v == sink:
                flow = min(room[a][b] for a, b in zip(path, path[1:]))
                for a, b in zip(path, path[1:]):
                    room[a][b] -= flow
                    room[b][a] = room[b].get(a, 0) + flow
                cut = next(i for i, (a, b) in enumerate(zip(path, path[1:])) if room[a][b] == 0)
                del path[cut + 1:]
                edges[path[-1]] = iter([u for u in room[path[-1]]])
                continue
            for u in edges[v]:
                if room[v][u] > 0 and level.get(u) == level[v] + 1:
                    path.append(u)
                    break
            else:
                level[v] = -1
                path.pop()


def main_text(page: str) -> str:
    """Content blocks of a page, joined by line feeds."""
    blocks = read_blocks(page)
    ties = _ties(blocks)
    labels = cheapest_labels([b.says for b in blocks] + [0] * (len(ties) - len(blocks)), ties)
    return "\n".join(b.text for b, content in zip(blocks, labels) if content)


def extract_pages(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text`` of every page (columns page_id, url, html); null html counts as empty.

    Character references are decoded and white space within a block becomes one space.
    A page without content gives an empty text. Other columns are ignored, repeated
    rows stay.
    """

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = [main_text(page) if page else "" for page in batch.column("html").to_pylist()]
        return pa.record_batch({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(out, pa.string())})

    source = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    return map_batches(source, run, "page_id bigint, url string, text string")
