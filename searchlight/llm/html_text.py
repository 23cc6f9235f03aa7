"""Main text of web pages, by wrappers that are inferred for each host.

The pages of a host come from few templates. A wrapper describes them as an
expression over tags without alternatives, and grows by aligning one page after
the other with it. Where a page differs, the mismatch is resolved: an element
that only one of them has becomes optional, one that occurs several times in a
row repeated, elements that take turns a repeated group, and differing texts a
slot. For example::

    html(body(nav(ul(li(#)+)) article(h1(#) (p(#)? h2(#)?)+) div.ad(#)? footer(#)))

Wrappers of parts of a host are aligned in the same way, so every task works on its
own pages first and only small wrappers are brought together.

The wrapper then tells which slots hold the article: those in ``article`` or
``main``, or else in the element with most of the text that changes from page to
page and isn't links. Menus, headers, footers, sidebars, notices, adverts, forms
and reader comments are left out, by their tags or by words in their classes and
ids.

Inline tags don't break a text; all other tags do. A page that is NULL, empty or
without an article gives an empty text. Elements nested deeper than ``DEPTH`` count
as part of the one around them. Pages without ``url`` form a host of their own.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlight.llm.blocks import in_small_batches
from searchlight.session import cut_lineage

DEPTH = 80
MERGED_AT_ONCE = 100         # wrappers of one host that a task aligns
HOSTS_AT_ONCE = 5_000        # hosts whose wrappers a task keeps before it passes them on
BROADCAST_CHARS = 50_000_000

# Elements that separate texts. The others are inline.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody td "
    "tfoot th thead tr ul caption".split())
# Elements without text of the page.
SKIPPED = frozenset("script style noscript template iframe object svg math head title textarea select button canvas "
                    "audio video datalist noframes".split())
RAW = frozenset("script style textarea title iframe noframes".split())  # their content isn't markup
EMPTY = frozenset("hr br img input link meta area base col embed source track wbr".split())
# A new element of the first kind ends an open one of the second, up to the third around them.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
        "tbody": ({"thead", "tbody", "tr", "td", "th"}, {"table"}), "tfoot": ({"thead", "tbody", "tr", "td", "th"}, {"table"})}

ARTICLE = {"article", "main"}
OUTSIDE = frozenset("nav header footer aside form menu dialog search fieldset".split())
OUTSIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar aside menu nav "
    "navbar navigation breadcrumb breadcrumbs pagination pager toolbar header masthead topbar footer copyright cookie cookies "
    "consent gdpr notice notices alert popup modal overlay newsletter subscribe subscription signup login search form share "
    "sharing social related recommended recommendations comment comments reply replies respond disqus discussion widget "
    "complementary contentinfo".split())

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*?)>""", re.S)
ELEMENT_END = {tag: re.compile(r"</head\s*>|(?=<body[\s>])" if tag == "head" else rf"</{tag}[^>]*>", re.I) for tag in SKIPPED}
NAMED = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class Block:
    """A text with the elements around it: their labels, and numbers that tell them apart."""

    __slots__ = ("path", "numbers", "parts", "links")

    def __init__(self, path: tuple[str, ...], numbers: list[int]):
        self.path, self.numbers, self.parts, self.links = path, numbers, [], 0


def label_of(tag: str, attributes: str) -> str:
    """The tag, its classes, id and role. Names with digits differ from page to page and are left out."""
    names = [name for m in NAMED.finditer(attributes) for name in (m[2] or m[3] or m[4] or "").split()] if attributes else []
    return ".".join([tag, *dict.fromkeys(n for n in names if not re.search(r"[0-9]", n))])


def blocks_of(page: str) -> list[Block]:
    """The texts of a page in order, without scripts, styles and the like."""
    found: list[Block] = []
    open_: list[str] = []                # tags of the block elements around the place
    paths: list[tuple[str, ...]] = [()]  # their labels
    numbers: list[int] = []              # and their numbers
    deeper: list[str] = []               # tags of the elements beyond DEPTH
    unclosed: set[str] = set()           # skipped elements without an end tag in the rest of the page
    links, at = 0, 0
    block: Block | None = None
    end = page.rfind(">") + 1

    def add(text: str) -> None:
        nonlocal block
        if text and not (block is None and text.isspace()):
            if block is None:
                block = Block(paths[-1], numbers.copy())
                found.append(block)
            block.parts.append(html.unescape(text) if "&" in text else text)
            if links:
                block.links += len(text)

    def close(count: int) -> None:
        nonlocal block
        block = None
        del open_[len(open_) - count:], paths[len(paths) - count:], numbers[len(numbers) - count:]

    while m := TOKEN.search(page, at, end):
        add(page[at:m.start()])
        at = m.end()
        tag = (m[2] or "").lower()
        if m[0].startswith("<!--") and not m[0].endswith("-->"):
            return found
        if tag in SKIPPED:
            if not m[1] and tag not in unclosed and not m[3].endswith("/"):
                ended = ELEMENT_END[tag].search(page, at)
                if ended:
                    at = ended.end()
                elif tag in RAW:
                    return found
                else:
                    unclosed.add(tag)
        elif tag == "a":
            links = 0 if m[1] else 1
        elif tag == "br":
            add(" ")
        elif tag in BLOCKS:
            block = None
            if m[1]:
                if tag in deeper:
                    del deeper[len(deeper) - 1 - deeper[::-1].index(tag):]
                elif tag in open_ and not deeper:
                    close(open_[::-1].index(tag) + 1)
                continue
            if open_ and open_[-1] == "p":
                close(1)
            if tag in ENDS:
                siblings, limit = ENDS[tag]
                for n, other in enumerate(reversed(open_)):
                    if other in limit:
                        break
                    if other in siblings:
                        close(n + 1)
                        break
            if tag not in EMPTY:
                if len(open_) < DEPTH:
                    open_.append(tag)
                    paths.append((*paths[-1], label_of(tag, m[3])))
                    numbers.append(m.start())
                else:
                    deeper.append(tag)
    rest = page[at:]
    cut = re.search(r"<[a-zA-Z/!?]", rest)  # a tag that the end of the page cuts off
    add(rest[:cut.start()] if cut else rest)
    return found


# A wrapper is a list of groups. A group maps labels to elements, and repeats if it has several.
# An element is [optional, repeated, wrapper of its content, texts, characters, characters in links, the text if it is always the same].
OPTIONAL, REPEATED, CONTENT, TEXTS, CHARS, LINKS, SAME = range(7)
SLOT = "#"


def page_wrapper(blocks: list[Block]) -> list[dict]:
    """The wrapper of a single page."""
    open_: list[tuple[str, list]] = [("", new_element())]  # the elements that the last text is in

    def close(count: int) -> None:
        while len(open_) > count:
            label, element = open_.pop()
            add_element(open_[-1][1][CONTENT], label, element)

    before: list[int] = []
    for block in blocks:
        same = 0
        while same < min(len(before), len(block.numbers)) and before[same] == block.numbers[same]:
            same += 1
        close(same + 1)
        open_ += [(label, new_element()) for label in block.path[same:]]
        text = "".join(block.parts)
        add_element(open_[-1][1][CONTENT], SLOT, [False, False, [], 1, len(text), block.links, text[:200]])
        before = block.numbers
    close(1)
    return open_[0][1][CONTENT]


def new_element() -> list:
    return [False, False, [], 0, 0, 0, None]


def add_element(content: list[dict], label: str, element: list) -> None:
    """Put one more element at the end of ``content``. What lies between it and an earlier one like it takes turns with it."""
    for n in range(len(content) - 1, -1, -1):
        if label in content[n]:
            join_groups(content, n, len(content))
            align_elements(content[n][label], element)
            content[n][label][REPEATED] = True
            return
    content.append({label: element})


def align_elements(known: list, other: list) -> None:
    """Widen ``known`` so that it also describes ``other``."""
    known[OPTIONAL] |= other[OPTIONAL]
    known[REPEATED] |= other[REPEATED]
    align_wrappers(known[CONTENT], other[CONTENT])
    known[SAME] = known[SAME] if known[SAME] == other[SAME] else None
    for n in (TEXTS, CHARS, LINKS):
        known[n] += other[n]


def join_groups(content: list[dict], start: int, end: int) -> None:
    """Turn some neighbouring groups into one."""
    joined = {label: element for group in content[start:end] for label, element in group.items()}
    content[start:end] = [joined]


def align_wrappers(own: list[dict], other: list[dict]) -> list[dict]:
    """``own``, widened so that it also describes what ``other`` does."""
    at = 0        # groups before this place are behind the last match
    matched = set()
    for group in other:
        places = [n for n, mine in enumerate(own) if not mine.keys().isdisjoint(group)]
        if places:
            # Groups that share labels become one, and so do those whose order differs.
            first, end = places[0], max(places[-1] + 1, at if places[0] < at - 1 else 0)
            join_groups(own, first, end)
            at = first + 1
        else:
            own.insert(at, {})
            at += 1
        mine = own[at - 1]
        for label, element in group.items():
            matched.add(label)
            if label in mine:
                align_elements(mine[label], element)
            else:
                element[OPTIONAL] = True
                mine[label] = element
    for group in own:
        for label, element in group.items():
            element[OPTIONAL] |= label not in matched
    return own


def written(wrapper: list[dict]) -> str:
    """A wrapper as text. ``?`` is optional, ``+`` repeated, ``#`` a slot."""

    def element(label: str, e: list) -> str:
        inside = f"({written(e[CONTENT])})" if e[CONTENT] else ""
        return label + inside + ("*" if e[OPTIONAL] and e[REPEATED] else "?" if e[OPTIONAL] else "+" if e[REPEATED] else "")

    groups = [[element(label, e) for label, e in group.items()] for group in wrapper]
    return " ".join(g[0] if len(g) == 1 else f"({' '.join(g)})+" for g in groups)


def elements(wrapper: list[dict]) -> Iterator[tuple[str, list]]:
    for group in wrapper:
        yield from group.items()


def has_article(wrapper: list[dict]) -> bool:
    return any(not is_outside(label) and (label.split(".")[0] in ARTICLE or has_article(e[CONTENT])) for label, e in elements(wrapper))


def is_outside(label: str) -> bool:
    """Whether an element is a menu, advert, comment or the like."""
    tag, *names = label.split(".")
    return tag in OUTSIDE or tag not in ("body", "html") and any(w.lower() in OUTSIDE_WORDS for n in names for w in WORDS.findall(n))


def weight(label: str, element: list) -> int:
    """Characters of changing text outside links and outside menus and the like."""
    if label == SLOT:
        return 0 if element[SAME] is not None and element[TEXTS] > 1 else element[CHARS] - element[LINKS]
    return 0 if is_outside(label) else sum(weight(*e) for e in elements(element[CONTENT]))


def article_slots(wrapper: list[dict]) -> dict | bool:
    """Where the article is: by label, True for all of an element, or the same for its content."""
    if has_article(wrapper):
        chosen = {}
        for label, e in elements(wrapper):
            if label.split(".")[0] in ARTICLE and not is_outside(label):
                # An article inside ``main`` is narrower than it.
                chosen[label] = article_slots(e[CONTENT]) if has_article(e[CONTENT]) else inner_slots(e[CONTENT])
            elif has_article(e[CONTENT]) and label.split(".")[0] not in OUTSIDE:
                chosen[label] = article_slots(e[CONTENT])
        return chosen
    weights = {label: weight(label, e) for label, e in elements(wrapper)}
    whole = sum(weights.values())
    for label, e in elements(wrapper):
        if label != SLOT and weights[label] > 0.8 * whole:
            return {label: article_slots(e[CONTENT]), **{h: True for h in weights if h.split(".")[0] == "h1" and h != label}}
    return inner_slots(wrapper)


def inner_slots(wrapper: list[dict]) -> dict:
    """All slots of an article but those of menus and the like inside it. A header there may hold the title."""
    return {label: label == SLOT or inner_slots(e[CONTENT]) for label, e in elements(wrapper)
            if label.split(".")[0] in ("header", "hgroup") or not is_outside(label)}


def holds(slots: dict | bool, path: tuple[str, ...]) -> bool:
    for label in (*path, SLOT):
        if not isinstance(slots, dict):
            return slots
        slots = slots.get(label, False)
    return bool(slots)


def main_text(page: str | None, slots: dict) -> str:
    """The texts in ``slots``, white space made single, with an empty line between them."""
    texts = (" ".join("".join(b.parts).split()) for b in blocks_of(page or "") if holds(slots, b.path))
    return "\n\n".join(filter(None, texts))


WRAPPER = "host string, part int, wrapper string"


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper)`` for the pages ``(host, html)``; wrappers are JSON."""

    def of_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        known: dict[str, list[dict]] = {}
        rows = lambda: pd.DataFrame([(h, part, json.dumps(w)) for h, w in known.items()], columns=["host", "part", "wrapper"])
        for batch in batches:
            for host, page in zip(batch["host"], batch["html"]):
                new = page_wrapper(blocks_of(page or ""))
                known[host] = align_wrappers(known[host], new) if host in known else new
            if len(known) >= HOSTS_AT_ONCE:
                yield rows()
                known.clear()
        yield rows()

    def together(rows: pd.DataFrame) -> pd.DataFrame:
        merged, *others = map(json.loads, rows.sort_values("wrapper")["wrapper"])
        for other in others:
            align_wrappers(merged, other)
        return pd.DataFrame({"host": rows["host"].iloc[:1], "part": rows["part"].iloc[:1], "wrapper": [json.dumps(merged)]})

    found = cut_lineage(in_small_batches(pages).select("host", "html").mapInPandas(of_pages, WRAPPER))
    last = found.agg(F.max("part")).first()[0] or 0
    while True:
        last //= MERGED_AT_ONCE
        found = cut_lineage(found.withColumn("part", F.floor(F.col("part") / MERGED_AT_ONCE).cast("int"))
                            .groupBy("host", "part").applyInPandas(together, WRAPPER))
        if not last:
            return found.select("host", "wrapper")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (with ``url`` and ``html``) and their main ``text``."""

    @F.pandas_udf("string")
    def slots_of(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda w: json.dumps(article_slots(json.loads(w))))

    @F.pandas_udf("string")
    def text_of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, slots in batches:
            read = {s: json.loads(s) for s in slots.unique()}
            yield pd.Series([main_text(page, read[s]) for page, s in zip(texts, slots)], dtype=object)

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    slots = cut_lineage(infer_wrappers(pages.select(host.alias("host"), "html")).select(
        F.col("host").alias("_host"), slots_of("wrapper").alias("_slots")))
    if (slots.agg(F.sum(F.length("_host") + F.length("_slots"))).first()[0] or 0) <= BROADCAST_CHARS:
        slots = F.broadcast(slots)
    return in_small_batches(pages).join(slots, host == F.col("_host")).withColumn("text", text_of("html", "_slots")) \
        .drop("_host", "_slots")
