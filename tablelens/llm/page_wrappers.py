"""Main text of web pages, found with a wrapper for each host.

Pages of one host share a template. Their token streams are aligned one after
another into a union-free regular expression: tags and text that match stay,
text that differs becomes a slot, parts that only some pages have become optional,
and runs of the same tags become a repeated group. The finished wrapper tells
which text around the slots belongs to the template; every page of the host is
then read without it. Text inside an article element always stays.

Wrappers are small. Each task builds one for every host it sees, and these are
merged in two rounds, so that no task holds all pages of a large host.
"""

from __future__ import annotations

import html
import json
import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from tablelens.llm.storage import saved

TEXT = "#text"
GROUP = "#group"
OPTIONAL = "#optional"
#: Deeper elements count as part of the element at this depth.
MAX_DEPTH = 100

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|template|noscript|svg|iframe|textarea|select)(?=[\s/>])[^>]*+>(?:(?<=/>)|.*?(?:</\1\s*>|\Z))"""
    r"""|<[!?][^>]*+>?|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']|"[^"]*+"|'[^']*+')*+)["']?>?|([^<]++|<)""",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup "
    "time tt u var wbr".split()
)
#: Elements that end at the next one of their kind.
_SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_ARTICLE = {"article", "main"}
_HEADINGS = {f"h{k}": k for k in range(1, 7)}
#: Elements that surround or interrupt an article.
_AROUND = set("nav footer aside form button head menu".split())
#: Whole classes, ids and roles of such elements.
_REPLIES = set("comment comments disqus related".split())
_AROUND_NAMES = _AROUND | _REPLIES | set(
    "navigation navbar breadcrumb breadcrumbs sidebar ad ads advert adverts advertisement sponsor sponsored promo banner cookie "
    "cookies consent notice notices popup modal newsletter subscribe share sharing social pagination widget".split()
)
#: Parts of hyphenated names that mean the same, unless the name tells a state.
_AROUND_PARTS = _REPLIES | set(
    "nav navbar navigation menu breadcrumb breadcrumbs footer sidebar ad ads advert advertisement sponsor sponsored cookie cookies consent "
    "newsletter pagination social skip".split()
)
_STATES = set("has with without no is content article post entry".split())
_SITE_HEADERS = {"site-header", "global-header", "top-header", "header-top"}
#: A form with less text for each of its fields is there to be filled in.
FORM_CHARS = 100


@dataclass(slots=True)
class Node:
    """An element, text or group of the expression; of a single page, or of all pages seen."""

    label: str
    kids: list[Node] = field(default_factory=list)
    text: str | None = None  # None in a text node: a slot
    many: bool = False
    pages: int = 1  # that surely have it
    chars: int = 0  # of all text below, over all pages
    core: bool = False  # in a single page: holds an article, so that its names don't matter
    fields: int = 0  # in a single page: fields and buttons of forms
    common: dict[str, int] = field(default_factory=dict)  # in a root: checksum and characters of the texts that all pages have

    def texts(self) -> Iterator[Node]:
        if self.label == TEXT:
            yield self
        for kid in self.kids:
            yield from kid.texts()

    def packed(self) -> list:
        return [self.label, [k.packed() for k in self.kids], self.text, self.many, self.pages, self.chars, self.common]

    @classmethod
    def unpacked(cls, row: list) -> Node:
        return cls(row[0], [cls.unpacked(k) for k in row[1]], *row[2:-1], common=row[-1])

    @property
    def tag(self) -> str:
        return self.label.partition(".")[0]

    @property
    def names(self) -> set[str]:
        return set(self.label.split(".")[1:])

    def named_around(self) -> bool:
        """Whether the name is that of a menu, advert or the like."""
        if self.names & (_AROUND_NAMES | _SITE_HEADERS):
            return True
        parts = [set(re.split("[-_]+", name)) for name in self.names]
        return any(p & _AROUND_PARTS and not p & _STATES for p in parts)

    def emptied(self, by_name: bool, most: float) -> None:
        """Empty the menus, adverts and the like below; those told by name only if they don't hold ``most`` characters."""
        for kid in self.kids:
            if kid.tag == "form":
                around = by_name and not kid.core and kid.chars < FORM_CHARS * kid.fields
            else:
                around = kid.tag in _AROUND
            if by_name and not kid.core and kid.named_around():
                around = around or kid.chars <= most or bool(kid.names & _REPLIES)
            if around:
                kid.kids, kid.chars = [], 0
            elif kid.kids:
                kid.emptied(by_name, most)
        if self.label != TEXT:
            self.chars = sum(k.chars for k in self.kids)


def parse(page: str, by_name: bool = True) -> Node:
    """The elements of a page as a tree; menus, adverts and the like are left empty.

    Tags left open are closed where browsers close them. Without ``by_name``,
    only tags tell what to empty, not classes and ids.
    """
    root = Node("#page", core=True)
    stack = [root]
    deeper: list[str] = []  # open elements below MAX_DEPTH
    articles = False

    def close(depth: int) -> None:
        deeper.clear()
        while len(stack) > depth:
            done = stack.pop()
            done.chars = sum(k.chars for k in done.kids)
            done.fields += sum(k.fields for k in done.kids)

    for m in _TOKEN.finditer(page):
        hidden, slash, tag, attributes, text = m.groups()
        stack[-1].fields += (hidden or "").lower() in ("select", "textarea")
        if text is not None:
            text = html.unescape(text)
            if stack[-1].kids and stack[-1].kids[-1].label == TEXT:
                stack[-1].kids[-1].text += text
                stack[-1].kids[-1].chars += len(text)
            else:
                stack[-1].kids.append(Node(TEXT, text=text, chars=len(text)))
        elif tag:
            tag = tag.lower()
            tags = [n.tag for n in stack]
            if slash:
                if tag in deeper:
                    del deeper[len(deeper) - 1 - deeper[::-1].index(tag) :]
                elif tag in tags:
                    close(len(tags) - 1 - tags[::-1].index(tag))
                continue
            ended = _SIBLINGS.get(tag, set())
            if tag not in _INLINE:
                ended = ended | {"p"}
            for depth in range(len(tags) - 1, 0, -1) if not deeper else ():
                if tags[depth] in ended:
                    close(depth)
                    break
                if tags[depth] not in _INLINE and tags[depth] != "p":
                    break
            words = [w for value in _NAMES.findall(attributes or "") for w in value.strip("\"'").lower().split()]
            names = sorted({re.sub("[^a-z_-]+", "", w).strip("_-") for w in words} - {""})
            node = Node(".".join([tag, *names]), core=tag in {"html", "body"})
            node.fields = int(tag in {"input", "button", "label"} and "hidden" not in (attributes or "").lower())
            stack[-1].kids.append(node)
            # Comments and teasers are often articles too; they don't keep the part that they are in.
            if tag in _ARTICLE and not (articles and any(n.names & _REPLIES for n in stack)):
                articles = True
                for outer in (*stack, node):
                    outer.core = True
            if tag not in _VOID:
                if len(stack) < MAX_DEPTH:
                    stack.append(node)
                else:
                    deeper.append(tag)
    close(0)
    # Beside an article element, no part is kept for its size.
    root.emptied(by_name, math.inf if articles else root.chars / 2)
    return root


def fold(kids: list[Node]) -> list[Node]:
    """Runs of the same elements as one repeated element, and repeated sequences as repeated groups."""
    out: list[Node] = []
    for kid in kids:
        if out and out[-1].label == kid.label != TEXT:
            out[-1] = unify(out[-1], kid, False)
            out[-1].many = True
        else:
            out.append(kid)
    width = 2
    while 2 * width <= len(out):
        labels = [k.label for k in out]
        at = next((i for i in range(len(out) - 2 * width + 1) if labels[i : i + width] == labels[i + width : i + 2 * width]), None)
        if at is None:
            width += 1
            continue
        end = at + 2 * width
        while labels[end : end + width] == labels[at : at + width]:
            end += width
        group = [out[at + k] for k in range(width)]
        for i in range(at + width, end, width):
            group = [unify(a, b, False) for a, b in zip(group, out[i : i + width], strict=True)]
        out[at:end] = [Node(GROUP, group, many=True, pages=max(k.pages for k in group), chars=sum(k.chars for k in group))]
    return out


def unify(a: Node, b: Node, apart: bool = True) -> Node:
    """The expression that matches what either of two nodes with the same label matches.

    ``apart``: they come from different pages.
    """
    kids: list[Node] = []
    labels = [[k.label for k in n.kids] for n in (a, b)]
    if labels[0] == labels[1]:
        kids = [unify(x, y, apart) for x, y in zip(a.kids, b.kids, strict=True)]
    else:
        for what, i, j, k, n in SequenceMatcher(None, *labels, autojunk=False).get_opcodes():
            if what == "equal":
                kids += [unify(x, y, apart) for x, y in zip(a.kids[i:j], b.kids[k:n], strict=True)]
            else:
                kids += a.kids[i:j] + b.kids[k:n]
        kids = fold(kids)
    same = a.text if a.text == b.text else None
    pages = a.pages + b.pages if apart else max(a.pages, b.pages)
    common = {t: n for t, n in a.common.items() if t in b.common}
    return Node(a.label, kids, same, a.many or b.many, pages, a.chars + b.chars, common=common)


def folded(node: Node) -> Node:
    """A page's tree as an expression: repeated elements folded from the leaves up."""
    kids = [folded(k) for k in node.kids if k.label != TEXT or k.text.strip()]
    return Node(node.label, fold(kids), node.text, chars=node.chars)


def wrapper_of(page: Node) -> Node:
    """The expression that matches a single page."""
    wrapper = folded(page)
    for text in page.texts():
        key = str(zlib.crc32(text.text.strip().encode("utf-8", "replace")))
        wrapper.common[key] = wrapper.common.get(key, 0) + text.chars
    return wrapper


def pruned(node: Node, pages: int) -> Node:
    """A wrapper of so many pages in which parts that some pages lack are only marked, so that it can't grow with its pages."""
    kids: list[Node] = []
    for kid in node.kids:
        if kid.pages == pages:
            kids.append(pruned(kid, pages))
        elif not kids or kids[-1].label != OPTIONAL:
            kids.append(Node(OPTIONAL, pages=0))
    node.kids = kids
    return node


def _has_title(node: Node) -> bool:
    return node.tag == "h1" or any(map(_has_title, node.kids))


def _roots(node: Node, found: list[Node]) -> list[Node]:
    """The outermost article elements below ``node``, each after the title and text that lead into it."""
    for k, kid in enumerate(node.kids):
        if kid.tag in _ARTICLE:
            before = node.kids[:k] if not found and not _has_title(kid) else []
            title = next((n for n, b in enumerate(before) if "header" not in {b.tag, *b.names} and _has_title(b)), k)
            found += [*before[title:], kid]
        else:
            _roots(kid, found)
    return found


def _articles(node: Node) -> list[Node]:
    """What holds the text of a page or wrapper: its article elements or, without any, all of it."""
    return _roots(node, []) or [node]


def template_texts(wrapper: Node) -> set[str]:
    """Text that is the same on every page and comes before or after all that differs, outside article elements.

    Pages that have most of their text in common are copies of each other, and show no template.
    """
    blocks: list[set[str] | None] = []  # None: differs

    def texts(node: Node, inside: bool) -> list[Node]:
        """The text of a block without the blocks inside it, which are judged on their own."""
        if node.label == OPTIONAL:
            blocks.append(None)
        own = [t for kid in node.kids for t in ([kid] if kid.label == TEXT else texts(kid, inside))]
        if node.tag in _INLINE:
            return own
        if any(t.text is None for t in own):
            blocks.append(None)
        elif all(t.pages == wrapper.pages for t in own):
            blocks.append(set() if inside else {" ".join(t.text.split()) for t in own})
        return []

    for root in _articles(wrapper):
        texts(root, root.tag in _ARTICLE)
    differ = [k for k, b in enumerate(blocks) if b is None]
    if not differ or 2 * wrapper.pages * sum(wrapper.common.values()) >= wrapper.chars:
        return set()
    return set().union(*blocks[: differ[0]], *blocks[differ[-1] + 1 :])


def article_text(page: Node, template: set[str]) -> str:
    """The blocks of a page's articles, one a line; white space inside a block is one space.

    A header at the start is the site's, and left out, if a heading of the same
    or a higher rank comes right after it.
    """
    # Texts, number of the header around them, rank of the heading.
    blocks: list[tuple[list[str], int, int]] = [([], 0, 7)]
    sure: set[int] = set()  # texts of article elements
    headers = 0

    def walk(node: Node, header: int, rank: int) -> None:
        nonlocal headers
        if node.label == TEXT:
            blocks[-1][0].append(node.text)
            return
        if not header and node.tag not in ("html", "body") and "header" in {node.tag, *node.names}:
            header = headers = headers + 1
        rank = _HEADINGS.get(node.tag, rank)
        block = node.tag not in _INLINE
        if block:
            blocks.append(([], header, rank))
        elif node.tag == "br":
            blocks[-1][0].append(" ")
        for kid in node.kids:
            if block and blocks[-1][1:] != (header, rank):
                blocks.append(([], header, rank))
            walk(kid, header, rank)
        if block:
            blocks.append(([], 0, 7))

    roots = _articles(page)
    for root in roots:
        before = len(blocks)
        walk(root, 0, 7)
        if root.tag in _ARTICLE:
            sure.update(id(b[0]) for b in blocks[before:])
    blocks = [b for b in blocks if any(t.strip() for t in b[0])]
    if roots == [page] and blocks and blocks[0][1]:
        end = next((k for k, b in enumerate(blocks) if b[1] != blocks[0][1]), 0)
        if end and blocks[end][2] < 7 and blocks[end][2] <= min(b[2] for b in blocks[:end]):
            blocks = blocks[end:]
    own = [b[0] for b in blocks if id(b[0]) in sure or not all(" ".join(t.split()) in template for t in b[0] if t.strip())]
    return "\n".join(" ".join("".join(b).split()) for b in own)


def _wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for each host of a task."""
    found: dict[str, tuple[int, Node]] = {}
    for batch in batches:
        for host, page in zip(batch["host"], batch["html"], strict=True):
            own = wrapper_of(parse(page or ""))
            if not own.kids:
                continue  # a blank page says nothing about the others
            pages, wrapper = found.get(host, (0, None))
            found[host] = pages + 1, unify(wrapper, own) if wrapper else own
    part = TaskContext.get().partitionId()
    rows = [(host, part, n, json.dumps(pruned(w, n).packed())) for host, (n, w) in found.items()]
    yield pd.DataFrame(rows, columns=["host", "part", "pages", "wrapper"])


def _merged(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("part")
    first, *others = (Node.unpacked(json.loads(w)) for w in rows["wrapper"])
    for other in others:
        first = pruned(unify(first, other), first.pages + other.pages)
    return pd.DataFrame(
        {"host": [rows["host"].iloc[0]], "part": [rows["part"].iloc[0]], "pages": [rows["pages"].sum()], "wrapper": [json.dumps(first.packed())]}
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``pages`` and ``wrapper`` (JSON) for each host of ``pages`` (``host``, ``html``)."""
    kinds = "host string, part int, pages long, wrapper string"
    parts = pages.select("host", "html").mapInPandas(_wrappers, kinds)
    some = parts.groupBy("host", F.pmod("part", F.lit(64))).applyInPandas(_merged, kinds)
    return some.groupBy("host").applyInPandas(_merged, kinds).select("host", "pages", "wrapper")


def _rules(wrappers: pd.Series) -> pd.Series:
    """Each wrapper's template text, as JSON."""
    found = (template_texts(Node.unpacked(json.loads(w))) for w in wrappers)
    return pd.Series([json.dumps(sorted(f)) for f in found], dtype=object)


def read_page(page: str | None, template: str | None) -> str:
    """The main text of a page; where nothing is left of it, without regard to its host's template and then to names."""
    tree = parse(page or "")
    text = article_text(tree, set(json.loads(template or "[]"))) or article_text(tree, set())
    return text or article_text(parse(page or "", by_name=False), set())


def extract_articles(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    NULL and pages without text give an empty text. Pages without a host in
    their address share a wrapper.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    rules = F.pandas_udf(_rules, "string")
    hosts = saved(infer_wrappers(pages).select("host", rules("wrapper").alias("rules")))

    @F.pandas_udf("string")
    def read(page: pd.Series, rules: pd.Series) -> pd.Series:
        return pd.Series([read_page(p, r) for p, r in zip(page, rules, strict=True)], dtype=object)

    return pages.join(hosts, "host", "left").select("page_id", "url", read("html", "rules").alias("text"))
