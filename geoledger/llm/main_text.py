"""Main text of web pages, by what their hosts repeat from page to page."""

from __future__ import annotations

import hashlib
import html
import re
import sys
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoledger.llm import batches as arrow
from geoledger.session import ship_with_tasks, stored

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>""", re.S)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
HIDDEN = frozenset("script style noscript template svg iframe object head select button textarea".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
#: Parts of a page that may be no article, by tag and by words in class, id or role.
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog".split())
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disclaimer footer form header masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo promoted related
    replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Opening one of these ends an open element of its group.
CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
BLOCKS_END_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol pre section table ul".split())
ARTICLE = frozenset(("article", "main"))
WHOLE = ARTICLE | {"", "html", "body"}
PROSE = INLINE | frozenset("p pre blockquote h1 h2 h3 h4 h5 h6 ul ol table dl".split())
#: A block is template if so many different pages of a host have it, and so large a share of those with an element in its place.
LEAST_PAGES, LEAST_SHARE = 3, 0.5


@dataclass
class Node:
    """An element: ``items`` are its texts and child elements in page order; ``hint`` says that its names are those of an aside."""

    tag: str
    label: str
    hint: bool = False
    items: list = field(default_factory=list)

    @property
    def children(self) -> list[Node]:
        return [x for x in self.items if isinstance(x, Node)]


def parse(source: str) -> Node:
    """A tree of ``source``, however badly its tags are closed."""
    root = Node("", "")
    stack, at = [root], 0
    while match := TOKEN.search(source, at):
        if match.start() > at:
            stack[-1].items.append(source[at:match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if match[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                del stack[depth:]
            continue
        ends = CLOSES.get(tag, {"p"} if tag in BLOCKS_END_P else ())
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in ends:
                del stack[i:]
                break
            if stack[i].tag not in INLINE and stack[i].tag != "p":
                break
        names = " ".join(v.strip("\"'").lower() for v in ATTRIBUTE.findall(match[3]))
        words = set(re.split(r"[^a-z]+", names))
        node = Node(tag, f"{tag}.{re.sub(r'[0-9]+', '', names)}" if names else tag, tag in ASIDE_TAGS or bool(words & ASIDE_WORDS))
        if tag in HIDDEN - {"head", "button", "select", "object"}:
            end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        stack[-1].items.append(node)
        if tag not in VOID and not match[3].endswith("/"):
            stack.append(node)
    if at < len(source):
        stack[-1].items.append(source[at:])
    return root


def blocks(node: Node, skip: frozenset | set = frozenset()) -> list[str]:
    """The texts of the blocks below ``node``, without the elements whose ``id`` is in ``skip``."""
    found: list[list[str]] = [[]]

    def walk(element: Node) -> None:
        for item in element.items:
            if isinstance(item, str):
                found[-1].append(html.unescape(item))
            elif id(item) not in skip and item.tag not in HIDDEN:
                if item.tag not in INLINE:
                    found.append([])
                walk(item)
                if item.tag not in INLINE:
                    found.append([])

    walk(node)
    return [text for parts in found if (text := " ".join("".join(parts).split()))]


def digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def outline(tree: Node) -> dict[int, tuple[int, int]]:
    """Hashes of the path and of the text of each block element that has text, by the element's ``id``."""
    found: dict[int, tuple[int, int]] = {}

    def walk(node: Node, path: str) -> str:
        parts = [x if isinstance(x, str) else walk(x, f"{path}/{x.label}") for x in node.items if isinstance(x, str) or x.tag not in HIDDEN]
        text = " ".join("".join(parts).split())
        if not text or node.tag in INLINE:
            return text
        found[id(node)] = digest(path), digest(text)
        return f" {found[id(node)][1]} "

    walk(tree, "")
    return found


def weighed(tree: Node, skip: frozenset | set) -> tuple[dict[int, int], set[int]]:
    """How much text each element holds outside links and ``skip``, and which elements hold a title or an article."""
    sizes: dict[int, int] = {}
    titled: set[int] = set()

    def weigh(node: Node, heading: bool) -> int:
        if id(node) in skip or node.tag in HIDDEN or (node.tag == "a" and not heading):
            return 0
        heading = heading or node.tag in ("h1", "h2")
        size = sizes[id(node)] = sum(len(x.strip()) if isinstance(x, str) else weigh(x, heading) for x in node.items)
        if size and ((node.tag in ARTICLE or node.tag == "h1") and not node.hint or any(id(c) in titled for c in node.children)):
            titled.add(id(node))
        return size

    weigh(tree, False)
    return sizes, titled


def asides(tree: Node, template: set[int]) -> set[int]:
    """The elements named like asides that are some.

    Wrappers often bear such names, too (``has-sidebar``).  So an element with the title or the article in it
    is none, nor is one that holds most of the text that varies, unless the page has an article elsewhere.
    """
    sizes, titled = weighed(tree, template)
    found: set[int] = set()
    waiting, articles = [(tree, False)], False
    hinted = []
    while waiting:
        node, inside = waiting.pop()
        own = node.tag in ARTICLE and not node.hint and sizes.get(id(node), 0) > 0
        articles |= own
        if node.hint and node.tag not in WHOLE and id(node) not in titled:
            hinted.append((node, inside))
        waiting += [(c, inside or own) for c in node.children]
    for node, inside in hinted:
        if (articles and not inside) or 2 * sizes.get(id(node), 0) <= sizes[id(tree)]:
            found.add(id(node))
    return found


def main_text(source: str, template: frozenset = frozenset()) -> str:
    """The article of a page: all its text below the lowest element that holds whatever varies, without template and asides.

    ``template`` has the hashes (see :func:`outline`) of what the page's host repeats.  A page of nothing else keeps its text.
    """
    tree = shallow(parse(source))
    repeated = {i for i, hashes in outline(tree).items() if hashes in template} if template else set()
    for skip in (repeated, set()):
        skip = skip | asides(tree, skip)
        sizes, _ = weighed(tree, skip)
        if sizes.get(id(tree)):
            break
    node = tree
    while node.tag not in ARTICLE:
        below = next((c for c in node.children if sizes.get(id(c)) == sizes.get(id(node)) and c.tag not in PROSE), None)
        if not below or not sizes[id(below)]:
            break
        node = below
    return " ".join(blocks(node, skip))


def shallow(node: Node, most: int = 200) -> Node:
    """``node`` itself, unless it is nested too deeply to be walked: then what is below is raised."""
    level, depth = [node], 0
    while level:
        if depth == most:
            for x in level:
                flat, waiting = [], list(reversed(x.items))
                while waiting:
                    item = waiting.pop()
                    if isinstance(item, str):
                        flat.append(item)
                    elif item.tag not in HIDDEN:
                        waiting += [" ", *reversed(item.items), " "]
                x.items = flat
            break
        level, depth = [c for x in level for c in x.children], depth + 1
    return node


def page_texts(pages: DataFrame) -> DataFrame:
    """Extract the main text of every page.

    The blocks of all pages of a host are counted by their path and text; copies of a page count once.  A block is
    template if it recurs in ``LEAST_SHARE`` of the pages that have an element at its path, so each of a
    host's layouts has its own.  Templates are small; Spark broadcasts them if they are few.

    Returns per row: ``page_id``, ``url``, ``text`` (empty if there is none) and ``n_chars``.  Null ``html`` counts
    as empty.  Pages without a host in their ``url`` are treated as those of one host.
    """
    for module in (sys.modules[__name__], arrow):
        ship_with_tasks(module)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    hosted = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def outlines(batches):
        for batch in arrow.bounded(batches, "html"):
            rows = []
            for name, source in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
                found, page = set(outline(shallow(parse(source))).values()), digest(source)
                rows += [(name, path, text, page) for path, text in found]
                rows += [(name, path, None, page) for path in {path for path, _ in found}]
            columns = list(zip(*rows, strict=True)) or [()] * 4
            types = [pa.string(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["host", "path", "block", "page"])

    def extract(batches):
        for batch in arrow.bounded(batches, "html"):
            texts = []
            for source, flat in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist(), strict=True):
                texts.append(main_text(source, frozenset(zip(flat[::2], flat[1::2], strict=True)) if flat else frozenset()))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())], names=["page_id", "url", "text", "n_chars"])

    found = hosted.select("host", "html").mapInArrow(outlines, "host string, path long, block long, page long")
    counts = stored(found.groupBy("host", "path", "block").agg(F.count_distinct("page").alias("n")).filter(F.col("n") >= LEAST_PAGES), "page-blocks")
    places = counts.filter("block is null").select("host", "path", F.col("n").alias("pages"))
    repeated = counts.filter("block is not null").join(places, ["host", "path"]).filter(F.col("n") >= LEAST_SHARE * F.col("pages"))
    templates = stored(repeated.groupBy("host").agg(F.flatten(F.collect_list(F.array("path", "block"))).alias("template")), "page-templates")
    return hosted.join(templates, "host", "left").select("page_id", "url", "html", "template").mapInArrow(extract, "page_id long, url string, text string, n_chars long")
