"""Main text of web pages, by removal of what a site repeats.

Menus, adverts and notices of a site recur on many of its pages.  Each element's subtree is hashed, Spark counts on how
many different pages of a host a hash occurs, and elements that recur widely are cut from the host's pages.  Elements
that are never part of an article (by their tag, class, id or role) go in any case, so sites with few pages are covered;
within an article these are only comments, notices, adverts and the like.  An element that holds the page's article, or most
of its text, is never cut by its name: such names tell of the layout.

Within an article only containers and marked elements can count as template; its headings and paragraphs always stay.
Short texts recur by chance, so there they count only if they are all links, and elsewhere not as headings or paragraphs.
An article that holds less than half of a page's text, such as a teaser, can be template as a whole.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from plateau.llm.common import map_rows, read
from plateau.session import checkpoint_dir

MIN_PAGES = 5
LONG = 40
BROADCAST_HASHES = 1_000_000

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
DROPPED = frozenset(
    "head script style noscript template nav footer aside iframe svg canvas object audio video map button select "
    "textarea input dialog menu title".split()
)
BLOCKS = frozenset(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 "
    "h6 header hgroup hr html legend li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Text of an article: these are never taken for a template there.
PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre table thead tbody tr td th ul ol li dl dt dd figure figcaption".split())
# A start tag on the left closes an open element on the right.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table article section div main body".split())
MARKED = re.compile(
    r"(?:^|[\s_-])(?<!has[_-])(?<!no[_-])(?<!with[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notices?|alert|comments?|respond|repl(?:y|ies)|"
    r"disqus\w*|sidebar|menu|nav\w*|breadcrumbs?|footer|share|sharing|social|related|newsletter|subscribe|popup|modal|"
    r"login|signup|search|complementary|contentinfo|skip)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Names of what is no text even within an article: any prefix, one of these words, then only words for containers.
CLEAR = re.compile(
    r"(?:^|\s)(?!(?:has|no|with)[_-])(?:[a-z0-9]+[_-]+)*(?:ads?|adverts?|advertisements?|sponsored|comments?|repl(?:y|ies)|respond|disqus|share|sharing|"
    r"social|cookies?|notices?|newsletter|subscribe|signup|sidebar|related[_-](?:articles?|content|links?|posts?|reading|stories))"
    r"(?:[_-]+(?:area|banner|bar|block|body|box|buttons?|consent|container|content|form|icons?|inner|links?|list|message|notice|"
    r"section|share|signup|slot|thread|tools?|unit|widget|wrap|wrapper))*(?:$|\s)",
    re.IGNORECASE,
)
# Their ids are often made from titles, so only an id that is a clear mark counts.
TITLED = frozenset("h1 h2 h3 h4 h5 h6 hgroup section".split())
COMMENT = re.compile(r"(?:^|[\s_-])(?:comments?|repl(?:y|ies))(?:$|[\s_-])", re.IGNORECASE)
HEADER = re.compile(r"(?:^|[\s_-])(?:header|masthead)(?:$|[\s_-])", re.IGNORECASE)


class Element:
    """An element with its class, id and role (`marks`), the hash of its subtree, and the length of its text and of that in links.

    `holds` tells whether the page's article is in it, or most of the text of a page without one.
    """

    __slots__ = ("tag", "marks", "parts", "hash", "size", "linked", "holds")

    def __init__(self, tag: str, marks: str = ""):
        self.tag, self.marks, self.parts, self.hash, self.size, self.linked, self.holds = tag, marks, [], 0, 0, 0, False


class _Tree(HTMLParser):
    """Builds a tree of elements and texts, closing what the page leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("html")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS and tag not in ("td", "th", "tr"):
            self._close({"p"})
        if tag in CLOSES:
            self._close(CLOSES[tag])
        given = dict(attrs)
        name = given.get("id")
        if tag in TITLED and not (tag == "section" and CLEAR.fullmatch(name or "")):
            name = None
        element = Element(tag, " ".join(filter(None, (given.get("class"), name, given.get("role")))))
        self.open[-1].parts.append(element)
        if tag not in VOID:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return
            if self.open[at].tag in HOLDERS and tag not in HOLDERS:
                return

    def handle_data(self, data):
        self.open[-1].parts.append(data)

    def _close(self, tags):
        """Close the nearest of these elements, unless a container stands between."""
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag in tags:
                del self.open[at:]
                return
            if self.open[at].tag in HOLDERS:
                return


def parse(html: str) -> Element:
    """The element tree of a page."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    order, waiting = [], [tree.root]
    while waiting:
        element = waiting.pop()
        order.append(element)
        waiting.extend(part for part in element.parts if isinstance(part, Element))
    for element in reversed(order):
        inner = "\x00".join(str(part.hash) if isinstance(part, Element) else " ".join(part.split()) for part in element.parts)
        element.hash = xxh3_64_intdigest(f"{element.tag} {element.marks}\x00{inner}".encode("utf-8", "surrogatepass")) - (1 << 63)
        if element.tag not in DROPPED:
            element.size = sum(part.size if isinstance(part, Element) else len(" ".join(part.split())) for part in element.parts)
            element.linked = element.size if element.tag == "a" else sum(part.linked for part in element.parts if isinstance(part, Element))
    # The page's article is its largest, unless that is a mere teaser; without one, what holds most of the text counts.
    articles = [element for element in order if element.tag in ("article", "main") and not COMMENT.search(element.marks)]
    article = max(articles, key=lambda element: element.size, default=tree.root)
    has_article = article is not tree.root and 10 * article.size >= tree.root.size
    for element in reversed(order):
        own = element is article if has_article else 2 * element.size > tree.root.size
        element.holds = own or any(part.holds for part in element.parts if isinstance(part, Element))
    return tree.root


def _never_text(element: Element, inside: bool) -> bool:
    """Whether the element is no part of an article by its tag or marks."""
    tag, marks = element.tag, element.marks
    if tag in DROPPED:
        return True
    if tag in ("html", "body") or element.holds:
        return False
    if tag == "form":
        return True
    if not marks and (tag != "header" or inside):
        return False
    if tag in ("article", "main"):
        return bool(COMMENT.search(marks))
    if inside:
        return bool(CLEAR.search(marks))
    return bool(MARKED.search(marks)) or tag == "header" or bool(HEADER.search(marks))


def read_page(root: Element, template: frozenset[int] | set[int] = frozenset()) -> tuple[str, set[int]]:
    """The main text of a page, and the hashes of subtrees that could be the site's template.

    The text is all that is left without the template and the elements that are never part of an article.
    """
    blocks: list[str] = []
    line: list[str] = []
    found: set[int] = set()
    waiting: list[tuple[Element | str, bool, bool]] = [(root, False, False)]
    while waiting:
        part, inside, closing = waiting.pop()
        if isinstance(part, str):
            line.append(part)
            continue
        if part.tag in BLOCKS and line:
            if text := " ".join("".join(line).split()):
                blocks.append(text)
            line = []
        if closing or _never_text(part, inside):
            continue
        if part.tag == "br":
            line.append(" ")
        if part.tag in BLOCKS and part.tag not in ("html", "body", "main") and not (part.tag == "article" and 2 * part.size >= root.size) and not (inside and part.tag in PROSE and not MARKED.search(part.marks)):
            if part.size >= LONG or part.linked == part.size or part.tag == "article" or not (inside or part.tag in PROSE):
                found.add(part.hash)
                if part.hash in template:
                    continue
        within = inside or part.tag in ("main", "article")
        if part.tag in BLOCKS:
            waiting.append((part, within, True))
        waiting.extend((x, within, False) for x in reversed(part.parts))
    return "\n\n".join(blocks), found


def _host(pages: DataFrame) -> DataFrame:
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][^:/]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", F.when(host != "", host).alias("host"))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Per host, the hashes of subtrees on at least `min_pages` of its different pages, however many it has.

    Equal pages count once, so copies of an article don't make a template of it.  Pages without a host have none.
    """

    def candidates(rows):
        for host, page, html in rows:
            yield from ((host, page, found) for found in read_page(parse(html))[1])

    known = _host(pages).filter("host is not null and html is not null").select("host", F.xxhash64("html"), "html")
    counts = map_rows(known, candidates, {"host": "string", "page": "long", "hash": "long"}).distinct().groupBy("host", "hash").count()
    return counts.filter(F.col("count") >= min_pages).groupBy("host").agg(F.collect_list("hash").alias("template"))


def extract_text(pages: DataFrame) -> DataFrame:
    """Main text of every row of `pages` (page_id, url, html).

    Character references are decoded, white space inside a block becomes one space, blocks are joined by an empty line.
    A null page and one without text give the empty string.
    """
    checkpoint_dir(pages.sparkSession)
    templates = site_templates(pages).checkpoint()

    def texts(rows):
        for page, url, html, template in rows:
            text = read_page(parse(html), set(template or ()))[0] if html else ""
            yield page, url, text, len(text)

    # Broadcast by the number of hashes, which bounds its bytes.
    hashes = templates.agg(F.sum(F.size("template") + 1)).first()[0] or 0
    joined = _host(pages).join(F.broadcast(templates) if hashes <= BROADCAST_HASHES else templates, "host", "left").select("page_id", "url", "html", "template")
    return map_rows(joined, texts, {"page_id": "long", "url": "string", "text": "string", "n_chars": "long"})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read(spark, folder, "pages", "page_id", "url", "html"))
