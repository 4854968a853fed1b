"""The main text of web pages, with the template of each host deduced from its pages.

Equivalence classes: a token is an element or a piece of text at its place in
the page tree. Tokens that occur equally often in every page of a host (one
"occurrence vector") were put there together, by the template. Classes that
at least half of the host's pages have, and that lie within an element of
the template, are nested into it; whatever else a page holds fills its slots.
Vectors are compared by a combined hash of (page, count), so they can be
added up in parts and no host's pages need to be in one place.

A page's text is what fills the slots of its article and main elements, or
without these all slots of the page, leaving out menus, forms, adverts,
comments and the like. Blocks that are the same all over the host go with the
template, whatever their tags; tag and class names tell the surroundings that
change. Sentences that the host repeats between changing ones stay.
"""

from __future__ import annotations

import html as markup
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.common import cut_lineage, small_batches
from riskweave.operators.kernels import ship_by_value

ship_by_value(__name__)

LEAST_PAGES = 5
BROADCAST_TOKENS = 1_000_000  # 8 bytes each
TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<svg\b[^>]*+(?<=/)>"""
    r"""|<(script|style|noscript|template|iframe|svg|textarea)\b[^>]*+>.*?(?:</\1\s*+>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>"""
    r"""|</?[a-z][^>]*+>""",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""([^\s"'=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"']++)))?""")
NOT_SHOWN = re.compile(r"display\s*:\s*none", re.I)
MOST = 2 / 3  # share of the text that no surroundings have, whatever they are called

# Elements that hold no other elements.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that start and end a block of text.
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "caption", "center", "dd", "details", "dialog", "div", "dl",
    "dt", "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "title", "tr", "ul",
}
# Elements whose text is an article's own wherever it is repeated.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li", "dd", "dt", "td", "th", "figcaption"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# What an article's own lists, tables and titles are made of; no blocks of their own in it.
PARTS = {"ul", "ol", "dl", "table", "thead", "tbody", "tfoot", "tr", "header", "figure"}
# Elements that are never part of the main text. (A form may be around the whole page, so it counts as a name.)
ASIDE = {
    "aside", "button", "canvas", "dialog", "footer", "head", "label", "menu", "nav", "object", "option",
    "select", "title",
}
# Words in class, id and role names of such parts.
ASIDE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "sponsor", "sponsored", "promo",
    "nav", "navbar", "navigation", "menu", "menubar", "breadcrumb", "breadcrumbs", "pagination", "pager", "footer",
    "sidebar", "widget", "complementary", "contentinfo", "comment", "comments", "commentlist", "reply", "replies",
    "respond", "disqus", "cookie", "cookies", "consent", "gdpr", "notice", "notices", "alert", "newsletter",
    "subscribe", "subscription", "signup", "login", "search", "share", "sharing", "social", "related",
    "recommended", "popup", "modal", "overlay", "skip",
}
# Words that go with those in names of surroundings. Other words make a name speak of the article, as in "related-work".
NAME_PARTS = {
    "area", "articles", "bar", "block", "bottom", "box", "button", "buttons", "card", "container", "content", "group",
    "icons", "inner", "item", "items", "left", "link", "links", "list", "main", "more", "outer", "page", "panel",
    "post", "posts", "primary", "right", "secondary", "section", "site", "slot", "stories", "text", "title", "top",
    "unit", "wrap", "wrapper",
}


def names_surroundings(classes: str, own_id: str, tag: str, in_article: bool) -> bool:
    """Whether an element's class, role or id name a part of the surroundings.

    Ids are often made from the words of a heading, and an article has sections
    of its own, so there a name must have no words but those of surroundings.
    """
    words = [set(re.findall(r"[a-z]+", name)) for name in classes.split()]
    strict = words if in_article else []
    if tag not in HEADINGS:
        strict = strict + [set(re.findall(r"[a-z]+", own_id))]
    loose = [] if in_article else words
    return any(not ASIDE_NAMES.isdisjoint(w) for w in loose) or any(
        not ASIDE_NAMES.isdisjoint(w) and w <= ASIDE_NAMES | NAME_PARTS for w in strict
    )


Text = tuple["Element", int, str, bool]  # its element, number of its block, the text, whether the template has it


class Element:
    __slots__ = ("tag", "path", "parent", "aside", "named", "header")

    def __init__(self, tag: str, label: str, parent: Element | None, aside: bool, named: bool = False):
        self.tag, self.parent, self.named = tag, parent, named
        self.path = xxhash.xxh64_intdigest(f"{parent.path if parent else 0}>{label}")
        self.aside = aside or (parent is not None and parent.aside)
        # Of the page, not of an article or section in it.
        self.header = parent is not None and (parent.header or tag == "header" and parent.tag in ("", "html", "body"))

    def within(self) -> Iterator[Element]:
        at = self
        while at is not None:
            yield at
            at = at.parent


def read_page(page: str) -> tuple[list[Element], list[tuple[Element, int, str]]]:
    """All elements of a page, and its texts as (element, number of the block, text). Tolerates tags left open."""
    root = Element("", "", None, False)
    elements, texts, stack, block, end = [root], [], [root], 0, 0
    for m in TAG.finditer(page):
        if m.start() > end:
            texts.append((stack[-1], block, markup.unescape(page[end : m.start()])))
        end = m.end()
        if m[3] is None:
            continue
        tag = m[3].lower()
        if tag in BLOCKS:
            block += 1
        if m[2]:
            for at in range(len(stack) - 1, 0, -1):
                if stack[at].tag == tag:
                    del stack[at:]
                    break
            continue
        if tag == "br":
            texts.append((stack[-1], block, " "))
        if tag in VOID:
            continue
        if tag in BLOCKS:  # a block ends a paragraph left open, with what is open inside it
            for at in range(len(stack) - 1, 0, -1):
                if stack[at].tag == "p":
                    del stack[at:]
                    break
                if stack[at].tag in BLOCKS:
                    break
        has = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTE.findall(m[4])} if m[4] else {}
        names = " ".join(has[x] for x in ("class", "id", "role") if x in has).lower()
        aside, named = tag in ASIDE, False
        if tag not in ("html", "body"):  # scripts show a page that starts hidden
            aside = aside or "hidden" in has or NOT_SHOWN.search(has.get("style", "")) is not None
            named = tag == "form" or has.get("aria-hidden", "").lower() == "true" or bool(names) and names_surroundings(
                f"{has.get('class', '')} {has.get('role', '')}".lower(), has.get("id", "").lower(), tag,
                any(x.tag in ("article", "main") for x in stack),
            )
        stack.append(Element(tag, f"{tag} {re.sub(r'[0-9]+', '0', names)}", stack[-1], aside, named))
        elements.append(stack[-1])
    if end < len(page):
        texts.append((stack[-1], block, markup.unescape(page[end:])))
    return elements, texts


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def text_token(element: Element, text: str) -> int:
    return _signed(xxhash.xxh64_intdigest(f"{element.path} {' '.join(text.split())}"))


def page_tokens(page: str) -> dict[int, list[int]]:
    """Each token's count in the page and the element it lies in."""
    elements, texts = read_page(page)
    found: dict[int, list[int]] = {}
    for e in elements:
        found.setdefault(_signed(e.path), [0, _signed(e.parent.path) if e.parent else 0])[0] += 1
    for e, _, text in texts:
        if text.strip():
            found.setdefault(text_token(e, text), [0, _signed(e.path)])[0] += 1
    return found


def text_sizes(texts: list[Text]) -> dict[Element, int]:
    """Characters of text in each element that has any, inner elements included."""
    own: dict[Element, int] = defaultdict(int)
    for e, _, text, _ in texts:
        own[e] += len(text.strip())
    sizes: dict[Element, int] = defaultdict(int)
    for e, size in own.items():
        if size:
            for x in e.within():
                sizes[x] += size
    return sizes


def article_element(texts: list[Text], sizes: dict[Element, int]) -> Element | None:
    """The largest article or else main element, unless more text that changes is outside such elements and named surroundings."""
    marked = [x for x in sizes if x.tag == "article"] or [x for x in sizes if x.tag == "main"]
    if not marked:
        return None
    largest = max(marked, key=sizes.__getitem__)
    outside = sum(
        len(text.strip()) for e, _, text, fixed in texts
        if not fixed and not any(x.named or x.tag in ("article", "main") for x in e.within())
    )
    return largest if sizes[largest] >= outside else None


def without_surroundings(texts: list[Text]) -> list[Text]:
    """Leaves out elements named like surroundings, such as "sidebar".

    Names like "has-sidebar" are also given to the article, to what is around
    it, or to the part that has most of its text; these stay.
    """
    sizes = text_sizes(texts)
    named = {x for x in sizes if x.named}
    if not named:
        return texts
    article = article_element(texts, sizes)
    around = set(article.within()) if article else set()
    total = sizes[article] if article else max(sizes.values())
    left_out = {
        x for x in named - around if sizes[x] <= MOST * total or (article is not None and article not in x.within())
    }
    return [t for t in texts if left_out.isdisjoint(t[0].within())]


def without_template(texts: list[Text], in_article: bool) -> list[Text]:
    """Leaves out fixed words outside sentences, and fixed blocks of any tag.

    If that would take an article away, its pages are copies of each other, and it stays.
    """
    changing = {x for e, _, text, fixed in texts if text.strip() and not fixed for x in e.within()}

    holders = BLOCKS - PROSE - (PARTS if in_article else set())

    def in_fixed_block(e: Element) -> bool:
        block = next((x for x in e.within() if x.tag in BLOCKS), e)
        if block.tag not in PROSE or (not in_article and e.tag == "a" and block.tag in ("li", "td")):
            return True
        around = next(x for x in e.within() if x.tag in holders or not x.parent)
        return around not in changing and around.tag not in ("article", "main", "body", "html", "")

    rest = [t for t in texts if not (t[3] and in_fixed_block(t[0]))]
    total, left = (sum(len(t[2].strip()) for t in x) for x in (texts, rest))
    return rest if left > ((1 - MOST) * total if in_article else 0) else texts


def main_text(page: str, template: set[int]) -> str:
    """The blocks of a page's article, one a line."""
    _, texts = read_page(page)
    held = without_surroundings([
        (e, block, text, bool(template) and bool(text.strip()) and text_token(e, text) in template)
        for e, block, text in texts
        if not e.aside
    ])
    in_article = article_element(held, text_sizes(held)) is not None
    if in_article:
        held = [t for t in held if any(x.tag in ("article", "main") for x in t[0].within())]
    held = without_template(held, in_article)
    if not in_article:  # the page's header may have the only title
        titles = {t[0] for t in held if t[2].strip() and any(x.tag == "h1" for x in t[0].within())}
        if any(not e.header for e in titles):
            titles = set()
        held = [t for t in held if not t[0].header or t[0] in titles]
    blocks: dict[int, list[str]] = {}
    for _, block, text, _ in held:
        blocks.setdefault(block, []).append(text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def _partial_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(host, token, parent, pages, vector) over the pages of a batch."""
    for batch in batches:
        sums: dict[tuple, list[int]] = {}
        columns = (batch.column(c).to_pylist() for c in ("host", "key", "page"))
        for host, key, page in zip(*columns):
            for token, (count, parent) in page_tokens(page).items():
                total = sums.setdefault((host, token), [parent, 0, 0])
                total[1] += 1
                total[2] ^= xxhash.xxh64_intdigest(f"{key} {count}")
        rows = [(h, t, p, n, _signed(v)) for (h, t), (p, n, v) in sums.items()]
        if rows:
            kinds = [pa.string()] + [pa.int64()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["host", "token", "parent", "pages", "vector"]
            )


def nest(tokens: list[dict]) -> list[int]:
    """The template of a host, from its frequent tokens (token, parent, vector).

    A class of one token is no evidence of a template; other classes are
    nested from the root inwards, each within an element already taken in.
    """
    sizes: dict[int, int] = defaultdict(int)
    for t in tokens:
        sizes[t["vector"]] += 1
    inside = defaultdict(list)
    for t in tokens:
        if sizes[t["vector"]] > 1:
            inside[t["parent"]].append(t["token"])
    template, reached = [], [0]
    while reached:
        found = inside.pop(reached.pop(), [])
        template += found
        reached += found
    return template


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, template) from (host, key, page): hashes of the tokens of each host with enough pages."""
    hosts = pages.groupBy("host").agg(F.count(F.lit(1)).alias("all")).where(F.col("all") >= LEAST_PAGES)
    tokens = (
        pages.mapInArrow(_partial_vectors, "host string, token long, parent long, pages long, vector long")
        .groupBy("host", "token")
        .agg(F.min("parent").alias("parent"), F.sum("pages").alias("pages"), F.bit_xor("vector").alias("vector"))
        .where(F.col("pages") * 2 >= LEAST_PAGES)
    )
    frequent = tokens.join(hosts, "host").where(F.col("pages") * 2 >= F.col("all"))

    @F.arrow_udf("array<long>")
    def nested(lists: pa.Array) -> pa.Array:
        return pa.array([nest(t) for t in lists.to_pylist()], pa.list_(pa.int64()))

    # At most twice as many tokens as an average page of the host has.
    gathered = frequent.groupBy("host").agg(F.collect_list(F.struct("token", "parent", "vector")).alias("tokens"))
    return gathered.select("host", nested("tokens").alias("template"))


def extract_text(
    pages: DataFrame, *, key: str = "page_id", url: str = "url", html: str = "html"
) -> DataFrame:
    """(key, url, text) for every row of ``pages``.

    ``text`` has the blocks of the main text, one a line, with character
    references decoded and white space within a block as single spaces. A
    null or empty page, or one without running text, has an empty text. Pages
    without a readable address share a template. Other columns are not read.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url).cast("string"), F.lit("")), r"^\w+://([^/?#:]+)", 1))
    rows = pages.select(
        F.col(key).alias("key"), F.col(url).alias("url"), F.coalesce(html, F.lit("")).alias("page"), host.alias("host")
    )
    small_batches(pages.sparkSession)
    templates = cut_lineage(host_templates(rows.select("host", "key", "page")))
    size = templates.agg(F.sum(F.size("template") + 8)).first()[0] or 0
    if size <= BROADCAST_TOKENS:  # beyond that, pages are shuffled to their host's template
        templates = F.broadcast(templates)

    @F.arrow_udf("string")
    def text(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for pages_, hosts, lists in batches:
            known: dict[str, set[int]] = {}
            out = []
            for page, name, tokens in zip(pages_.to_pylist(), hosts.to_pylist(), lists):
                if name not in known:
                    known[name] = set(tokens.as_py() or ())
                out.append(main_text(page, known[name]))
            yield pa.array(out, pa.string())

    return rows.join(templates, "host", "left").select(
        F.col("key").alias(key), F.col("url").alias(url), text("page", "host", "template").alias("text")
    )
