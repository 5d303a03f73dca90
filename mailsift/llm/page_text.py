"""Main text of web pages, without the templates of their sites."""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.frames import column, small_batches, written
from mailsift.llm.site_counts import recurring
from mailsift.llm.url_filter import host_of
from mailsift.session import ship_package

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<svg\b[^>]*/>|<(script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>", re.S | re.I)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong "
                    "sub sup time tt u var br img wbr".split())
_CLOSES_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                  "th": {"td", "th"}, "option": {"option"}}
_CONTENT = frozenset(["article", "main"])
_FRAME = frozenset(["html", "body", *_CONTENT])
_LISTS = frozenset(["ul", "ol", "table", "dl", "select", *_FRAME])
_PROSE = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li td th dd dt figcaption".split())
# Elements that are never part of an article, by tag and by their classes, id or role.
_NOT_TEXT = frozenset("head nav footer aside form button select dialog menu".split())
_COMMENTS = frozenset("comment comments disqus replies".split())
_NOT_TEXT_NAMES = _COMMENTS | frozenset("""
    ad ads advert adverts advertisement banner breadcrumb breadcrumbs complementary consent contentinfo cookie
    cookies footer masthead menu nav navbar navigation newsletter notice pagination popup promo related search share
    sharing sidebar social sponsor sponsored subscribe toolbar widget""".split())
_DENIALS = frozenset("has have is no not with without".split())
_ARTICLE_PARTS = frozenset("article blog content entry news post story".split())


@dataclass(eq=False)
class _Element:
    tag: str
    parent: _Element | None
    first: int               # blocks of the page before it
    named: bool = False      # its tag or name says that it is no article text
    wrapper: bool = False    # a name or a form, which says nothing if the article lies inside
    loose: bool = False      # a form or a part of a name, which says nothing if a headline lies inside either
    comments: bool = False
    content: bool = False    # inside an article or main element
    before: list[str] = field(default_factory=list)   # text of the block that an inline element interrupts
    nested: int = 0          # open inline elements of the same tag inside
    parts: list[bytes] = field(default_factory=list)


def _name(attributes: str | None) -> tuple[str, bool]:
    """The word in a class, id or role that belongs to an element which is no article text, and whether it is only a part.

    A part counts at the start or end of a name: ``comment-list`` and ``site-header``, but not ``has-sidebar``.
    """
    part = ""
    for value in _NAMES.findall(attributes or ""):
        for name in value.strip("\"'").lower().split():
            if name in _NOT_TEXT_NAMES:
                return name, False
            words = [w for w in re.split("[-_]+", name.split("--")[0]) if w]
            if len(words) > 1 and words[0] not in _DENIALS:
                if words[-1] == "header" and _ARTICLE_PARTS.isdisjoint(words):
                    part = "header"
                part = next((w for w in (words[0], words[-1]) if w in _NOT_TEXT_NAMES), part)
    return part, part != ""


def blocks(page: str | None) -> tuple[list[tuple[str, bool, bool]], list[tuple[int, int, int]]]:
    """The text blocks of a page and its element subtrees.

    A block is its text, whether it is named as other than article text, and whether it is inside the main content; it ends where a
    block-level element begins or ends.  A subtree is its hash and the blocks it covers, from the first to before the
    last number.  Left out are subtrees that can't be a template: the page's frame, and prose inside the main content.
    Time and memory grow with the page, however deep its elements lie.
    """
    found: list[tuple[str, _Element]] = []
    subtrees: list[tuple[int, int, int]] = []
    stack = [_Element("", None, 0)]
    made: list[_Element] = []
    places: dict[str, list[int]] = defaultdict(list)    # of the open elements, by tag
    wrappers: list[_Element] = []
    text: list[str] = []
    seen_content = False

    def innermost(tags) -> int:
        """The place of the innermost open element with one of the tags, or 0."""
        return max((places[t][-1] for t in tags if places.get(t)), default=0)

    def push(e: _Element) -> None:
        places[e.tag].append(len(stack))
        stack.append(e)
        made.append(e)
        if e.wrapper:
            wrappers.append(e)

    def flush() -> None:
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            joined = " ".join(words)
            stack[-1].parts.append(joined.encode("utf-8", "replace"))
            found.append((joined, stack[-1]))

    def close(upto: int) -> None:
        while len(stack) > upto:
            flush()
            e = stack.pop()
            places[e.tag].pop()
            if wrappers and wrappers[-1] is e:
                wrappers.pop()
            text.extend(e.before)
            digest = hashlib.blake2b(e.tag.encode("utf-8", "replace") + b"\0" + b"\1".join(e.parts), digest_size=8).digest()
            if e.first < len(found) and e.tag not in _FRAME and not (e.content and e.tag in _PROSE):
                subtrees.append((int.from_bytes(digest, "little", signed=True), e.first, len(found)))
            stack[-1].parts.append(digest)
            e.parts.clear()

    at = 0
    page = page or ""
    for m in _TOKEN.finditer(page):
        text.append(page[at:m.start()])
        at = m.end()
        tag, ends, attributes = (m[3] or m[6] or "").lower(), m[2] or m[5], m[4] or m[7]
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                text.append(" ")
            if tag in _VOID:
                continue
            around = innermost([tag])
            around = around if around > innermost(_FRAME) else 0
            if ends:
                if around and stack[around].nested:
                    stack[around].nested -= 1
                elif around:
                    close(around)
                continue
            name, _ = _name(attributes)
            if not name:
                stack[around].nested += 1
                continue
            push(_Element(tag, stack[-1], len(found), True, content=stack[-1].content, before=text.copy()))
            text.clear()
            continue
        flush()
        if ends:
            around = innermost([tag])
            if around and (tag in _FRAME or around > innermost(_FRAME)):
                close(around)
            continue
        around = innermost(_CLOSES_ITSELF.get(tag, ("p",)))
        if around > innermost(_LISTS):
            close(around)
        if tag in _VOID:
            continue
        inside = stack[-1].content
        name, part = _name(attributes) if tag not in _FRAME or tag == "article" else ("", False)
        # The article itself may have any name but that of a reader's comment.
        named = name != "" and (tag != "article" or inside or name in _COMMENTS) and not (inside and name == "header")
        is_content = tag in _CONTENT and not named
        if not inside and (is_content or tag == "h1"):
            for e in wrappers:
                if (is_content or e.loose) and not (e.comments and seen_content):
                    e.named = False
            wrappers = [e for e in wrappers if e.named]
        seen_content |= is_content
        by_tag = tag in _NOT_TEXT and tag != "form" or tag == "header" and not inside
        push(_Element(tag, stack[-1], len(found), by_tag or named or tag == "form", not by_tag and (named or tag == "form") and tag != "article",
                      tag == "form" or part, name in _COMMENTS, inside or is_content))
    text.append(page[at:])
    close(1)
    flush()
    for e in made:
        e.named |= e.parent.named
    return [(t, e.named, e.content) for t, e in found], subtrees


def extract_text(df: DataFrame, page_id: str = "page_id", url: str = "url", page: str = "html", ratio: float = 0.1,
                 least: int = 10) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars``.

    Each page is parsed once into text blocks and the hashes of the element subtrees that hold them.  Spark counts
    the subtrees per host, and those on more than ``ratio`` of a host's pages (``least`` pages at the least) are
    its template and go with all they hold.  What small hosts cannot show by counts goes by its name: menus, headers,
    footers, sidebars, notices, adverts, forms and reader comments; a name or form around the article itself does not count.  If the page has an article or main element,
    text outside it goes too.  White space inside a block is one space, blocks are joined by an empty line.  NULL and
    empty pages have an empty text; repeated rows stay.
    """
    ship_package(df.sparkSession)
    block = pa.struct([("text", pa.string()), ("named", pa.bool_()), ("content", pa.bool_())])
    subtree = pa.struct([("hash", pa.int64()), ("first", pa.int64()), ("last", pa.int64())])

    def parse(batches):
        for batch in small_batches(batches):
            made = [blocks(p) for p in batch.column(2).to_pylist()]
            columns = [pa.array([[dict(zip(kind.names, row, strict=True)) for row in page[i]] for page in made], pa.list_(kind))
                       for i, kind in enumerate((block, subtree))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], names=["page_id", "url", "blocks", "subtrees"])

    source = df.select(column(page_id).alias("page_id"), column(url).cast("string").alias("url"), column(page).cast("string").alias("html"))
    kind = source.schema["page_id"].dataType.simpleString()
    parsed = written(source.mapInArrow(parse, f"page_id {kind}, url string, blocks array<struct<text string, named boolean, content boolean>>, "
                                       "subtrees array<struct<hash bigint, first bigint, last bigint>>"), "page-blocks")
    templates = written(recurring(parsed, host_of(F.col("url")), F.col("subtrees.hash"), F.xxhash64(F.col("blocks.text")), ratio, least),
                        "page-templates")
    joined = parsed.withColumn("site", host_of(F.col("url"))).join(templates, "site", "left")
    has_content = F.exists("blocks", lambda b: b["content"] & ~b["named"])
    template = F.filter("subtrees", lambda t: F.array_contains("recurring", t["hash"]))
    kept = F.filter("blocks", lambda b, i: ~b["named"] & (b["content"] | ~F.col("has_content"))
                    & ~F.exists("template", lambda t: (t["first"] <= i) & (i < t["last"])))
    return (joined.withColumn("has_content", has_content)
            .withColumn("template", F.when(F.col("recurring").isNull(), F.array().cast(parsed.schema["subtrees"].dataType)).otherwise(template))
            .select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n\n").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))
