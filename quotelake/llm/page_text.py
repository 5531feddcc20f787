"""Main text of web pages, by a two-pass classification of text blocks.

A page is cut into blocks at its block-level tags.  The first pass judges each
block by itself: its share of stop words, its length and its share of linked
text make it content, boilerplate or undecided.  The second pass gives the
undecided blocks, mostly short ones, the label of their nearest decided
neighbour in the same part of the page.

The page's own structure comes first: elements such as menus, footers or forms
are never content, and if the page marks its article, the article's text
is content except for runs of links without text of their own.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.common import bound_batches
from quotelake.sources.tables import read_table

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """
    the of and to in a is that it for was on are as with be by this from or an at which not but
    der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch es er sie
    le la les de des du et un une est que qui dans pour pas sur au par plus ce il elle en
    el los las y en un una que se del por con no su para es al lo como más
    """.split()
)

# First pass: limits on link density, length in characters and stop-word density.
MAX_LINKS = 0.5
SOME_LINKS = 0.2
SHORT = 70
LONG = 200
FEW_STOP_WORDS = 0.1
MANY_STOP_WORDS = 0.25

# Elements that never hold an article's text, with everything inside them.
EXCLUDED = frozenset(
    "head nav header footer aside form menu dialog button select label fieldset object iframe canvas map svg math".split()
)
# Elements whose content is not markup.
RAW = "script|style|noscript|template|textarea|title|xmp"
ARTICLE = frozenset(["article", "main"])
INLINE = frozenset(
    """
    a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q s samp small
    span strike strong sub sup time tt u var wbr
    """.split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Names in an element's class, id or role that mark it as no part of the article.
# All words of a name must be among these: "cookie-notice" counts, "has-comments" doesn't.
MARKED = re.compile(
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|cookies?|consent|notice|disclaimer|gdpr|popup|modal|overlay|"
    r"nav\w*|menu|breadcrumbs?|sidebar|aside|widget|related|recommended|share|social|newsletter|subscribe|"
    r"comments?|respond|replies|discussion|disqus|header|masthead|footer|pagination|pager|toolbar|search|login|"
    r"navigation|complementary|contentinfo|dialog|alert)",
    re.IGNORECASE,
)

_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{RAW})\b[^>]*+(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)|"
    r"<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*+)(?P<attributes>(?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>|"
    r"<(?:/?[a-z!?][^>]*+)(?:>|\Z)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.IGNORECASE)
# Hidden elements by attribute, once values are blanked, and by two attributes' values.
_VALUES = re.compile(r"=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s\"'>]++)")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?=[\s=/]|$)", re.IGNORECASE)
_HIDDEN_BY_VALUE = re.compile(
    r"(?:^|\s)(?:aria-hidden\s*=\s*[\"']?true|style\s*=\s*(?:\"[^\"]*display\s*:\s*none|'[^']*display\s*:\s*none))", re.IGNORECASE
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Ids are anchors on headings and sections; only these still mean readers' comments.
_COMMENT_ID = re.compile(r"comments?|respond|disqus", re.IGNORECASE)


@dataclass
class Block:
    """One block of visible text: its part of the page, its linked characters and
    whether it is a run of links without words beside them.  A heading or paragraph
    that is one link is text."""

    text: str
    linked: int
    part: int
    in_article: bool
    only_links: bool


def _named(tag: str, attributes: str) -> bool:
    if tag in HEADINGS:
        return False
    for m in _NAMES.finditer(attributes):
        is_anchor = tag == "section" and m[0][:2].lower() == "id"
        for name in (m[1] or m[2] or m[3] or "").split():
            words = [word for word in re.split("[_-]+", name) if word]
            if words and all(map((_COMMENT_ID if is_anchor else MARKED).fullmatch, words)):
                return True
    return False


def _is_hidden(attributes: str) -> bool:
    return bool(_HIDDEN.search(_VALUES.sub("=", attributes)) or _HIDDEN_BY_VALUE.search(attributes))


def _marked(tag: str, attributes: str) -> bool:
    if not attributes or attributes.isspace():
        return False
    return _named(tag, attributes) or _is_hidden(attributes)


def text_blocks(page: str) -> list[Block]:
    """The page's visible blocks in order, without excluded elements.

    An article inside a form, or inside an element that only its names exclude, such
    as a teaser in a list of related pages, counts if the page has no other.
    """
    blocks = _blocks(page, False)
    return blocks if any(b.in_article for b in blocks) else _blocks(page, True)


def _blocks(page: str, open_articles: bool) -> list[Block]:
    blocks: list[Block] = []
    open_tags: list[tuple[str, bool, bool]] = []  # tag, excluded, starts an article
    open_of: Counter[str] = Counter()  # open elements of each tag
    excluded = articles = links = part = at = 0
    anchors = 0  # links begun in this block
    pieces: list[tuple[str, bool]] = []
    by_name: set[int] = set()  # places in open_tags that an article inside may open

    def flush() -> None:
        nonlocal anchors
        if pieces:
            text = " ".join(html.unescape("".join(t for t, _ in pieces)).split())
            if text:
                linked = sum(len("".join(html.unescape(t).split())) for t, link in pieces if link)
                beside = re.search(r"\w", html.unescape("".join(t for t, link in pieces if not link)))
                is_text = anchors == 1 and open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] in HEADINGS)
                blocks.append(Block(text, linked, part, articles > 0, linked > 0 and not beside and not is_text))
            pieces.clear()
        anchors = 0

    def close(tag: str) -> None:
        nonlocal excluded, articles, part
        if not open_of[tag]:
            return
        while open_tags:
            t, out, article = open_tags.pop()
            open_of[t] -= 1
            excluded -= out
            articles -= article
            part += out or article
            if t == tag:
                return

    for m in _MARKUP.finditer(page):
        if m.start() > at and not excluded:
            pieces.append((page[at : m.start()], links > 0))
        at = m.end()
        tag = (m["tag"] or "").lower()
        if not tag:
            continue
        if tag == "a":
            links = 0 if m["end"] else 1
            anchors += links
        if tag in INLINE:
            if tag == "br" and not excluded:
                pieces.append((" ", False))
            if not (m["attributes"] and not m["end"] and tag not in VOID and _marked(tag, m["attributes"])) and not (
                m["end"] and open_of[tag]
            ):
                continue
        else:
            flush()
            links = 0
        if m["end"]:
            close(tag)
        elif tag not in VOID and not m["attributes"].endswith("/"):
            if tag in ("p", "li", "dt", "dd", "td", "th", "tr", "option") and open_tags and open_tags[-1][0] == tag:
                close(tag)  # their end tags may be left out
            article = tag in ARTICLE
            # The page itself and its article are never excluded for their names; comments may be articles within it.
            whole = tag in ("html", "body") or article and not open_of["article"]
            marked = _is_hidden(m["attributes"]) if whole else _marked(tag, m["attributes"])
            out = tag in EXCLUDED and not (tag == "header" and articles) or marked
            if article and open_articles and not out:
                for i in by_name:
                    if i < len(open_tags) and open_tags[i][1]:
                        open_tags[i] = (open_tags[i][0], False, open_tags[i][2])
                        excluded -= 1
                by_name.clear()
            by_name.discard(len(open_tags))
            if out and (tag == "form" or tag not in EXCLUDED) and not _is_hidden(m["attributes"]):
                by_name.add(len(open_tags))
            if out or article:
                part += 1
            open_tags.append((tag, out, article))
            open_of[tag] += 1
            excluded += out
            articles += article
    if at < len(page) and not excluded:
        pieces.append((page[at:], links > 0))
    flush()
    return blocks


def first_pass(block: Block) -> bool | None:
    """Content, boilerplate or (None) undecided, judged by the block alone."""
    links = block.linked / max(1, len(block.text) - block.text.count(" "))
    if links > MAX_LINKS:
        return False
    words = block.text.lower().split()
    stop_words = sum(w.strip(".,;:!?()\"'") in STOP_WORDS for w in words) / len(words)
    if len(block.text) < SHORT:
        return False if links > SOME_LINKS else None
    if stop_words >= MANY_STOP_WORDS and links <= SOME_LINKS:
        return True if len(block.text) >= LONG else None
    if stop_words >= FEW_STOP_WORDS and len(block.text) >= LONG:
        return True
    return None if stop_words >= FEW_STOP_WORDS else False


def second_pass(blocks: list[Block], labels: list[bool | None]) -> list[bool]:
    """Undecided blocks take the label of the nearest decided block in their part.

    The earlier neighbour wins a tie.  Parts without a decided block are
    boilerplate.
    """
    size = len(blocks)
    before: list[int | None] = [None] * size
    after: list[int | None] = [None] * size
    for order, near, step in ((range(size), before, -1), (range(size - 1, -1, -1), after, 1)):
        for i in order:
            j = i + step
            if labels[i] is not None:
                near[i] = i
            elif 0 <= j < size and blocks[j].part == blocks[i].part:
                near[i] = near[j]
    out = []
    for i in range(size):
        near = [j for j in (before[i], after[i]) if j is not None]
        chosen = min(near, key=lambda j: abs(j - i), default=None)
        out.append(chosen is not None and bool(labels[chosen]))
    return out


def main_text(page: str | None) -> str:
    """The article's blocks in page order, one per line."""
    blocks = text_blocks(page or "")
    if any(b.in_article for b in blocks):
        kept = [b.in_article and not b.only_links for b in blocks]
    else:
        kept = second_pass(blocks, [first_pass(b) for b in blocks])
    return "\n".join(b.text for b, keep in zip(blocks, kept) if keep)


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` with ``text``, the main text of the column ``html``.

    Null and empty pages, and pages without content, give an empty text.  Broken
    markup is read as browsers do where that is simple: unclosed elements end
    with their parent.  An existing ``text`` column is replaced.
    """
    bound_batches(pages.sparkSession)

    @F.pandas_udf("string")
    def extract(sources: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in sources], dtype=object)

    return pages.withColumn("text", extract("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page, with its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
