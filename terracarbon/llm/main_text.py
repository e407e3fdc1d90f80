"""Main text of web pages by two passes of block rules.

A page is cut into blocks at block-level tags.  Blocks inside frame elements
(menus, footers, sidebars, notices, adverts, forms, reader comments) go at
once, and if the page marks its article, only blocks inside it stay in play.
The first pass then classifies each block by link density, length and
stop-word density; short blocks and blocks of middling density stay
undecided.  The second pass gives those the label of their nearest decided
neighbours.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Frequent function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = frozenset(
    "a an and are as at be but by for from has have he in is it not of on or she that the they this to was we were "
    "which will with you der die das den dem des ein eine und ist im mit von zu auf für nicht sich auch als le la les "
    "un une et est dans des du de en que qui pour pas sur au avec ne se el los las una y es por con para no al lo "
    "del como il di che non per sono della o os do da em um uma não het een van op te dat zijn".split()
)

_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead title tr ul".split()
)
# Elements that are tracked from their opening to their closing tag.
_NESTED = frozenset(
    "article aside blockquote details dialog div dl fieldset figure footer form head header main menu nav ol section table ul "
    "span td tr a".split()
)
_FRAME_TAGS = frozenset("aside dialog fieldset footer head menu nav".split())
_FRAME_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words in a class or id that name a part of the page's frame.
_FRAME_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies copyright disclaimer footer "
    "gdpr header login masthead menu modal nav navbar navigation newsletter notice notices pager pagination paywall popup "
    "promo promoted recommended related share sharing sidebar signup social sponsor sponsored subscribe teaser toolbar widget".split()
)
_COMMENT_NAMES = frozenset("comment comments commentlist disqus discussion replies reply respond".split())
_RAW = "script|style|noscript|template|svg|iframe|object|textarea|select|button|math|canvas"

_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?P<raw>{_RAW})\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)|<[!?][^>]*>"
    r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?>[^>"']+|"[^"]*"|'[^']*')*+|[^>]*)>""",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LETTERS = re.compile(r"[^\W\d_]+")

SHORT, LONG = 70, 200
LINKED, FEW_STOP_WORDS, MANY_STOP_WORDS = 0.4, 0.1, 0.25


@dataclass
class _Block:
    in_article: bool
    mark: str  # what part of the frame it lies in, if any
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def _frame_mark(tag: str, attributes: str, in_article: bool) -> str:
    """"comment", "form" or "frame" if this element starts such a part of the page, else nothing."""
    if tag in _FRAME_TAGS or (tag == "header" and not in_article):
        return "frame"
    if "=" not in attributes or tag in ("a", "main"):
        return tag if tag == "form" else ""
    names = set()
    for kind, value in _NAMED.findall(attributes):
        value = value.strip("\"'")
        if kind.lower() == "role":
            if value.lower() in _FRAME_ROLES:
                return "frame"
        else:
            names.update(x.lower() for x in _PARTS.findall(value))
    if names & _COMMENT_NAMES:
        return "comment"
    if in_article:
        # The header of an article holds its title.
        names.discard("header")
    return "frame" if names & _FRAME_NAMES else tag if tag == "form" else ""


def _blocks(page: str) -> list[_Block]:
    """Text blocks outside the frame, in page order."""
    open_elements: list[tuple[str, bool, str, bool]] = []  # tag, and the state outside it
    in_article, mark, in_link = False, "", False
    done: list[_Block] = []
    forms = 0
    block = _Block(False, "")

    def text(part: str) -> None:
        if part:
            block.parts.append(part)
            if in_link:
                block.linked += len(part)

    at = 0
    for found in _TOKEN.finditer(page):
        text(page[at : found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if tag == "br":
            text(" ")
            continue
        if tag in _NESTED:
            if found["close"]:
                depth = next((i for i in range(len(open_elements) - 1, -1, -1) if open_elements[i][0] == tag), None)
                if depth is not None:
                    _, in_article, mark, in_link = open_elements[depth]
                    del open_elements[depth:]
            elif not found["attributes"].endswith("/"):
                open_elements.append((tag, in_article, mark, in_link))
                own = _frame_mark(tag, found["attributes"], in_article)
                if own == "form":
                    forms += 1
                    own = f"form {forms}"
                if tag == "a":
                    in_link = True
                elif tag in ("article", "main") and not own and mark != "comment":
                    # A page wrapper may be named for the sidebar beside it; the marked article still counts.
                    in_article, mark = True, ""
                else:
                    mark = mark if mark == "comment" else own or mark
        if tag in _BLOCK_TAGS:
            done.append(block)
        if tag in _BLOCK_TAGS or mark != block.mark:
            if tag not in _BLOCK_TAGS:
                done.append(block)
            block = _Block(in_article, mark)
    text(page[at:])
    done.append(block)
    for b in done:
        b.text = " ".join(html.unescape("".join(b.parts)).split()) if b.parts else ""
    # A form around running text wraps the page, as some servers write it, and is no part of the frame.
    wrappers = {b.mark for b in done if b.mark.startswith("form") and len(b.text) >= LONG and not b.linked}
    return [b for b in done if b.text and (not b.mark or b.mark in wrappers)]


def _first_pass(block: _Block, known_language: bool) -> bool | None:
    """True for main text, False for page frame, None if undecided."""
    size = len(block.text)
    if block.linked > LINKED * sum(map(len, block.parts)):
        return None if block.in_article else False
    if size < SHORT:
        return None
    words = _LETTERS.findall(block.text.lower())
    density = sum(w in STOP_WORDS for w in words) / max(len(words), 1)
    if density >= MANY_STOP_WORDS or (size >= LONG and (density >= FEW_STOP_WORDS or not known_language)):
        return True
    return False if density < FEW_STOP_WORDS and known_language and not block.in_article else None


def extract_main_text(page: str | None) -> str:
    """Main text of one page: blocks joined by an empty line; empty for a null or textless page.

    Everything inside a marked article is kept but the parts of the frame that
    stand there; so is a page that consists of short blocks only.
    """
    blocks = _blocks(page or "")
    if any(b.in_article for b in blocks):
        blocks = [b for b in blocks if b.in_article]
    known = any(w in STOP_WORDS for b in blocks for w in _LETTERS.findall(b.text.lower()))
    labels = [_first_pass(b, known) for b in blocks]
    before: list[bool | None] = []
    last = None
    for label in labels:
        last = label if label is not None else last
        before.append(last)
    kept, after = [], None
    for i in range(len(blocks) - 1, -1, -1):
        after = labels[i] if labels[i] is not None else after
        if labels[i] is None:
            neighbours = {before[i], after} - {None}
            keep = neighbours != {False} or blocks[i].in_article
        else:
            keep = bool(labels[i])
        if keep:
            kept.append(blocks[i].text)
    return "\n\n".join(reversed(kept))


def main_text(pages: DataFrame, page: str = "html", into: str = "text") -> DataFrame:
    """Add the main text of every page; a column named ``into`` is replaced."""

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([extract_main_text(x) for x in column.to_pylist()], pa.string())

    return pages.withColumn(into, extract(F.col(page)))


def run_main_text(spark, root: str) -> DataFrame:
    """Main text of every page, with its length in code points."""
    pages = spark.read.parquet(f"{root.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
