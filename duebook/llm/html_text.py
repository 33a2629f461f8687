"""Extract the main text of web pages using two-pass block classification.

The first pass classifies each block independently by length, stop-word density, link density and
enclosing markup. The second pass reclassifies ambiguous blocks based on their nearest good or bad
neighbours. See Pomikálek, "Removing Boilerplate and Duplicate Content from Web
Corpora" (2011). Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.batches import to_object_array, sliced_udf
from duebook.llm.corpus import sanitize_text
from duebook.llm.stop_words import STOP_WORDS

GOOD = "good"
BAD = "bad"
LIKELY = "likely"
SHORT = "short"

# HTML tags grouped by their role in text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol p pre
    section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_NON_WRAPPER_TAGS = _BOILERPLATE_TAGS - {"form"}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_OPTIONAL_END_TAGS = frozenset("dd dt li td th tr".split())
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary
    consent contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter
    notice pagination popup promo related replies share sidebar social sponsor sponsored subscribe
    toolbar widget""".split()
)
# Class names that describe a wrapper's layout or a post's topics rather than the element.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_PUNCTUATION = ".,;:!?()\"'"
_SENTENCE_ENDS = (".", "!", "?", "。")
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")
_PAGE, _MAIN, _ARTICLE = range(3)
_NO_FURNITURE, _SURE_FURNITURE = 0, -1


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.1
    high_stop_density: float = 0.2
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS


class Block(NamedTuple):
    """A paragraph, heading, table cell or list item, with its markup context.

    ``heading`` is the block's heading tag, if any. A positive ``furniture`` value is the ID of the
    innermost enclosing form or container that looks like boilerplate but may be a layout wrapper.
    """

    text: str
    link_density: float
    heading: str
    furniture: int
    scope: int


def extract_main_text(
    pages: DataFrame, thresholds: BlockThresholds = BlockThresholds()
) -> DataFrame:
    """Return ``page_id``, ``url``, the extracted main ``text`` and ``n_chars`` for each row.

    Character references are decoded, whitespace within each block is collapsed, and blocks are
    joined with newlines. Null HTML and boilerplate-only pages produce empty text. Malformed markup
    is parsed on a best-effort basis. IDs and URLs pass through unchanged, including nulls.
    """

    def extract(documents: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(html, thresholds)
                for html in to_object_array(documents)
            ],
            pa.string(),
        )

    text = sliced_udf(extract, "string")(sanitize_text("html"))
    texts = pages.select("page_id", "url", text.alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def extract_page_text(
    html: str, thresholds: BlockThresholds = BlockThresholds()
) -> str:
    """Extract the main text of a single page.

    If the page has an article or main region, only that region is classified and its boundaries
    count as good neighbours, which preserves articles made up entirely of short lines. Page
    boundaries count as bad. If the first pass finds no good block, both the boundaries and the
    ``LIKELY`` blocks are treated as good.
    """
    blocks = _mark_teasers_as_boilerplate(
        _unmark_content_wrapper(_BlockParser().read(html), thresholds), thresholds
    )
    scope = max((block.scope for block in blocks if not block.furniture), default=_PAGE)
    if scope != _PAGE:
        blocks = [
            block for block in blocks if block.scope == scope and not block.furniture
        ]
    labels = [classify_block(block, thresholds) for block in blocks]
    edge = BAD if scope == _PAGE and GOOD in labels else GOOD
    if GOOD not in labels:
        labels = [GOOD if label == LIKELY else label for label in labels]
    labels = reclassify_by_context(labels, edge)
    return "\n".join(
        block.text for block, label in zip(blocks, labels) if label == GOOD
    )


def classify_block(block: Block, thresholds: BlockThresholds) -> str:
    """Return the first-pass label: ``GOOD`` or ``BAD``, or ``LIKELY`` or ``SHORT`` if ambiguous.

    Low stop-word density alone does not reject a block, since the stop-word list may not cover
    its language.
    """
    if block.furniture:
        return BAD
    if block.link_density > thresholds.max_link_density:
        return LIKELY if block.heading and block.scope != _PAGE else BAD
    if len(block.text) >= thresholds.short_length:
        words = [word.strip(_PUNCTUATION) for word in block.text.lower().split()]
        stop_density = sum(map(thresholds.stop_words.__contains__, words)) / len(words)
        if (
            stop_density >= thresholds.high_stop_density
            and len(block.text) >= thresholds.long_length
        ):
            return GOOD
        if (
            stop_density >= thresholds.low_stop_density
            or len(block.text) >= thresholds.long_length
        ):
            return LIKELY
    if block.heading or block.scope != _PAGE:
        return LIKELY
    if block.link_density or "©" in block.text:
        return BAD
    return LIKELY if block.text.endswith(_SENTENCE_ENDS) else SHORT


def reclassify_by_context(labels: Sequence[str], edge: str) -> list[str]:
    """Resolve ambiguous labels using the nearest good or bad neighbours (second pass).

    ``LIKELY`` blocks are resolved first and need one good neighbour; ``SHORT`` blocks need two.
    """
    for ambiguous_label, predicate in ((LIKELY, any), (SHORT, all)):
        prev_labels = _forward_fill_labels(labels, edge)
        next_labels = _forward_fill_labels(reversed(labels), edge)[::-1]
        labels = [
            (
                label
                if label != ambiguous_label
                else GOOD if predicate((left == GOOD, right == GOOD)) else BAD
            )
            for label, left, right in zip(labels, prev_labels, next_labels)
        ]
    return labels


def _forward_fill_labels(labels: Iterable[str], edge: str) -> list[str]:
    filled = accumulate(
        labels,
        lambda prev, label: label if label in (GOOD, BAD) else prev,
        initial=edge,
    )
    return list(filled)[1:]


def _unmark_content_wrapper(
    blocks: list[Block], thresholds: BlockThresholds
) -> list[Block]:
    """Clear the boilerplate flag on the container that holds the title and body text.

    This only applies when the page has no body text outside suspected boilerplate.
    """

    def is_body(block: Block) -> bool:
        unmarked_block = block._replace(furniture=_NO_FURNITURE)
        return (
            block.scope != _PAGE or classify_block(unmarked_block, thresholds) == GOOD
        )

    if any(is_body(block) for block in blocks if not block.furniture):
        return blocks
    title_container_ids = {
        block.furniture for block in blocks if block.heading == "h1"
    } - {_SURE_FURNITURE}
    candidate_ids = (
        block.furniture
        for block in blocks
        if block.furniture in title_container_ids and is_body(block)
    )
    wrapper_id = next(candidate_ids, None)
    return [
        (
            block._replace(furniture=_NO_FURNITURE)
            if block.furniture == wrapper_id
            else block
        )
        for block in blocks
    ]


def _mark_teasers_as_boilerplate(
    blocks: list[Block], thresholds: BlockThresholds
) -> list[Block]:
    """Mark ``article`` elements as boilerplate if the title and most body text are outside them."""
    content_blocks = [block for block in blocks if not block.furniture]
    title_scopes = {block.scope for block in content_blocks if block.heading == "h1"}
    if not title_scopes or _ARTICLE in title_scopes:
        return blocks
    chars_by_scope = Counter()
    for block in content_blocks:
        if block.scope == _ARTICLE or classify_block(block, thresholds) == GOOD:
            chars_by_scope[block.scope] += len(block.text)
    if chars_by_scope[max(title_scopes)] <= chars_by_scope[_ARTICLE]:
        return blocks
    return [
        block._replace(furniture=_SURE_FURNITURE) if block.scope == _ARTICLE else block
        for block in blocks
    ]


class _ElementContext(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors."""

    tag: str = ""
    unseen: bool = False
    furniture: int = _NO_FURNITURE
    link: bool = False
    heading: str = ""
    scope: int = _PAGE


class _BlockParser(HTMLParser):
    """Split a page into blocks, using an explicit element stack to support any nesting depth."""

    def __init__(self):
        super().__init__()
        self._blocks: list[Block] = []
        self._open = [_ElementContext()]
        self._open_tags: Counter[str] = Counter()
        self._elements = 0
        self._parts: list[str] = []
        self._linked_chars = 0
        self._after_break = False

    def read(self, html: str) -> list[Block]:
        # Browsers treat marked sections as comments and overlong character references as U+FFFD.
        # HTMLParser may raise on either, so rewrite them first.
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.replace("<![", "<!_[")))
        self.close()
        self._end_block()
        return self._blocks

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS or (tag == "br" and self._after_break):
            self._end_block()
        if tag == "br":
            self._parts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        if tag in _BLOCK_TAGS and not self._open[-1].unseen:
            self._close("p")
        if tag == "a" or (tag in _OPTIONAL_END_TAGS and self._open[-1].tag == tag):
            self._close(tag)
        self._elements += 1
        attributes = {name: value or "" for name, value in attrs}
        self._open.append(
            _build_element_context(self._open[-1], tag, attributes, self._elements)
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].unseen:
            self._parts.append(data)
            self._after_break &= data.isspace()
            self._linked_chars += (
                len(" ".join(data.split())) if self._open[-1].link else 0
            )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        open_count = self._open_tags[tag]
        while open_count and self._open_tags[tag] == open_count:
            if self._open[-1].tag in _BLOCK_TAGS:
                self._end_block()
            self._open_tags[self._open.pop().tag] -= 1

    def _end_block(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                context = self._open[-1]
                link_density = self._linked_chars / len(text)
                self._blocks.append(
                    Block(
                        text,
                        link_density,
                        context.heading,
                        context.furniture,
                        context.scope,
                    )
                )
            self._parts, self._linked_chars = [], 0


def _build_element_context(
    parent: _ElementContext, tag: str, attributes: dict[str, str], element_id: int
) -> _ElementContext:
    tag_and_role = {tag, attributes.get("role")}
    scope = (
        _ARTICLE
        if "article" in tag_and_role
        else _MAIN if "main" in tag_and_role else _PAGE
    )
    boilerplate_hints = {tag} & _BOILERPLATE_TAGS
    if attributes and scope != _MAIN and tag not in ("html", "body"):
        attribute_text = " ".join(
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        words = _NAME_WORD.findall(_DESCRIPTIVE_NAME.sub("", attribute_text))
        boilerplate_hints |= _BOILERPLATE_NAMES.intersection(map(str.lower, words))
    if parent.scope == _ARTICLE:
        boilerplate_hints -= {"header"}
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    is_inline_boilerplate = bool(boilerplate_hints) and tag not in _BLOCK_TAGS
    # Sites may wrap a whole page in a form or layout container, but never put ``main`` in a sidebar.
    boilerplate_id = _NO_FURNITURE if scope == _MAIN else parent.furniture
    if boilerplate_hints and boilerplate_id != _SURE_FURNITURE:
        boilerplate_id = _SURE_FURNITURE if tag in _NON_WRAPPER_TAGS else element_id
    return _ElementContext(
        tag,
        unseen=parent.unseen
        or is_hidden
        or is_inline_boilerplate
        or tag in _INVISIBLE_TAGS,
        furniture=boilerplate_id,
        link=parent.link or (tag == "a" and "href" in attributes),
        heading=tag if tag in _HEADINGS else parent.heading,
        scope=max(parent.scope, scope),
    )
