"""Extract the main text of web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a tag path from the root and contain long, punctuated text.

1. Sum text length and punctuation for each path, discounting link text.
2. Combine each path's two per-block ratios with its two sums under each parent element. The sums
   distinguish an article, whose paragraphs are siblings, from comments in separate containers.
3. Smooth the scores over the tree: headings, lists, quotes and tables near the best path inherit
   its score, while the scores of distant paths decay.
4. Select the blocks whose paths score above a threshold.

Elements that the markup identifies as navigation, ads or other boilerplate are excluded. Pages are
processed independently, so the job is a single pass with no shuffle and no skew from large hosts.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate, pairwise, takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicloom.llm.html_blocks import (
    CONTAINER_TAGS,
    TextBlock,
    Element,
    Page,
    parse_page,
)
from topicloom.llm.rows import text_or_empty

PUNCTUATION = re.compile(r"[.,;:!?。，、；：！？،؛؟।]")
# Tags and class, id or role tokens that identify boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs
    comment commentlist comments complementary consent contentinfo cookie cookies copyright
    discussion disqus foot footer gdpr header login masthead menu modal nav navbar navigation
    newsletter notice pager pagination popup promo related replies reply respond share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
ARTICLE_TAGS = ("article", "main")
PAGE_TAGS = ("html", "body")
# Score multiplier for paths inside an article element, applied again directly below a headline.
ARTICLE_BONUS = 4.0
# Score decay factor for each container between a path and the best path.
CONTAINER_DECAY = 0.5
RELATIVE_SCORE_THRESHOLD = 0.25


def extract_main_text(
    pages: DataFrame, html_column: str = "html", *passthrough_columns: str
) -> DataFrame:
    """Return each page's passthrough columns, content ``blocks`` and their concatenated ``text``.

    Entities are decoded and whitespace within a block is collapsed. Null, empty or content-free
    pages yield no blocks and empty text. Long, deeply nested and malformed pages are parsed in
    full. Ties go to the first path on the page. Rows are processed independently, so duplicate rows
    and nulls in ``passthrough_columns`` are preserved. Other columns are ignored.
    """
    blocks = content_blocks(text_or_empty(html_column))
    return pages.select(
        *passthrough_columns,
        blocks.alias("blocks"),
        F.array_join(blocks, " ").alias("text"),
    )


def content_blocks(html: Column) -> Column:
    """Extract the text of a page's content blocks, in document order."""

    @F.arrow_udf("array<string>")
    def extract(pages: pa.Array) -> pa.Array:
        extracted = (select_content(parse_page(page.as_py() or "")) for page in pages)
        return pa.array(extracted, pa.list_(pa.string()), size=len(pages))

    return extract(F.make_valid_utf8(html))


def select_content(page: Page) -> list[str]:
    boilerplate = _find_boilerplate(page)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    if not blocks:
        return []
    blocks_by_path = defaultdict(list)
    sibling_groups = defaultdict(list)
    for block in blocks:
        blocks_by_path[block.element.path].append(block)
        sibling_groups[_sibling_group_key(block)].append(block)
    path_ratios = {
        path: _content_score(members) / len(members)
        for path, members in blocks_by_path.items()
    }
    bonuses = _markup_bonuses(page, blocks)
    scores = {
        key: path_ratios[key[0]] ** 0.25
        * _content_score(members) ** 0.75
        * bonuses[members[0].element]
        for key, members in sibling_groups.items()
    }
    best_key = max(scores, key=scores.get)
    weights = _proximity_weights(
        page, blocks, max(sibling_groups[best_key], key=lambda block: len(block.text))
    )
    non_link_ratios = {
        key: _non_link_ratio(members) for key, members in sibling_groups.items()
    }

    def smooth_score(block: TextBlock) -> float:
        key = _sibling_group_key(block)
        weight = weights[block.element]
        if weight < 1:
            return scores[key] * weight
        return scores[best_key] * (
            1 if block.element.tag == "h1" else non_link_ratios[key]
        )

    return [
        block.text
        for block in blocks
        if smooth_score(block) > RELATIVE_SCORE_THRESHOLD * scores[best_key]
    ]


def _sibling_group_key(block: TextBlock) -> tuple[int, Element | None]:
    """Return the grouping key shared by sibling blocks with the same tag path."""
    return block.element.path, block.element.parent


def _content_score(blocks: list[TextBlock]) -> float:
    """Return the geometric mean of text length and punctuation count, discounted by link density."""
    length = sum(len(block.text) for block in blocks)
    punctuation_count = sum(len(PUNCTUATION.findall(block.text)) for block in blocks)
    return math.sqrt(length * (1 + punctuation_count)) * _non_link_ratio(blocks)


def _non_link_ratio(blocks: list[TextBlock]) -> float:
    return 1 - sum(block.linked for block in blocks) / sum(
        len(block.text) for block in blocks
    )


def _find_boilerplate(page: Page) -> set[Element]:
    """Return the elements marked as boilerplate, along with their descendants.

    Markers are ignored on elements that wrap the article and on the article's own header.
    """
    text_offsets = [
        0,
        *accumulate(len(block.text) - block.linked for block in page.blocks),
    ]
    containers_by_tag = {tag: set() for tag in ("main", "article", "h1")}
    for element in reversed(page.elements):
        for tag, containers in containers_by_tag.items():
            if element.tag == tag or element in containers:
                containers.update((element, element.parent))
    boilerplate, in_article = set(), set()
    for element in page.elements[1:]:
        if element.tag in ARTICLE_TAGS or element.parent in in_article:
            in_article.add(element)
        markers = element.names & BOILERPLATE_NAMES | {element.tag} & BOILERPLATE_TAGS
        has_most_text = (
            2 * (text_offsets[element.end] - text_offsets[element.first])
            > text_offsets[-1]
        )
        has_headline = element in containers_by_tag["h1"]
        wraps_article = element.tag in PAGE_TAGS or element in containers_by_tag["main"]
        wraps_article = (
            wraps_article
            or has_most_text
            and (has_headline or markers == {"form"} and not containers_by_tag["h1"])
        )
        is_article_header = (
            markers == {"header"} and has_headline and element in in_article
        )
        if (
            element.parent in boilerplate
            or markers
            and not (wraps_article or is_article_header)
        ):
            boilerplate.add(element)
    return boilerplate


def _markup_bonuses(page: Page, blocks: list[TextBlock]) -> dict[Element, float]:
    """Compute each element's score multiplier for being inside an article or near a headline."""
    headline_parents = {
        block.element.parent for block in blocks if block.element.tag == "h1"
    }
    in_article, proximity = {None: False}, {None: 0.0}
    for element in page.elements:
        in_article[element] = element.tag in ARTICLE_TAGS or in_article[element.parent]
        proximity[element] = (
            1 if element in headline_parents else _inherited_weight(proximity, element)
        )
    return {e: ARTICLE_BONUS ** (in_article[e] + proximity[e]) for e in page.elements}


def _proximity_weights(
    page: Page, blocks: list[TextBlock], top_block: TextBlock
) -> dict[Element, float]:
    """Compute element weights: 1 in the article around ``top_block``, decaying per container."""
    article, headline = _find_article(blocks, top_block)
    body = [
        b
        for b in blocks
        if b.element.path == top_block.element.path and _contains_block(article, b)
    ]
    # A heading, list or table between two paragraphs is content, even in its own container.
    embedded_blocks = (
        block
        for block in blocks
        if body[0].place < block.place < body[-1].place
        and block.element.tag not in CONTAINER_TAGS | {"p"}
    )
    weights = {article: 1.0}
    for block in body:
        for element in takewhile(
            lambda e: e not in weights, _self_and_ancestors(block.element)
        ):
            weights[element] = 1.0
    for child, parent in pairwise(_self_and_ancestors(article)):
        has_more_blocks = parent.end - parent.first > child.end - child.first
        is_boundary = has_more_blocks and not child.continues_parent
        weights[parent] = weights[child] * (CONTAINER_DECAY if is_boundary else 1)
    weights |= {
        block.element: 1.0 for block in (headline or top_block, *embedded_blocks)
    }
    for element in page.elements:
        if element not in weights:
            weights[element] = _inherited_weight(weights, element)
    return weights


def _find_article(
    blocks: list[TextBlock], top_block: TextBlock
) -> tuple[Element, TextBlock | None]:
    """Return the article's container and its headline, which may be in a container of its own.

    Uses the nearest container of ``top_block`` that is an article or contains a preceding headline.
    Falls back to the nearest one that contains another block with the same tag path.
    """
    containers = [
        e
        for e in _self_and_ancestors(top_block.element)
        if e.tag in CONTAINER_TAGS or e.tag == "td"
    ]
    headlines = [
        b for b in blocks if b.element.tag == "h1" and b.place <= top_block.place
    ]
    headline = headlines[-1] if headlines else None
    for container in containers:
        has_headline = headline is not None and _contains_block(container, headline)
        if container.tag in PAGE_TAGS:
            has_headline = has_headline and headline.element.parent is container
        if has_headline or container.tag == "article":
            return container, headline if has_headline else None
    path_blocks = [
        block for block in blocks if block.element.path == top_block.element.path
    ]
    position = path_blocks.index(top_block)
    neighbours = (
        path_blocks[max(position - 1, 0) : position]
        + path_blocks[position + 1 : position + 2]
    )
    common_ancestors = (
        container
        for container in containers
        if any(_contains_block(container, block) for block in neighbours)
    )
    container = next(common_ancestors, containers[0])
    return (
        containers[0]
        if container.tag in PAGE_TAGS and container is not top_block.element.parent
        else container
    ), None


def _contains_block(element: Element, block: TextBlock) -> bool:
    return element.first <= block.place < element.end


def _inherited_weight(weights: dict[Element, float], element: Element) -> float:
    starts_section = element.tag in CONTAINER_TAGS and not element.continues_parent
    return weights[element.parent] * (CONTAINER_DECAY if starts_section else 1)


def _self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element is not None:
        yield element
        element = element.parent
