"""Main-content extraction from web pages using tag-path ratios (Wu, Li, Hu and Wu, 2013).

An article's paragraphs share a root-to-leaf tag path, and that path has more text and punctuation, in total
and per block, than the paths of menus and teasers. These four features are combined into one score per path.
Scores are then smoothed across nearby paths in the DOM tree, so that the article's headings, lists and short
lines also pass the threshold.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame

from shelfrank.llm.batches import with_batch_columns, as_utf8_text
from shelfrank.llm.html_blocks import HEADINGS, Block, Element, Page, parse_page

# Tags, and tokens in a class, id or role attribute, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert aside banner breadcrumb breadcrumbs comment commentlist
    comments complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion disqus foot
    footer gdpr header legal login masthead menu menubar modal nav navbar navigation newsletter notice overlay pager
    pagination popup promo recommended related replies reply respond responses search share sharing side sidebar
    signup social sponsor sponsored subscribe toolbar topbar widget widgets""".split()
)
# Tags that structure text without starting a new page section.
_TEXT_STRUCTURE_TAGS = HEADINGS | frozenset(
    "blockquote dd dl dt figure hgroup li ol p pre ul".split()
)
_PUNCTUATION = ".,;:!?。，、！？"
# Weight of text immediately after the headline, and its decay scale in characters.
_HEADLINE_WEIGHT = 5
_HEADLINE_DISTANCE_SCALE = 250
_SMOOTHED_LEVELS = 3
# Maximum number of blocks in an ad around its link, and maximum length of a comment byline in characters.
_TEASER_BLOCKS = 3
_BYLINE_LENGTH = 60
_HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(frozen=True)
class ExtractionConfig:
    """``threshold`` is a fraction of the page's top score; ``spread`` is the smoothing bandwidth in tree levels."""

    threshold: float = 0.4
    spread: float = 0.5
    max_link_share: float = 0.5


@dataclass
class _TagPath:
    """Blocks that share a tag path. ``scope`` is the page section they belong to."""

    scope: Element
    blocks: list[Block] = field(default_factory=list)


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Add ``text``, the article extracted from the full ``html``, and ``n_chars``, its length in code points.

    Blocks are emitted in document order, one per line, with HTML entities decoded and whitespace collapsed.
    Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on a best-effort
    basis. Paths with tied scores are kept or dropped together. Pages are processed row by row with no shuffle.
    """

    def extract_batch(batch) -> dict:
        texts = [
            extract_article_text(markup, config) for markup in batch["text"].to_pylist()
        ]
        return {"text": texts, "n_chars": list(map(len, texts))}

    return with_batch_columns(
        pages,
        [as_utf8_text("html")],
        "text string, n_chars long",
        lambda: extract_batch,
    )


def extract_article_text(
    markup: str, config: ExtractionConfig = ExtractionConfig()
) -> str:
    page = parse_page(markup)
    boilerplate = _find_boilerplate(page)
    blocks = [block for block in page.blocks if block.element not in boilerplate]
    headline = _find_headline(page, blocks)
    weights = _headline_proximity_weights(blocks, headline)
    comments = _find_comment_elements(page, blocks, headline)
    blocks = [block for block in blocks if block.element not in comments]
    paths = [
        path
        for path in _group_by_tag_path(page, blocks)
        if headline in path.blocks or not _is_link_list(path, config)
    ]
    if not paths:
        return ""
    raw_scores = [_score_path(path, weights.get(path.blocks[0], 1.0)) for path in paths]
    smoothed = _smooth_scores(page, paths, raw_scores, config.spread)
    min_score = config.threshold * max(smoothed)
    selected = {
        block
        for path, score in zip(paths, smoothed)
        if score >= min_score
        for block in path.blocks
    }

    # Preserve document order. Keep headings that introduce selected text and drop trailing ones.
    lines, precedes_content = [], False
    for block in reversed(blocks):
        is_heading = block.element.tag in HEADINGS
        is_headline = block is headline
        keep = (
            is_heading
            and precedes_content
            or block in selected
            and (not is_heading or is_headline or bool(lines))
        )
        lines += [block.text] * keep
        precedes_content = keep and not is_headline
    return "\n".join(reversed(lines))


def _find_headline(page: Page, blocks: list[Block]) -> Block | None:
    """Return the longest h1 or h2 contained in the page title, falling back to the first h1, then the first h2."""
    headings = (block for block in blocks if block.element.tag in ("h1", "h2"))
    return min(
        headings,
        key=lambda x: (-len(x.text) * (x.text in page.title), x.element.tag),
        default=None,
    )


def _find_comment_elements(
    page: Page, blocks: list[Block], headline: Block | None
) -> set[Element]:
    """Find unmarked user comments: repeated sibling elements outside the article that each start with a byline.

    Comments can outscore a short article, defined here as the smallest subtree with the headline and lead paragraph.
    """
    following = blocks[blocks.index(headline) + 1 :] if headline else ()
    lead = next(
        (block for block in following if len(block.text) > _BYLINE_LENGTH), None
    )
    if lead is None:
        return set()
    headline_ancestors = set(_ancestors(headline.element))
    article = _collect_subtrees(
        page, {next(x for x in _ancestors(lead.element) if x in headline_ancestors)}
    )
    first_blocks = {}
    for block in blocks:
        for element in takewhile(
            lambda x: x not in first_blocks, _ancestors(block.element)
        ):
            first_blocks[element] = block
    byline_flags = defaultdict(list)
    for element, first_block in first_blocks.items():
        if (
            element.tag in ("article", "div", "li")
            and element not in article
            and element.parent not in headline_ancestors
        ):
            is_byline = len(
                first_block.text
            ) <= _BYLINE_LENGTH and first_block.element.tag not in ("h1", "h2", "h3")
            byline_flags[element.parent, element.step].append(
                is_byline and element.blocks > 1
            )
    threads = {
        key for key, flags in byline_flags.items() if len(flags) > 1 and all(flags)
    }
    return _collect_subtrees(
        page,
        {
            element
            for element in first_blocks
            if (element.parent, element.step) in threads
        },
    )


def _headline_proximity_weights(
    blocks: list[Block], headline: Block | None
) -> dict[Block, float]:
    """Return the weight of a path starting at each block, decaying with the non-link text since the headline."""
    weights, distance = {}, 0
    for block in blocks[blocks.index(headline) :] if headline else ():
        weights[block] = 1 + (_HEADLINE_WEIGHT - 1) * math.exp(
            -distance / _HEADLINE_DISTANCE_SCALE
        )
        distance += 0 if block is headline else len(block.text) - block.linked_length
    return weights


def _group_by_tag_path(page: Page, blocks: list[Block]) -> list[_TagPath]:
    """Group blocks by tag path. Multi-block containers are keyed by position, other path steps by name."""
    body = page.elements[0]
    path_ids = {}
    path_keys = {body: body}
    scopes = {body: body}
    for element in page.elements[1:]:
        parent_scope = scopes[element.parent]
        step = element.step
        is_container = (
            element.tag in ("article", "main")
            or element.blocks > 1
            and element.tag not in _TEXT_STRUCTURE_TAGS
        )
        # Repeated sections and same-named siblings continue the same text, as does everything inside an article.
        is_continuation = element.has_twin and (
            len(step) > 1 or element.tag == "section"
        )
        inherits_scope = (
            parent_scope.tag == "article"
            or is_continuation
            and parent_scope is not body
        )
        scopes[element] = (
            element if is_container and not inherits_scope else parent_scope
        )
        path_keys[element] = (
            element
            if is_container
            else path_ids.setdefault((path_keys[element.parent], step), len(path_ids))
        )
    paths = {}
    for block in blocks:
        paths.setdefault(
            path_keys[block.element], _TagPath(scopes[block.element])
        ).blocks.append(block)
    return list(paths.values())


def _is_link_list(path: _TagPath, config: ExtractionConfig) -> bool:
    link_length = sum(block.linked_length for block in path.blocks)
    return link_length > config.max_link_share * sum(
        len(block.text) for block in path.blocks
    )


def _score_path(path: _TagPath, weight: float) -> float:
    """Score a path as text length times punctuation count, times the geometric mean of their per-block averages."""
    text = "".join(block.text for block in path.blocks)
    length = weight * (
        1 + len(text) - sum(block.linked_length for block in path.blocks)
    )
    punctuation = weight * (1 + sum(map(text.count, _PUNCTUATION)))
    return (
        length
        * punctuation
        * math.sqrt(length / len(path.blocks) * punctuation / len(path.blocks))
    )


def _smooth_scores(
    page: Page, paths: list[_TagPath], scores: list[float], spread: float
) -> list[float]:
    """Smooth scores with a Gaussian kernel over the number of levels from the source scope to a common ancestor.

    Each score is distributed over the ancestors of its scope, and each path sums the values on its own ancestors.
    Inset elements count as one level away from the surrounding text.
    """
    kernel = [
        math.exp(-0.5 * (level / spread) ** 2) for level in range(_SMOOTHED_LEVELS)
    ] + [0.0]
    totals = defaultdict(float)
    for path, score in zip(paths, scores):
        element = path.scope
        for weight, next_weight in zip(kernel, kernel[1:]):
            totals[element] += score * (weight - next_weight)
            element = element.parent or element
    for element in page.elements[1:]:
        totals[element] += totals[element.parent]
    insets = _find_inset_elements(
        page, paths[scores.index(max(scores))].blocks[0].element
    )
    weights = [kernel[path.blocks[0].element in insets] for path in paths]
    return [
        score + (totals[path.scope] - score) * weight
        for path, score, weight in zip(paths, scores, weights)
    ]


def _find_inset_elements(page: Page, best_element: Element) -> set[Element]:
    """Find prose inside single-block wrappers, small wrappers with a link-only block (e.g. ads) and repeated records.

    If the top-scoring path passes through such a wrapper, it and its siblings are treated as main content.
    """
    links = (
        block.element for block in page.blocks if block.linked_length == len(block.text)
    )
    teasers = {
        x
        for link in links
        for x in takewhile(lambda x: x.blocks <= _TEASER_BLOCKS, _ancestors(link))
    }
    wrappers = (x for x in page.elements if x.tag in ("div", "article"))
    candidates = {x for x in wrappers if x.blocks == 1 or x.has_twin or x in teasers}
    content_parents = {x.parent for x in _ancestors(best_element) if x in candidates}
    insets = _collect_subtrees(
        page, {x for x in candidates if x.parent not in content_parents}
    )
    return {
        element
        for element in insets
        if element.tag not in ("h1", "pre", "blockquote", "td", "th")
    }


def _find_boilerplate(page: Page) -> set[Element]:
    """Return elements that are hidden or have a boilerplate marker, along with their descendants.

    Markers such as ``has-sidebar`` are ignored on wrappers that contain the headline and most of the text. An
    article's header is not treated as the page header.
    """
    landmarks = {element for element in page.elements if element.tag in ("h1", "main")}
    for element in reversed(page.elements):
        if element in landmarks:
            landmarks.add(element.parent)
    in_article = _collect_subtrees(
        page, {element for element in page.elements if element.tag == "article"}
    )
    boilerplate_roots = set()
    for element in page.elements[1:]:
        markers = BOILERPLATE_NAMES.intersection(
            element.words_in("class", "id", "role")
        ) | BOILERPLATE_TAGS & {element.tag}
        if element in landmarks:
            wraps_page = (
                2 * element.length > page.elements[0].length and element.tag != "header"
            )
            markers = () if wraps_page or element in in_article else markers
        if (
            markers
            or "hidden" in element.attributes
            or _HIDDEN.search(element.attributes.get("style", ""))
        ):
            boilerplate_roots.add(element)
    return _collect_subtrees(page, boilerplate_roots)


def _ancestors(element: Element) -> Iterator[Element]:
    """Yield the element and its ancestors, innermost first."""
    while element:
        yield element
        element = element.parent


def _collect_subtrees(page: Page, roots: set[Element]) -> set[Element]:
    """Return ``roots`` and all their descendants."""
    found = set(roots) - {None}
    for element in page.elements:
        if element.parent in found:
            found.add(element)
    return found
