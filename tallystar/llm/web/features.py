"""Feature extraction from a block's ancestors, text statistics and position in the page.

No feature depends on the words in the text, so the model is language-independent.
"""

import re
from collections import Counter
from functools import lru_cache
from math import sqrt

from tallystar.llm.web.blocks import Element, Page

# Hints about an element's purpose, matched as whole words in its tag, class, id or role.
_HINTS = {
    "menu": r"nav|navi|navigation|menu|(bread)?crumb|pagination|pager|toolbar|tabs|toc|skip|tags",
    "header": r"header|masthead|topbar|head|hdr|top|logo|brand",
    "footer": r"foot|footer|copyright|colophon|contentinfo|ftr|legal|bottom|imprint",
    "aside": r"a?side|sidebar|widget|related|recommend(ed|ation)?|popular|trending|teaser|rail"
    r"|complementary",
    "notice": r"cookie|consent|gdpr|notice|banner|popup|modal|overlay|(alert)?dialog|alert|paywall",
    "advert": r"ad|adsbygoogle|advert(isement|ising|orial)?|sponsor(ed)?|promo(ted|tion)?",
    "form": r"form|button|label|search|login|signup|subscri(be|ption)|newsletter",
    "social": r"share|sharing|social|follow",
    "byline": r"byline|meta|author|date|dateline|posted",
    "comments": r"comment|repl(y|ies)|respon(d|ses)|discuss(ion)?|disqus|thread|feedback|reviews",
    "content": r"article|main|content|entry|post|story|text|prose",
}
# Sites also concatenate a hint with a position or layout word, as in ``topnav`` or ``adbox``.
_HINT_PREFIXES = "site|page|main|sub|top|bottom|left|right|side|global|primary|mobile|post|article|cookie"
_HINT_SUFFIXES = "bar|box|slot|unit|list|link|item|area|block|body|form|menu|nav|wrap|wrapper|container"
_HINT_WORDS = {
    hint: re.compile(
        rf"\b(?:{_HINT_PREFIXES})?(?:{words})s?(?:(?:{_HINT_SUFFIXES})s?)?\b"
    )
    for hint, words in _HINTS.items()
}
# Modifiers such as ``has-comments`` describe what accompanies an element, not its purpose.
_MODIFIER = re.compile(r"(?<!\S)(has|with|without|no|tag|category)[-_]\S+")
# Ambiguous hint keywords: common words that may just name the topic of a section.
_TOPICAL_WORDS = frozenset(
    "alert bottom brand consent copyright date dialog discuss discussion feedback follow foot form "
    "head label legal meta notice popular promotion rail recommend recommendation recommended "
    "related response review search sharing side social thread top".split()
)
_CONTENT = frozenset({"content"})
_SEMANTIC_TAGS = frozenset(
    "article aside blockquote figure footer form header main nav ol section table ul".split()
)
_HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4"})
# Elements that can be a single paragraph or directly contain a whole article.
_CONTAINER_TAGS = frozenset({"", "body", "main", "article", "section", "div", "td"})
_SENTENCE_ENDS = tuple('.!?"”»…。')

FeatureSet = frozenset[str]


@lru_cache(maxsize=4096)
def _match_hint_words(tag: str, names: str) -> tuple[tuple[str, str], ...]:
    """Return a (hint, matched word) pair for each hint that matches an element."""
    names = _MODIFIER.sub("", names)
    words = "" if tag in ("html", "body") else re.sub("[^a-z]+", " ", f"{tag} {names}")
    matches = {hint: pattern.search(words) for hint, pattern in _HINT_WORDS.items()}
    return tuple(
        (hint, match[0].removesuffix("s")) for hint, match in matches.items() if match
    )


@lru_cache(maxsize=4096)
def _get_hints(tag: str, names: str) -> FeatureSet:
    hints = frozenset(hint for hint, _ in _match_hint_words(tag, names))
    return hints - _CONTENT or hints


def inherited_hints(
    page: Page, ignored: frozenset[Element] = frozenset()
) -> dict[Element, FeatureSet]:
    """Map each element to its own and its ancestors' hints. ``ignored`` elements add no hints."""
    hints: dict = {None: frozenset()}
    for element in page.elements:
        own_hints = () if element in ignored else _get_hints(element.tag, element.names)
        hints[element] = (
            hints[element.parent] | own_hints if own_hints else hints[element.parent]
        )
    return hints


def inherited_tags(page: Page) -> dict[Element, FeatureSet]:
    """Map each element to its own and its ancestors' semantic tags."""
    tags: dict = {None: frozenset()}
    for element in page.elements:
        inherited = tags[element.parent]
        tags[element] = (
            inherited | {element.tag} if element.tag in _SEMANTIC_TAGS else inherited
        )
    return tags


def _get_ancestor_path(element: Element | None, max_length: int = -1) -> list[Element]:
    path = []
    while element and len(path) != max_length:
        path.append(element)
        element = element.parent
    return path


def _find_repeated_elements(page: Page) -> set[Element]:
    """Find identically named sibling containers, such as comments or teasers, and their subtrees."""
    containers = {element.parent for element in page.elements}
    counts = Counter(
        (element.parent, element.tag, element.names) for element in page.elements
    )
    repeated = set()
    for element in page.elements:
        is_repeated = (
            element.names and counts[element.parent, element.tag, element.names] > 1
        )
        if element.parent in repeated or (is_repeated and element in containers):
            repeated.add(element)
    return repeated


def _find_leading_headings(page: Page) -> dict[Element, str]:
    """Map elements to the tag of their leading heading, or an empty string if there is none."""
    headings: dict[Element, str] = {}
    for block in page.blocks:
        tag = block.element.tag
        for height, element in enumerate(_get_ancestor_path(block.element, 4)):
            headings.setdefault(
                element, tag if tag in _HEADING_TAGS and height == 1 else ""
            )
    return headings


def _find_boilerplate_ancestors(
    page: Page, ignored: frozenset[Element]
) -> dict[Element, Element | None]:
    """Map each element to its nearest non-ignored ancestor-or-self with a boilerplate hint."""
    ancestors: dict = {None: None}
    for element in page.elements:
        is_boilerplate = (
            element not in ignored and _get_hints(element.tag, element.names) - _CONTENT
        )
        ancestors[element] = element if is_boilerplate else ancestors[element.parent]
    return ancestors


def find_boilerplate_sections(page: Page) -> set[Element]:
    """Find sections and heading-led containers that have a boilerplate hint and contain prose."""
    headings = _find_leading_headings(page)
    return {
        element
        for block in page.blocks
        if block.element.tag not in _HEADING_TAGS and block.link_share <= 0.6
        for element in _get_ancestor_path(block.element, 2)
        if element.tag == "section"
        or (element.tag in _CONTAINER_TAGS and headings[element])
        if _get_hints(element.tag, element.names) - _CONTENT
    }


def _find_content_root(
    page: Page,
    hints: dict[Element, FeatureSet],
    headings: dict[Element, str],
    repeated: set[Element],
) -> Element:
    """Return the top-scoring element by the amount and proximity of its likely content blocks."""
    scores: Counter = Counter()
    for block in page.blocks:
        block_hints = hints[block.element]
        penalty = (
            0.01 if "comments" in block_hints else 0.1 ** len(block_hints - _CONTENT)
        )
        penalty *= 0.5 if block.element in repeated else 1
        block_score = sqrt(len(block.text)) * (1 - block.link_share) * penalty
        weights = (
            (1, 0.7, 0.35) if block.element.tag in _CONTAINER_TAGS else (0, 1, 0.5)
        )
        for element, weight in zip(
            _get_ancestor_path(block.element, 3), weights, strict=False
        ):
            scores[element] += (
                block_score * weight * (2 if "content" in block_hints else 1)
            )

    def get_boosted_score(element: Element) -> float:
        heading_tags = (headings[element], headings.get(element.parent))
        return scores[element] * (
            3 if "h1" in heading_tags else 1.5 if "h2" in heading_tags else 1
        )

    return max(scores, key=get_boosted_score)


def _get_block_positions(page: Page, content_root: Element) -> list[int | str]:
    """Return each block's depth in the content root (capped at 3), or ``before`` or ``after``."""
    depths = {content_root: 0}
    for element in page.elements:
        if element.parent in depths:
            depths[element] = min(3, depths[element.parent] + 1)
    positions, side = [], "before"
    for block in page.blocks:
        side = "after" if block.element in depths else side
        positions.append(depths.get(block.element, side))
    return positions


def _find_article_elements(
    page: Page, content_root: Element, headings: dict[Element, str]
) -> set[Element]:
    """Return the subtree of the nearest article enclosing the content root.

    Fall back to the root or its parent if it has a title heading, and otherwise to the root.
    """
    ancestors = _get_ancestor_path(content_root)
    candidates = [node for node in ancestors if node.tag == "article"]
    candidates += [
        node for tag in ("h1", "h2") for node in ancestors[:2] if headings[node] == tag
    ]
    article = {(candidates or ancestors)[0]}
    for element in page.elements:
        if element.parent in article:
            article.add(element)
    return article


def _path(element: Element) -> tuple:
    return tuple((node.tag, node.names) for node in _get_ancestor_path(element, 2))


def _find_dominant_path(page: Page, positions: list[int | str]) -> tuple:
    """Return the element/parent path (tags and names) with the most text in the content root."""
    lengths: Counter = Counter()
    for block, position in zip(page.blocks, positions, strict=True):
        lengths[_path(block.element)] += (
            len(block.text) if isinstance(position, int) else 0
        )
    return max(lengths, key=lengths.get)


def _text_features(page: Page) -> list[list[str]]:
    """Extract length and link density features for each block and its group of siblings."""
    counts = Counter()
    lengths = Counter()
    link_lengths = Counter()
    for block in page.blocks:
        counts[block.element.parent] += 1
        lengths[block.element.parent] += len(block.text)
        link_lengths[block.element.parent] += len(block.text) * block.link_share
    max_length = max(lengths.values())
    return [
        [
            f"length {min(9, len(block.text).bit_length())}",
            f"links {round(3 * block.link_share)}",
            f"sentence {block.text.endswith(_SENTENCE_ENDS)}",
            f"copyright {'©' in block.text}",
            f"blocks around {min(4, counts[parent].bit_length())} {block.element.tag in _CONTAINER_TAGS}",
            f"share around {4 * (lengths[parent] - link_lengths[parent]) // max_length}",
            f"links around {round(3 * link_lengths[parent] / lengths[parent])}",
        ]
        for block in page.blocks
        for parent in [block.element.parent]
    ]


def _structure_features(
    page: Page,
    content_root: Element,
    headings: dict[Element, str],
    repeated: set[Element],
) -> list[list[str]]:
    """Extract each block's position and markup similarity relative to the content root."""
    positions = _get_block_positions(page, content_root)
    dominant_path = _find_dominant_path(page, positions)
    article = _find_article_elements(page, content_root, headings)
    title_tag = headings[content_root] or headings.get(content_root.parent)
    feature_rows, past_title = [], False
    for block, position in zip(page.blocks, positions, strict=True):
        element = block.element
        parent = block.element.parent
        past_title |= element.tag == "h1"
        kind = f"{element.tag} named {bool(element.names)}"
        is_dominant = _path(element) == dominant_path
        features = [
            f"story {element in article}",
            f"place {position} heading {element.tag in _HEADING_TAGS} holder {element.tag in _CONTAINER_TAGS}",
            f"usual {is_dominant} listed {element in repeated}",
            f"usual {is_dominant} {kind}",
            f"story {element in article} {kind} usual tag {element.tag == dominant_path[0][0]}",
            f"place {position} past title {past_title} beside {parent is content_root.parent}",
            f"place {position} core title {title_tag} listed {element in repeated}",
            f"opened by {headings.get(parent)} holder {element.tag in _CONTAINER_TAGS}",
        ]
        feature_rows.append(features)
    return feature_rows


def block_features(page: Page) -> list[list[str]]:
    """Return the active feature names for each block.

    Every block gets text and structure features. Under an element with a boilerplate hint these
    are prefixed to give them separate weights, since the hint may be accurate, as for comments, or
    just name the topic of a section, such as the discussion in a paper.
    """
    if not page.blocks:
        return []
    hints = inherited_hints(page)
    tags = inherited_tags(page)
    headings = _find_leading_headings(page)
    repeated = _find_repeated_elements(page)
    content_root = _find_content_root(page, hints, headings, repeated)
    # Ignore the content root's wrappers: a name like ``sidebar-layout`` does not describe the content.
    wrappers = frozenset(_get_ancestor_path(content_root))
    local_hints = inherited_hints(page, wrappers)
    boilerplate_ancestors = _find_boilerplate_ancestors(page, wrappers)
    article = _find_article_elements(page, content_root, headings)
    sections = {
        node
        for node in find_boilerplate_sections(page)
        if node in article or node.parent is content_root.parent
    }
    has_content = any("content" in hints[block.element] for block in page.blocks)
    has_boilerplate = any(
        local_hints[block.element] - _CONTENT for block in page.blocks
    )

    feature_rows = []
    structure_rows = _structure_features(page, content_root, headings, repeated)
    for block, text_row, structure_row in zip(
        page.blocks, _text_features(page), structure_rows, strict=True
    ):
        element = block.element
        in_content = "content" in hints[element] or "article" in tags[element]
        general = [
            *structure_row[:3],
            f"tag {element.tag}",
            f"all links {block.link_share > 0.6}",
        ]
        details = [
            *structure_row[3:],
            *(f"under {tag}" for tag in tags[element]),
            *text_row,
        ]
        if ancestor := boilerplate_ancestors[element]:
            is_title = element.tag in ("h1", "h2") and in_content
            hint_features = [
                f"marked {hint} title {is_title}"
                for hint in local_hints[element] - _CONTENT
            ]
            is_topical = all(
                word in _TOPICAL_WORDS
                for _, word in _match_hint_words(ancestor.tag, ancestor.names)
            )
            prefix = (
                f"marked section topical {is_topical}"
                if ancestor in sections
                else "marked"
            )
            feature_rows.append(
                [
                    prefix,
                    *hint_features,
                    *(f"{prefix} {feature}" for feature in general + details),
                ]
            )
        else:
            general += [
                f"page marks {has_boilerplate}",
                f"wrapped {bool(hints[element] - _CONTENT)}",
            ]
            content_crosses = [
                f"{feature} content {in_content} of {has_content}"
                for feature in general
            ]
            feature_rows.append([*general, *content_crosses, *details])
    return feature_rows
