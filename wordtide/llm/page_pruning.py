"""Extract page features for a site's style tree, and use that tree to remove boilerplate from the page.

Entropy detects content repeated across a site. It misses adverts and comments that vary between pages,
and gives no signal for single-page sites. Markup cues therefore act as a prior: marked boilerplate has
zero importance, and text inside a marked article requires more evidence to be pruned.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

from wordtide.llm.page_tree import (
    CONTENT,
    SECTION_TAGS,
    FRAME,
    FURNITURE,
    HEADER,
    NAMED_CONTENT,
    PARAGRAPH_TAGS,
    SUBHEADING_TAGS,
    Element,
    PageTree,
    signed_hash,
)

# Weight of content importance in the composite score; presentation gets the remainder.
_CONTENT_WEIGHT = 0.9
_ARTICLE_PRIOR, _NEUTRAL_PRIOR = 1.0, 0.5
_MENU_LINK_DENSITY = 0.7
_MAX_STAMP_CHARS = 200
# An untitled form or layout element with at least this fraction of the page's text may wrap the article.
_WRAPPER_TEXT_RATIO = 0.9
# Headings of sections that follow an article, and captions of boilerplate containers in general.
_TRAILING_SECTION_TITLES = r"(reader |user )?comments?|replies|leave a \w+|related( articles| posts| stories)?|most (read|popular)"
_TRAILING_SECTION_PATTERN = re.compile(
    rf"(?i)\W*(\d+ )?({_TRAILING_SECTION_TITLES})[\W\d]*"
)
_BOILERPLATE_CAPTION_PATTERN = re.compile(
    rf"(?i)\W*(\d+ )?({_TRAILING_SECTION_TITLES}|advertisement|sponsored|share this( \w+)?)[\W\d]*"
)
_SENTENCE_ENDS = tuple(".!?。！？")
_DIGITS_PATTERN = re.compile(r"\d+")


class NodeStatistics(NamedTuple):
    """Statistics for a style tree node: page count, style and content entropy (0 to 1), and mean text length."""

    n_pages: float
    style_importance: float
    content_importance: float
    mean_chars: float


_UNSHARED_NODE_STATS = NodeStatistics(1, 0, 0, 0)


class Page:
    """A parsed page's `elements` (parents first) and text `blocks`, excluding those marked up as boilerplate."""

    def __init__(self, host: str, html: str):
        tree = PageTree(host, html)
        subtree_chars = {element: element.n_chars for element in tree.elements}
        titled = set()
        content_ancestors = set()
        for element in reversed(tree.elements[1:]):
            subtree_chars[element.parent] += subtree_chars[element]
            if element in titled or element.tag in ("h1", "main"):
                titled.update((element, element.parent))
            if element.cue in (NAMED_CONTENT, CONTENT) or (
                element in content_ancestors and element.cue <= FRAME
            ):
                content_ancestors.add(element.parent)

        root = tree.elements[0]
        nested_articles = set(_find_nested_articles(tree.elements)) - titled
        self._in_article = {root: False}
        for element in tree.elements[1:]:
            if (
                element.parent not in self._in_article
                or element.cue == FURNITURE
                or element in nested_articles
            ):
                continue
            in_article = self._in_article[element.parent]
            if element.cue >= HEADER:
                wraps_page = (
                    2 * subtree_chars[element] > subtree_chars[root]
                    and element.tag != "header"
                )
                is_layout_wrapper = (
                    element.cue == FRAME
                    and subtree_chars[element]
                    >= _WRAPPER_TEXT_RATIO * subtree_chars[root]
                )
                if not (
                    element in titled
                    and (in_article or wraps_page)
                    or element in content_ancestors
                    and is_layout_wrapper
                ):
                    continue
            self._in_article[element] = in_article or element.cue == CONTENT
        self.elements = list(self._in_article)
        self.blocks = [
            (element, text)
            for element, text in tree.blocks
            if element in self._in_article
        ]

    def observations(self) -> list[tuple[int, int, int]]:
        """Return distinct (node, feature, character count) tuples for each node's style and text blocks.

        A style is the sequence of an element's children and has a character count of 0. Short blocks that
        differ only in digits, such as dates and counters, map to the same feature.
        """
        styles = {element.node: element.child_labels for element in self.elements}
        feature_lengths = {
            (node, signed_hash(str(style)) if style else 0): 0
            for node, style in styles.items()
        }
        for element, text in self.blocks:
            mask_digits = len(text) <= _MAX_STAMP_CHARS and element.tag not in (
                "td",
                "h1",
            )
            feature_lengths[
                element.node,
                signed_hash(_DIGITS_PATTERN.sub("0", text) if mask_digits else text, 1),
            ] = len(text)
        return [
            (node, feature, n_chars)
            for (node, feature), n_chars in feature_lengths.items()
        ]

    def main_text(
        self, tree: Mapping[int, NodeStatistics], min_importance: float
    ) -> str:
        """Return the text of the main content subtree, one block per line, pruning low-importance branches."""
        importance, node_chars = {}, {}
        n_site_pages = tree.get(self.elements[0].node, _UNSHARED_NODE_STATS).n_pages
        for element in self.elements:
            n_pages, _, content_importance, n_chars = tree.get(
                element.node, _UNSHARED_NODE_STATS
            )
            prior = _ARTICLE_PRIOR if self._in_article[element] else _NEUTRAL_PRIOR
            # A node seen on few of the site's pages is weak evidence: they may be near duplicates of one article.
            evidence = (n_pages - 1) * n_pages / n_site_pages
            importance[element] = (prior + evidence * content_importance) / (
                1 + evidence
            )
            if n_pages > 1:
                node_chars[element.node] = n_chars
            else:
                node_chars[element.node] = (
                    node_chars.get(element.node, 0) + element.n_chars
                )
        noisy = self._noisy_branches(tree, importance, min_importance)
        informative = {
            element: weight
            for element, weight in importance.items()
            if weight >= min_importance
        }
        root, main_paths, unrelated_sections = self._main_branch(
            informative, node_chars
        )

        retained = {root}
        for element in self.elements:
            if element.parent in retained and (
                element in main_paths
                or not (element in noisy or element in unrelated_sections)
            ):
                retained.add(element)
        return "\n".join(
            text
            for element, text in self.blocks
            if element in retained and element in informative
        )

    def _noisy_branches(
        self,
        tree: Mapping[int, NodeStatistics],
        importance: Mapping[Element, float],
        min_importance: float,
    ) -> set[Element]:
        """Find elements with low composite importance, link lists, and containers with boilerplate captions.

        Composite importance combines the length-weighted importance of an element's text and subtrees
        with the entropy of the element's layout across the site's pages.
        """
        totals = {
            e: [e.n_chars, e.n_chars * importance[e], e.n_link_chars, e.n_links]
            for e in self.elements
        }
        first_blocks = {element.parent: text for element, text in reversed(self.blocks)}
        noisy = {
            container
            for container, text in first_blocks.items()
            if _BOILERPLATE_CAPTION_PATTERN.fullmatch(text)
        }
        noisy.update(self._appendices())
        prose_paragraphs = {
            element
            for element, text in self.blocks
            if element.tag == "p" and text.endswith(_SENTENCE_ENDS)
        }
        for element in reversed(self.elements[1:]):
            n_chars, score, n_link_chars, n_links = totals[element]
            if len(element.child_labels) > 1 and element.node in tree:
                style_score = n_chars * tree[element.node].style_importance
                score = _CONTENT_WEIGHT * score + (1 - _CONTENT_WEIGHT) * style_score
            if element in prose_paragraphs and n_link_chars + n_links < n_chars:
                n_link_chars = 0
            if n_links > 1 and n_link_chars > _MENU_LINK_DENSITY * n_chars:
                score = 0
            if score < min_importance * n_chars:
                noisy.add(element)
            parent_totals = totals[element.parent]
            parent_totals[:] = (
                parent_totals[0] + n_chars,
                parent_totals[1] + score,
                parent_totals[2] + n_link_chars,
                parent_totals[3] + n_links,
            )
        return noisy

    def _appendices(self) -> Iterator[Element]:
        """Yield headings such as "3 comments" and their following siblings, up to the next paragraph or heading."""
        headings = {
            e
            for e, text in self.blocks
            if e.tag in SUBHEADING_TAGS and _TRAILING_SECTION_PATTERN.fullmatch(text)
        }
        last_paragraphs = {}
        for element in self.elements if headings else ():
            if element.tag in PARAGRAPH_TAGS:
                last_paragraphs[element.parent] = element
            elif (heading := last_paragraphs.get(element.parent)) in headings:
                yield from (heading, element)

    def _main_branch(
        self, informative: Mapping[Element, float], node_chars: dict[int, float]
    ) -> tuple[Element, set[Element], set[Element]]:
        """Return the article root, the paths to its title and main section, and unrelated sections along them.

        The main section is the one with the most importance-weighted text across the site's pages.
        """
        titles = [
            e
            for e in informative
            if e.tag == "h1" and (self._in_article[e] or e.n_chars > e.n_link_chars)
        ]
        article_elements = [
            element for element in self.elements if self._in_article[element]
        ]
        if article_elements and (
            not titles or any(self._in_article[title] for title in titles)
        ):
            candidates, titles = article_elements, [
                title for title in titles if self._in_article[title]
            ]
        else:
            candidates = self.elements

        weights = Counter({candidates[0]: 0})
        section_of = {}
        for element in candidates:
            section = section_of[element] = (
                element
                if _is_section_container(element)
                else section_of.get(element.parent, element)
            )
            non_link_ratio = 1 - element.n_link_chars / max(
                element.n_chars, element.n_link_chars, 1
            )
            weights[section] += (
                informative.get(element, 0)
                * non_link_ratio
                * node_chars.pop(element.node, 0)
            )
        main_section = max(weights, key=weights.get)

        preceding = set(self.elements[: self.elements.index(main_section)])
        titles = (
            [e for e in titles if section_of[e] is main_section][:1]
            or [e for e in titles if e in preceding][-1:]
            or titles
        )
        title_path = list(titles[0].lineage()) if titles else []
        for path in (title_path, list(main_section.lineage())):
            if article := next(
                (element for element in path if element.tag == "article"), None
            ):
                return article, {*title_path, *main_section.lineage()}, set()

        section_path = list(main_section.lineage())
        main_paths = {*title_path, *section_path}
        repeated_sections = [
            e
            for e in section_path[:2]
            if e.parent and e.label != "div" and e.parent.child_labels[e.label] > 1
        ]
        if titles:
            root = next(filter(set(title_path).__contains__, section_path))
        else:
            root = repeated_sections[0].parent if repeated_sections else main_section
        repeated_labels = {element.label for element in repeated_sections}
        unrelated_sections = {
            element
            for element, section in section_of.items()
            if element is section
            and element.parent in main_paths
            and element.parent is not main_section
            if element.label not in repeated_labels
        }
        return root, main_paths, unrelated_sections


def _find_nested_articles(elements: list[Element]) -> Iterator[Element]:
    """Yield nested articles that follow a paragraph of the outer article, the HTML idiom for comments and teasers."""
    article_of, articles_with_paragraphs = {}, set()
    for element in elements:
        outer_article = article_of.get(element.parent)
        if element.tag == "article":
            article_of[element] = element
            if outer_article in articles_with_paragraphs:
                yield element
        elif outer_article and element.cue < HEADER:
            article_of[element] = outer_article
            if element.tag == "p" and element.n_chars:
                articles_with_paragraphs.add(outer_article)


def _is_section_container(element: Element) -> bool:
    """Return whether an element defines a page section. A table cell or bare `div` must have block children."""
    if element.tag == "td" or element.label == "div":
        return bool(element.child_labels)
    return element.tag in SECTION_TAGS
