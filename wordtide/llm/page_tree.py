"""Parse a web page into a tree of block elements and their text. Malformed HTML is repaired and never raises."""

import re
from collections.abc import Iterator
from html import unescape

import xxhash

# HTML sectioning elements, followed by the other elements that start a text block.
SECTION_TAGS = frozenset(
    "article aside body center dialog div footer form header main menu nav section".split()
)
_FLOW_TAGS = frozenset(
    "blockquote details dl fieldset figure hgroup ol table tbody td tfoot thead tr ul".split()
)
SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = SUBHEADING_TAGS | frozenset(
    "address caption dd dt figcaption h1 hr legend li p pre summary th".split()
)
_BLOCK_TAGS = (SECTION_TAGS | _FLOW_TAGS | PARAGRAPH_TAGS) - {"body"}
# Maps a start tag to the elements with optional end tags that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY["tr"] = {"td", "th", "tr"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Tags, ARIA roles and class/id tokens that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer label menu nav select svg video".split()
)
_ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset("""
    alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies
    dialog disqus footer gdpr masthead modal newsletter notice pagination popup related replies reply search
    share signup skip social subscribe toolbar topbar widget
    """.split())
# These also occur in layout classes such as `sidebar-left`, so they may appear on a whole-page wrapper.
_NAVIGATION_WORDS = frozenset("menu nav navbar navigation sidebar".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Class names that describe an element's topic or state rather than its purpose.
_IGNORED_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:tag|category|has|no|with)[-_]\S*|comments[-_](?:open|closed|enabled|disabled))"
)

# Markup hints: no hint, content by class or id, content by tag or role, then the boilerplate categories.
ORDINARY, NAMED_CONTENT, CONTENT, HEADER, FRAME, SUSPECT, ADVERT, FURNITURE = range(8)

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(script|style|title|textarea|noscript|template|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
        |(audio|button|canvas|object|video)(?=[\s/>])(?:[^<]++|<(?!/?\2[\s/>]))*+</\2\s*>
        |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
        |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w-]++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RELEVANT_ATTRIBUTE_PATTERN = re.compile("class|hidden|id|role|style", re.IGNORECASE)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_NAME_TOKEN_PATTERN = re.compile("[A-Z]?[a-z0-9]+|[A-Z]+")
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#0*[1-9]\d{7,};?|(&#)0+(?=\d)")


def signed_hash(text: str, seed: int = 0) -> int:
    """Return a 63-bit hash that fits in a Spark `long`."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


class Element:
    """A block element whose `node` id identifies the same DOM path across all pages of a site.

    The path is the sequence of labels (tag, class and id, with digits removed) from the root. Containers
    with the same label are distinguished by sibling order; paragraphs with the same label share a node.
    """

    def __init__(self, parent: "Element | None", tag: str, label: str, hint: int):
        self.parent = parent
        self.tag = tag
        self.label = label
        self.cue = hint
        self.child_labels: dict[str, int] = {}
        self.n_chars = self.n_link_chars = self.n_links = 0
        if parent is None:
            self.node = signed_hash(label)
        else:
            ordinal = parent.child_labels[label] = parent.child_labels.get(label, 0) + 1
            self.node = signed_hash(
                label, parent.node + (0 if tag in PARAGRAPH_TAGS else ordinal)
            )

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


class PageTree:
    """A parsed page: its `elements` in preorder and its non-empty `blocks` as (element, text) pairs.

    Scripts, styles, comments, buttons, media fallback content and hidden inline text are dropped.
    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    """

    def __init__(self, host: str, html: str):
        self.elements = [Element(None, "body", host, ORDINARY)]
        self.blocks: list[tuple[Element, str]] = []
        self._current = self.elements[0]
        self._n_open = dict.fromkeys(_BLOCK_TAGS, 0)
        self._runs: list[str] = []
        in_link, hidden_tag, hidden_depth = False, None, 0

        tokens = iter([None] * 5 + _MARKUP_PATTERN.split(html.removeprefix("\ufeff")))
        for _, _, closing_slash, tag, attributes, text in zip(*[tokens] * 6):
            tag = tag and tag.lower()
            if tag in _BLOCK_TAGS:
                hidden_depth = 0
                if self._runs:
                    self._end_block()
                if closing_slash:
                    in_link = False
                    self._close(tag)
                else:
                    self._open(tag, attributes)
            elif hidden_depth:
                hidden_depth += (-1 if closing_slash else 1) if tag == hidden_tag else 0
            elif tag and not closing_slash and self._hides_inline_text(tag, attributes):
                hidden_tag, hidden_depth = tag, 1
            elif tag == "a":
                in_link = not closing_slash and "href" in attributes.lower()
                self._current.n_links += in_link
            elif tag == "br":
                self._runs.append(" ")
            if text and not hidden_depth:
                self._runs.append(_unescape_html(text) if "&" in text else text)
                if in_link:
                    self._current.n_link_chars += len(self._runs[-1].strip())
        self._end_block()

    def _hides_inline_text(self, tag: str, attributes: str) -> bool:
        """Return whether an inline element's text should be dropped.

        In running text, classes such as `comment` or `search-term` are only styling, so the text is kept.
        """
        if tag in _VOID_TAGS or tag in ("html", "body") or attributes.endswith("/"):
            return False
        in_running_text = self._current.tag in PARAGRAPH_TAGS or (
            self._runs and not self._runs[-1].isspace()
        )
        return _get_label_and_hint(tag, attributes)[1] >= (
            ADVERT if in_running_text else FRAME
        )

    def _end_block(self) -> None:
        text = "".join(self._runs).strip()
        self._runs.clear()
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        if text:
            self._current.n_chars += len(text)
            self.blocks.append((self._current, text))

    def _open(self, tag: str, attributes: str) -> None:
        while (
            self._current.tag == "p"
            or self._current.tag in _IMPLICITLY_CLOSED_BY.get(tag, ())
        ):
            self._close(self._current.tag)
        if tag not in _VOID_TAGS:
            self._current = Element(
                self._current, tag, *_get_label_and_hint(tag, attributes)
            )
            self._n_open[tag] += 1
            self.elements.append(self._current)

    def _close(self, tag: str) -> None:
        closed_tag = None
        while self._n_open[tag] and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._n_open[closed_tag] -= 1


def _unescape_html(text: str) -> str:
    if "&#" in text:
        # Numeric references with thousands of digits would exceed Python's int conversion limit.
        text = _OVERLONG_CHAR_REF_PATTERN.sub(lambda match: match[1] or "\ufffd", text)
    return unescape(text)


def _get_label_and_hint(tag: str, attributes: str) -> tuple[str, int]:
    """Return an element's label and the content or boilerplate hint derived from its markup."""
    label, words = tag, ()
    if _RELEVANT_ATTRIBUTE_PATTERN.search(attributes):
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(attributes)
        }
        # Ignore heading ids, which are anchor slugs of the heading text.
        label_attrs = (
            ("class", "role")
            if tag in SUBHEADING_TAGS or tag == "h1"
            else ("class", "id", "role")
        )
        names = _IGNORED_CLASS_PATTERN.sub(
            "", " ".join(attrs[name] for name in label_attrs if name in attrs)
        )
        label = re.sub(r"\d+", "", f"{tag} {names}").strip()
        words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(names)]
        if (
            "hidden" in attrs
            or attrs.get("aria-hidden") == "true"
            or _HIDDEN_STYLE_PATTERN.search(attrs.get("style", ""))
        ):
            return label, FURNITURE
        if attrs.get("role") == "main":
            return label, CONTENT
    if tag in _BOILERPLATE_TAGS:
        return label, FURNITURE
    if tag == "main":
        return label, CONTENT
    if not _BOILERPLATE_WORDS.isdisjoint(words):
        return label, SUSPECT if _ADVERT_WORDS.isdisjoint(words) else ADVERT
    if tag == "form" or not _NAVIGATION_WORDS.isdisjoint(words):
        return label, FRAME
    if (tag == "header" or "header" in words) and _ARTICLE_WORDS.isdisjoint(words):
        return label, HEADER
    if tag == "article":
        return label, CONTENT
    return label, (
        NAMED_CONTENT
        if "content" in words or not _ARTICLE_WORDS.isdisjoint(words)
        else ORDINARY
    )
