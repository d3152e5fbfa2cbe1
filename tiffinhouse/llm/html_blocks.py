"""Split a web page into leaf blocks with ancestor, text and position features.

A leaf block is a run of text between two block-level tags. Its features are stored as an integer
bitmask, with the bits named in `FEATURES`. The `furniture` feature marks boilerplate such as
menus, sidebars and footers.
"""

import re
from bisect import bisect
from collections import Counter, defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

CONTENT_ROLE = "content"

# Common keywords in a class, id or ARIA role that indicate an element's purpose.
ROLE_KEYWORDS = {
    "comments": "comment comments commentlist reply replies respond responses discussion disqus",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay dialog disclaimer",
    "form": "form search login signup subscribe newsletter",
    "links": "related share sharing social tags recommended popular trending pagination pager",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs toolbar skip toc",
    "sidebar": "sidebar side aside widget widgets rail complementary",
    "footer": "footer foot copyright colophon legal contentinfo",
    "header": "header masthead banner topbar logo branding byline meta",
    CONTENT_ROLE: "content article post entry story main articlebody prose",
}
ROLE_BY_TAG = {
    "nav": "menu",
    "menu": "menu",
    "header": "header",
    "footer": "footer",
    "aside": "sidebar",
    "form": "form",
    "dialog": "notice",
    "article": CONTENT_ROLE,
    "main": CONTENT_ROLE,
}

# HTML tags, grouped by layout and nesting rules.
_TAG_GROUPS = {
    "p": "p",
    "h1": "h1",
    "h2": "h2",
    "heading": "h3 h4 h5 h6",
    "list": "ul ol dl li dt dd",
    "table": "table thead tbody tfoot tr td th caption",
    "quote": "blockquote pre figure figcaption",
    "article": "article",
    "main": "main",
    "section": "section",
    "div": "div center hgroup details summary address fieldset legend",
    "frame": "nav menu header footer aside form dialog",
}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "script style title template noscript svg iframe textarea select button".split()
)
_IGNORED_TAGS = frozenset({"html", "head", "body"})
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

_WORD_COUNT_THRESHOLDS = (2, 4, 8, 16, 32, 64)
_RATIO_THRESHOLDS = (0.001, 0.1, 0.3, 0.6, 0.9)

FEATURES = (
    *(
        f"{scope}:{group}"
        for scope in ("leaf", "within")
        for group in (*_TAG_GROUPS, "other")
    ),
    *(f"{scope}:{role}" for scope in ("role", "nearest") for role in ROLE_KEYWORDS),
    *(f"words:{bucket}" for bucket in range(len(_WORD_COUNT_THRESHOLDS) + 1)),
    *(
        f"{metric}:{bucket}"
        for metric in ("links", "parent_links", "parent_prose")
        for bucket in range(len(_RATIO_THRESHOLDS) + 1)
    ),
    *("furniture", "outside_content", "in_core", "with_title", "before_title", "title"),
    *(
        "usual",
        "named",
        "beside_title",
        "away_from_title",
        "bulk",
        "sentence",
        "stock_phrase",
    ),
)

_FEATURE_BITS = {name: 1 << index for index, name in enumerate(FEATURES)}
_PLACEMENT_MASK = sum(
    _FEATURE_BITS[name]
    for name in ("in_core", "with_title", "beside_title", "usual", "bulk")
)
_GROUP_BY_TAG = {
    tag: group for group, tags in _TAG_GROUPS.items() for tag in tags.split()
}
_ROLE_BY_KEYWORD = {
    keyword: role
    for role, keywords in ROLE_KEYWORDS.items()
    for keyword in keywords.split()
}
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_CLASS_PATTERN = re.compile(r"(?<![a-z])(?:has|with|no|is|tag|category)[-_]\S*")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_BOILERPLATE_PATTERN = re.compile(
    r"©|cookie|rights reserved|advertis|sponsor|subscribe|comment|reply"
)
_BOILERPLATE_SCAN_CHARS = 200
# Python rejects numeric character references with thousands of digits. Truncating to eight
# significant digits is safe because the value is still outside the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    text: str
    features: int


@dataclass(slots=True, eq=False)
class _Element:
    """A block-level element. `prose` counts the non-link characters in its subtree."""

    group: str
    role: str | None
    parent: "_Element | None"
    name: str = ""
    prose: int = 0
    linked: int = 0
    paragraph_prose: int = 0
    has_title: bool = False
    holds_article: bool = False
    has_children: bool = False
    inherited: int = 0
    nearest: int = 0


class _Leaf(NamedTuple):
    text: str
    linked: int
    element: _Element

    @property
    def container(self) -> _Element:
        """The element that contains this block and its siblings."""
        element = self.element
        return element if element.has_children or not element.parent else element.parent

    @property
    def markup(self) -> tuple[str, ...]:
        return (
            self.element.group,
            self.element.name,
            self.container.group,
            self.container.name,
        )


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return the blocks in document order, with entities decoded and whitespace collapsed.

    Scripts, styles, form controls and hidden elements are skipped. Malformed markup is parsed
    leniently, much as in a browser, and there is no limit on nesting depth.
    """
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    elements, leaves = parser.elements, parser.leaves
    _compute_text_stats(elements, leaves)
    _propagate_tags_and_roles(elements)

    candidate_leaves = [
        leaf
        for leaf in leaves
        if not leaf.element.inherited & _FEATURE_BITS["furniture"]
    ]
    title = _find_title(leaves, "h1") or _find_title(candidate_leaves, "h2")
    _mark_subtree(elements, title and _find_title_container(title), "with_title")
    prose_by_markup = Counter()
    for leaf in candidate_leaves:
        leaf.container.paragraph_prose += len(leaf.text) - leaf.linked
        if not title or leaf.element.inherited & _FEATURE_BITS["with_title"]:
            prose_by_markup[leaf.markup] += len(leaf.text) - leaf.linked
    dominant_markup = max(prose_by_markup, key=prose_by_markup.get, default=None)
    _mark_subtree(
        elements, max(elements, key=lambda element: element.paragraph_prose), "in_core"
    )

    has_content_role = any(
        leaf.element.inherited & _FEATURE_BITS[f"role:{CONTENT_ROLE}"]
        for leaf in candidate_leaves
    )
    blocks = []
    position_flag = _FEATURE_BITS["before_title"] if title else 0
    for leaf in leaves:
        features = _compute_leaf_features(leaf, elements[0].prose)
        if leaf is title:
            features = features | _FEATURE_BITS["title"]
            position_flag = 0
        if has_content_role and not features & _FEATURE_BITS[f"role:{CONTENT_ROLE}"]:
            features |= _FEATURE_BITS["outside_content"]
        if leaf.markup == dominant_markup:
            features |= _FEATURE_BITS["usual"] | (
                2 * len(leaf.text) > prose_by_markup[dominant_markup]
                and _FEATURE_BITS["bulk"]
            )
        if title and not features & _FEATURE_BITS["with_title"]:
            features |= _FEATURE_BITS["away_from_title"]
        if title and leaf.container is title.container:
            features |= _FEATURE_BITS["beside_title"]
        if features & _FEATURE_BITS["furniture"]:
            features &= ~_PLACEMENT_MASK
        blocks.append(Block(leaf.text, features | position_flag))
    return blocks


def _compute_text_stats(elements: list[_Element], leaves: list[_Leaf]) -> None:
    for text, link_chars, element in leaves:
        element.prose += len(text) - link_chars
        element.linked += link_chars
        element.has_title = element.group == "h1"
    for element in reversed(elements[1:]):
        element.parent.prose += element.prose
        element.parent.linked += element.linked
        element.parent.has_title |= element.has_title


def _propagate_tags_and_roles(elements: list[_Element]) -> None:
    """Propagate tag and role features from each element to its descendants.

    An element that wraps the title and most of the non-link text is not treated as boilerplate.
    On a page without an `h1`, neither is a form or sidebar layout that wraps most of the content.
    """
    prose_threshold = 0.6 * elements[0].prose
    for element in () if elements[0].has_title else reversed(elements[1:]):
        if (
            element.holds_article
            or element.role == CONTENT_ROLE
            and element.prose > prose_threshold
        ):
            element.parent.holds_article = True
    for element in elements[1:]:
        parent, role = element.parent, element.role
        element.inherited = parent.inherited | _FEATURE_BITS[f"within:{element.group}"]
        element.nearest = parent.nearest
        wraps_page = element.has_title and element.prose > prose_threshold
        wraps_page = wraps_page or element.holds_article and role in ("form", "sidebar")
        if role == CONTENT_ROLE or role and not wraps_page:
            element.inherited |= _FEATURE_BITS[f"role:{role}"] | (
                role != CONTENT_ROLE and _FEATURE_BITS["furniture"]
            )
            element.nearest = _FEATURE_BITS[f"nearest:{role}"]


def _find_title(leaves: list[_Leaf], level: str) -> _Leaf | None:
    """Return the first `level` heading in content, else the first unlinked one outside boilerplate."""
    headings = [leaf for leaf in leaves if leaf.element.group == level]
    content_headings = (
        leaf
        for leaf in headings
        if leaf.element.inherited & _FEATURE_BITS[f"role:{CONTENT_ROLE}"]
    )
    fallback_headings = (
        leaf
        for leaf in headings
        if not leaf.element.inherited & _FEATURE_BITS["furniture"]
    )
    return next(content_headings, None) or next(
        (leaf for leaf in fallback_headings if not leaf.linked), None
    )


def _find_title_container(title: _Leaf) -> _Element:
    """Return the nearest non-boilerplate ancestor with substantially more text than the title."""
    element = title.container
    min_prose = 2 * len(title.text)
    while element.parent and (
        element.prose < min_prose or element.inherited & _FEATURE_BITS["furniture"]
    ):
        element = element.parent
    return element


def _mark_subtree(
    elements: list[_Element], root: _Element | None, feature: str
) -> None:
    if root:
        root.inherited |= _FEATURE_BITS[feature]
    for element in elements[1:]:
        element.inherited |= element.parent.inherited


def _compute_leaf_features(leaf: _Leaf, page_prose: int) -> int:
    text = leaf.text
    element = leaf.element
    container = leaf.container
    link_density = container.linked / (container.prose + container.linked)
    features = (
        element.inherited
        | element.nearest
        | _FEATURE_BITS[f"leaf:{element.group}"]
        | _FEATURE_BITS["words:0"]
        << bisect(_WORD_COUNT_THRESHOLDS, text.count(" ") + 1)
        | _FEATURE_BITS["links:0"] << bisect(_RATIO_THRESHOLDS, leaf.linked / len(text))
        | _FEATURE_BITS["parent_links:0"] << bisect(_RATIO_THRESHOLDS, link_density)
        | _FEATURE_BITS["parent_prose:0"]
        << bisect(_RATIO_THRESHOLDS, container.prose / max(1, page_prose))
    )
    if element.name and not element.role:
        features |= _FEATURE_BITS["named"]
    if text[-1] in ".!?…。":
        features |= _FEATURE_BITS["sentence"]
    if len(text) <= _BOILERPLATE_SCAN_CHARS and _BOILERPLATE_PATTERN.search(
        text.lower()
    ):
        features |= _FEATURE_BITS["stock_phrase"]
    return features


def _infer_role(tag: str, attributes: dict[str, str | None]) -> str | None:
    """Infer an element's role. If several match, the first in `ROLE_KEYWORDS` takes precedence."""
    attribute_text = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    tokens = _NAME_TOKEN_PATTERN.findall(_STATE_CLASS_PATTERN.sub("", attribute_text))
    matched_roles = {
        ROLE_BY_TAG.get(tag),
        *(_ROLE_BY_KEYWORD.get(token.lower()) for token in tokens),
    }
    return next((role for role in ROLE_KEYWORDS if role in matched_roles), None)


class _OpenTag(NamedTuple):
    """An open tag, with the element that its text belongs to and that element's depth."""

    tag: str
    element: _Element
    element_depth: int
    unseen: bool
    linked: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [_Element("other", None, None)]
        self.leaves: list[_Leaf] = []
        self._stack = [_OpenTag("", self.elements[0], 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._pieces: list[str] = []
        self._linked = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS or tag in _IGNORED_TAGS:
            self._break_line(tag)
            return
        role = ROLE_BY_TAG.get(tag)
        class_name = ""
        is_hidden = tag in _NON_TEXT_TAGS
        if attrs and (tag != "a" or len(attrs) > 1):
            attributes = dict(attrs)
            role = _infer_role(tag, attributes)
            class_name = attributes.get("class") or ""
            style = attributes.get("style") or ""
            is_hidden = (
                is_hidden
                or "hidden" in attributes
                or bool(_HIDDEN_STYLE_PATTERN.search(style))
            )
        if tag in _GROUP_BY_TAG:
            self._close_implied(tag)

        _, element, depth, is_parent_hidden, in_link = self._stack[-1]
        is_hidden = is_hidden or is_parent_hidden
        if (tag in _GROUP_BY_TAG or role not in (None, CONTENT_ROLE)) and not is_hidden:
            self._end_block()
            element.has_children = True
            element = _Element(
                _GROUP_BY_TAG.get(tag, "other"), role, element, class_name
            )
            depth = len(self._stack)
            self.elements.append(element)
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenTag(tag, element, depth, is_hidden, in_link or tag == "a")
        )

    def handle_endtag(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if depth and (
            tag in _GROUP_BY_TAG or tag == "a" or depth >= self._stack[-1].element_depth
        ):
            self._close_from(depth)
        else:
            self._break_line(tag)

    def handle_data(self, data: str) -> None:
        current_tag = self._stack[-1]
        if not current_tag.unseen:
            self._pieces.append(data)
            self._linked += current_tag.linked and len(data.strip())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat `<![` as the start of a comment, as browsers do; the base parser may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()

    def _break_line(self, tag: str) -> None:
        if tag in ("br", "hr", "p"):
            self.handle_data(" ")

    def _close_implied(self, tag: str) -> None:
        """Apply implied end tags: a block closes an open paragraph, a list item or cell its sibling."""
        if self._stack[-1].unseen and any(
            self._depths[name][-1] for name in _NON_TEXT_TAGS
        ):
            return
        if paragraph_depth := self._depths["p"][-1]:
            self._close_from(paragraph_depth)
        if tag in _IMPLICIT_CLOSE_RULES:
            sibling_depth, parent_depth = (
                max(self._depths[name][-1] for name in names)
                for names in _IMPLICIT_CLOSE_RULES[tag]
            )
            if sibling_depth > parent_depth:
                self._close_from(sibling_depth)

    def _close_from(self, depth: int) -> None:
        if depth <= self._stack[-1].element_depth:
            self._end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                link_chars = min(self._linked, len(text))
                self.leaves.append(_Leaf(text, link_chars, self._stack[-1].element))
            self._pieces, self._linked = [], 0
