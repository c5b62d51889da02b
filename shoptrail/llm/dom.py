"""Parse HTML pages into flat arrays of block elements and text nodes in document order."""

import re
from collections import Counter
from collections.abc import Iterable
from html.parser import HTMLParser

# Tag names, roles, and class/id tokens, grouped by the hint flag they set.
_HINT_KEYWORDS = {
    "article": "article main articlebody",
    "content": "content post entry story text prose blog body",
    "menu": "nav navbar navigation menu breadcrumb breadcrumbs crumbs pager pagination skip",
    "header": "header masthead topbar top head hdr logo brand banner",
    "footer": "footer foot ftr bottom contentinfo copyright colophon legal",
    "sidebar": "aside sidebar side complementary widget widgets rail",
    "notice": "notice cookie cookies consent gdpr alert dialog modal popup overlay paywall",
    "advert": "ad ads adv advert adverts advertisement advertising sponsor sponsored promo",
    "form": "form button label select textarea search login signup newsletter subscribe",
    "comments": "comment comments cmt reply replies respond responses discussion feedback",
    "extras": "related recommended share sharing social tags more popular trending teaser",
    "hidden": "hidden",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p blockquote pre figcaption",
    "item": "li dd dt",
    "cell": "td th",
}
HINT_FLAGS = tuple(_HINT_KEYWORDS)
BOILERPLATE_FLAGS = HINT_FLAGS[
    HINT_FLAGS.index("menu") : HINT_FLAGS.index("hidden") + 1
]

_KEYWORD_BITS = {
    word: 1 << HINT_FLAGS.index(flag)
    for flag, words in _HINT_KEYWORDS.items()
    for word in words.split()
}
_SEPARATE_BLOCK_MASK = sum(
    1 << HINT_FLAGS.index(flag) for flag in ("advert", "notice", "hidden")
)

# Tokenizes attribute values, skipping state modifiers such as "has-sidebar".
_NAME_TOKEN_PATTERN = re.compile(
    r"\b(?:has|no|with|without)[-_]\S+|([A-Z]?[a-z]{2,}|[A-Z]{2,})"
)

# Inline tags don't split a text node, void tags have no content, and non-text tags are skipped.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q ruby s "
    "samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio canvas iframe noscript object script style svg template title video".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
    "option": ("option",),
    **dict.fromkeys((*_INLINE_TAGS, "button", "label", "select", "textarea"), ()),
}


class Nodes:
    """Flattened DOM trees for a batch of pages. The subtree of node ``i`` is ``[i, end[i])``.

    Each page starts with its root, which is its own parent. Only text nodes have non-empty ``text``.
    """

    def __init__(self, pages: Iterable[str | None]):
        self.parent: list[int] = []
        self.end: list[int] = []
        self.marks: list[int] = []
        self.text: list[str] = []
        self.link_chars: list[int] = []
        self.roots: list[int] = []
        for html in pages:
            self.roots.append(self.add(len(self.parent)))
            parser = _PageParser(self)
            parser.feed(_normalize_html(html or ""))
            parser.close()

    def add(
        self, parent: int, flags: int = 0, text: str = "", link_chars: int = 0
    ) -> int:
        """Append a leaf node and return its index."""
        self.parent.append(parent)
        self.end.append(len(self.parent))
        self.marks.append(flags)
        self.text.append(text)
        self.link_chars.append(link_chars)
        return len(self.parent) - 1

    def runs(self, root: int) -> list[int]:
        """Return the indices of the text nodes in the page at ``root``."""
        return [node for node in range(root, self.end[root]) if self.text[node]]


class _PageParser(HTMLParser):
    """Parser that appends one page to ``nodes``, tolerating missing or unmatched end tags."""

    def __init__(self, nodes: Nodes):
        super().__init__()
        self._nodes = nodes
        self._open = [("", nodes.roots[-1])]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_depth = 0
        self._unseen = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS or tag in _VOID_TAGS:
            self.handle_data("" if tag in _INLINE_TAGS else " ")
        elif tag in _NON_TEXT_TAGS or self._unseen:
            self._push(tag, self._open[-1][1])
        elif (
            flags := _compute_hint_flags(tag, attrs)
        ) & _SEPARATE_BLOCK_MASK or tag not in _INLINE_TAGS:
            self._end_run()
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._pop()
            self._push(tag, self._nodes.add(self._open[-1][1], flags))
        elif tag == "a":
            self._link_depth = len(self._open)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._link_depth = 0
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag not in _INLINE_TAGS:
            self.handle_data(" ")

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._pieces.append(data)
            self._link_chars += len(data) if self._link_depth else 0

    def close(self) -> None:
        """Close all open elements, discarding any truncated tag or comment at the end of input."""
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            super().close()
        while self._open:
            self._pop()

    def _push(self, tag: str, node: int) -> None:
        self._open.append((tag, node))
        self._open_tags[tag] += 1
        self._unseen += tag in _NON_TEXT_TAGS

    def _pop(self) -> str:
        if not self._unseen:
            self._end_run()
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self._unseen -= tag in _NON_TEXT_TAGS
        self._nodes.end[node] = len(self._nodes.end)
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        return tag

    def _end_run(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._nodes.add(
                self._open[-1][1], 0, text, min(self._link_chars, len(text))
            )
        self._pieces.clear()
        self._link_chars = 0


def _normalize_html(html: str) -> str:
    """Rewrite marked sections and character references the parser rejects, as browsers read them."""
    return re.sub(r"&#\d{100,}", "&#xFFFD", html.replace("<![", "<! ["))


def _compute_hint_flags(tag: str, attrs: list[tuple[str, str | None]]) -> int:
    flags = _KEYWORD_BITS.get(tag, 0)
    for name, value in attrs:
        if name in ("class", "id", "role", "itemprop", "aria-label"):
            for word in _NAME_TOKEN_PATTERN.findall(value or ""):
                flags |= _KEYWORD_BITS.get(word.lower(), 0)
        elif (
            name == "hidden"
            or name == "style"
            and re.search(r"display:\s*none", value or "")
        ):
            flags |= _KEYWORD_BITS["hidden"]
    return flags
