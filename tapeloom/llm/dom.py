"""Parse HTML pages into trees of block elements, with the text between them as leaf nodes."""

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from enum import IntEnum, IntFlag
from functools import cached_property

import numpy as np


class Kind(IntEnum):
    TEXT = 0
    PAGE = 1
    BOX = 2
    ARTICLE = 3
    MAIN = 4
    PARAGRAPH = 5
    TITLE = 6
    HEADING = 7
    LIST = 8
    ITEM = 9
    TABLE = 10
    CELL = 11
    HEADER = 12
    FURNITURE = 13
    FORM = 14


class Hint(IntFlag):
    """An element's likely purpose, inferred from its class, id, role or visibility."""

    CONTENT = 1
    FRAMING = 2
    NOISE = 4


# Block-level HTML elements by kind. Any other element is inline, and its text belongs to the enclosing block.
_TAGS = {
    Kind.BOX: "div section center details figure",
    Kind.ARTICLE: "article",
    Kind.MAIN: "main",
    Kind.PARAGRAPH: "p blockquote pre figcaption caption summary",
    Kind.TITLE: "h1",
    Kind.HEADING: "h2 h3 h4 h5 h6",
    Kind.LIST: "ul ol dl",
    Kind.ITEM: "li dt dd",
    Kind.TABLE: "table tr",
    Kind.CELL: "td th",
    Kind.HEADER: "header hgroup",
    Kind.FURNITURE: "nav menu aside footer address dialog svg video audio canvas object",
    Kind.FORM: "form fieldset legend label button select option",
}
_KINDS = {tag: int(kind) for kind, tags in _TAGS.items() for tag in tags.split()}

# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
_INLINE_CONTENT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6".split())

# Keywords commonly found in class names, ids and roles.
_HINT_WORDS = {
    Hint.CONTENT: r"article\w*|blog|body|content|entry|main|post|story|text",
    Hint.FRAMING: r"author|bottom|byline|head|header|masthead|meta|tags|top",
    Hint.NOISE: r"ads?|adv|adsbygoogle|advert\w*|alert|aside|banner|breadcrumbs?|comments?|commentlist|complementary"
    r"|consent|contentinfo|cookies?|copyright|dialog|discussion|foot|footer|gdpr|legal|login|menu\w*|modal|nav"
    r"|navbar|navigation|newsletter|notice|overlay|pager|pagination|popup|promo\w*|rail|recommend\w*|related"
    r"|replies|reply|respond|responses|search|share|sharing|side|sidebar|signup|social|sponsor\w*|subscribe"
    r"|teasers?|toolbar|topbar|trending|widgets?",
}
_HINT_PATTERNS = {
    int(hint): re.compile(rf"\b(?:{words})\b") for hint, words in _HINT_WORDS.items()
}
_HINT_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.I
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)

# Matches comments, elements with no visible text, tags and declarations. Each may be truncated at the end of the page.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)(?=[\s>]).*?(?:</\1[^>]*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z) )""",
    re.I | re.S | re.X,
)
_OVERLONG_CHAR_REF = re.compile(r"&#\d{64,};?")


@dataclass(frozen=True)
class Forest:
    """The nodes of multiple pages in document order. Root nodes have parent -1, and only leaves have text."""

    parent: np.ndarray
    depth: np.ndarray
    kind: np.ndarray
    hint: np.ndarray
    linked_chars: np.ndarray
    texts: list[str]

    @property
    def page(self) -> np.ndarray:
        return np.cumsum(self.parent < 0) - 1

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, roots first."""
        return np.split(
            np.argsort(self.depth, kind="stable"),
            np.cumsum(np.bincount(self.depth))[:-1],
        )


def parse_pages(pages: Iterable[str | None]) -> Forest:
    """Parse one or more pages, treating null as empty. Missing, unmatched and misnested end tags are tolerated."""
    builder = _ForestBuilder()
    for page in pages:
        builder.add_page(page or "")
    *numeric_columns, texts = zip(*builder.nodes)
    return Forest(
        *(np.array(column, np.int64) for column in numeric_columns), list(texts)
    )


class _ForestBuilder:
    def __init__(self):
        self.nodes: list[tuple[int, int, int, int, int, str]] = []
        self._hints: dict[str, int] = {"": 0}
        self._open: list[tuple[str, int]] = []
        self._open_counts: Counter[str] = Counter()
        self._run: list[str] = []
        self._linked_chars = 0

    def add_page(self, page: str) -> None:
        self._open, self._open_counts = [("", len(self.nodes))], Counter()
        self.nodes.append((-1, 0, Kind.PAGE, 0, 0, ""))
        in_link = after_break = False
        parts = iter(
            [
                *_MARKUP.split(page.removeprefix("\N{BYTE ORDER MARK}")),
                None,
                None,
                None,
                None,
            ]
        )
        for text, _, closing, name, attributes in zip(
            parts, parts, parts, parts, parts
        ):
            if text:
                self._run.append(text)
                self._linked_chars += in_link * len(text)
                after_break = after_break and text.isspace()
            if not name:
                continue
            tag = name.lower()
            if tag == "a":
                in_link = not closing and "href" in attributes.lower()
            elif tag == "br" and not after_break:
                self._run.append(" ")
                after_break = True
            elif tag in ("br", "hr"):
                self._end_run()
            elif closing:
                if tag in _KINDS or self._open[-1][0] == tag:
                    self._close(tag)
            elif (
                tag in _KINDS
                or tag in ("span", "ins")
                and self._is_detached_noise(attributes)
            ):
                self._start(tag, attributes)
        self._end_run()

    def _is_detached_noise(self, attributes: str) -> bool:
        """Check whether an inline element is an advert or notice outside a sentence, and so counts as a block."""
        return bool(self._hint(attributes) & Hint.NOISE) and all(
            map(str.isspace, self._run)
        )

    def _start(self, tag: str, attributes: str) -> None:
        self._end_run()
        implied_end_tags = _IMPLIED_END_TAGS.get(tag, ())
        while (
            open_tag := self._open[-1][0]
        ) in _INLINE_CONTENT_TAGS or open_tag in implied_end_tags:
            self._close(open_tag)
        if not attributes.endswith("/"):
            node = (
                self._open[-1][1],
                len(self._open),
                _KINDS.get(tag, Kind.BOX),
                self._hint(attributes),
                0,
                "",
            )
            self._open.append((tag, len(self.nodes)))
            self._open_counts[tag] += 1
            self.nodes.append(node)

    def _close(self, tag: str) -> None:
        self._end_run()
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1

    def _end_run(self) -> None:
        if not self._run:
            return
        decoded = html.unescape(
            _OVERLONG_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", "".join(self._run))
        )
        if text := " ".join(decoded.split()):
            linked_chars = min(self._linked_chars, len(text))
            self.nodes.append(
                (self._open[-1][1], len(self._open), Kind.TEXT, 0, linked_chars, text)
            )
        self._run, self._linked_chars = [], 0

    def _hint(self, attributes: str) -> int:
        if attributes not in self._hints:
            names = " ".join(
                _NAME_PART.findall(" ".join(_HINT_ATTRIBUTE.findall(attributes)))
            ).lower()
            hint = sum(
                flag
                for flag, pattern in _HINT_PATTERNS.items()
                if pattern.search(names)
            )
            hidden = (
                "hidden"
                in _QUOTED.sub(" ", attributes).lower().replace("=", " ").split()
            )
            self._hints[attributes] = (
                int(Hint.NOISE) if hidden or _INVISIBLE.search(attributes) else hint
            )
        return self._hints[attributes]
