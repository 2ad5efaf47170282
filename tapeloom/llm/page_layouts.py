"""Synthetic labelled pages in common web layouts, used to bootstrap the content model when a user has no labels.

The model uses only structure and length features, so the text is filler. Pages are marked up with semantic elements,
divs with class names or plain divs, so that the model does not overfit to any single feature.
"""

import random
from collections.abc import Callable

# Maps each page part to its semantic tag, followed by typical class names.
_PAGE_PARTS = {
    "advert": ("aside", "ad", "ad-slot top", "sponsored-content", "promo"),
    "article": ("article", "post", "article", "story", "entry has-comments", "page"),
    "body": ("div", "entry-content", "article-body", "text", "inner"),
    "comment": ("article", "comment", "reply", "comment-body", "item"),
    "comments": ("section", "comments", "discussion", "post-comments"),
    "footer": ("footer", "footer", "site-footer", "bottom"),
    "header": ("header", "header", "masthead", "topbar"),
    "heading": ("header", "entry-header", "head", "title"),
    "main": ("main", "main", "content", "wrapper", "layout with-sidebar", "container"),
    "menu": ("nav", "nav", "main-menu", "breadcrumbs"),
    "notice": ("dialog", "cookie-notice", "newsletter", "alert"),
    "related": ("aside", "related-posts", "share", "tags"),
    "section": ("section", "section", "block"),
    "sidebar": ("aside", "sidebar", "widget-area", "rail"),
}


def generate_labelled_layouts(
    count: int = 2500, seed: int = 0
) -> list[tuple[str, str]]:
    """Generate ``count`` synthetic pages as ``(html, main_text)`` pairs."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).render() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._chance = rng
        self._style = rng.choices(("semantic", "named", "anonymous"), (4, 4, 3))[0]
        self._clutter = rng.uniform(0.2, 1.3)
        self._article_blocks: list[str] = []

    def render(self) -> tuple[str, str]:
        content = (
            self._maybe(0.2, self._sidebar)
            + self._maybe(0.3, self._advert)
            + self._article()
        )
        content += (
            self._maybe(0.3, self._related)
            + self._maybe(0.5, self._comments)
            + self._maybe(0.5, self._sidebar)
        )
        for _ in range(self._chance.choice((0, 0, 1, 1, 2))):
            content = self._part("main", content)
        page = (
            self._maybe(0.3, self._notice)
            + self._maybe(0.6, self._header)
            + self._maybe(0.9, self._menu)
        )
        page += (
            content
            + self._maybe(0.3, self._form)
            + self._maybe(1.2, self._footer)
            + self._maybe(0.2, self._notice)
        )
        root_tag = self._chance.choices(("body", "div", "form"), (12, 6, 1))[0]
        return _render_element(root_tag, page), "\n\n".join(self._article_blocks)

    def _article(self) -> str:
        if self._style != "anonymous" and self._chance.random() < 0.05:
            return ""
        title = ""
        if self._chance.random() < 0.85:
            title = _render_element(
                self._chance.choices(("h1", "h2"), (6, 1))[0], self._kept(6)
            )
            if self._chance.random() < 0.25:
                title = self._part("heading", title + self._maybe(0.5, self._byline))
        body = "".join(
            self._block() for _ in range(self._chance.choice((1, 1, 2, 3, 5, 8, 14)))
        )
        if self._chance.random() < 0.3:
            body = self._part("body", body)
        boilerplate = (
            self._maybe(0.2, self._related)
            + self._maybe(0.1, self._form)
            + self._maybe(0.1, self._menu)
        )
        if self._style != "anonymous":
            boilerplate += self._maybe(0.15, self._footer) + self._maybe(
                0.2, self._comments
            )
        article = self._part(
            "article", title + self._maybe(0.1, self._byline) + body + boilerplate
        )
        if self._chance.random() < 0.08:
            return f"<table><tr><td>{self._links()}</td><td>{title}{body}</td><td>{self._sidebar()}</td></tr></table>"
        if self._style != "anonymous" and self._chance.random() < 0.15:
            return self._chance.choice(
                ("{}", "<main>{}</main>", "<div>{}</div>")
            ).format(title + body)
        return article

    def _block(self) -> str:
        type_weights = {
            "p": 30,
            "h2": 4,
            "blockquote": 2,
            "list": 3,
            "table": 1,
            "section": 3,
            "div": 1,
            "bare": 2,
            "link": 1,
        }
        block_type = self._chance.choices(
            list(type_weights), list(type_weights.values())
        )[0]
        if block_type == "list":
            block = _render_element(
                "ul", self._several(lambda: _render_element("li", self._kept(6)))
            )
        elif block_type == "table":
            block = _render_element(
                "table",
                self._several(
                    lambda: f"<tr><td>{self._kept(2)}<td>{self._kept(3)}</tr>"
                ),
            )
        elif block_type == "section":
            block = self._part(
                "section", self._several(lambda: _render_element("p", self._kept(35)))
            )
        elif block_type == "blockquote":
            block = _render_element(block_type, _render_element("p", self._kept(20)))
        elif block_type == "bare":
            block = self._kept(30) + "<br><br>"
        elif block_type == "link":
            block = _render_element("p", _render_link(self._kept(4)))
        else:
            block = _render_element(
                block_type, self._kept(5 if block_type == "h2" else 25)
            )
        if self._style != "anonymous":
            block += (
                self._maybe(0.1, self._advert)
                + self._maybe(0.03, self._notice)
                + self._maybe(0.02, self._sidebar)
            )
        return block + self._maybe(0.02, self._related)

    def _advert(self) -> str:
        text = self._filler(10)
        if self._style != "anonymous" and self._chance.random() < 0.2:
            return _render_element("p", text, "advert")
        return self._part(
            "advert",
            self._chance.choice(
                (text, text, _render_link(text), _render_element("p", text))
            ),
        )

    def _byline(self) -> str:
        return _render_element(
            self._chance.choice(("p", "div")), self._filler(4), "byline"
        )

    def _comments(self) -> str:
        def render_comment() -> str:
            author = _render_element(
                "div", self._chance.choice((str, _render_link))(self._filler(2))
            )
            return self._part(
                "comment",
                self._maybe(1, lambda: author) + _render_element("p", self._filler(30)),
            )

        thread = self._maybe(
            0.8, lambda: _render_element("h3", self._filler(2))
        ) + self._several(render_comment)
        return self._part("comments", thread + self._maybe(0.3, self._form), named=True)

    def _footer(self) -> str:
        text = self._filler(14)
        return self._part(
            "footer",
            self._maybe(0.5, self._links)
            + self._chance.choice((text, _render_element("p", text))),
        )

    def _form(self) -> str:
        prompt = _render_element(
            self._chance.choice(("p", "label", "h3")), self._filler(8)
        )
        return _render_element(
            "form", prompt + "<input>" + _render_element("button", self._filler(1))
        )

    def _header(self) -> str:
        site_name = _render_element(
            self._chance.choice(("h1", "div", "p")),
            self._chance.choice((str, _render_link))(self._filler(3)),
        )
        tagline = self._maybe(0.4, lambda: _render_element("p", self._filler(8)))
        return self._part("header", site_name + tagline + self._maybe(0.6, self._menu))

    def _menu(self) -> str:
        return self._part("menu", self._links())

    def _notice(self) -> str:
        if self._style != "anonymous" and self._chance.random() < 0.3:
            return _render_element("p", self._filler(18), "notice")
        consent_button = self._maybe(
            0.6, lambda: _render_element("button", self._filler(1))
        )
        return self._part(
            "notice", _render_element("p", self._filler(18)) + consent_button
        )

    def _related(self) -> str:
        return self._part(
            "related",
            self._maybe(0.6, lambda: _render_element("h3", self._filler(2)))
            + self._links(5),
        )

    def _sidebar(self) -> str:
        content = self._maybe(
            0.8,
            lambda: self._several(
                lambda: _render_element("p", self._filler(20)), most=3
            ),
        )
        content += self._maybe(0.2, lambda: self._several(self._teaser, most=3))
        return self._part(
            "sidebar",
            _render_element("h3", self._filler(2))
            + content
            + self._maybe(1, self._links),
        )

    def _teaser(self) -> str:
        return self._part(
            "article",
            _render_element("h3", _render_link(self._filler(6)))
            + _render_element("p", self._filler(15)),
        )

    def _links(self, median_words: int = 2) -> str:
        if self._chance.random() < 0.3:
            return self._several(
                lambda: _render_link(self._filler(median_words)) + " | "
            )
        return _render_element(
            "ul",
            self._several(
                lambda: _render_element("li", _render_link(self._filler(median_words)))
            ),
        )

    def _part(self, part: str, inner_html: str, named: bool = False) -> str:
        tag, *class_names = _PAGE_PARTS[part]
        class_name = self._chance.choice(class_names)
        if self._style == "anonymous":
            return _render_element("div", inner_html)
        if self._style == "semantic" and self._chance.random() < 0.75:
            return _render_element(
                tag,
                inner_html,
                class_name if named or self._chance.random() < 0.3 else "",
            )
        return _render_element("div", inner_html, class_name)

    def _kept(self, median_words: int) -> str:
        text = self._filler(median_words, "prose")
        self._article_blocks.append(text)
        return (
            text.replace("prose", _render_link("prose"), 2)
            if self._chance.random() < 0.15 and len(text) > 40
            else text
        )

    def _filler(self, median_words: int, word: str = "other") -> str:
        return " ".join(
            [word] * max(1, round(median_words * self._chance.lognormvariate(0, 0.9)))
        )

    def _maybe(self, probability: float, render_part: Callable[[], str]) -> str:
        return (
            render_part() if self._chance.random() < probability * self._clutter else ""
        )

    def _several(self, render_part: Callable[[], str], most: int = 6) -> str:
        return "".join(render_part() for _ in range(self._chance.randint(1, most)))


def _render_element(tag: str, inner_html: str, class_name: str = "") -> str:
    return f'<{tag} class="{class_name}">{inner_html}</{tag}>'


def _render_link(text: str) -> str:
    return f'<a href="/">{text}</a>'
