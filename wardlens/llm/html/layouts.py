"""Generate labelled synthetic pages in varied layouts to train the default extractor.

Articles and boilerplate are sampled from the same random vocabulary, so a model can learn only from
structure. Page sections are marked up with semantic HTML5 elements, class names, both, or neither.
"""

import random
import string
from collections.abc import Iterator

from wardlens.llm.html.features import NAME_GROUPS

_ELEMENTS = {"header": "header", "menu": "nav", "footer": "footer", "sidebar": "aside"}
_PARAGRAPHS = {
    "<p>{}</p>": 16,
    "<div>{}</div>": 3,
    "{}<br><br>": 2,
    "<div><p>{}</p></div>": 1,
    "<div><div><p>{}</p></div></div>": 1,
}
_WRAPPERS = (
    "",
    "page",
    "wrap",
    "container",
    "row",
    "site content",
    "main",
    "layout sidebar-left",
)


def generate_example_pages(n_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield synthetic (HTML, main text) pairs."""
    rng = random.Random(seed)
    letters = string.ascii_lowercase
    words = ["".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(5000)]
    prose_words = [word + rng.choices(["", ",", "."], [85, 7, 8])[0] for word in words]
    for _ in range(n_pages):
        page = _SyntheticPage(rng, words, prose_words)
        yield page.html(), "\n".join(page.main_blocks)


class _SyntheticPage:
    """Builder for a single random HTML page."""

    def __init__(self, rng: random.Random, words: list[str], prose_words: list[str]):
        self.draw = rng
        self.words = words
        self.prose = prose_words
        self.element_share, self.has_names = rng.choice(
            [
                (1, True),
                (1, True),
                (0.5, True),
                (0, True),
                (0, True),
                (1, False),
                (0, False),
            ]
        )
        self.main_blocks, self.telling_share = [], 1.0

    def html(self) -> str:
        article = self._article()
        # Outside the article, omit some descriptive class and id names even if the page uses them.
        self.telling_share = 0.8
        after = self._some(
            0.3, self._tools, self._advert, self._sidebar, self._comments
        )
        columns = [
            self._wrap(self._some(0.15, self._menu, self._advert) + article + after)
        ]
        if self._chance(0.4 * self.element_share):
            columns = [f"<main>{columns[0]}</main>"]
        columns += [self._sidebar() for _ in range(2) if self._chance(0.3)]
        self.draw.shuffle(columns)
        if not self.element_share and self._chance(0.2):
            columns = [
                "<table><tr>",
                *(f"<td>{cell}</td>" for cell in columns),
                "</tr></table>",
            ]
        top = self._some(0.55, self._header, self._menu, self._notice, self._advert)
        bottom = self._some(0.15, self._comments, self._tools) + self._some(
            0.9, self._footer
        )
        body = (
            top + self._wrap("".join(columns)) + bottom + self._some(0.15, self._notice)
        )
        body = f"<form>{body}</form>" if self._chance(0.03) else self._wrap(body)
        return f"<html><body>{body}</body></html>"

    def _article(self) -> str:
        tag = self.draw.choices(["article", "main", "section"], [8, 2, 0.5])[0]
        tag = tag if self._chance(self.element_share) else "div"
        title_tag = "h1" if self._chance(0.88) else "h2"
        title = (
            f"<{title_tag}>{self._main(1, 12)}</{title_tag}>"
            if self._chance(0.93)
            else ""
        )
        if tag == "article" and self._chance(0.2):
            title = f"<header>{title}</header>"
        elif self._chance(0.2):
            title = f"<div{self._name('header') * self._chance(0.5)}>{title}</div>"
        paragraph_template = self.draw.choices(list(_PARAGRAPHS), _PARAGRAPHS.values())[
            0
        ]
        blocks = [
            self._block(paragraph_template)
            for _ in range(int(2 ** self.draw.uniform(0, 5)))
        ]
        if self.has_names:
            for builder in (
                self._advert,
                self._sidebar,
                self._tools,
                self._notice,
                self._menu,
            ):
                blocks.insert(
                    self.draw.randint(0, len(blocks)), self._some(0.12, builder)
                )
        if self._chance(0.15):
            chunks = (
                "".join(blocks[start : start + 4]) for start in range(0, len(blocks), 4)
            )
            blocks = [f"<section>{chunk}</section>" for chunk in chunks if chunk]
        if tag == "div" and self.has_names and self._chance(0.15):
            return self._interrupted([title + blocks[0], *blocks[1:]])
        body = "".join(blocks)
        if self._chance(0.3):
            body = f"<div{self._name('content')}>{body}</div>"
        if self.has_names:
            body += self._some(0.15, self._footer, self._comments)
        elif self.element_share:
            body += self._some(0.15, self._footer, self._sidebar, self._menu)
        if tag == "article":
            body += self._some(0.1, self._nested_comments)
        attr = (
            self._name("content") if self._chance(0.8 if tag == "div" else 0.3) else ""
        )
        if tag == "div" and self._chance(0.25):
            return title + (body if self._chance(0.45) else f"<div{attr}>{body}</div>")
        return f"<{tag}{attr}>{title}{body}</{tag}>"

    def _interrupted(self, blocks: list[str]) -> str:
        """Split an article across identically named containers, interleaved with boilerplate."""
        attr = self._name("content")
        size = self.draw.randint(1, 8)
        chunks = (
            "".join(blocks[start : start + size])
            for start in range(0, len(blocks), size)
        )
        return "".join(
            f"<div{attr}>{chunk}</div>{self._some(0.4, self._advert, self._tools)}"
            for chunk in chunks
        )

    def _block(self, paragraph_template: str) -> str:
        kind = self.draw.choices(
            ["p", "linked", "h2", "ul", "blockquote", "pre", "table"],
            [30, 4, 3, 2, 1, 1, 1],
        )[0]
        if kind == "p":
            return paragraph_template.format(self._main(1, 250))
        if kind == "linked":
            words = self._main(6, 100).split()
            n_link_words = self.draw.randint(1, min(len(words) // 2, 10))
            link = f"<a href='/'>{' '.join(words[:n_link_words])}</a>"
            return paragraph_template.format(" ".join([link, *words[n_link_words:]]))
        if kind == "ul":
            return f"<ul>{self._repeat(2, 6, lambda: f'<li>{self._main(1, 40)}</li>')}</ul>"
        if kind == "table":
            rows = self._repeat(
                1, 4, lambda: f"<tr><td>{self._main(1, 8)}<td>{self._main(1, 20)}"
            )
            return f"<table>{rows}</table>"
        return f"<{kind}>{self._main(1, 10 if kind == 'h2' else 80)}</{kind}>"

    def _header(self) -> str:
        tag = self.draw.choices(["div", "p", "h2", "h1"], [4, 2, 1, 1])[0]
        name = self._link() if self._chance(0.5) else self._text(1, 4)
        tagline = f"<p>{self._text(3, 15)}</p>" if self._chance(0.4) else ""
        return self._part(
            "header", f"<{tag}>{name}</{tag}>{tagline}{self._some(0.5, self._menu)}"
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(3))

    def _notice(self) -> str:
        return self._part("notice", self._line(6, 60) + self._some(0.5, self._link))

    def _advert(self) -> str:
        return self._part(
            "advert", self._link(12) if self._chance(0.3) else self._line(2, 50)
        )

    def _tools(self) -> str:
        if self._chance(0.5):
            return self._part("tools", self._links(2))
        return f"<form>{self._line(2, 30)}<input><button>Go</button></form>"

    def _sidebar(self) -> str:
        def build_teaser() -> str:
            tag = "article" if self._chance(0.3 * self.element_share) else "div"
            return f"<{tag}><h4>{self._link(8)}</h4>{self._line(5, 40)}</{tag}>"

        body = self.draw.choice(
            [self._links(9), self._repeat(1, 4, build_teaser), self._line(8, 90)]
        )
        return self._part(
            "sidebar", self._heading() + body + self._some(0.3, self._advert)
        )

    def _comments(self) -> str:
        tag = self.draw.choice(
            ["div", "li", "article" if self.element_share else "div"]
        )
        attr = self._name("comments") * self._chance(0.7)
        show_author = self._chance(0.8)
        body_attr = self._name("content") * self._chance(0.3)

        def build_comment() -> str:
            author = self._link(2) if self._chance(0.5) else self._text(1, 4)
            author = f"<div>{author}</div>" * (show_author or not self.has_names)
            return (
                f"<{tag}{attr}>{author}<p{body_attr}>{self._text(3, 150)}</p></{tag}>"
            )

        def build_plain_comment() -> str:
            return f"<p>{self._text(3, 150)}</p>"

        thread = self._repeat(
            1, 8, build_comment if self._chance(0.8) else build_plain_comment
        )
        return self._part("comments", self._heading() + thread)

    def _nested_comments(self) -> str:
        """Build comments as nested articles, as HTML5 suggests, without class or id names."""

        def build_comment() -> str:
            author = f"<footer>{self._text(1, 4)}</footer>" * self._chance(0.6)
            return f"<article>{author}<p>{self._text(3, 150)}</p></article>"

        return (
            f"<section>{self._heading()}{self._repeat(1, 8, build_comment)}</section>"
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._line(3, 50) + self._links(3) * self._chance(0.4)
        )

    def _part(self, kind: str, content: str) -> str:
        if kind in _ELEMENTS and self._chance(self.element_share):
            attr = self._name(kind) * self._chance(0.3)
            return f"<{_ELEMENTS[kind]}{attr}>{content}</{_ELEMENTS[kind]}>"
        is_named_text = self.has_names and "<" not in content
        if is_named_text and kind == "advert" and self._chance(0.4):
            return f"<span{self._name(kind)}>{content}</span><br>"
        tag = self.draw.choices(
            ["div", "section", "p"], [6, self.element_share, 3 * is_named_text]
        )[0]
        return f"<{tag}{self._name(kind)}>{content}</{tag}>"

    def _name(self, kind: str) -> str:
        word = self.draw.choice(NAME_GROUPS[kind].split())
        name = self.draw.choices(["{}", "site-{}", "post-{}"], [6, 3, 1])[0].format(
            word
        )
        include_attr = self.has_names and self._chance(self.telling_share)
        return f' {self.draw.choice(["class", "id"])}="{name}"' * include_attr

    def _wrap(self, content: str) -> str:
        while self._chance(0.35):
            content = f'<div class="{self.draw.choice(_WRAPPERS) * self.has_names}">{content}</div>'
        return content

    def _heading(self) -> str:
        return f"<h3>{self._text(1, 3)}</h3>" * self._chance(0.6)

    def _line(self, min_words: int, max_words: int) -> str:
        return self.draw.choice(["{} ", "<p>{}</p>"]).format(
            self._text(min_words, max_words)
        )

    def _links(self, max_words: int) -> str:
        if self._chance(0.3):
            return self._repeat(2, 8, lambda: self._link(max_words) + " | ")
        return f"<ul>{self._repeat(1, 8, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _link(self, max_words: int = 3) -> str:
        label = " ".join(
            self.draw.choices(self.words, k=self.draw.randint(1, max_words))
        )
        return f"<a href='/'>{label}</a>"

    def _main(self, min_words: int, max_words: int) -> str:
        """Generate and record a main text block, capitalized so it never matches boilerplate."""
        self.main_blocks.append(self._text(min_words, max_words).capitalize())
        return self.main_blocks[-1]

    def _text(self, min_words: int, max_words: int) -> str:
        n_words = round(
            min_words * (max_words / min_words) ** self.draw.random() ** 0.6
        )
        return " ".join(self.draw.choices(self.prose, k=n_words))

    def _some(self, probability: float, *builders) -> str:
        selected = [builder for builder in builders if self._chance(probability)]
        return "".join(
            builder() for builder in self.draw.sample(selected, len(selected))
        )

    def _repeat(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self.draw.randint(min_count, max_count))
        )

    def _chance(self, probability: float) -> bool:
        return self.draw.random() < probability
