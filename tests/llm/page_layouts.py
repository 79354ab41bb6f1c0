"""Synthetic web pages for tests, with random boilerplate around a known article."""

from random import Random

from tests.llm.support import generate_text


class RandomPage:
    """A generated page's ``html`` and the expected ``text`` of its article.

    ``markup`` identifies sections by semantic "tags", class "names" only, or not at all ("silent").
    """

    def __init__(self, seed: int, markup: str) -> None:
        self._rng, self._markup = Random(seed), markup
        self._blocks: list[str] = []
        top_html = self._some(self._notice, self._header, self._menu, self._advert)
        main_column = self._article() + self._some(
            self._advert, self._form, self._comments
        )
        columns = [self._maybe_wrapped(main_column), self._some(self._sidebar)]
        self._rng.shuffle(columns)
        bottom_html = self._some(self._footer, self._notice)
        body = self._maybe_wrapped(
            top_html + self._maybe_wrapped("".join(columns)) + bottom_html
        )
        self.html = (
            f"<html><head><title>{self._words(2, 6)}</title></head><body>{body}</body>"
        )
        self.text = " ".join(self._blocks)

    def _article(self) -> str:
        rng = self._rng
        headline = self._block("h1", self._words(3, 9)) if rng.random() < 0.8 else ""
        tag = rng.choice(["p", "p", "p", "div"])
        sections = [self._section(tag, index > 0) for index in range(rng.randint(1, 3))]
        if rng.random() < 0.3:
            sections = [f"<div>{section}</div>" for section in sections]
        return self._part(
            "article", "post", headline + self._maybe_wrapped("".join(sections))
        )

    def _section(self, tag: str, has_heading: bool) -> str:
        rng = self._rng
        html = self._block("h2", self._words(2, 5)) if has_heading else ""
        html += "".join(
            self._block(tag, self._sentence(15, 90)) for _ in range(rng.randint(1, 4))
        )
        if rng.random() < 0.2:
            html += f"<ul>{''.join(self._block('li', self._words(2, 9)) for _ in range(3))}</ul>"
        if rng.random() < 0.2:
            html += (
                f"<blockquote>{self._block('p', self._sentence(8, 30))}</blockquote>"
            )
        return html

    def _header(self) -> str:
        slogan = f"<div>{self._words(3, 7)}</div>"
        return self._part("header", "site-header", f"<div>{self._link()}</div>{slogan}")

    def _menu(self) -> str:
        return self._part("nav", "menu", self._links())

    def _notice(self) -> str:
        return self._part(
            "div", "notice", f"<p>{self._sentence(12, 35)}</p><button>OK</button>"
        )

    def _advert(self) -> str:
        return self._part("div", "ad", f"{self._sentence(5, 14)} {self._link()}")

    def _sidebar(self) -> str:
        about = f"<h3>{self._words(1, 3)}</h3><p>{self._sentence(15, 45)}</p>"
        return self._part("aside", "sidebar", about + self._links())

    def _form(self) -> str:
        return (
            f"<form><p>{self._sentence(8, 20)}</p><input><button>Send</button></form>"
        )

    def _comments(self) -> str:
        def generate_comment() -> str:
            inner_html = f"<div>{self._words(1, 2)}</div><p>{self._sentence(8, 70)}</p>"
            return self._part("div", "comment", inner_html)

        comments = "".join(generate_comment() for _ in range(self._rng.randint(1, 7)))
        return self._part("section", "comments", comments)

    def _footer(self) -> str:
        return self._part(
            "footer", "footer", f"<p>{self._sentence(6, 30)}</p>{self._links()}"
        )

    def _part(self, tag: str, class_name: str, inner_html: str) -> str:
        tag = tag if self._markup == "tags" else "div"
        class_name = (
            f"x{self._rng.randrange(999)}" if self._markup == "silent" else class_name
        )
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _block(self, tag: str, text: str) -> str:
        self._blocks.append(text)
        return f"<{tag}>{text}</{tag}>"

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self._rng.random() < 0.7)

    def _maybe_wrapped(self, html: str) -> str:
        return self._rng.choice([html, f"<div>{html}</div>"])

    def _links(self) -> str:
        items = (f"<li>{self._link()}</li>" for _ in range(self._rng.randint(3, 8)))
        return f"<ul>{''.join(items)}</ul>"

    def _link(self) -> str:
        return f'<a href="/">{self._words(1, 3)}</a>'

    def _sentence(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "."

    def _words(self, min_words: int, max_words: int) -> str:
        return generate_text(self._rng, self._rng.randint(min_words, max_words))
