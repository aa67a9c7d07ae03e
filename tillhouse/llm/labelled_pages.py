"""Generate a small synthetic dataset of labelled web pages for training the block classifier.

Pages are assembled from common site sections using placeholder text, since the classifier sees only
a block's word count and never the words themselves. As on real sites, a section may be marked up
with an HTML5 semantic tag, a class name, or neither.
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.frames import create_small_dataframe


def generate_labelled_pages(
    spark: SparkSession, n_pages: int = 600, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of `html` and its expected `main_text`, which has one line per block."""
    pages = [_PageGenerator(f"{seed}/{index}").page() for index in range(n_pages)]
    return create_small_dataframe(spark, pages, "html string, main_text string")


class _PageGenerator(random.Random):
    def __init__(self, seed: str):
        super().__init__(seed)
        self._marked_share = self.choice([1, 1, 0.7, 0])
        self._paragraph_tag = self.choice(["p"] * 8 + ["div", "br"])
        self._plain_frame = self.choice(
            ["<div>{}</div>"] * 3 + ["<table><tr><td>{}</table>"]
        )
        self._main_text: list[str] = []

    def page(self) -> tuple[str, str]:
        top = self._some(self._masthead, self._menu, self._notice, self._advert)
        middle = (
            self._some(self._sidebar) + self._article() + self._some(self._comments)
        )
        if self.random() < 0.4:
            middle = self._part("main", "main", middle)
        bottom = self._some(
            self._sidebar, self._advert, self._form, self._footer, self._notice
        )
        return f"<html><body>{top}{middle}{bottom}</body></html>", "\n".join(
            self._main_text
        )

    def _article(self) -> str:
        builders = [self._paragraph] * 12 + [
            self._subheading,
            self._list,
            self._quote,
            self._inset,
        ]
        title = self._kept("h1", 1, 16) if self.random() < 0.9 else ""
        body = self._paragraph()
        body += "".join(
            self.choice(builders)() for _ in range(self.choice([0, 1, 3, 6, 10, 16]))
        )
        if self.random() < 0.2:
            body = f"<div>{body}</div>"
        if self.random() < 0.15:
            body += f"<section>{self._subheading()}{self._paragraph()}</section>"
        return self._part("article", "post", title + body)

    def _paragraph(self) -> str:
        min_words, max_words = self.choice(
            [(1, 6), (4, 20), (15, 60), (15, 60), (40, 160)]
        )
        return self._kept(
            self._paragraph_tag, min_words, max_words, self.choice([0, 0, 0, 0.15, 0.5])
        )

    def _subheading(self) -> str:
        return self._kept(self.choice(["h2", "h3"]), 1, 8)

    def _quote(self) -> str:
        return self._kept(self.choice(["blockquote", "pre"]), 3, 40)

    def _list(self) -> str:
        list_tag, item_tag = self.choice([("ul", "li"), ("table", "td")])
        items = "".join(self._kept(item_tag, 1, 12) for _ in range(self.randint(2, 5)))
        return f"<{list_tag}>{items}</{list_tag}>"

    def _inset(self) -> str:
        return self.choice([self._advert, self._advert, self._menu])()

    def _kept(
        self, tag: str, min_words: int, max_words: int, max_link_density: float = 0
    ) -> str:
        n_words = self.randint(min_words, max_words)
        n_link_words = int(n_words * max_link_density * self.random())
        self._main_text.append(" ".join(["story"] * n_words))
        inner_html = f"{'story ' * (n_words - n_link_words)}<a href=x>{'story ' * n_link_words}</a>"
        return f"{inner_html}<br>" if tag == "br" else f"<{tag}>{inner_html}</{tag}>"

    def _masthead(self) -> str:
        return self._part("header", "masthead", self._link(1, 3) + self._line(2, 10))

    def _menu(self) -> str:
        return self._part("nav", "menu", self._links(1, 2))

    def _notice(self) -> str:
        return self._part(None, "notice", self._line(8, 45) + self._link(1, 2))

    def _advert(self) -> str:
        return self._part(
            None, "ad", self._filler(1, 25) + self.choice(["", self._link(1, 4)])
        )

    def _sidebar(self) -> str:
        teaser = self.choice(["", self._line(8, 40)])
        inner_html = f"<h3>{self._filler(1, 3)}</h3>{teaser}{self._links(2, 9)}"
        return self._part("aside", "sidebar", inner_html)

    def _form(self) -> str:
        return f"<form>{self._line(3, 20)}<input><button>other</button></form>"

    def _comments(self) -> str:
        build_author = self.choice([self._link, self._filler])
        posts = (
            f"<div>{build_author(1, 4)}{self._line(3, 60)}</div>"
            for _ in range(self.randint(1, 5))
        )
        return self._part(
            None, "comments", f"<h3>{self._filler(1, 3)}</h3>{''.join(posts)}"
        )

    def _footer(self) -> str:
        inner_html = self.choice([self._filler, self._line])(3, 35)
        inner_html += self.choice(["", self._links(1, 2)])
        return self._part("footer", "footer", inner_html)

    def _part(self, tag: str | None, class_name: str, inner_html: str) -> str:
        if self.random() >= self._marked_share:
            return self._plain_frame.format(inner_html)
        if tag and self.random() < 0.5:
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{class_name}">{inner_html}</div>'

    def _some(self, *builders) -> str:
        return "".join(builder() for builder in builders if self.random() < 0.55)

    def _links(self, min_words: int, max_words: int) -> str:
        links = [self._link(min_words, max_words) for _ in range(self.randint(2, 6))]
        return self.choice([" | ".join(links), f"<ul><li>{'<li>'.join(links)}</ul>"])

    def _link(self, min_words: int, max_words: int) -> str:
        return f"<a href=x>{self._filler(min_words, max_words)}</a>"

    def _line(self, min_words: int, max_words: int) -> str:
        tag = self.choice(["p", "div"])
        return f"<{tag}>{self._filler(min_words, max_words)}</{tag}>"

    def _filler(self, min_words: int, max_words: int) -> str:
        return "other " * self.randint(min_words, max_words)
