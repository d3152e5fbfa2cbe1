"""Generate synthetic labelled pages by filling random layouts with words from a crawl.

The article blocks are known by construction, so no manual labelling is needed. Article text and
boilerplate are sampled from the same words, which forces a model to learn from structure. A layout
may mark its sections by tag, by class or not at all, so the model cannot rely on any one signal.
"""

import html
import itertools
import math
import random
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffinhouse.llm.batches import bounded_sample, map_text_batches, sanitize_text
from tiffinhouse.llm.extraction import MAX_TRAINING_PAGES
from tiffinhouse.llm.html_blocks import (
    CONTENT_ROLE,
    ROLE_BY_TAG,
    ROLE_KEYWORDS,
    extract_leaf_blocks,
)

_MAX_WORD_CHARS = 30


def generate_synthetic_pages(
    pages: DataFrame, n_pages: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Generate about `n_pages` labelled pages (`html`, `main_text`) from up to `n_pages` sources."""
    with_html = pages.where(F.col("html").isNotNull()).select("page_id", "html")
    pages_per_source = math.ceil(n_pages / max(1, with_html.count()))
    sources = bounded_sample(with_html, "page_id", n_pages).select(
        sanitize_text("html").alias("text")
    )

    def generate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        generated = []
        for source in batch["text"].to_pylist():
            words = [
                word
                for block in extract_leaf_blocks(source)
                for word in block.text.split()
            ]
            rng = random.Random(source)
            generated += [
                _PageGenerator(words, rng).page()
                for _ in range(pages_per_source if words else 0)
            ]
        return pa.RecordBatch.from_pylist(
            generated, pa.schema({"html": "str", "main_text": "str"})
        )

    n_partitions = pages.sparkSession.sparkContext.defaultParallelism
    return map_text_batches(
        sources.repartition(n_partitions),
        generate_batch,
        "html string, main_text string",
    )


class _PageGenerator:
    def __init__(self, words: list[str], rng: random.Random):
        self._words, self._chance = words, rng
        self._namings = rng.choice(
            [
                ["tag"],
                ["tag"],
                ["class"],
                ["tag", "class"],
                ["tag", "class", "none"],
                ["none"],
            ]
        )
        self._meaningless_names = self._odds(0.6)
        self._main: list[str] = []
        self._numbers = itertools.count()

    def page(self) -> dict[str, str]:
        page_top = self._some(
            self._header, self._menu, self._notice, self._advert, self._form
        )
        after_article = self._some(
            self._links, self._comments, self._advert, self._form
        )
        if self._odds(0.15):
            links = self._heading() + self._link_list(1, 6)
            cells = [self._article(), links, self._some(self._box)]
            self._chance.shuffle(cells)
            columns = [
                _render_tag(
                    "table",
                    _render_tag(
                        "tr", "".join(_render_tag("td", cell) for cell in cells)
                    ),
                ),
                after_article,
            ]
        else:
            article = (
                self._named(CONTENT_ROLE, self._article())
                if self._odds(0.9)
                else self._article()
            )
            article = (
                self._some(self._menu, self._advert, share=0.1)
                + article
                + after_article
            )
            wrapped = self._named(CONTENT_ROLE, article) if self._odds(0.4) else article
            columns = self._chance.sample([wrapped, self._some(self._sidebar)], 2)
        body = (
            page_top
            + "".join(columns)
            + self._some(self._footer, self._footer, self._notice)
        )
        for _ in range(self._chance.choice([0, 0, 1, 2])):
            body = _render_tag("div", body)
        return {"html": _render_tag("body", body), "main_text": "\n".join(self._main)}

    def _article(self) -> str:
        header = (
            _render_tag("h1" if self._odds(0.8) else "h2", self._kept(2, 14))
            if self._odds(0.9)
            else ""
        )
        if self._odds(0.15):
            header = self._named(
                "header", header + self._named("header", self._text(2, 6))
            )
        paragraph_tag = self._chance.choices(
            ["p", "div", "section", ""], [12, 4, 1, 2]
        )[0]
        if not paragraph_tag:
            text = self._kept(5, 600)
            unwrapped = f"<p></p>{text}<p></p>"
            return header + (
                self._named(CONTENT_ROLE, text) if self._odds(0.4) else unwrapped
            )
        paragraph_tag += ' class="text"' * self._odds(0.2)
        parts = [self._article_part(paragraph_tag) for _ in range(self._length(1, 30))]
        if self._odds(0.2):
            group_tag = self._chance.choice(["section", "div"])
            group_size = self._length(1, 8)
            parts = [
                _render_tag(group_tag, "".join(parts[i : i + group_size]))
                for i in range(0, len(parts), group_size)
            ]
        body = (
            self._named(CONTENT_ROLE, "".join(parts))
            if self._odds(0.25)
            else "".join(parts)
        )
        footer = self._some(self._links, self._footer, self._comments, share=0.12)
        return header + body + footer

    def _article_part(self, paragraph_tag: str) -> str:
        draw = self._chance.random()
        if draw < 0.03:
            return _render_tag('p class="lead"', self._kept(1, 80))
        if draw < 0.72:
            return _render_tag(paragraph_tag, self._kept(1, 150))
        if draw < 0.79:
            return _render_tag(self._chance.choice(["h2", "h3"]), self._kept(1, 12))
        if draw < 0.84:
            return _render_tag(
                "ul", self._several(2, 6, lambda: _render_tag("li", self._kept(1, 40)))
            )
        if draw < 0.89:
            quote = self._kept(2, 80)
            return _render_tag(
                "blockquote", _render_tag("p", quote) if self._odds(0.5) else quote
            )
        if draw < 0.91:
            cells = self._several(2, 6, lambda: _render_tag("td", self._kept(1, 20)))
            return _render_tag("table", _render_tag("tr", cells))
        boilerplate_builders = (
            self._advert,
            self._advert,
            self._links,
            self._sidebar,
            self._form,
            self._notice,
        )
        if "none" in self._namings:
            boilerplate_builders = (
                (self._links, self._advert)
                if self._meaningless_names
                else (self._links,)
            )
        return self._chance.choice(boilerplate_builders)()

    def _header(self) -> str:
        site_name = self._link(1, 4) if self._odds(0.6) else self._text(1, 4)
        site_name = _render_tag(
            self._chance.choice(["h1", "div", "div", "p"]), site_name
        )
        tagline = _render_tag("p", self._text(3, 20)) if self._odds(0.5) else ""
        return self._named("header", site_name + tagline + self._some(self._menu))

    def _menu(self) -> str:
        return self._named("menu", self._link_list(1, 3))

    def _links(self) -> str:
        return self._named("links", self._heading() + self._link_list(1, 12))

    def _sidebar(self) -> str:
        return self._named("sidebar", self._several(1, 4, self._box))

    def _box(self) -> str:
        content = self._link_list(1, 10) if self._odds(0.5) else self._paragraphs(5, 70)
        return self._maybe_boxed(self._heading() + content)

    def _notice(self) -> str:
        text = self._text(4, 45) + self._chance.choice(
            ["", " cookies", " " + self._link(1, 2)]
        )
        return self._named(
            "notice", _render_tag("p", text) if self._odds(0.5) else text
        )

    def _advert(self) -> str:
        text = self._link(2, 14) if self._odds(0.3) else self._text(1, 50)
        text = self._chance.choice(["", "", "Advertisement "]) + text
        return self._named(
            "advert", _render_tag("p", text) if self._odds(0.3) else text
        )

    def _form(self) -> str:
        fields = _render_tag("label", self._text(1, 4)) + "<input>"
        description = self._paragraphs(3, 25) if self._odds(0.5) else ""
        return self._named("form", self._heading() + description + fields)

    def _comments(self) -> str:
        def build_comment() -> str:
            author = self._link(1, 3) if self._odds(0.4) else self._text(1, 5)
            content = (
                _render_tag("div", author) if show_author else ""
            ) + self._paragraphs(3, 90)
            return _render_tag("li", content) if as_list else self._maybe_boxed(content)

        show_author = self._odds(0.7)
        as_list = self._odds(0.25)
        thread = self._several(1, 8, build_comment)
        heading = _render_tag("h3", "Comments") if self._odds(0.3) else self._heading()
        return self._named(
            "comments", heading + (_render_tag("ol", thread) if as_list else thread)
        )

    def _footer(self) -> str:
        line = self._chance.choice(["&copy; ", ""]) + self._text(2, 40)
        links = self._link_list(1, 3) if self._odds(0.4) else ""
        return self._named(
            "footer", links + (_render_tag("p", line) if self._odds(0.5) else line)
        )

    def _named(self, role: str, content: str) -> str:
        markup_style = self._chance.choice(self._namings)
        tags = [tag for tag, tag_role in ROLE_BY_TAG.items() if tag_role == role]
        if markup_style == "tag" and tags:
            return _render_tag(self._chance.choice(tags), content)
        class_name = self._chance.choice(ROLE_KEYWORDS[role].split())
        if markup_style == "none":
            class_name = f"x{next(self._numbers)}" * self._meaningless_names
        tag = self._chance.choice(["div", "div", "div", "section"])
        return _render_tag(f'{tag} class="{class_name}"', content)

    def _maybe_boxed(self, content: str) -> str:
        """Randomly wrap `content`, sometimes in article markup, as teasers and comments often are."""
        if self._odds(0.25) and "none" not in self._namings:
            return self._named(CONTENT_ROLE, content)
        return _render_tag("div", content) if self._odds(0.7) else content

    def _link_list(self, min_words: int, max_words: int) -> str:
        if self._odds(0.3):
            return self._several(2, 8, lambda: self._link(min_words, max_words) + " | ")
        return _render_tag(
            "ul",
            self._several(
                2, 8, lambda: _render_tag("li", self._link(min_words, max_words))
            ),
        )

    def _heading(self) -> str:
        tag = self._chance.choice(["h2", "h3", "h3", "b", "div"])
        return _render_tag(tag, self._text(1, 5)) if self._odds(0.5) else ""

    def _paragraphs(self, min_words: int, max_words: int) -> str:
        return self._several(
            1, 2, lambda: _render_tag("p", self._text(min_words, max_words))
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return _render_tag("a", self._text(min_words, max_words))

    def _kept(self, min_words: int, max_words: int) -> str:
        """Generate article text, occasionally with a link, and record it in the `main_text` label."""
        words = self._text(min_words, max_words).split()
        self._main.append(html.unescape(" ".join(words)))
        if self._odds(0.2):
            n_link_words = self._length(1, 1 + len(words) // 2)
            words[:n_link_words] = [_render_tag("a", " ".join(words[:n_link_words]))]
        return " ".join(words)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._chance.randrange(len(self._words))
        count = self._length(min_words, max_words)
        words = [
            self._words[(start + i) % len(self._words)][:_MAX_WORD_CHARS]
            for i in range(count)
        ]
        # Append a unique number so a boilerplate block never has the same text as an article block.
        words[
            -1
        ] += f"{next(self._numbers)}{'.' if count > 3 and self._odds(0.6) else ''}"
        return html.escape(" ".join(words))

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(builder() for _ in range(self._length(min_count, max_count)))

    def _some(self, *builders: Callable[[], str], share: float = 0.5) -> str:
        shuffled = self._chance.sample(builders, len(builders))
        return "".join(builder() for builder in shuffled if self._odds(share))

    def _length(self, min_length: int, max_length: int) -> int:
        return int(
            min_length * ((max_length + 1) / min_length) ** self._chance.random()
        )

    def _odds(self, share: float) -> bool:
        return self._chance.random() < share


def _render_tag(opening_tag: str, content: str) -> str:
    return f"<{opening_tag}>{content}</{opening_tag.partition(' ')[0]}>"
