"""Training data generation for an unannotated web crawl.

Pages that wrap their article in ``<article>`` or ``<main>`` are labelled from their markup. So that
the model generalizes to pages without those tags, their text is also rendered in random synthetic
layouts that use semantic tags, descriptive class names, opaque class names or tables.
"""

from collections.abc import Sequence
from html import escape
from random import Random

from tallystar.llm.web.blocks import Page
from tallystar.llm.web.features import (
    inherited_hints,
    inherited_tags,
    find_boilerplate_sections,
)

LabelledPage = tuple[str, list[str]]

# The semantic tag and common class names for each page component.
_PAGE_COMPONENTS = {
    "header": ("header", ("header", "site-header", "masthead")),
    "menu": ("nav", ("menu", "navbar", "breadcrumbs")),
    "notice": ("div", ("cookie-notice", "consent", "alert")),
    "advert": ("div", ("ad", "ad-slot", "sponsored", "promo")),
    "aside": ("aside", ("sidebar", "widget", "related-posts")),
    "form": ("form", ("newsletter", "search")),
    "social": ("div", ("share", "social-links")),
    "byline": ("div", ("byline", "post-meta")),
    "comments": ("section", ("comments", "discussion", "replies")),
    "comment": ("article", ("comment", "reply", "item")),
    "footer": ("footer", ("footer", "site-footer", "legal")),
    "article": ("article", ("post", "entry", "story", "content")),
    "text": ("section", ("entry-content", "article-body", "text")),
    "wrapper": ("main", ("main", "container", "page has-sidebar", "row")),
}
_MISLEADING_NAMES = (
    "with-ads",
    "has-comments",
    "tag-social",
    "author-page",
    "no-banner",
    "fat-footer",
)
# Article sections are named after their topics, many of which resemble boilerplate names.
_TOPICS = (
    *(
        "introduction",
        "methods",
        "results",
        "discussion",
        "recommendations",
        "related-work",
    ),
    *(
        "search-strategy",
        "social-impact",
        "informed-consent",
        "legal-status",
        "side-effects",
    ),
    *(
        "follow-up",
        "popular-culture",
        "reviews",
        "feedback",
        "responses",
        "release-date",
    ),
)
# Boilerplate can have the same structure as an article section and differ only in name.
_BOILERPLATE_NAMES = (
    *(
        "comments",
        "comment-list",
        "replies",
        "newsletter",
        "subscribe",
        "signup",
        "sidebar",
    ),
    *(
        "widget",
        "related-posts",
        "promo",
        "sponsored",
        "ad",
        "share",
        "author-bio",
        "paywall",
    ),
)
_PARAGRAPH_VARIANTS = ("div", "div class=z", "bare")
_NON_PARAGRAPH_TAGS = ("h2", "h3", "ul", "blockquote", "pre", "table", "figure")
_DEFAULT_PROSE = (
    "The road follows the river for a while, and then it climbs to the old mill."
)


def self_labelled(html: str) -> LabelledPage | None:
    """Return the page and its article blocks, or None if the markup does not identify them.

    The markup is ambiguous if an article section's name could denote either boilerplate or a topic.
    """
    page = Page(html)
    hints = inherited_hints(page)
    tags = inherited_tags(page)
    for container in ("article", "main"):
        if sum(element.tag == container for element in page.elements) == 1:
            if any(
                container in tags[section]
                for section in find_boilerplate_sections(page)
            ):
                return None
            main_blocks = [
                block.text
                for block in page.blocks
                if container in tags[block.element]
                and (block.element.tag == "h1" or hints[block.element] <= {"content"})
            ]
            return (html, main_blocks) if len(main_blocks) > 1 else None
    return None


class _PageGenerator:
    """Generates one page in a random style and records the text of its article blocks."""

    def __init__(self, words: list[str], rng: Random) -> None:
        self._words, self._random = words, rng
        self._style = rng.choice(
            ("semantic", "semantic", "named", "named", "opaque", "table")
        )
        self._is_marked = self._style in ("semantic", "named")
        self._classes = {
            part: rng.choice(names) if self._is_marked else f"c{rng.randrange(1000)}"
            for part, (_, names) in _PAGE_COMPONENTS.items()
        }
        # Even a site with descriptive class names may leave some components unnamed.
        self._unnamed = {
            part for part in _PAGE_COMPONENTS if part != "article" and self._maybe(0.12)
        }
        self._unnamed |= {"comment"} if "comments" in self._unnamed else set()
        self._classes |= {
            part: f"c{rng.randrange(1000)}" for part in sorted(self._unnamed)
        }
        if self._maybe(0.2):
            self._classes[rng.choice(("wrapper", "article"))] += " " + rng.choice(
                _MISLEADING_NAMES
            )
        self.main: list[str] = []

    def _maybe(self, probability: float) -> bool:
        return self._random.random() < probability

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._random.randint(min_count, max_count))

    def _text(
        self, min_words: int, max_words: int, is_main: bool = False, stop: float = 0.85
    ) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        words = [
            word.rstrip(".!?") or "a"
            for word in self._random.choices(self._words, k=n_words)
        ]
        words[-1] += "." if self._maybe(stop) else ""
        if is_main:
            self.main.append(" ".join(words))
        words = [escape(word) for word in words]
        if n_words > 3 and self._maybe(0.2):
            n_linked = self._random.randint(1, n_words // 2)
            words[0], words[n_linked - 1] = (
                f'<a href="/">{words[0]}',
                f"{words[n_linked - 1]}</a>",
            )
        return " ".join(words)

    def _part(self, part: str, inner: str) -> str:
        if self._style == "table" and part in ("menu", "footer", "article"):
            return f"</td><td>{inner}</td>{'<tr>' * self._maybe(0.5)}<td>"
        is_semantic = self._style == "semantic" and (
            part not in self._unnamed or part == "comment"
        )
        tag = _PAGE_COMPONENTS[part][0] if is_semantic or part == "form" else "div"
        if (
            tag == "div"
            and "<" not in inner
            and self._is_marked
            and part not in self._unnamed
        ):
            tag = self._random.choice(("div", "p"))
        needs_class = tag in ("div", "section", "p") or self._maybe(0.4)
        class_attr = f' class="{self._classes[part]}"' if needs_class else ""
        return f"<{tag}{class_attr}>{inner}</{tag}>"

    def _links(self, max_words: int = 2) -> str:
        labels = [self._text(1, max_words, stop=0.1) for _ in self._times(2, 7)]
        links = [f'<a href="/">{label}</a>' for label in labels]
        if self._maybe(0.4):
            return self._random.choice((" ", " | ")).join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _blurb(self, max_words: int) -> str:
        text = self._text(5, max_words)
        return f"<p>{text}</p>" if self._maybe(0.6) else text

    def _heading(self) -> str:
        tag = self._random.choice(("h2", "h3", "h4"))
        return f"<{tag}>{self._text(1, 4, stop=0)}</{tag}>" if self._maybe(0.6) else ""

    def _clutter(self, part: str) -> str:
        match part:
            case "header":
                tag = self._random.choice(("h1", "div", "p"))
                inner = f"<{tag}>{self._text(1, 4, stop=0)}</{tag}>" + self._some(
                    menu=0.5
                )
            case "menu" | "social":
                inner = self._links()
            case "aside":
                inner = self._heading() + self._links(9) * self._maybe(0.8)
                inner += "".join(self._blurb(60) for _ in self._times(0, 2))
            case "form" | "notice":
                inner = f"{self._blurb(50)}<input><button>{self._text(1, 2, stop=0)}</button>"
            case "byline":
                inner = self._text(2, 7, stop=0.1)
            case "comments":
                inner = self._heading()
                inner += "".join(self._clutter("comment") for _ in self._times(1, 6))
            case "comment":
                author = f"<div>{self._text(1, 4, stop=0)}</div>" * self._maybe(0.8)
                inner = (
                    author
                    + self._blurb(120)
                    + '<a href="/">Reply</a>' * self._maybe(0.4)
                )
            case "footer":
                inner = self._links() * self._maybe(0.5) + "&copy; " * self._maybe(0.6)
                inner += self._blurb(40)
            case _:
                inner = (
                    self._blurb(40)
                    if self._maybe(0.7)
                    else f'<a href="/">{self._blurb(9)}</a>'
                )
        return self._part(part, inner)

    def _some(self, **probabilities: float) -> str:
        return "".join(
            self._clutter(part)
            for part in probabilities
            if self._maybe(probabilities[part])
        )

    def _insets(self, **probabilities: float) -> str:
        """Generate in-article boilerplate, skipping unnamed parts that would look like content."""
        named = {
            part: prob
            for part, prob in probabilities.items()
            if part not in self._unnamed
        }
        return self._some(**named) if self._is_marked else ""

    def _passage(
        self, paragraph_tag: str, others: Sequence[str] = _NON_PARAGRAPH_TAGS
    ) -> str:
        kind = self._random.choice([*[paragraph_tag] * 10, *others])
        if kind in ("ul", "table"):
            template = "<li>{}</li>" if kind == "ul" else "<tr><td>{}</td></tr>"
            inner = "".join(
                template.format(self._text(1, 20, True, 0.4)) for _ in self._times(2, 4)
            )
        elif kind in ("h2", "h3"):
            inner = self._text(1, 9, True, stop=0.2)
        elif kind in ("blockquote", "figure"):
            tag = "figcaption" if kind == "figure" else "p"
            inner = f"<{tag}>{self._text(4, 60, True)}</{tag}>"
        else:
            inner = self._text(
                *(2, 20) if others and self._maybe(0.3) else (20, 120), True
            )
        boilerplate = self._some(advert=0.1, form=0.02) + self._insets(aside=0.03)
        if self._maybe(0.04):
            teaser = f'<p><a href="/">{self._text(2, 3, stop=0)} {self._text(1, 3, stop=0.1)}</a></p>'
            boilerplate += (
                teaser if self._maybe(0.5) else f"<div>{self._links(8)}</div>"
            )
        if kind == "bare":
            return f"{inner}<hr>"
        return f"<{kind}>{inner}</{kind.split()[0]}>{boilerplate}"

    def _section(self, paragraph_tag: str, n_sections: int) -> str:
        first_paragraph = self._passage(paragraph_tag, others=())
        repeats = self._times(int(n_sections == 1), 7 // n_sections)
        return first_paragraph + "".join(self._passage(paragraph_tag) for _ in repeats)

    def _named(self, paragraph_tag: str, section_id: str) -> str:
        tag = "section" if self._style == "semantic" else "div"
        is_main = section_id in _TOPICS
        level = self._random.choice(("h2", "h2", "h3"))
        n_main = len(self.main)
        has_heading = tag == "div" or self._maybe(0.7)
        inner = (
            f"<{level}>{self._text(1, 6, True, stop=0)}</{level}>"
            if has_heading
            else ""
        )
        inner += self._section(paragraph_tag, 3)
        if not is_main:
            del self.main[n_main:]
        return f'<{tag} id="{section_id}">{inner}</{tag}>'

    def _article(self) -> str:
        tag = "h1" if self._maybe(0.8) else "h2"
        title = (
            f"<{tag}>{self._text(2, 12, True, stop=0.3)}</{tag}>"
            if self._maybe(0.9)
            else ""
        )
        title += self._insets(byline=0.3, social=0.1)
        footer = self._insets(social=0.2, aside=0.1, footer=0.15, comments=0.15)
        footer += f"<p>&copy; {self._text(2, 12)}</p>" * self._maybe(0.05)
        if self._style == "semantic" and self._maybe(0.3):
            title = f"<header>{title}</header>"
        paragraph_tag = (
            "p" if self._maybe(0.7) else self._random.choice(_PARAGRAPH_VARIANTS)
        )
        n_sections = self._random.choice((1, 1, 1, 2, 3, 5))
        sections = [self._section(paragraph_tag, n_sections) for _ in range(n_sections)]
        if self._maybe(0.4):
            sections = [self._part("text", section) for section in sections]
        if self._is_marked and self._maybe(0.25):
            topics = self._random.sample(_TOPICS, self._random.randint(1, 3))
            sections += [self._named(paragraph_tag, topic) for topic in topics]
        if self._is_marked and self._maybe(0.2):
            sections.append(
                self._named(paragraph_tag, self._random.choice(_BOILERPLATE_NAMES))
            )
        if self._maybe(0.1):
            return title + self._part("article", "".join(sections) + footer)
        return self._part("article", title + "".join(sections) + footer)

    def page(self) -> str:
        top = self._some(notice=0.3, header=0.7, menu=0.6, advert=0.3)
        middle = self._some(menu=0.2, advert=0.15, notice=0.1)
        is_index_page = self._is_marked and not self._unnamed and self._maybe(0.2)
        middle += "" if is_index_page else self._article()
        middle += self._some(social=0.1, aside=0.2, advert=0.2, comments=0.5, form=0.2)
        columns = [self._some(aside=0.25), middle, self._some(aside=0.5, advert=0.2)]
        bottom = self._some(form=0.15, footer=0.85, notice=0.2)
        if self._style == "table":
            return f"<table><tr><td>{'<td>'.join([top, *columns, bottom])}</table>"
        columns[1] = self._part("wrapper", middle) if self._maybe(0.5) else middle
        body = (
            self._part("wrapper", "".join(columns))
            if self._maybe(0.3)
            else "".join(columns)
        )
        body = top + body + bottom
        return f"<html><body>{f'<form>{body}</form>' if self._maybe(0.04) else body}</body></html>"


def generate_synthetic_page(texts: list[str], seed: int) -> LabelledPage:
    """Return a randomly laid out page built from the words in ``texts``, and its article blocks."""
    generator = _PageGenerator(
        " ".join(texts).split() or _DEFAULT_PROSE.split(), Random(seed)
    )
    return generator.page(), generator.main
