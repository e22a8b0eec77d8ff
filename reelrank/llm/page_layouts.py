"""Labelled page layouts from which the main-text model learns.

Pages are put together at random from the parts that sites have, under the tags
and attribute words that sites use, so every element's label is known.
"""

from __future__ import annotations

from random import Random

#: Attribute words for each part of a page; an empty one leaves the tags to speak.
MAIN = ["article", "content", "post", "entry", "story", "main-content", "article-body", "post-content", "text", "body-text", ""]
ASIDE = {
    "nav": ["nav", "menu", "navbar", "breadcrumb", "main-menu", "navigation", "toc", ""],
    "header": ["header", "site-header", "masthead", "top-bar", "branding", "logo", ""],
    "footer": ["footer", "site-footer", "copyright", "colophon", "bottom", ""],
    "aside": ["sidebar", "side", "widget", "related", "recommended", "popular-posts", "tags", "trending", ""],
    "notice": ["notice", "cookie-banner", "alert", "gdpr-consent", "cookie", "popup", "modal", "disclaimer", "paywall"],
    "advert": ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "sponsor"],
    "form": ["form", "subscribe", "newsletter", "search", "login", "signup", "contact-form", ""],
    "comments": ["comments", "comment-list", "comment", "discussion", "replies", "responses", "disqus-thread", "reader-comments"],
    "share": ["share", "social", "share-buttons", "follow", "author-box", "meta", "byline-links"],
}
#: Tags that a part may have besides div and section.
TAGS = {"nav": "nav", "header": "header", "footer": "footer", "aside": "aside", "form": "form"}


class Layouts:
    def __init__(self, seed: int = 0):
        self.rng = Random(seed)

    def words(self, low: int, high: int) -> str:
        rng = self.rng
        words = ("".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9))) for _ in range(rng.randrange(low, high)))
        text = " ".join(word + "," if rng.random() < 0.08 else word for word in words)
        return text.capitalize() + ("." if high > 8 else "")

    def element(self, tag: str, name: str, main: int, inner: str) -> str:
        name = f' {self.rng.choice(["class", "class", "id"])}="{name}"' if name else ""
        return f'<{tag}{name} data-main="{main}">{inner}</{tag}>'

    def links(self, main: int = 0) -> str:
        items = [self.element("li", "", main, f'<a href="/">{self.words(1, 5)}</a>') for _ in range(self.rng.randrange(2, 12))]
        return self.element("ul", "", main, "".join(items))

    def texts(self, count: int, low: int, high: int, main: int) -> str:
        return "".join(self.element("p", "", main, self.words(low, high)) for _ in range(count))

    def part(self, kind: str) -> str:
        """One part that is not main text."""
        rng = self.rng
        name = rng.choice(ASIDE[kind])
        tag = TAGS[kind] if kind in TAGS and (not name or rng.random() < 0.6) else rng.choice(["div", "div", "section"])
        long = self.texts(rng.randrange(1, 4), 5, 50, 0)
        inner = {
            "nav": self.links, "share": self.links, "header": lambda: self.element("h2", "", 0, self.words(1, 6)) + self.links(),
            "aside": lambda: self.element("h3", "", 0, self.words(1, 4)) + (self.links() if rng.random() < 0.6 else long),
            "form": lambda: self.words(2, 12) + '<input name="q"><label>' + self.words(1, 3) + "</label>",
            "comments": lambda: "".join(self.element(rng.choice(["div", "li", "article"]), rng.choice(["comment", "reply", ""]), 0, self.texts(rng.randrange(1, 3), 4, 60, 0)) for _ in range(rng.randrange(1, 7))),
        }.get(kind, lambda: self.words(3, 30) if rng.random() < 0.6 else long)
        return self.element(tag, name, 0, inner())

    def article(self) -> str:
        """The main text, now and then with other parts inside."""
        rng, parts = self.rng, []
        if rng.random() < 0.7:
            heading = self.element("h1", "", 1, self.words(2, 12))
            parts.append(self.element("header", "", 1, heading) if rng.random() < 0.15 else heading)
        for _ in range(rng.randrange(1, 12)):
            kind = rng.random()
            if kind < 0.8:
                parts.append(self.texts(1, 2, 120, 1))
            elif kind < 0.86:
                parts.append(self.element("h2", "", 1, self.words(1, 8)))
            elif kind < 0.91:
                parts.append(self.element("ul", "", 1, "".join(self.element("li", "", 1, self.words(2, 20)) for _ in range(rng.randrange(2, 6)))))
            elif kind < 0.95:
                parts.append(self.element("blockquote", "", 1, self.texts(1, 5, 40, 1)))
            else:
                parts.append(self.part(rng.choice(["advert", "share", "aside", "form"])))
        name = rng.choice(MAIN)
        tag = "article" if not name or rng.random() < 0.4 else rng.choice(["div", "div", "section", "main"])
        return self.element(tag, name, 1, "".join(parts))

    def page(self) -> str:
        rng = self.rng
        before = [self.part(k) for k in ("notice", "header", "nav", "advert", "form") if rng.random() < 0.5]
        after = [self.part(k) for k in ("share", "comments", "aside", "advert", "form", "notice", "footer") if rng.random() < 0.45]
        middle = self.article()
        if rng.random() < 0.5:
            cut = int(rng.randrange(0, len(after) + 1))
            wrapper = rng.choice(["main", "div", "div"])
            middle, after = self.element(wrapper, rng.choice(["wrapper", "container", "page", "row", "main", ""]), 1, middle + "".join(after[:cut])), after[cut:]
        return f"<html><body>{''.join(before)}{middle}{''.join(after)}</body></html>"
