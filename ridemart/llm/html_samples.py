"""Labelled web pages to train the extractor on, made up from the parts that pages commonly have.

Every page is a series of parts (menu, notice, article, sidebar, comments, ...), each in one of the ways sites
write it.  Text of the article is labelled 1, all other text 0.  The words are made up, so that the extractor
learns from markup and shape and not from any language.
"""

from __future__ import annotations

import random
from html import escape

# What sites name the parts of a page in class, id and role attributes.
ARTICLE_NAMES = ["article", "post", "entry", "story", "content", "main", "body", "text", "article-body", "post-content",
                 "entry-content", "main-content", "page-content", "single", "prose", "richtext", ""]
MENU_NAMES = ["nav", "menu", "navbar", "navigation", "topnav", "breadcrumb", "breadcrumbs", "tabs", "toc", "pagination", "skip"]
HEADER_NAMES = ["header", "masthead", "site-header", "top", "branding", "logo", "banner"]
FOOTER_NAMES = ["footer", "site-footer", "bottom", "copyright", "colophon", "legal", "imprint", "credits"]
SIDEBAR_NAMES = ["sidebar", "aside", "widget", "related", "rail", "recommended", "popular", "trending", "tags", "teaser", "complementary", "more"]
NOTICE_NAMES = ["cookie", "consent", "notice", "alert", "gdpr", "popup", "modal", "privacy", "overlay", "message", "warning", "paywall"]
ADVERT_NAMES = ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "adsense", "dfp", "sponsor", "commercial", "ad-slot"]
FORM_NAMES = ["form", "search", "login", "newsletter", "subscribe", "signup", "contact", "register"]
SHARE_NAMES = ["share", "social", "sharing", "follow", "buttons", "tools", "print"]
COMMENT_NAMES = ["comments", "comment", "commentlist", "discussion", "replies", "responses", "disqus", "reviews", "comment-list", "reader-comments"]
SYLLABLES = "an be co da el fi go ha in jo ka le mi no or pa qui re so tu ur va we xi yo ze".split()


class Maker:
    """Writes one page after the other; ``page()`` returns its html and the (text, label) of each block."""

    def __init__(self, seed: int = 0):
        self.pick = random.Random(seed)

    def words(self, low: int, high: int) -> str:
        r = self.pick
        text = ["".join(r.choices(SYLLABLES, k=r.choice([1, 1, 2, 2, 3, 4]))) for _ in range(r.randint(low, high))]
        return " ".join(text).capitalize()

    def sentences(self, low: int, high: int) -> str:
        return " ".join(self.words(2, 16) + self.pick.choice("....?!,;") for _ in range(self.pick.randint(low, high)))

    def put(self, text: str, label: int) -> str:
        self.blocks.append((text, label))
        return escape(text, quote=False)

    def named(self, tags: str, names: list[str], inside) -> str:
        tag, name = self.pick.choice(tags.split()), self.pick.choice(names)
        if name and self.pick.random() < 0.3:
            name += self.pick.choice(["-wrap", " box", "-1", "_area", " col"])
        shown = f' {self.pick.choice(["class", "class", "id", "role"])}="{name}"' if name and (tag in "div section ul ol" or self.pick.random() < 0.4) else ""
        return f"<{tag}{shown}>{inside()}</{tag}>"

    def links(self) -> str:
        items = [f'<li><a href="/x">{self.put(self.words(1, 4), 0)}</a></li>' for _ in range(self.pick.randint(2, 8))]
        return "<ul>" + "".join(items) + "</ul>"

    def prose(self, label: int, low: int = 1, high: int = 4) -> str:
        r, out = self.pick, []
        for _ in range(r.randint(low, high)):
            text = r.choice([self.sentences(1, 8), self.sentences(1, 2), self.words(1, 6)])
            out.append(r.choice(["<p>{}</p>", "<p>{}</p>", "<p>{}", "<div>{}</div>", "<p><b>{}<br>"]).format(self.put(text, label)))
        return "".join(out)

    def extra(self) -> str:
        """Something that is not text of the article, wherever it stands."""
        r = self.pick
        return r.choice([
            lambda: self.named("nav div ul", MENU_NAMES, self.links),
            lambda: self.named("aside div section", SIDEBAR_NAMES, lambda: f"<h3>{self.put(self.words(1, 4), 0)}</h3>" + r.choice([self.links(), self.prose(0)])),
            lambda: self.named("div section", NOTICE_NAMES, lambda: self.prose(0, 1, 2)),
            lambda: self.named("div aside ins", ADVERT_NAMES, lambda: r.choice([self.put(self.sentences(1, 3), 0), self.prose(0, 1, 2)])),
            lambda: self.named("form form div", FORM_NAMES, lambda: f"<label>{self.put(self.words(1, 5), 0)}</label>" + self.prose(0, 0, 1)),
            lambda: self.named("div ul", SHARE_NAMES, self.links),
            self.comments,
        ])()

    def comments(self) -> str:
        one = lambda: self.named("article div li", ["comment", "reply", "comment-body", "review"], lambda: self.prose(0, 1, 3))
        return self.named("section div ol", COMMENT_NAMES, lambda: f"<h2>{self.put(self.words(1, 3), 0)}</h2>" + "".join(one() for _ in range(self.pick.randint(1, 4))))

    def article(self) -> str:
        r = self.pick
        out = [f"<h1>{self.put(self.words(2, 12), 1)}</h1>"] if r.random() < 0.8 else []
        for _ in range(r.randint(1, 6)):
            kind = r.random()
            if kind < 0.12:
                out.append(self.extra())
            elif kind < 0.2:
                items = "".join(f"<li>{self.put(self.sentences(1, 1), 1)}</li>" for _ in range(r.randint(2, 4)))
                out.append(r.choice(["<ul>{}</ul>", "<ol>{}</ol>"]).format(items))
            elif kind < 0.28:
                out.append(r.choice(["<h2>{}</h2>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", "<figcaption>{}</figcaption>", "<table><tr><td>{}</td></tr></table>"]).format(self.put(self.words(1, 9), 1)))
            else:
                out.append(self.prose(1))
        return "".join(out)

    def page(self) -> tuple[str, list[tuple[str, int]]]:
        r, self.blocks = self.pick, []
        out = []
        if r.random() < 0.6:
            out.append(self.named("header div", HEADER_NAMES, lambda: r.choice([self.links(), self.prose(0, 1, 1)])))
        out += [self.extra() for _ in range(r.randint(0, 3))]
        tags = r.choice(["article", "article", "main", "div", "section"])
        out.append(self.named(tags, ARTICLE_NAMES[:-1] if tags in "div section" else ARTICLE_NAMES, self.article))
        out += [self.extra() for _ in range(r.randint(0, 3))]
        if r.random() < 0.8:
            out.append(self.named("footer footer div", FOOTER_NAMES, lambda: r.choice([self.links(), self.prose(0, 1, 2), self.put("© " + self.words(1, 6), 0)])))
        return "<html><body>" + "".join(out) + "</body></html>", self.blocks
