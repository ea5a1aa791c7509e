"""Labelled example pages for training: common page layouts filled with given text.

Each page is a main text amid menus, headers, footers, sidebars, notices, adverts, forms
and reader comments, in the element and class names that sites use for them.  Which blocks
belong to the main text is known, as the page is put together here.
"""

from __future__ import annotations

import html
import random

# Ways to hold the main text, and per kind of surroundings the ways to hold that.
MAIN = (
    "article", "main", "div class=content", "div id=content", "div class=post", "div class='entry-content'", "section class=story",
    "div class='article-body'", "div id=main", "div class=text", "div", "section",
)
SURROUNDINGS = {
    "menu": ("nav", "div class=menu", "div id=navigation", "ul class=nav", "div class=breadcrumb", "nav class=topbar"),
    "header": ("header", "div class=header", "div id=masthead", "div class=banner"),
    "sidebar": ("aside", "div class=sidebar", "div id=sidebar", "div class=related", "div class=widget"),
    "notice": ("div class=notice", "div class='cookie-banner'", "div class=alert", "div role=alert", "div id=consent", "div class=newsletter"),
    "advert": ("div class=ad", "div class=ads", "div class=advert", "div class=sponsored", "div id=promo", "aside class=ad"),
    "form": ("form", "form class=search", "form id=login", "div class=subscribe"),
    "comments": ("div class=comments", "section id=comments", "div id=disqus", "ol class=commentlist", "div class='user-comments'"),
    "footer": ("footer", "div class=footer", "div id=footer", "div class=copyright"),
}
_BEFORE, _AFTER = ("header", "menu", "notice", "advert", "sidebar", "form"), ("advert", "sidebar", "form", "comments", "notice", "menu", "footer")


def _tags(opening: str, inner: str) -> str:
    return f"<{opening}>{inner}</{opening.split()[0]}>"


def example_page(words: list[str], chance: random.Random) -> tuple[str, list[str]]:
    """The page's HTML and the main text's blocks."""

    def text(low: int, high: int) -> str:
        return " ".join(chance.choices(words, k=chance.randint(low, high)))

    def around(kind: str) -> str:
        holder = chance.choice(SURROUNDINGS[kind])
        if kind == "menu" or (kind in ("footer", "sidebar", "header") and chance.random() < 0.4):
            inner = "".join(f"<li><a href='/'>{html.escape(text(1, 3))}</a></li>" for _ in range(chance.randint(2, 9)))
            inner = inner if holder.startswith(("ul", "ol")) else f"<ul>{inner}</ul>"
        elif kind == "comments":
            inner = "".join(_tags(chance.choice(("p", "li", "div class=comment", "article class=comment")), html.escape(text(3, 60))) for _ in range(chance.randint(1, 6)))
        elif kind == "form":
            inner = f"<label>{html.escape(text(1, 4))}</label><input><button>{html.escape(text(1, 2))}</button>"
        else:
            inner = html.escape(text(2, 30))
            inner = inner if chance.random() < 0.5 else f"<p>{inner}</p>"
        return _tags(holder, inner)

    main, parts = [], []
    for i in range(chance.choice((1, 2, 4, 8, 16, 30))):
        block = text(1, 8) if chance.random() < 0.3 else text(8, 90)
        main.append(block)
        tag = "h1" if i == 0 and chance.random() < 0.7 else chance.choice(("p",) * 8 + ("h2", "blockquote", "li"))
        shown = html.escape(block)
        if tag == "p" and chance.random() < 0.2:
            parts.append(f"<p><b>{shown}<br>")
        else:
            parts.append(_tags(tag, f"<a href='/'>{shown}</a>" if chance.random() < 0.03 else shown))
        if chance.random() < 0.03:
            parts.append(around(chance.choice(("advert", "notice", "form"))))
    before = "".join(around(k) for k in _BEFORE if chance.random() < 0.45)
    after = "".join(around(k) for k in _AFTER if chance.random() < 0.45)
    held = _tags(chance.choice(MAIN[:1] * 4 + MAIN), "".join(parts))
    if chance.random() < 0.3:
        before, held = before + "<div class=container>", held + "</div>"
    return f"<html><body>{before}{held}{after}</body></html>", main
