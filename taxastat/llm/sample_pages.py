"""Labelled pages for training: invented sites with the usual ways to mark up an article.

The attribute ``data-main`` marks the main text. Names of classes and ids come from a
few lists of customary names; words, lengths and the order of parts are drawn at random.
"""

from __future__ import annotations

import random

SYLLABLES = "ba co den er fi gal ho in ka lor men ni or pra qui ros sta ti un ver".split()
#: Customary names of parts of a page.
ARTICLE = ("post-content", "entry-content", "article-body", "story", "content", "main-content", "post", "text", "articleText")
MENU = ("nav", "menu", "navbar", "breadcrumb", "top-links", "pagination", "tags")
SIDE = ("sidebar", "related", "widget", "recommended", "most-read", "trending", "author-box")
NOTICE = ("cookie-notice", "cookie-banner", "alert", "notice", "consent", "disclaimer", "paywall", "gdpr")
ADVERT = ("ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner", "ad-slot")
COMMENTS = ("comments", "comment-list", "discussion", "responses", "comment", "disqus")
SHARE = ("share", "social", "newsletter", "subscribe", "signup")


def _words(rng: random.Random, low: int, high: int, end: str = ".") -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    for k in range(7, len(words) - 1, rng.randint(6, 14)):
        words[k] += rng.choice([".", ",", ","])
    return " ".join(words).capitalize() + end


def _list(rng: random.Random, linked: bool = True) -> str:
    items = [_words(rng, 1, 5, "") for _ in range(rng.randint(3, 9))]
    return "<ul>" + "".join(f'<li><a href="/{k}">{x}</a></li>' if linked else f"<li>{x}</li>" for k, x in enumerate(items)) + "</ul>"


def _body(rng: random.Random) -> str:
    parts = []
    for _ in range(rng.randint(1, 12)):
        text = _words(rng, *rng.choice([(1, 4), (5, 20), (20, 80), (40, 160)]))
        kind = rng.random()
        if kind < 0.75:
            parts.append(rng.choice(["<p>{}</p>", "<p>{}", "<p><b>{}<br>", "<p>{}</p>"]).format(text))
        elif kind < 0.83:
            parts.append(f"<h2>{_words(rng, 2, 8, '')}</h2>")
        elif kind < 0.89:
            parts.append(_list(rng, linked=False))
        elif kind < 0.95:
            parts.append(f"<blockquote>{text}</blockquote>")
        else:
            parts.append(f'<p>{text} <a href="/x">{_words(rng, 1, 4, "")}</a> {text}</p>')
    return "".join(parts)


def _part(rng: random.Random, names: tuple[str, ...], inner: str, tags: tuple[str, ...] = ("div",)) -> str:
    tag = rng.choice(tags)
    return f'<{tag} {rng.choice(["class", "class", "id"])}="{rng.choice(names)}">{inner}</{tag}>'


def _bare(rng: random.Random, tag: str, names: tuple[str, ...], inner: str) -> str:
    """A part marked by its element in half of the pages and by a name in the others."""
    return f"<{tag}>{inner}</{tag}>" if rng.random() < 0.5 else _part(rng, names, inner, (tag, "div"))


def sample_page(rng: random.Random) -> str:
    title = _words(rng, 2, 12, "")
    heading = f"<h1>{title}</h1>"
    talk = "".join(f'<{t}><b>{_words(rng, 1, 2, "")}</b><p>{_words(rng, 3, 50)}</p></{t}>'
                   for t in rng.choices(["li", "div", "article"], k=rng.randint(1, 6)))
    comments = _part(rng, COMMENTS, f"<h3>{_words(rng, 1, 3, '')}</h3>{talk}", ("div", "section", "ol"))
    article = [heading, _body(rng)]
    inside = [_part(rng, ADVERT, _words(rng, 3, 25), ("div", "aside")), _part(rng, SHARE, _list(rng)),
              _part(rng, SIDE, _list(rng), ("div", "aside")), comments]
    extra = "".join(x for x in inside if rng.random() < 0.2)
    main = f"<div data-main>{article[0]}{article[1]}</div>{extra}"
    kind = rng.random()
    if kind < 0.5:
        main = f"<article>{main}</article>"
    elif kind < 0.65:
        main = f"<main>{main}</main>"
    else:
        main = _part(rng, ARTICLE, main, ("div", "section", "td"))
    form = f'<form action="/s"><label>{_words(rng, 1, 6, "")}</label><input><button>{_words(rng, 1, 2, "")}</button><p>{_words(rng, 3, 20)}</p></form>'
    before = [
        _bare(rng, "header", ("header", "masthead", "site-header", "top"), f"<p>{_words(rng, 1, 10, '')}</p>"),
        _bare(rng, "nav", MENU, _list(rng)), _part(rng, ADVERT, _words(rng, 2, 30)),
        _part(rng, NOTICE, f"<p>{_words(rng, 5, 40)}</p><button>OK</button>"), form]
    after = [
        _bare(rng, "aside", SIDE, f"<h3>{_words(rng, 1, 4, '')}</h3>" + rng.choice([_list(rng), f"<p>{_words(rng, 5, 40)}</p>"])),
        comments, form, _part(rng, ADVERT, f"<p>{_words(rng, 2, 30)}</p>"), _part(rng, SHARE, f"<p>{_words(rng, 2, 20)}</p>"),
        _bare(rng, "footer", ("footer", "site-footer", "copyright", "legal"),
              rng.choice([f"&copy; {_words(rng, 1, 25)}", f"<p>{_words(rng, 3, 25)}</p>{_list(rng)}"]))]
    return ("<html><body>" + "".join(x for x in before if rng.random() < 0.55) + main
            + "".join(x for x in after if rng.random() < 0.55) + "</body></html>")


def sample_pages(count: int = 700, seed: int = 11) -> list[str]:
    rng = random.Random(seed)
    return [sample_page(rng) for _ in range(count)]
