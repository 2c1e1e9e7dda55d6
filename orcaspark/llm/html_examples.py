"""Made-up labelled web pages of many layouts, from which the extractor learns.

Elements of class ``labelled`` hold main text; everything else on a page is not part of the article.
"""

from __future__ import annotations

import random
import re

# Ways in which pages mark the article, and the parts around it or inside it.
MAIN = (
    "article", "main", 'div class="content"', 'div id="content"', 'div class="post-body"', 'div class="entry"', 'section class="story"',
    'div class="article-text"', 'div id="main"', "div", "td",
)
MENUS = ("nav", 'div class="menu"', 'div id="navigation"', 'ul class="breadcrumb"', 'div class="pagination"', 'div class="tags share social"')
ASIDES = (
    "aside", "header", "footer", 'div class="sidebar"', 'div class="ad"', 'div class="ads advert"', 'div class="banner promo"', 'div class="sponsored"',
    'div class="cookie-notice"', 'div id="consent"', 'div class="notice alert"', 'div class="related"', 'div class="newsletter"', 'div class="footer copyright"',
    'div class="header top"', 'div role="banner"', 'div role="complementary"', 'div class="popup modal"',
)
COMMENTS = ('div class="comments"', 'section id="comments"', 'div class="comment"', 'ol class="replies"', 'div class="discussion responses"')
SYLLABLES = "ba con da er fo gen hi in jo ka lo men no or pa qui re sta ti un ver wa xi yo zu".split()


def _words(rng: random.Random, low: int, high: int) -> str:
    said = " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(rng.randint(low, high)))
    return said.capitalize() + rng.choice(("", ".", ".", ".", "?"))


def _inside(element: str, body: str) -> str:
    return f"<{element}>{body}</{element.split(' ')[0]}>"


def _renamed(rng: random.Random, html: str) -> str:
    """``html`` with classes and ids that say nothing, as many pages have them."""
    return re.sub('(class|id)="[^"]*"', lambda m: f'{m[1]}="{rng.choice(SYLLABLES)}{rng.choice(SYLLABLES)}"', html)


def _links(rng: random.Random) -> str:
    return _inside("ul", "".join(f'<li><a href="/{i}">{_words(rng, 1, 4)}</a></li>' for i in range(rng.randint(2, 8))))


def _around(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.25:
        menu = _inside(rng.choice(MENUS), _links(rng))
        return _renamed(rng, menu) if rng.random() < 0.3 else menu
    if kind < 0.4:
        fields = f"<label>{_words(rng, 1, 4)}</label><input name=q><button>{_words(rng, 1, 2)}</button><p>{_words(rng, 2, 30)}</p>"
        return _inside(rng.choice(("form", 'form class="search"')), fields)
    said = _words(rng, 1, 60)
    body = rng.choice((said, _inside("p", said), _inside("h3", _words(rng, 1, 5)) + _inside("p", said), _links(rng)))
    return _inside(rng.choice(ASIDES), body)


def _comments(rng: random.Random) -> str:
    return _inside(rng.choice(COMMENTS), "".join(_inside(rng.choice(("p", "div", "li")), _words(rng, 2, 60)) for _ in range(rng.randint(1, 6))))


def labelled_pages(count: int = 700, seed: int = 7) -> list[str]:
    """Pages drawn from ``seed``; the same call gives the same pages."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        main = rng.choice(MAIN)
        plain = main in ("div", "td")
        parts = [f'<{rng.choice(("h1", "h1", "h2"))} class="labelled">{_words(rng, 2, 12)}']
        parts[0] += "</" + parts[0][1:3] + ">"
        for _ in range(rng.randint(1, 10)):
            tag = rng.choice(("p", "p", "p", "p", "p", "h2", "li", "blockquote", "div", "figcaption", "td"))
            parts.append(f'<{tag} class="labelled">{_words(rng, 8 if plain else 1, 90)}</{tag}>')
            if rng.random() < 0.12:
                parts.append(_around(rng))
        if rng.random() < 0.2:
            parts.append(_comments(rng))
        before = "".join(_around(rng) for _ in range(rng.randint(0, 4)))
        after = (_comments(rng) if rng.random() < 0.3 else "") + "".join(_around(rng) for _ in range(rng.randint(0, 4)))
        if main in ("article", "main") and rng.random() < 0.4:  # elsewhere, names alone tell comments from the article
            before, after = _renamed(rng, before), _renamed(rng, after)
        pages.append(f"<html><body>{before}{_inside(main, ''.join(parts))}{after}</body></html>")
    return pages
