"""Invented web pages with marked main text, to train the page model on."""

from __future__ import annotations

import random

from clinstream.llm.html_extract import LABEL

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu".split()
#: Parts that are not main text: tag, attributes to choose from and what they hold.
OTHER_PARTS = [
    ("nav", ["", ' class="menu"', ' id="nav"'], "links"), ("div", [' class="nav"', ' id="menu"', ' class="breadcrumbs"'], "links"),
    ("header", ["", ' class="site-header"'], "short"), ("div", [' class="banner"', ' id="masthead"'], "short"),
    ("footer", ["", ' class="footer"'], "short"), ("div", [' id="footer"', ' class="copyright"'], "short"),
    ("aside", ["", ' class="sidebar"'], "mixed"), ("div", [' class="sidebar"', ' class="widget"', ' class="related"'], "mixed"),
    ("div", [' class="ad"', ' class="advert"', ' id="sponsor"', ' class="promo"'], "text"),
    ("div", [' class="cookie-notice"', ' id="notice"', ' class="alert"', ' role="dialog"'], "text"),
    ("form", ["", ' class="search"', ' class="newsletter"'], "short"), ("section", [' class="comments"', ' id="comments"'], "long"),
    ("div", [' class="comments"', ' id="disqus"', ' class="replies"'], "long"), ("div", [' class="share"', ' class="social"'], "links")]
MAIN_PARTS = [("article", ["", ' class="post"']), ("main", ["", ' id="content"']), ("div", [' class="article"', ' class="content"', ' id="main"', ' class="entry"', ""])]


def labelled_pages(count: int = 600, seed: int = 3) -> list[str]:
    """Pages in many layouts; the same seed gives the same pages."""
    rng = random.Random(seed)
    return [_page(rng) for _ in range(count)]


def _words(rng: random.Random, least: int, most: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(least, most))) + "."


def _other(rng: random.Random, inside: bool = False) -> str:
    tag, attributes, kind = rng.choice([p for p in OTHER_PARTS if p[2] in ("text", "long", "links")] if inside else OTHER_PARTS)
    links = "".join(f'<li><a href="/">{_words(rng, 1, 3)}</a></li>' for _ in range(rng.randint(2, 7)))
    body = {"links": f"<ul>{links}</ul>", "short": _words(rng, 2, 15), "text": rng.choice(["", "<p>"]) + _words(rng, 3, 40),
            "mixed": f"<h3>{_words(rng, 1, 4)}</h3><p>{_words(rng, 3, 30)}</p><ul>{links}</ul>",
            "long": "".join(f"<{t}>{_words(rng, 3, 60)}</{t}>" for t in rng.choices(["p", "div", "li"], k=rng.randint(1, 6)))}[kind]
    return f'<{tag}{rng.choice(attributes)} {LABEL}="0">{body}</{tag}>'


def _page(rng: random.Random) -> str:
    tag, attributes = rng.choice(MAIN_PARTS)
    parts = [f"<h1>{_words(rng, 2, 12)}</h1>"] if rng.random() < 0.8 else []
    for _ in range(rng.choice([1, 2, 3, 5, 9])):
        parts.append(rng.choice(["<p>{}</p>"] * 8 + ["<p>{}", "<h2>{}</h2>", "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>", "<div>{}</div>",
                                 "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>"]).format(_words(rng, 2, rng.choice([8, 40, 200]))))
        if rng.random() < 0.08:
            parts.append(_other(rng, inside=True))
    main = f'<{tag}{rng.choice(attributes)} {LABEL}="1">{"".join(parts)}</{tag}>'
    before, after = ("".join(_other(rng) for _ in range(rng.randint(0, 4))) for _ in range(2))
    body = before + main + after
    if rng.random() < 0.3:
        body = f'<div class="{rng.choice(["page", "wrapper", "container"])}">{body}</div>'
    return f"<html><head><title>{_words(rng, 2, 8)}</title></head><body>{body}</body></html>"
