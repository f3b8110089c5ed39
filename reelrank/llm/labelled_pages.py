"""Labelled web pages that the main-text model learns from.

Pages are put together from layouts written by hand.  In a layout, ``[name]``
stands for one of the class or id words that sites give to that part of a
page, ``{s}`` for a paragraph, ``{l}`` for a short phrase; an element marked
``@main`` holds main text, everything else is around it.  Words are drawn from
made-up syllables, so nothing can be learned from what a page says.
"""

from __future__ import annotations

import random
import re

NAMES = {
    "menu": "nav menu navbar navigation topnav main-menu menubar breadcrumb breadcrumbs tabs site-nav",
    "head": "header masthead site-header top banner-top branding logo topbar",
    "foot": "footer site-footer bottom copyright colophon legal foot",
    "side": "sidebar side aside widget widgets related related-posts recommended more-stories trending popular rail",
    "ad": "ad ads advert advertisement sponsored promo promotion banner sponsor adbox adsense",
    "note": "cookie cookies consent notice cookie-notice gdpr alert popup modal banner-notice newsletter subscribe signup paywall",
    "talk": "comments comment comment-list discussion replies responses respond reply disqus reader-comments",
    "share": "share social sharing share-buttons tools follow tags tag-list meta byline author-box",
    "body": "content article-body post-content entry-content story text article post entry main-content body-text",
}
AROUND = {
    "menu": ['<nav><ul><li><a href="/a">{l}</a></li><li><a href="/b">{l}</a></li><li><a href="/c">{l}</a></li></ul></nav>',
             '<div class="[menu]"><a href="/">{l}</a> <a href="/x">{l}</a> | <a href="/y">{l}</a></div>',
             '<ul id="[menu]"><li><a href="/1">{l}</a></li><li><a href="/2">{l}</a></li><li>{l}</li></ul>'],
    "head": ['<header><h1><a href="/">{l}</a></h1><p>{l}</p></header>', '<div class="[head]"><p>{l}</p><a href="/">{l}</a></div>',
             '<header class="[head]">{s}</header>', '<div id="[head]"><h2>{l}</h2></div>'],
    "foot": ['<footer>&copy; {l} &middot; {l}</footer>', '<footer><p>{s}</p><ul><li><a href="/t">{l}</a></li></ul></footer>',
             '<div class="[foot]"><p>&copy; {l}</p><p>{s}</p></div>', '<footer>{s}</footer>'],
    "side": ['<aside><h3>{l}</h3><ul><li><a href="/r">{l}</a></li><li><a href="/q">{l}</a></li></ul><p>{s}</p></aside>',
             '<div class="[side]"><h4>{l}</h4><p>{s}</p><p><a href="/z">{l}</a></p></div>',
             '<section id="[side]"><h3>{l}</h3><div><p>{l}</p><p>{s}</p></div></section>', '<aside>{s}</aside>'],
    "ad": ['<div class="[ad]">{s}</div>', '<div class="[ad]"><p>{s}</p><a href="/buy">{l}</a></div>', '<div id="[ad]">{l}</div>',
           '<section class="[ad]"><h3>{l}</h3><p>{s}</p></section>'],
    "note": ['<div class="[note]"><p>{s}</p><button>{l}</button></div>', '<div id="[note]">{s}</div>',
             '<form action="/s"><label>{l}</label><input name="q"><p>{l}</p><button>{l}</button></form>',
             '<div role="dialog" class="[note]"><h2>{l}</h2><p>{s}</p></div>', '<div role="alert">{s}</div>'],
    "talk": ['<section class="[talk]"><h2>{l}</h2><div><p>{s}</p></div><div><p>{s}</p><p>{s}</p></div></section>',
             '<div id="[talk]"><h3>{l}</h3><ol><li><p>{s}</p></li><li><p>{s}</p></li></ol></div>',
             '<ul class="[talk]"><li>{s}</li><li>{s}</li></ul>', '<div class="[talk]"><article><p>{s}</p></article></div>'],
    "share": ['<div class="[share]"><a href="/f">{l}</a> <a href="/t">{l}</a></div>', '<p class="[share]">{l}</p>',
              '<ul class="[share]"><li>{l}</li><li><a href="/g">{l}</a></li></ul>'],
}
PIECES = ["<p @main>{s}</p>"] * 6 + [
    "<p @main><b>{s}<br><p @main>{s}</p>", "<h2 @main>{l}</h2>", "<h3 @main>{l}</h3>", "<ul @main><li @main>{s}</li><li @main>{l}</li></ul>",
    "<blockquote @main><p @main>{s}</p></blockquote>", "<p @main>{l}</p>", '<p @main>{s} <a href="/in">{l}</a> {s}</p>',
    "<table @main><tr @main><td @main>{l}</td><td @main>{l}</td></tr></table>", "<div @main>{s}</div>", "<pre @main>{s}</pre>",
    "<ol @main><li @main>{l}</li><li @main>{s}</li></ol>", "<figure @main><figcaption @main>{l}</figcaption></figure>"]
FRAMES = ["<article><h1 @main>{l}</h1>%s</article>", "<article>%s</article>", '<main><article class="[body]"><h1 @main>{l}</h1>%s</article></main>',
          '<div class="[body]"><h1 @main>{l}</h1>%s</div>', '<main><h1 @main>{l}</h1>%s</main>', '<div id="[body]">%s</div>',
          '<main><div class="[body]">%s</div></main>', '<article><header><h1 @main>{l}</h1></header>%s</article>',
          '<section class="[body]"><h2 @main>{l}</h2>%s</section>']
SYLLABLES = "ba de fi go lu ma ne pi ro su ta ve zi ko sha tre ent ion"


def page(rng: random.Random) -> str:
    """A random page; elements of the main text carry the attribute ``@main``."""
    def words(n: int) -> str:
        return " ".join("".join(rng.choice(SYLLABLES.split()) for _ in range(rng.randint(1, 4))) for _ in range(n))

    def around(*kinds: str) -> str:
        return "".join(rng.choice(AROUND[k]) for k in kinds if rng.random() < 0.6)

    pieces = [rng.choice(PIECES) for _ in range(rng.choice((1, 2, 4, 8, 15)))]
    for kind in ("ad", "share", "note", "side"):  # parts that sites put between paragraphs
        if rng.random() < 0.25:
            pieces.insert(rng.randint(0, len(pieces)), rng.choice(AROUND[kind]))
    if rng.random() < 0.2:
        pieces.append(rng.choice(AROUND["talk"]))
    html = around("note", "head", "menu", "ad") + rng.choice(FRAMES) % "".join(pieces)
    html += around("share", "side", "talk", "ad", "foot", "note")
    html = re.sub(r"\[(\w+)\]", lambda m: rng.choice(NAMES[m[1]].split()), html)

    def text(m: re.Match) -> str:
        if m[0] == "{l}":
            return words(rng.randint(1, 6)) + rng.choice(("", "", "."))
        return ". ".join(words(rng.randint(2, 25)).capitalize() for _ in range(rng.randint(1, 5))) + rng.choice((".", ".", ""))

    return "<html><body>" + re.sub(r"\{[sl]\}", text, html) + rng.choice(("</body></html>", ""))


def pages(n: int, seed: int = 5) -> list[str]:
    rng = random.Random(seed)
    return [page(rng) for _ in range(n)]
