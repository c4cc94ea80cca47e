"""Made-up web pages whose main text is known, to train the extractor on many layouts.

No labelled pages exist to learn from. The pages vary in what tells main text from the rest: element
names, class names, links, lengths and positions. Their words carry no meaning.
"""

from __future__ import annotations

import random

#: Words of class and id names, by what the element holds.
ATTRIBUTE_WORDS = {
    "main": "article content post entry story main body text page single blog news copy read markdown prose document".split(),
    "menu": "nav menu navbar navigation links topbar breadcrumb breadcrumbs pagination pager tabs skip toc categories".split(),
    "header": "header masthead logo branding hero site top banner".split(),
    "footer": "footer bottom copyright colophon legal foot".split(),
    "side": "sidebar side aside widget related recommended popular trending more recent tags archive rail".split(),
    "notice": "cookie consent notice alert gdpr newsletter subscribe popup modal overlay paywall warning message toast".split(),
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion banner dfp adsense partner commercial".split(),
    "share": "share social buttons follow tools print actions like".split(),
    "form": "form search login signup contact feedback register comment".split(),
    "comments": "comments comment replies discussion disqus responses respond reader thread reply".split(),
}
_ELEMENTS = {"main": ("article", "main"), "menu": ("nav",), "header": ("header",), "footer": ("footer",), "side": ("aside",), "form": ("form",)}
_LAYOUT_WORDS = "container wrapper row col inner outer grid block section box wrap left right clearfix".split()


class PageMaker:
    """Draws pages from a seed. Main text is written with the letter ``m``, all other text with ``x``."""

    def __init__(self, seed: int):
        self.rng = random.Random(seed)

    def words(self, low: int, high: int, letter: str) -> str:
        rng, out = self.rng, []
        for _ in range(rng.randint(low, high)):
            out.append(letter * min(12, max(1, int(rng.gauss(5, 3)))) + rng.choice(("", "", "", "", "", ",", ".", ".")))
        return " ".join(out) + rng.choice((".", ".", ""))

    def box(self, kind: str, inside: str) -> str:
        """An element that tells its kind by name, by attribute, or by both."""
        rng = self.rng
        named = kind in _ELEMENTS and rng.random() < 0.6
        tag = rng.choice(_ELEMENTS[kind]) if named else rng.choice(("div", "div", "section"))
        if named and rng.random() < 0.5:
            return f"<{tag}>{inside}</{tag}>"
        names = rng.sample(ATTRIBUTE_WORDS[kind], rng.randint(1, 2)) + rng.sample(_LAYOUT_WORDS, rng.randint(0, 1))
        return f'<{tag} {rng.choice(("class", "class", "id"))}="{rng.choice("- _").join(names)}">{inside}</{tag}>'

    def links(self, low: int, high: int) -> str:
        items = [f'<a href="/x">{self.words(1, 4, "x")}</a>' for _ in range(self.rng.randint(low, high))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.rng.random() < 0.7 else " | ".join(items)

    def plain(self, kind: str) -> str:
        """An element of text that is not main text."""
        rng, text = self.rng, self.words(2, 25, "x")
        inside = {
            "menu": lambda: self.links(2, 12),
            "header": lambda: f"<h1>{self.words(1, 4, 'x')}</h1>" * rng.randint(0, 1) + self.links(0, 6) + text * rng.randint(0, 1),
            "footer": lambda: f"© {text}" + self.links(0, 8) * rng.randint(0, 1),
            "side": lambda: f"<h3>{self.words(1, 3, 'x')}</h3>" + (self.links(2, 8) if rng.random() < 0.7 else f"<p>{text}</p>"),
            "form": lambda: f"<label>{self.words(1, 3, 'x')}</label><input><p>{text}</p><button>{self.words(1, 1, 'x')}</button>",
            "comments": lambda: f"<h3>{self.words(1, 2, 'x')}</h3>" + "".join(f"<div><b>x</b><p>{self.words(3, 60, 'x')}</p></div>" for _ in range(rng.randint(1, 6))),
        }.get(kind, lambda: text if rng.random() < 0.6 else f"<p>{text}</p>")()
        return self.box(kind, inside)

    def article(self) -> str:
        rng, out = self.rng, []
        if rng.random() < 0.8:
            out.append(f"<h1>{self.words(1, 12, 'm')}</h1>")
        for _ in range(rng.choice((1, 1, 2, 3, 5, 8, 13))):
            kind, text = rng.random(), self.words(1, rng.choice((8, 40, 150)), "m")
            if kind < 0.7:
                start = "<b>" * (rng.random() < 0.1)
                out.append(f"<p>{start}{text}" + ("</p>" if rng.random() < 0.9 else "<br>"))
            elif kind < 0.78:
                out.append(f"<h2>{self.words(1, 8, 'm')}</h2>")
            elif kind < 0.86:
                out.append("<ul>" + "".join(f"<li>{self.words(1, 15, 'm')}</li>" for _ in range(rng.randint(1, 6))) + "</ul>")
            elif kind < 0.9:
                out.append(f"<blockquote><p>{text}</p></blockquote>")
            elif kind < 0.94:
                out.append("<table>" + f"<tr><td>{self.words(1, 3, 'm')}</td><td>{self.words(1, 3, 'm')}</td></tr>" * rng.randint(1, 5) + "</table>")
            else:
                out.append(f'<p>{text} <a href="/m">{self.words(1, 4, "m")}</a> {self.words(1, 20, "m")}</p>')
            if rng.random() < 0.06:
                out.append(self.plain(rng.choice(("advert", "share", "side", "notice"))))
        return "".join(out)

    def page(self) -> str:
        rng = self.rng
        main = self.article()
        if rng.random() < 0.04:
            return main
        main = self.box("main", main) if rng.random() < 0.92 else f"<div>{main}</div>"
        before = [k for k, p in (("notice", 0.25), ("header", 0.5), ("menu", 0.75), ("advert", 0.4), ("side", 0.2), ("form", 0.15)) if rng.random() < p]
        after = [k for k, p in (("share", 0.25), ("comments", 0.35), ("side", 0.4), ("advert", 0.25), ("form", 0.15), ("notice", 0.15), ("footer", 0.8)) if rng.random() < p]
        parts = [*map(self.plain, before), main, *map(self.plain, after)]
        if len(parts) > 2 and rng.random() < 0.4:
            low, high = sorted(rng.sample(range(len(parts) + 1), 2))
            parts[low:high] = [f'<div class="{rng.choice(_LAYOUT_WORDS)}">' + "".join(parts[low:high]) + "</div>"]
        return "<html><head><title>x</title></head><body>" + "".join(parts) + "</body></html>"
