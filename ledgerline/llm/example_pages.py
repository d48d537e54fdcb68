"""Made-up web pages with known main text, to train the block labeller on.

Layouts vary as they do on real sites: the same role appears under many tags and names, some pages
have no helpful names at all, and parts come in any usual order.
"""

from __future__ import annotations

import random

# Tags and class names under which sites put each part of a page.
ARTICLE = """article|main|main article|div.content|div.post|div.entry-content|div.article-body|section.story|div#main|div.text|
div.post-content|section#content|div.page-content|main div.body""".replace("\n", "").split("|")
OTHER = {
    "menu": "nav|nav.menu|ul.navbar|div.navigation|div#menu|nav.breadcrumb|div.toc|ul.tabs|div.pagination",
    "header": "header|div.header|div#masthead|div.topbar|header.site-header|div.banner-top",
    "footer": "footer|div.footer|div#footer|footer.site-footer|div.copyright|div.bottom-links",
    "sidebar": "aside|div.sidebar|aside.widget|div#secondary|div.related|section.recommended|div.trending",
    "notice": "div.cookie-notice|div.alert|div#consent|div.notice|div.popup|section.gdpr-banner|div.message|div.paywall",
    "advert": "div.ad|div.ads|div.advert|div.sponsored|aside.promo|div#ad-slot|ins.adsbygoogle|div.banner",
    "form": "form|form.search|div.newsletter form|form.login|div.subscribe form|form#contact",
    "share": "div.share|ul.social|div.author-box|div.tags|div.meta",
    "comments": "section.comments|div#comments|ol.comment-list|div.replies|section#disqus-thread|div.discussion|div.reader-comments",
}
_BEFORE, _AFTER = ("menu", "header", "notice", "advert", "form"), ("comments", "sidebar", "share", "form", "menu", "advert", "footer")


def _open(selector: str) -> tuple[str, str]:
    head, tail = "", ""
    for step in selector.split():
        tag, _, name = step.replace("#", ".#").partition(".")
        name = f' id="{name[1:]}"' if name.startswith("#") else f' class="{name}"' if name else ""
        head, tail = head + f"<{tag}{name}>", f"</{tag}>" + tail
    return head, tail


def example_page(rng: random.Random, words: list[str]) -> tuple[str, int, int]:
    """A page, the number of its blocks before the main text, and of the main text's blocks."""

    def text(low: int, high: int) -> str:
        said = [rng.choice(words) for _ in range(rng.randint(low, high))]
        return " ".join(said).capitalize() + rng.choice((".", ".", ".", "", "!"))

    def part(kind: str) -> tuple[str, int]:
        head, tail = _open(rng.choice(OTHER[kind].split("|")))
        if kind in ("menu", "share", "footer") and rng.random() < 0.7:
            n = rng.randint(2, 8)
            inside = "<ul>" + "".join(f'<li><a href="/x">{text(1, 2)}</a></li>' for _ in range(n)) + "</ul>"
        elif kind == "comments":
            n = 2 * rng.randint(1, 4)
            wrap = rng.choice(("<li>{}</li>", "<article class='comment'>{}</article>", '<div class="comment">{}</div>'))
            inside = "".join(wrap.format(f"<h4>{text(1, 2)}</h4><p>{text(3, 40)}</p>") for _ in range(n // 2))
        elif kind == "form":
            n = 2
            inside = f"<label>{text(1, 3)}</label><input name=q><button>{text(1, 2)}</button>"
        else:
            n = rng.randint(1, 3)
            one = rng.choice(("<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>"))
            inside = "".join(one.format(text(2, 30)) for _ in range(n)) if n > 1 or rng.random() < 0.5 else text(2, 30)
        return head + inside + tail, n

    def several(kinds: tuple[str, ...]) -> tuple[str, int]:
        parts = [part(kind) for kind in kinds if rng.random() < 0.5]
        return "".join(p for p, _ in parts), sum(n for _, n in parts)

    head, tail = _open(rng.choice(ARTICLE))
    kinds = ["<p>{}</p>"] * 6 + ["<p><b>{}<br>", "<p>{}", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<div>{}</div>", "<pre>{}</pre>", "<table><tr><td>{}</td></tr></table>"]
    n = rng.choice((0, 1, 1, 2, 3, 5, 8, 12, 20))
    body = "".join(rng.choice(kinds).format(text(*rng.choice(((1, 4), (10, 60), (30, 120))))) for _ in range(n))
    if rng.random() < 0.8:
        body, n = f"<h1>{text(2, 12)}</h1>{body}", n + 1
    before, n_before = several(_BEFORE)
    after, _ = several(_AFTER)
    return f"<html><head><title>{text(2, 5)}</title></head><body>{before}{head}{body}{tail}{after}</body></html>", n_before, n
