"""Made-up web pages with known main text, to train the extraction model on.

Pages vary in layout, element names and attribute names; their words are random
letters.  Elements that are, or hold, main text carry the attribute ``keep``,
which the model never sees.
"""

from __future__ import annotations

from random import Random

MAIN = (
    "article", "main", 'div class="content"', 'div id="main-content"', 'div class="post-body"', 'section class="article"',
    'div class="entry-content"', 'div class="story"', 'div id="content"', 'div class="article-text"', 'div role="main"', "div", "section",
)
WRAPPERS = ('div class="wrapper"', 'div id="page"', 'div class="container"', "main", "div", 'div class="row"', 'div class="content-area"')
MENUS = ("nav", 'div class="menu"', 'div id="navigation"', 'ul class="nav"', 'div class="breadcrumbs"', 'div role="navigation"', "menu")
HEADERS = ("header", 'div id="header"', 'div class="site-header"', 'div class="masthead"', 'div role="banner"')
FOOTERS = ("footer", 'div id="footer"', 'div class="site-footer"', 'div class="copyright"', 'div role="contentinfo"')
SIDEBARS = ("aside", 'div class="sidebar"', 'div id="sidebar"', 'div class="widget"', 'div class="related"', 'aside class="related-posts"')
NOTICES = (
    'div class="notice"', 'div class="cookie-banner"', 'div id="consent"', 'div class="alert"', 'div class="popup"', 'div class="newsletter"',
    'div role="alert"', 'p class="notice"', 'div class="disclaimer"', 'section class="cookie"',
)
ADVERTS = (
    'div class="ad"', 'div class="ads"', 'div class="advert"', 'div id="ad-top"', 'div class="advertisement"', 'div class="sponsored"',
    'section class="promo"', 'p class="ad"', 'aside class="ad"', 'div class="banner"',
)
COMMENTS = (
    'div class="comments"', 'section id="comments"', 'div class="comment-list"', 'section class="comments"', 'ol class="commentlist"',
    'div id="disqus"', 'div class="replies"', 'div class="discussion"',
)
# What a headline may be wrapped in.
HEADINGS = (
    "header", 'header class="entry-header"', 'div class="post-header"', 'header class="article-header"', 'div class="article-head"', "div",
    "hgroup", 'div class="story-top"',
)
# Words that usually name something else but also stand among the class names of main text.
UNLUCKY = ("more", "top", "popular", "meta", "head", "widget", "header", "promo", "related", "tags", "notice", "search")
SHARING = ('div class="share"', 'div class="social"', 'ul class="share-buttons"', 'div class="tags"', 'div class="pagination"')


class PageWriter:
    def __init__(self, seed: int):
        self.random = Random(seed)

    def words(self, least: int, most: int) -> str:
        r = self.random
        found = ["".join(r.choices("abcdefghijklmnoprstuvwz", k=r.randint(1, 9))) for _ in range(r.randint(least, most))]
        return " ".join(w + r.choice(("", "", "", "", "", "", ".", ",")) for w in found).capitalize() + r.choice((".", ".", ".", ""))

    def element(self, opening: str, inner: str, keep: bool = False) -> str:
        return f"<{opening}{' keep' if keep else ''}>{inner}</{opening.split()[0]}>"

    def links(self) -> str:
        items = [f'<a href="/{i}">{self.words(1, 3)}</a>' for i in range(self.random.randint(2, 9))]
        return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if self.random.random() < 0.7 else " ".join(items)

    def aside_text(self) -> str:
        r = self.random
        kinds = (self.words(2, 40), self.element("p", self.words(2, 60)), self.element("h3", self.words(1, 5)) + self.links(), self.links())
        return "".join(r.sample(kinds, r.randint(1, 2)))

    def extra(self) -> str:
        """Something that does not belong to the text but may stand anywhere."""
        r = self.random
        return r.choice((
            self.element(r.choice(ADVERTS), self.aside_text()),
            self.element(r.choice(NOTICES), self.aside_text()),
            self.element(r.choice(SHARING), self.links()),
            self.element(r.choice(SIDEBARS), self.aside_text()),
            self.element("form", f"<label>{self.words(1, 6)}</label><input><p>{self.words(1, 20)}</p><button>{self.words(1, 2)}</button>"),
            self.element('div class="form"', self.element("form", self.words(1, 12))),
        ))

    def comments(self) -> str:
        r = self.random
        one = r.choice(('div class="comment"', "li", "article", "div", 'div class="comment-body"'))
        posts = "".join(self.element(one, self.element("p", self.words(2, 60))) for _ in range(r.randint(1, 5)))
        return self.element(r.choice(COMMENTS), self.element(r.choice(("h2", "h3")), self.words(1, 3)) + posts)

    def heading(self) -> str:
        heading = self.element("h1", self.words(1, 12), True)
        return self.element(self.random.choice(HEADINGS), heading, True) if self.random.random() < 0.3 else heading

    def main_opening(self) -> str:
        r = self.random
        opening = r.choice(MAIN[:2] if r.random() < 0.4 else MAIN)
        if 'class="' in opening and r.random() < 0.6:
            opening = f'{opening[:-1]} {r.choice(UNLUCKY)}"'
        return opening

    def body_text(self) -> str:
        r = self.random
        parts = [self.heading()] if r.random() < 0.9 else []
        for _ in range(r.choice((0, 1, 2, 3, 4, 6, 9, 14))):
            kind = r.random()
            if kind < 0.8:
                text = self.words(1, r.choice((4, 30, 90, 200)))
                parts.append(self.element("p", f'{text} <a href="/x">{self.words(1, 4)}</a>' if r.random() < 0.15 else text, True))
            elif kind < 0.86:
                parts.append(self.element("h2", self.words(1, 7), True))
            elif kind < 0.91:
                parts.append(self.element("ul", "".join(self.element("li", self.words(1, 20), True) for _ in range(r.randint(2, 6))), True))
            elif kind < 0.94:
                parts.append(self.element("blockquote", self.element("p", self.words(5, 40), True), True))
            elif kind < 0.96:
                cells = "".join(self.element("td", self.words(1, 5), True) for _ in range(3))
                parts.append(self.element("table", self.element("tr", cells, True) * r.randint(1, 3), True))
            else:
                parts.append(self.element("div", self.words(3, 60), True))
            if r.random() < 0.06:
                parts.append(self.extra())
        return "".join(parts) or self.element("p", self.words(1, 30), True)

    def page(self) -> str:
        r = self.random
        text = self.body_text() + (self.comments() if r.random() < 0.1 else "")
        # Some pages have no element around their text, others have the headline outside it.
        around = [text if r.random() < 0.08 else self.element(self.main_opening(), text, True)]
        if r.random() < 0.1:
            around.insert(0, self.heading())
        if r.random() < 0.3:
            around.insert(r.randint(0, 1), self.element(r.choice(SIDEBARS), self.aside_text() + self.aside_text()))
        if r.random() < 0.3:
            around.append(self.comments())
        middle = "".join(around)
        for _ in range(r.choice((0, 0, 1, 2))):
            middle = self.element(r.choice(WRAPPERS), middle, True)
        top = [self.element(r.choice(MENUS), self.links())] if r.random() < 0.8 else []
        if r.random() < 0.5:
            top.insert(r.randint(0, len(top)), self.element(r.choice(HEADERS), self.element(r.choice(("h1", "p", "div")), self.words(1, 6)) + r.choice(("", self.links()))))
        top += [self.extra() for _ in range(r.choice((0, 0, 1, 1, 2)))]
        end = [self.extra() for _ in range(r.choice((0, 0, 0, 1)))]
        if r.random() < 0.85:
            footer = "div" if r.random() < 0.3 else r.choice(FOOTERS)
            end.append(self.element(footer, r.choice((self.words(2, 40), self.element("p", self.words(2, 25)), self.links()))))
        body = f"{''.join(top)}{middle}{''.join(end)}"
        if r.random() < 0.2:  # the outer elements may be left out
            return body if r.random() < 0.5 else self.element("body", body, True)
        return f"<html keep><head><title>{self.words(1, 5)}</title></head><body keep>{body}</body></html>"


def sample_pages(n: int) -> list[str]:
    return [PageWriter(seed).page() for seed in range(n)]
