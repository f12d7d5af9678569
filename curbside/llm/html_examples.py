"""Synthetic HTML pages with known main text, used to train the default extraction model.

The pages mix three markup styles: semantic elements, descriptive class names, and neither. Their
text is random, so the model learns to rely on structure for out-of-vocabulary words.
"""

import random
import string

# Semantic elements and common class names for each page region.
REGIONS = {
    "menu": (
        "nav",
        "nav menu navbar navigation main-menu breadcrumbs breadcrumb pagination",
    ),
    "header": ("header", "header site-header masthead topbar banner"),
    "footer": ("footer", "footer site-footer contentinfo copyright legal bottom foot"),
    "sidebar": (
        "aside",
        "sidebar side widget related related-posts complementary recommended",
    ),
    "notice": (
        "dialog",
        "cookie cookies cookie-notice consent notice alert popup modal gdpr",
    ),
    "advert": (
        "aside",
        "ad ad ad ads advert advertisement ad-slot sponsor sponsored promo",
    ),
    "form": ("form", "form newsletter subscribe signup search login"),
    "comments": (
        "",
        "comments comment comment-list responses replies reply discussion",
    ),
    "tools": ("footer", "share social share-buttons tags byline post-meta author-bio"),
    "article": (
        "article article main",
        "article content post entry story main post-body text",
    ),
}
LAYOUT_NAMES = "container wrapper page row col inner box layout grid site".split()
# Class name templates for wrappers that mention a region without being that region.
WRAPPER_NAMES = "has-{} with-{} no-{} top-{} {}-left {}-open".split()
# Typical boilerplate phrases for each region, followed by words common to all regions.
PHRASES = {
    "menu": "Home|About us|Contact|News|Shop|Log in|Next page|Skip to content",
    "header": "Welcome to our site|Sign in|Your daily news",
    "footer": "© All rights reserved|Privacy policy|Terms of use|Copyright 2020|Impressum",
    "sidebar": "Related articles|Most popular|Read more|You may also like|Archives",
    "notice": "We use cookies to improve your experience|Accept all cookies|Enable JavaScript",
    "advert": "Advertisement|Sponsored|Buy now and save|Click here for a special offer",
    "form": "Subscribe to our newsletter|Your email|Search|Submit",
    "comments": "Comments|Leave a reply|Reply|Great post, thanks|Posted by",
    "tools": "Share this|Follow us|Print|Tags|Posted on",
}
COMMON_WORDS = (
    "the of and to a in is for on this we you our your all by more us also may".split()
)


def generate_example_pages(count: int = 1_500, seed: int = 0) -> list[tuple[str, str]]:
    """Generate (HTML, main text) pairs."""
    rng = random.Random(seed)
    return [_PageGenerator(rng).page() for _ in range(count)]


class _PageGenerator:
    def __init__(self, rng: random.Random):
        self._draw = rng
        self._unmarked = rng.random() < 0.2
        self._box = rng.choice(
            ['<div class="{0}">{1}</div>', "<table><tr><td>{1}</table>"]
        )
        self._semantic_share = rng.choice([0, 0.5, 0.9])
        self._common_share = rng.choice([0, 0.3, 0.5])
        self._stop_share = rng.choice([0.1, 0.8, 0.9, 1])
        self._insert_share = rng.choice([0, 0.05, 0.2])
        self._main: list[str] = []

    def page(self) -> tuple[str, str]:
        top = self._some(
            "notice", "header", "menu", "menu", "advert", "form", chance=0.45
        )
        article = self._article() if self._maybe(0.95) else ""
        left = self._some("sidebar", "advert", chance=0.2)
        right = self._some(
            "tools", "advert", "comments", "form", "sidebar", chance=0.35
        )
        middle = self._nested(left + article + right)
        if article:
            middle = self._wrapped(middle, chance=0.1)
        if not self._unmarked and self._maybe(0.3):
            middle = self._region("article", middle)
        bottom = self._part("footer") * self._maybe(0.85) + self._some(
            "notice", chance=0.2
        )
        page_html = self._wrapped(self._nested(top + middle + bottom), chance=0.2)
        return page_html, "\n\n".join(self._main)

    def _article(self) -> str:
        title = f"<h1>{self._kept(1, 14)}</h1>" if self._maybe(0.9) else ""
        num_passages = (
            self._draw.choice([0, 1, 1, 2, 3, 5, 8, 12, 20, 45]) + 2 * self._unmarked
        )
        body = "".join(self._passage() for _ in range(num_passages))
        if self._maybe(0.2):
            body = self._region("article", body)
        body += self._some("tools", "comments", chance=0.15)
        if self._maybe(0.1):
            return title + self._region("article", body)
        if title and self._maybe(0.15):
            title = f"<header>{title}{self._some('tools', chance=0.5)}</header>"
        return self._region("article", title + self._nested(body))

    def _passage(self) -> str:
        if self._maybe(self._insert_share):
            return self._part(
                self._draw.choice(["advert", "advert", "sidebar", "form", "notice"])
            )
        if self._maybe(0.01):
            return f'<div style="display:none">{self._prose(3, 30)}</div>'
        if self._maybe(0.07):
            outer_tag, item_tag = self._draw.choice(
                [("ul", "li"), ("ol", "li"), ("table", "td")]
            )
            items = "".join(
                f"<{item_tag}>{self._kept(1, 15)}</{item_tag}>" for _ in range(3)
            )
            return f"<{outer_tag}>{'<tbody><tr>' * (outer_tag == 'table')}{items}</{outer_tag}>"
        if self._maybe(0.12):
            tag = self._draw.choice(
                ["h2", "h3", "h4", "blockquote", "pre", "figcaption", "div"]
            )
            return f"<{tag}>{self._kept(1, 8 if tag[0] == 'h' else 40)}</{tag}>"
        if not self._unmarked and self._maybe(0.05):
            self._main.append(
                self._draw.choice("|".join(PHRASES.values()).split("|")) + "."
            )
            return f"<p>{self._main[-1]}</p>"
        text = self._kept(1, 6) if self._maybe(0.2) else self._kept(8, 90)
        if self._maybe(0.2) and text.count(" ") > 3:
            text = '<a href="/">' + text.replace(" ", "</a> ", 1)
        return f"<p>{text}</p>"

    def _part(self, role: str) -> str:
        """Generate a boilerplate (non-article) region of the page."""

        def sample_text(max_words: int) -> str:
            if self._maybe(0.9 if self._unmarked and max_words > 8 else 0.4):
                return self._draw.choice(PHRASES[role].split("|"))
            return self._prose(1, max_words)

        links = [
            f'<a href="/">{sample_text(4)}</a>' for _ in range(self._draw.randint(1, 7))
        ]
        links_html = (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._maybe(0.7)
            else " | ".join(links)
        )
        level = 1 if role == "header" else self._draw.randint(2, 4)
        heading = f"<h{level}>{sample_text(4)}</h{level}>" * self._maybe(1.2 / level)
        text = self._draw.choice(["{}", "{}", "<p>{}</p>", "<div>{}</div>"]).format(
            sample_text(45)
        )
        if role == "menu":
            inner_html = links_html
        elif role == "header":
            inner_html = heading + self._draw.choice(["", text, self._part("menu")])
        elif role == "form":
            inner_html = f"{heading}{text}<label>{sample_text(3)}</label><input><button>{sample_text(2)}</button>"
        elif role == "comments":
            tag = self._draw.choice(["div", "div", "li", "article"])
            num_comments = (
                self._draw.randint(20, 80) if self._maybe(0.1) else len(links)
            )
            comments = [f"<p>{self._prose(3, 50)}</p>" for _ in range(num_comments)]
            if self._unmarked or self._maybe(0.7):
                comments = [
                    f"<{tag}>{sample_text(9)}{comment}</{tag}>" for comment in comments
                ]
            inner_html = heading + "".join(comments)
        else:
            inner_html = self._draw.choice(
                [text, text, heading + text + links_html, heading + links_html]
            )
        return self._region(role, self._nested(inner_html))

    def _region(self, role: str, inner_html: str) -> str:
        tags, class_names = (options.split() for options in REGIONS[role])
        if self._unmarked and self._maybe(0.9 if role == "article" else 0.7):
            return self._box.format(self._word(), inner_html)
        if tags and self._maybe(
            self._semantic_share * (0.3 if role == "advert" else 1)
        ):
            tag = self._draw.choice(tags)
            class_name = self._draw.choice(class_names) * self._maybe(0.3)
        else:
            tag = self._draw.choice(["div", "div", "section"])
            class_name = self._draw.choice(class_names)
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _nested(self, inner_html: str) -> str:
        while self._maybe(0.25):
            tag = self._draw.choice(["div", "div", "div", "section"])
            class_name = self._draw.choice(
                [*LAYOUT_NAMES, "content", "text", "body", self._word()]
            )
            inner_html = f'<{tag} class="{class_name}">{inner_html}</{tag}>'
        return inner_html

    def _wrapped(self, inner_html: str, chance: float) -> str:
        while self._maybe(chance):
            region_class = self._draw.choice(
                REGIONS[self._draw.choice(list(PHRASES))][1].split()[:2]
            )
            tag = self._draw.choice(["div", "div", "form"])
            template = self._draw.choice(WRAPPER_NAMES)
            inner_html = (
                f'<{tag} class="{template.format(region_class)}">{inner_html}</{tag}>'
            )
        return inner_html

    def _some(self, *roles: str, chance: float) -> str:
        return "".join(self._part(role) for role in roles if self._maybe(chance))

    def _kept(self, min_words: int, max_words: int) -> str:
        self._main.append(self._prose(min_words, max_words))
        return self._main[-1]

    def _prose(self, min_words: int, max_words: int) -> str:
        words = [
            (
                self._draw.choice(COMMON_WORDS)
                if self._maybe(self._common_share)
                else self._word()
            )
            for _ in range(self._draw.randint(min_words, max_words))
        ]
        separator = (
            self._draw.choice([" | ", " - ", " · "]) if self._maybe(0.1) else " "
        )
        return separator.join(words) + "." * self._maybe(
            self._stop_share if max_words > 4 else 0.2
        )

    def _word(self) -> str:
        return "".join(
            self._draw.choices(string.ascii_lowercase, k=self._draw.randint(3, 8))
        )

    def _maybe(self, chance: float) -> bool:
        return self._draw.random() < chance
