"""Product cards out of one stored listing page.

This is the per-page helper run inside Spark tasks: it builds a light element
tree with the standard library's ``html.parser`` (entities decoded, void and
unclosed tags tolerated) and applies one shop layout's card rules. It keeps no
state between pages.
"""

from __future__ import annotations

from html.parser import HTMLParser

KABUM_HOST = "https://www.kabum.example"
MISSING_LINK = "Não encontrado"
# Exact class attribute of a card in the older article-site layout.
LEGACY_CARD_CLASS = "p-[3px] rounded-4 group bg-white card-shadow hover:shadow-lg"

_VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class Element:
    __slots__ = ("tag", "attrs", "children", "classes")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.classes = (attrs.get("class") or "").split()

    def iter(self):
        """This element and its descendants, in document order."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            stack.extend(c for c in reversed(node.children) if isinstance(c, Element))

    def descendants(self):
        it = self.iter()
        next(it)
        return it

    def text(self) -> str:
        parts = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                parts.append(node)
            else:
                stack.extend(reversed(node.children))
        return "".join(parts)

    def first_own_text(self):
        for c in self.children:
            if isinstance(c, str):
                return c
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Element(tag, {k: (v if v is not None else "") for k, v in attrs})
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        self.stack[-1].children.append(Element(tag, {k: (v if v is not None else "") for k, v in attrs}))

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Element:
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


def _first(nodes, pred):
    for n in nodes:
        if pred(n):
            return n
    return None


def _token_contains(node: Element, fragment: str) -> bool:
    return any(fragment in tok for tok in node.classes)


def _price_article(text: str) -> str:
    return text.strip().replace(".", "").replace(",", ".").replace("R$", "")


def _price_grid(text: str) -> str:
    return "".join(ch for ch in text if ch.isascii() and (ch.isdigit() or ch == ",")).replace(",", ".")


def _price_digits(text: str) -> str:
    return "".join(ch for ch in text.strip() if ch.isascii() and ch.isdigit())


def article_cards(root: Element):
    """``article`` elements with a class token containing ``productCard``.

    Yields (card_pos, name, price_text, link); missing parts are None.
    """
    cards = [n for n in root.iter() if n.tag == "article" and _token_contains(n, "productCard")]
    for pos, card in enumerate(cards, start=1):
        inner = list(card.descendants())
        name = _first(inner, lambda n: n.tag == "span" and _token_contains(n, "nameCard"))
        price = _first(inner, lambda n: n.tag == "span" and _token_contains(n, "priceCard"))
        anchor = _first(inner, lambda n: n.tag == "a" and _token_contains(n, "productLink"))
        href = anchor.attrs.get("href") if anchor is not None else None
        yield (
            pos,
            name.text().strip() if name is not None else None,
            _price_article(price.text()) if price is not None else None,
            KABUM_HOST + href if href is not None else None,
        )


def grid_candidates(root: Element):
    return [n for n in root.iter() if "MuiGrid-item" in n.classes]


def grid_cards(root: Element):
    """Elements with the class token ``MuiGrid-item``; a nested item is a candidate of
    its own. Candidates lacking an anchor, an ``h2`` or a price ``div`` yield nothing
    but keep their position number."""
    for pos, card in enumerate(grid_candidates(root), start=1):
        inner = list(card.descendants())
        anchor = _first(inner, lambda n: n.tag == "a")
        heading = _first(inner, lambda n: n.tag == "h2")
        price = _first(
            inner, lambda n: n.tag == "div" and "R$" in (n.first_own_text() or "")
        )
        if anchor is None or heading is None or price is None:
            continue
        href = anchor.attrs.get("href")
        yield (
            pos,
            heading.text().strip(),
            _price_grid(price.text()),
            href if href is not None else MISSING_LINK,
        )


def legacy_candidates(root: Element):
    container = _first(root.iter(), lambda n: n.attrs.get("id") == "main-content")
    if container is None:
        return []
    return [
        n for n in container.descendants()
        if n.tag == "div" and n.attrs.get("class") == LEGACY_CARD_CLASS
    ]


def legacy_cards(root: Element):
    """Cards of the older article-site layout: relative links, digits-only prices."""
    for pos, card in enumerate(legacy_candidates(root), start=1):
        inner = list(card.descendants())
        img = _first(inner, lambda n: n.tag == "img" and "imageCard" in n.classes)
        anchor = _first(inner, lambda n: n.tag == "a" and "productLink" in n.classes)
        price = _first(inner, lambda n: n.tag == "span" and "priceCard" in n.classes)
        yield (
            pos,
            img.attrs.get("title") if img is not None else None,
            _price_digits(price.text()) if price is not None else None,
            anchor.attrs.get("href") if anchor is not None else None,
        )


LAYOUTS = {
    "article": article_cards,
    "grid": grid_cards,
    "legacy": legacy_cards,
}


def extract(html, layout: str):
    """Cards of one page in one layout; a NULL page yields nothing."""
    if html is None:
        return []
    return list(LAYOUTS[layout](parse(html)))


def extract_all(html, layouts):
    """Cards of one page in several layouts, each with the number of its layout in the list.

    A layout is a name in ``LAYOUTS`` or a function that gets the page's source and returns
    (position, title, price text, link) for each card. The page is parsed once.
    """
    root = None
    for number, layout in enumerate(layouts if html is not None else ()):
        if not callable(layout):
            root = parse(html) if root is None else root
        for card in layout(html) if callable(layout) else LAYOUTS[layout](root):
            yield (number, *card)


def card_count(html, site: str) -> int:
    """How many cards the page holds in its shop's layouts (kabum: article and
    legacy cards; pichau: grid candidates)."""
    if html is None or not html.strip():
        return 0
    root = parse(html)
    if site == "kabum":
        articles = sum(1 for n in root.iter() if n.tag == "article" and _token_contains(n, "productCard"))
        return articles + len(legacy_candidates(root))
    if site == "pichau":
        return len(grid_candidates(root))
    return 0
