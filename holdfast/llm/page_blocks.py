"""Parse an HTML page into text blocks and hashes of its element subtrees."""

import re
from collections import Counter
from collections.abc import Container
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Block elements start a new text block; void elements never have content.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Document-level elements, which appear on every page and say nothing about its structure.
_FRAME_TAGS = frozenset(("html", "head", "body"))

# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_IMPLIED_END_TAGS["tr"] = ("td", "th", "tr")

# Tags, ARIA roles and class or id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo related "
    "replies share sidebar social sponsor sponsored subscribe topbar".split()
)

# Two paragraphs of at least this length near a headline indicate an article body rather than a byline and a lede.
_PARAGRAPH_CHARS = 80

# Unclosed markup matches to the end of the page, which avoids repeatedly rescanning the same input.
_MARKUP = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (?P<raw>script|style|title|textarea|noscript|iframe)(?=[\s>])[^>]*+(?<!/)>.*?(?:</(?P=raw)\b[^>]*+>?|\Z)
      | (?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | [!?/][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# Class names like has-sidebar and tag-cookies are modifiers and do not identify the element's purpose.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")

# Used to truncate numeric references: Python rejects very long integer strings, which are invalid code points anyway.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Page(NamedTuple):
    """A page's main text, the number of template blocks removed, and an in-article flag for each subtree digest."""

    text: str
    n_template_blocks: int
    subtrees: dict[int, bool]


def parse_page(html: str, template: Container[int] = ()) -> Page:
    """Hash each block element's subtree, then remove boilerplate and subtrees whose digest is in ``template``.

    A digest covers tags and text, but not attributes or inline markup. Boilerplate is detected from the markup:
    elements marked as menus, ads, comments and the like, everything outside ``<article>`` (falling back to
    ``<main>``), and link-only blocks outside ``<article>``. A page without ``<article>`` is narrowed to the subtree
    around its headline. Malformed markup never raises.
    """
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(html):
        if position < match.start():
            builder.add_text(html[position : match.start()])
        position = match.end()
        _, slash, tag, attributes = match.groups()
        if tag and (tag := tag.lower()) not in _FRAME_TAGS:
            if slash:
                builder.end(tag)
            else:
                builder.start(tag, attributes)
    builder.add_text(html[position:])
    return builder.finish(template)


class _Element:
    def __init__(self, tag: str, parent: "_Element | None", mark: str = ""):
        self.tag = tag
        self.parent = parent
        self.mark = mark
        self.scope = parent.scope if parent else ""
        if mark == "article" or mark == "main" and not self.scope:
            self.scope = mark
        self.in_link = tag == "a" or parent is not None and parent.in_link
        self.in_code = tag in ("pre", "code") or parent is not None and parent.in_code
        # An inline element has no subtree of its own; its content belongs to the enclosing block element.
        self.block = (
            None if tag in _BLOCK_TAGS or parent is None else parent.block or parent
        )
        self.parts = []
        self.digest = None
        self.is_template = False
        self.chars, self.holds = 0, frozenset()


class _TreeBuilder:
    """Builds a page's element tree incrementally as its tags are parsed."""

    def __init__(self):
        self.root = self.current = _Element("", None)
        self.elements = [self.root]
        self.open_tags = Counter()
        self.blocks: list[tuple[str, _Element, bool]] = []
        self.pending: list[tuple[str, _Element]] = []

    def add_text(self, text: str) -> None:
        self.pending.append(
            (
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text,
                self.current,
            )
        )

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self.end("p")
            while self.current.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
            and attributes != "/"
        ):
            self.current = _Element(
                tag, self.current, _classify_element(tag, attributes, self.current)
            )
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        target_depth = self.open_tags[tag] - 1
        while 0 <= target_depth < self.open_tags[tag] and (
            tag in _BLOCK_TAGS or self.current.tag not in _BLOCK_TAGS
        ):
            self._close()

    def finish(self, template: Container[int]) -> Page:
        self._end_block()
        while self.current is not self.root:
            self._close()
        for element in self.elements[1:]:
            element.is_template = (
                element.parent.is_template or element.digest in template
            )
            # An element containing <main>, or the headline and most of the text, is a wrapper regardless of its name.
            is_wrapper = (
                "main" in element.holds
                or "h1" in element.holds
                and 2 * element.chars > self.root.chars
            )
            if element.parent.mark == "furniture":
                element.mark = "furniture"
            elif element.mark == "furniture" and is_wrapper:
                element.mark = ""
        marks = {element.mark for element in self.elements if element.block is None}
        scope = "article" if "article" in marks else "main" if "main" in marks else ""

        content_blocks = []
        for text, element, is_link_only in self.blocks:
            is_out_of_scope = element.scope != scope and (
                element.tag,
                element.scope,
            ) != ("h1", "main")
            is_menu = (
                is_link_only and element.scope != "article" and element.tag != "h1"
            )
            if not (
                element.is_template
                or element.mark == "furniture"
                or scope
                and is_out_of_scope
                or is_menu
            ):
                content_blocks.append((text, element))
        if scope == "article":
            article_elements = {
                element for element in self.elements if element.scope == "article"
            }
        elif article_elements := self._around_headline(content_blocks):
            content_blocks = [
                (text, element)
                for text, element in content_blocks
                if element in article_elements
            ]
        subtrees = {
            element.digest: element in article_elements
            for element in self.elements
            if element.digest
        }
        n_template_blocks = sum(element.is_template for _, element, _ in self.blocks)
        return Page(
            "\n".join(text for text, _ in content_blocks), n_template_blocks, subtrees
        )

    def _around_headline(self, blocks: list[tuple[str, _Element]]) -> set[_Element]:
        """Return the smallest non-root subtree with the headline and an article body or most of the text, if any."""
        headline = next((element for _, element in blocks if element.tag == "h1"), None)
        if headline is None:
            return set()
        char_counts = Counter()
        paragraph_counts = Counter()
        for text, element in blocks:
            char_counts[element] += len(text) * (element is not headline)
            paragraph_counts[element] += (
                element.tag == "p" and len(text) >= _PARAGRAPH_CHARS
            )
        for element in reversed(self.elements[1:]):
            char_counts[element.parent] += char_counts[element]
            paragraph_counts[element.parent] += paragraph_counts[element]
        ancestor = headline.parent
        while (
            paragraph_counts[ancestor] < 2
            and 2 * char_counts[ancestor] < char_counts[self.root]
        ):
            ancestor = ancestor.parent
        subtree = set() if ancestor is self.root else {ancestor}
        for element in self.elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree

    def _end_block(self) -> None:
        if not self.pending:
            return
        block = self.current.block or self.current
        nodes = [
            (text, element)
            for text, element in self.pending
            if element is block or element.mark != "furniture"
        ]
        self.pending = []
        if text := " ".join("".join([text for text, _ in nodes]).split()):
            is_link_only = all(
                element.in_link or not any(map(str.isalnum, node_text))
                for node_text, element in nodes
            )
            self.blocks.append(
                (
                    text,
                    block,
                    is_link_only and any(element.in_link for _, element in nodes),
                )
            )
            block.parts.append(text)
            block.chars += len(text)

    def _close(self) -> None:
        element = self.current
        parent = self.current.parent
        self.current = parent
        self.open_tags[element.tag] -= 1
        parent.chars += element.chars
        if element.holds or element.tag == "h1" or element.mark == "main":
            parent.holds |= element.holds | {element.tag, element.mark} & {"h1", "main"}
        if element.parts:
            element.digest = (
                xxh3_64_intdigest(
                    "\0".join((element.tag, element.scope, *element.parts)).encode()
                )
                >> 1
            )
            (parent.block or parent).parts.append(str(element.digest))


def _classify_element(tag: str, attributes: str, parent: _Element) -> str:
    """Classify an element by its markup as ``article``, ``main``, ``furniture`` (boilerplate) or an empty string."""
    is_inline = tag not in _BLOCK_TAGS
    role = ""
    keywords = {tag} & _BOILERPLATE_TAGS
    if is_inline and parent.mark == "furniture" and parent.tag not in _BLOCK_TAGS:
        return "furniture"
    if attributes:
        attrs = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(attributes)
        }
        role = (
            "article"
            if attrs.get("itemprop") == "articleBody"
            else attrs.get("role", "").lower()
        )
        if (
            role in _BOILERPLATE_ROLES
            or "hidden" in attrs
            or "display:none" in attrs.get("style", "").replace(" ", "")
        ):
            return "furniture"
        if (
            ("class" in attrs or "id" in attrs)
            and not parent.in_code
            and not re.fullmatch("h[1-6]", tag)
        ):
            names = _DESCRIPTIVE_CLASS.sub(
                "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
            )
            keywords |= {
                word.lower() for word in _NAME_WORD.findall(names)
            } & _BOILERPLATE_WORDS
    if keywords - ({"header"} if parent.scope else set()) and tag != "main":
        return "furniture"
    return (
        "article"
        if "article" in (tag, role)
        else "main" if "main" in (tag, role) else ""
    )
