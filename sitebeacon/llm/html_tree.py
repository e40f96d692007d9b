"""Lenient HTML parser that builds a tree of hashed elements and their text blocks."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache

import xxhash

# Elements that start a new block of text.
BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup li main menu nav ol p pre section summary table tbody td tfoot th thead tr
    ul""".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Tags, ARIA roles and class/id keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form header label menu nav object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies
    disqus footer gdpr header masthead menu modal nav navbar navigation newsletter notice pagination popup promo
    related replies share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split()
)
# Boilerplate keywords that can also describe the overall page layout, e.g. "sidebar-left".
_LAYOUT_WORDS = frozenset("footer header menu nav navbar navigation sidebar".split())
# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(reader.?.? )?(comments?|replies|responses|leave a \w+|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(("html", "head", "body"))
# Start tag -> (open tags it implicitly closes, ancestor tags that stop the search).
_IMPLICIT_CLOSE_RULES = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("tr", "table"))),
    "tr": (("tr",), ("table",)),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z))
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element that contains text. `digest` is a hash of its site, tag path and subtree."""

    tag: str
    shape: str
    is_furniture: bool
    is_article: bool
    may_be_layout: bool
    digest: int
    content: list["Element | str"] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    holds_main: bool = False
    holds_title: bool = False
    holds_article: bool = False

    @property
    def children(self) -> list["Element"]:
        """Return the direct child elements."""
        return [node for node in self.content if not isinstance(node, str)]


def parse_page(markup: str, site_hash: int) -> Element:
    """Parse HTML and return its body, flattening inline elements and dropping scripts, styles and comments."""
    builder = _TreeBuilder(site_hash)
    parts = _MARKUP_PATTERN.split(markup)
    builder.add_text(parts[0])
    for closing_slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing_slash:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    return builder.finish()


class _TreeBuilder:
    def __init__(self, site_hash: int):
        self._stack = [Element("body", *_classify_element("body", ""), site_hash)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._nested: list[int] = [0]
        self._pending: list[str] = []
        self._link_holder: Element | None = None

    def add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", text))
        self._pending.append(text)
        if self._link_holder:
            self._stack[-1].link_chars += len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
            self._push(tag, attributes)
        elif (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or f" {attributes[-2:]}".endswith((" /", '"/', "'/"))
        ):
            if tag in ("br", "hr"):
                self._pending.append(" ")
        elif tag == self._stack[-1].tag:
            self._nested[-1] += 1
        else:
            if tag == "a":
                self._link_holder = (
                    self._stack[-1] if "href" in attributes.lower() else None
                )
            if (
                not (self._depths["pre"] or self._stack[-1].is_furniture)
                and _classify_element(tag, attributes)[1]
            ):
                self._push(tag, attributes)

    def close(self, tag: str) -> None:
        if tag == "a":
            self._link_holder = None
        if tag == self._stack[-1].tag and self._nested[-1]:
            self._nested[-1] -= 1
        elif self._depths[tag]:
            while self._pop().tag != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._end_block()

    def finish(self) -> Element:
        while len(self._stack) > 1:
            self._pop()
        self._end_block()
        return self._stack[0]

    def _close_implied(self, tag: str) -> None:
        if self._depths["p"]:
            self.close("p")
        if self._stack[-1].tag in HEADINGS and (tag == "p" or tag in HEADINGS):
            self._pop()
        if tag in _IMPLICIT_CLOSE_RULES:
            closable, scope = _IMPLICIT_CLOSE_RULES[tag]
            depth = max(
                (
                    self._depths[name][-1]
                    for name in closable + scope
                    if self._depths[name]
                ),
                default=0,
            )
            if self._stack[depth].tag in closable:
                self.close(self._stack[depth].tag)

    def _push(self, tag: str, attributes: str) -> None:
        self._end_block()
        path_hash = xxhash.xxh3_64_intdigest(tag.encode(), self._stack[-1].digest)
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            Element(
                tag,
                *_classify_element(tag, attributes),
                path_hash,
                [],
                0,
                0,
                tag == "main",
                tag == "h1",
            )
        )
        self._nested.append(0)

    def _pop(self) -> Element:
        self._end_block()
        element = self._stack.pop()
        parent = self._stack[-1]
        self._nested.pop()
        self._depths[element.tag].pop()
        # An unclosed link ends with the block it was opened in.
        if element is self._link_holder:
            self._link_holder = None
        if element.content:
            serialized = "\0".join(
                [
                    node if isinstance(node, str) else str(node.digest)
                    for node in element.content
                ]
            )
            element.digest = (
                xxhash.xxh3_64_intdigest(serialized.encode(), element.digest) >> 1
            )
            if element.tag in HEADINGS and not (
                parent.content or element.holds_title or parent.is_article
            ):
                parent.is_furniture |= bool(
                    _COMMENTS_HEADING_PATTERN.fullmatch(serialized)
                )
            parent.content.append(element)
            parent.chars += element.chars
            parent.link_chars += element.link_chars
            parent.holds_main |= element.holds_main
            parent.holds_title |= element.holds_title
            parent.holds_article |= element.holds_article or element.is_article
        return element

    def _end_block(self) -> None:
        if self._pending:
            text, self._pending = " ".join("".join(self._pending).split()), []
            if text:
                self._stack[-1].content.append(text)
                self._stack[-1].chars += len(text)


@lru_cache(maxsize=2**12)
def _classify_element(tag: str, attributes: str) -> tuple[str, bool, bool, bool]:
    """Return an element's "tag.class" key and its boilerplate, article and possible layout wrapper flags."""
    attrs = {
        name.lower(): "".join(value_groups)
        for name, *value_groups in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = f"{attrs.get('class', '')} {attrs.get('id', '')}".split()
    # Names such as "has-sidebar" or "tag-cookies" describe the page, not the element.
    element_names = " ".join(
        name
        for name in names
        if not re.match(r"(?i)(has|no|with|tag|category)[-_]", name)
    )
    words = {
        word.lower()
        for word in re.findall("[A-Z]+(?![a-z])|[A-Z]?[a-z]+", element_names)
    }
    role = attrs.get("role", "").lower()
    hidden_style = re.search(
        r"(?i)display\s*:\s*none|visibility\s*:\s*hidden", attrs.get("style", "")
    )
    is_boilerplate = (
        tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or bool(words & _BOILERPLATE_WORDS and tag not in HEADINGS)
        or bool(hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true")
    )
    is_article = tag in ("article", "main") or role in ("article", "main")
    may_be_layout = (
        tag == "form" or bool(words & _LAYOUT_WORDS)
    ) and words & _BOILERPLATE_WORDS <= _LAYOUT_WORDS
    return f"{tag}.{attrs.get('class', '')}", is_boilerplate, is_article, may_be_layout
