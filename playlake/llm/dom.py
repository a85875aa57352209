"""Parse a web page into an element tree, flagging elements that the markup identifies as boilerplate."""

import html
import re
from collections import Counter
from dataclasses import dataclass

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block elements structure either prose or page layout; all other elements are inline.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p blockquote pre ul ol li dl dt dd figure figcaption address caption summary".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header hgroup hr main menu nav section "
    "table tbody td tfoot th thead tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_TOKEN = re.compile(
    r"""(?P<text>[^<]+)
    | <!--.*?(?:-->|\Z)
    | <[!?][^>]*>?
    | <(?P<unseen>script|style|title|textarea)(?=[\s/>]).*?(?:</(?P=unseen)(?=[\s/>])[^>]*>?|\Z)
    | <(?P<closes>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
    | (?P<bracket><)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# A numeric character reference too long to be a code point, which Python would refuse to convert.
_OVERSIZED_CHAR_REF = re.compile(r"&#\d{100,};?")

_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form iframe label menu nav noscript object select svg template "
    "video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
# Keywords matched against class names and ids.
_COMMENT_NAMES = frozenset(
    "comment commentlist comments disqus replies reply respond responses".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_HEADER_NAMES = frozenset("header masthead topbar".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts aside banner breadcrumb breadcrumbs consent cookie "
    "cookies copyright footer gdpr menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
# Names such as "has-sidebar" or "tag-social" describe the page or a topic, not the element itself.
_MODIFIER_NAME = re.compile(r"(?<![a-z])(?:has|with|no|tag|category)[-_]\S*")
# Words may have a numeric suffix, as in "sidebar2". Short letter runs among digits belong to generated names.
_NAME_WORD = re.compile(
    r"[A-Z]?[a-z]{4,}|[A-Z]?[a-z]+(?![a-z\d])|[A-Z]+(?![A-Za-z\d])|[A-Za-z\d]+"
)


@dataclass(slots=True, eq=False)
class Element:
    tag: str
    parent: "Element | None"
    style_class: str = ""
    depth: int = 0
    # The nearest block element: this element, unless it is inline.
    block: "Element | None" = None
    # The nearest enclosing <article> or <main>, including this element.
    story: "Element | None" = None
    in_link: bool = False
    is_furniture: bool = False
    is_comment: bool = False


@dataclass(slots=True)
class Text:
    value: str
    parent: Element
    # Text nodes share a line number when no block boundary or <br> separates them.
    line: int


def parse(page: str) -> tuple[list[Element], list[Text]]:
    """Return the elements (body first) and decoded text nodes in document order. Tolerates malformed markup."""
    body = current = Element("body", None)
    body.block = body
    elements, texts, open_tags, line = [body], [], Counter(), 0

    def close_tag(tag: str) -> None:
        nonlocal current
        while True:
            closed_tag, current = current.tag, current.parent
            open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    for text, _, closing_slash, tag, attributes, bracket in _TOKEN.findall(
        page.removeprefix("\ufeff")
    ):
        tag = tag.lower()
        line += tag in BLOCK_TAGS or tag == "br"
        if text or bracket:
            texts.append(
                Text(
                    bracket or html.unescape(_OVERSIZED_CHAR_REF.sub("\ufffd", text)),
                    current,
                    line,
                )
            )
        elif closing_slash:
            if open_tags[tag]:
                close_tag(tag)
        elif tag not in ("", "html", "head", "body"):
            while tag in BLOCK_TAGS and (
                current.block.tag in ("p", *_IMPLIED_END_TAGS.get(tag, ()))
                or current.block.tag in HEADING_TAGS
            ):
                close_tag(current.block.tag)
            if tag == "a" and open_tags[tag]:
                close_tag(tag)
            elements.append(_create_element(tag, attributes, current))
            if tag not in _VOID_TAGS and (tag == "a" or not attributes.endswith("/")):
                current = elements[-1]
                open_tags[tag] += 1
    return elements, texts


def _create_element(tag: str, raw_attrs: str, parent: Element) -> Element:
    element = Element(tag, parent, depth=parent.depth + 1, in_link=parent.in_link)
    element.block = element if tag in BLOCK_TAGS else parent.block
    element.story = element if tag in ("article", "main") else parent.story
    # A header inside an article holds its headline; any other header is site boilerplate.
    element.is_furniture = tag in _BOILERPLATE_TAGS or (
        tag == "header" and not parent.story
    )
    if not raw_attrs:
        return element

    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(raw_attrs)
    }
    element.style_class = attrs.get("class", "")
    element.in_link |= tag == "a" and "href" in attrs
    names = _MODIFIER_NAME.sub(
        "",
        f"{element.style_class} {'' if tag in HEADING_TAGS else attrs.get('id', '')}",
    )
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    element.is_comment = tag in BLOCK_TAGS and not words.isdisjoint(_COMMENT_NAMES)
    element.is_furniture |= (
        element.is_comment
        or attrs.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in attrs.get("style", "").replace(" ", "").lower()
        or (element.story is not element and not words.isdisjoint(_BOILERPLATE_NAMES))
        or (
            not element.story
            and not words.isdisjoint(_HEADER_NAMES)
            and words.isdisjoint(_ARTICLE_NAMES)
        )
    )
    return element
