"""Classify HTML elements as content or boilerplate based on their tags and attributes."""

import re
from typing import NamedTuple

from preyweb.llm.markup import BLOCK_TAGS

# Scopes, ordered by how explicitly the markup identifies an element as the main content.
PAGE, MAIN, ARTICLE = 0, 1, 2

NO_CONTAINER = 0

_MAX_KNOWN_ELEMENTS = 20_000
_MAX_KNOWN_LENGTH = 500

_ATTRIBUTE = re.compile(r"""([^\s=/>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?""")
_HIDDEN_STYLE = re.compile(r"(?i)display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z])(?=[A-Z][a-z])")

# Classes such as "has-sidebar" describe an element's context, not the element itself.
_DESCRIPTIVE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CODE_TAGS = frozenset(["pre", "code"])

# Tags, ARIA roles, and class or id tokens that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button canvas dialog footer form header menu nav object select svg template".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset("""
    ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments
    consent cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice
    pager pagination popup promo related replies reply share sharing sidebar signup social sponsor
    sponsored subscribe toolbar topbar widget
    """.split())

# Boilerplate tokens that also appear on page-level wrappers, as in "page sidebar-left".
_LAYOUT_WORDS = frozenset("form menu nav navbar navigation sidebar widget".split())

# Tokens that identify an article header, as in "post-header".
_ARTICLE_WORDS = frozenset("article entry post story".split())


class Element(NamedTuple):
    """An open HTML element, including state inherited from its ancestors.

    `label` identifies the enclosing block element. `box` is the id of the innermost container that
    could be either boilerplate or a content wrapper, which can only be resolved from the full page.
    """

    tag: str = ""
    label: str = ""
    scope: int = PAGE
    box: int = NO_CONTAINER
    is_furniture: bool = False
    is_article_header: bool = False
    is_link: bool = False
    is_code: bool = False


class ElementCache:
    """A bounded cache for `child_element`, since pages repeat most of their tags."""

    def __init__(self) -> None:
        self._children: dict[tuple[Element, str, str], Element] = {}

    def child(
        self, parent: Element, tag: str, raw_attrs: str, element_id: int
    ) -> Element:
        element = self._children.get((parent, tag, raw_attrs))
        if element is None:
            element = child_element(parent, tag, raw_attrs, element_id)
            if len(self._children) == _MAX_KNOWN_ELEMENTS:
                self._children.clear()
            # Don't cache containers: each occurrence has its own id.
            if element.box != element_id and len(raw_attrs) <= _MAX_KNOWN_LENGTH:
                self._children[parent, tag, raw_attrs] = element
        return element


def child_element(
    parent: Element, tag: str, raw_attrs: str, element_id: int
) -> Element:
    """Build the element for a start tag. `raw_attrs` follows the tag name; `element_id` is 1-based."""
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(raw_attrs)
    }
    role = attributes.get("role", "").lower()
    classes = attributes.get("class", "")
    label = ".".join([tag, *classes.split()]) if tag in BLOCK_TAGS else parent.label
    if tag in ("html", "body"):
        return Element(tag, label)
    if "main" in (tag, role):
        return Element(tag, label, max(parent.scope, MAIN))

    # Ignore classes inside code (syntax highlighting) and heading ids (they repeat the heading text).
    id_attr = "" if tag in _HEADING_TAGS else attributes.get("id", "")
    tokens = set() if parent.is_code else _tokenize_names(f"{classes} {id_attr}")
    markers = _BOILERPLATE_WORDS & tokens | _BOILERPLATE_TAGS & {tag}
    may_wrap_content = (
        bool(markers) and markers <= _LAYOUT_WORDS and tag not in ("menu", "nav")
    )
    is_excluded = _is_hidden(attributes) or role in _BOILERPLATE_ROLES
    is_boilerplate = is_excluded or bool(markers) and not may_wrap_content

    # An article header is boilerplate, except for the headings it contains.
    is_article_header = parent.is_article_header and not is_boilerplate
    if markers == {"header"} and not parent.is_furniture and not is_excluded:
        is_article_header = parent.scope > PAGE or bool(_ARTICLE_WORDS & tokens)
    is_article_heading = is_article_header and tag in _HEADING_TAGS

    is_article = (
        "article" in (tag, role)
        or attributes.get("itemprop", "").lower() == "articlebody"
    )
    return Element(
        tag,
        label,
        scope=ARTICLE if is_article else parent.scope,
        box=element_id if may_wrap_content else parent.box,
        is_furniture=(is_boilerplate or parent.is_furniture) and not is_article_heading,
        is_article_header=is_article_header,
        is_link=parent.is_link or tag == "a" and "href" in attributes,
        is_code=parent.is_code or tag in _CODE_TAGS,
    )


def _tokenize_names(names: str) -> set[str]:
    hyphenated = _CAMEL_CASE_BOUNDARY.sub("-", names).lower()
    return set(re.findall("[a-z]+", _DESCRIPTIVE_CLASS.sub("", hyphenated)))


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden", "").lower() == "true"
        or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    )
