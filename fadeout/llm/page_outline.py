"""Parse a web page into text blocks and scored containers for main content extraction."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import groupby
from operator import attrgetter

import xxhash

_CONTAINER_TAGS = frozenset("article center div main section td".split())
_SEMANTIC_TAGS = frozenset("article main section".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_OTHER_BLOCK_TAGS = """address blockquote br caption dd details dl dt fieldset figcaption figure hr li
ol p pre summary table tbody tfoot th thead tr ul"""
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(_OTHER_BLOCK_TAGS.split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
# Maps a start tag to the open elements it implicitly closes when their end tag is missing.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or role that mark an element as boilerplate or main content.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alertdialog banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies dialog footer header masthead menu
    modal nav navbar navigation newsletter notice pagination popup promo related replies share
    sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
_CONTENT_WORDS = frozenset("article content entry main post story".split())
# Classes such as has-sidebar or tag-social describe a page's state or topic, not an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"""(?<!\S)(?:
        (?:has|no|is|with|tag|category|author)[-_]\S*
        | (?:fixed|sticky)[-_](?:footer|header|nav|navbar|sidebar)
        | \S*[-_](?:open|closed|enabled|disabled)
    )(?!\S)""",
    re.VERBOSE,
)
_CAMEL_CASE_BOUNDARY = re.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z]{2})")
# Allow one trailing digit, as in sidebar2. Letters mixed with more digits are treated as a hash.
_NAME_WORD = re.compile(r"(?<![a-z0-9])([a-z]++)[0-9]?(?![a-z0-9])")
# Some sites wrap the whole page in one form; detect it by a nested title, menu or article.
_WRAPPING_FORM = re.compile(
    r"<form\b(?=(?:(?!</?form\b).)*?<(?:article|h1|main|nav)\b)",
    re.IGNORECASE | re.DOTALL,
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

_PARENT_SHARE = 0.7
_CONTENT_BONUS = 1.5
_BOILERPLATE_PENALTY = 0.02


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its location in the DOM and its content scoring state.

    ``step`` is the tag plus its normalised classes, and ``path`` hashes all steps from the root.
    ``variant`` hashes the names with their digits intact, so it distinguishes col-8 from col-4.
    For an unnamed element, ``holder`` is the nearest named ancestor.
    ``furniture`` is the boilerplate depth: the number of menus, footers and similar elements among
    this element and its ancestors.
    """

    tag: str
    step: str
    parent: "Element | None" = None
    path: int = 0
    variant: int = 0
    holder: "Element | None" = None
    furniture: int = 0
    is_content: bool = False
    in_article: bool = False
    unread: bool = False
    weight: float = 0
    first_block: int = 0
    end_block: int | None = None

    @property
    def score(self) -> float:
        """Content score based on non-link text length, discounted per level of container nesting."""
        return (
            self.weight
            * _CONTENT_BONUS**self.is_content
            * _BOILERPLATE_PENALTY**self.furniture
        )

    def readable_path(self) -> str:
        steps, element = [], self
        while element:
            steps.append(element.step)
            element = element.parent
        return "/".join(reversed(steps))


class OutlineParser(HTMLParser):
    """Lenient HTML parser that collects main content candidates in ``containers``."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.containers = [Element("body", "body")]
        self._open = self.containers[0]
        self._open_tags = Counter()
        self._blocks: list[tuple[str, int]] = []
        self._pending: list[str] = []
        self.feed(_WRAPPING_FORM.sub("<br", _sanitize_for_parser(html)))
        self.close()
        while self._open.parent:
            self._close()
        self._end_block()

    def best(self) -> Element:
        """Return the highest-scoring container, breaking ties by document order."""
        return max(self.containers, key=lambda container: container.score)

    def article_at(self, path: int, variant: int | None = None) -> list[Element]:
        """Return the containers at ``path`` that make up one article, in document order.

        Grid and table columns also share a path, so results are limited to one variant: ``variant``
        if present, otherwise that of the highest-scoring container. Among unnamed containers with
        the same holder, only the best is kept. Link-only containers are treated as menus.
        """
        by_score = attrgetter("score")
        matches = [container for container in self.containers if container.path == path]
        matches = [
            container for container in matches if container.variant == variant
        ] or matches
        best = max(matches, key=by_score, default=None)
        same_variant = (
            c for c in matches if c.variant == best.variant and (c.weight or c is best)
        )
        return [
            max(group, key=by_score)
            for _, group in groupby(same_variant, lambda c: c.holder or c)
        ]

    def text(self, containers: list[Element]) -> str:
        """Return the text blocks in ``containers``, one per line, excluding nested boilerplate."""
        return "\n".join(
            text
            for container in containers
            for text, boilerplate_depth in self._blocks[
                container.first_block : container.end_block
            ]
            if boilerplate_depth == container.furniture
        )

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
            self.handle_endtag("p")
            while self._open.tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close()
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        # Ignore attributes in code blocks, where classes like "comment" are syntax highlighting.
        attrs = [] if self._open_tags["pre"] or self._open_tags["code"] else attrs
        element = _create_child_element(
            self._open, tag, {name: value or "" for name, value in attrs}
        )
        element.first_block = len(self._blocks)
        # A wrapper may look like boilerplate, so elements marked as content remain candidates.
        eligible = element.is_content or not element.furniture
        if tag in _CONTAINER_TAGS and eligible and not element.unread:
            self.containers.append(element)
        self._open = element
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._open_tags[tag] and tag not in _BLOCK_TAGS and tag not in _IGNORED_TAGS:
            # A misnested inline end tag must not close blocks opened after its start tag.
            while self._open.tag not in _BLOCK_TAGS and self._close() != tag:
                pass
        elif self._open_tags[tag]:
            while self._close() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if not self._open.unread:
            self._pending.append(data)
            self._open.weight += 0 if self._open_tags["a"] else len(data.strip())

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pending).split()):
            self._blocks.append((text, self._open.furniture))
        self._pending.clear()

    def _close(self) -> str:
        element = self._open
        if element.tag in _BLOCK_TAGS:
            self._end_block()
        element.end_block, self._open = len(self._blocks), element.parent
        self._open_tags[element.tag] -= 1
        if element.furniture == self._open.furniture:
            # No discount inside an article, or its body could outscore it and drop the title.
            apply_discount = (
                element.tag in _CONTAINER_TAGS and not self._open.in_article
            )
            self._open.weight += element.weight * (
                _PARENT_SHARE if apply_discount else 1
            )
        return element.tag


def _sanitize_for_parser(html: str) -> str:
    """Rewrite markup that browsers tolerate but that makes the parser fail or take quadratic time.

    Handles a malformed "<![", numeric character references with thousands of digits, and pages
    truncated inside a tag, quote or comment. The appended comment closes any of the last three.
    """
    html = re.sub(
        r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*", r"&#\1", html.replace("<![", "<!-[")
    )
    return html + """<!--"'-->"""


def _to_kebab_case(names: str) -> str:
    """Convert names to lowercase kebab case, e.g. commentList to comment-list."""
    return _CAMEL_CASE_BOUNDARY.sub("-", names).lower()


def _create_child_element(
    parent: Element, tag: str, attributes: dict[str, str]
) -> Element:
    step, words, hidden = tag, {tag}, False
    name = tag if tag in _SEMANTIC_TAGS else ""
    if attributes:
        classes = _MODIFIER_CLASS_PATTERN.sub(
            "", _to_kebab_case(attributes.get("class", ""))
        )
        step = ".".join(
            [tag, *sorted(set(re.sub(r"[^\W_]*\d[^\W_]*", "*", classes).split()))]
        )
        # Ignore heading ids: they are slugs of the heading text and can contain any keyword.
        element_id = (
            "" if tag in _HEADING_TAGS else _to_kebab_case(attributes.get("id", ""))
        )
        name = " ".join(sorted(classes.split())) or name or element_id
        names = f"{classes} {element_id} {attributes.get('role', '').lower()}"
        words.update(_NAME_WORD.findall(names))
        hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
        )
    boilerplate_markers = words & _BOILERPLATE_WORDS | {tag} & _BOILERPLATE_TAGS
    # Unlike a page header, an article header contains the title and is not boilerplate.
    is_boilerplate = bool(
        boilerplate_markers - {"header"} if parent.in_article else boilerplate_markers
    )
    is_content = not is_boilerplate and not words.isdisjoint(_CONTENT_WORDS)
    return Element(
        tag,
        step,
        parent,
        path=xxhash.xxh3_64_intdigest(step, parent.path) >> 1,
        variant=xxhash.xxh3_64_intdigest(name, parent.variant) >> 1,
        holder=None if name else parent.holder or parent,
        furniture=parent.furniture + (is_boilerplate and tag in _BLOCK_TAGS),
        is_content=is_content,
        in_article=parent.in_article or tag == "article",
        unread=parent.unread
        or hidden
        or tag in _IGNORED_TAGS
        or (is_boilerplate and tag not in _BLOCK_TAGS),
    )
