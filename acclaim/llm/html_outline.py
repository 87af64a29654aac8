"""Lenient, browser-style parsing of an HTML page into style tree branches and text blocks."""

import json
import re
from collections import Counter
from dataclasses import dataclass, field
from enum import IntEnum
from functools import lru_cache
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Container elements. Each one creates a branch in the style tree.
CONTAINER_TAGS = frozenset(
    "div section article main header footer nav aside form center dialog menu".split()
)
# Elements that create a branch when used for page layout, but count as body text inside an article.
STRUCTURE_TAGS = frozenset("ul ol dl table td figure details fieldset".split())
# Other elements that start a new text block.
TEXT_BLOCK_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr th caption pre blockquote figcaption address summary".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that are always treated as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "nav aside footer dialog menu button select svg template canvas audio video".split()
)
# Words in a class, id or role that suggest boilerplate.
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination masthead banner footer contentinfo sidebar
    complementary widget related share social newsletter subscribe ad ads advert adverts advertisement sponsor
    sponsored promo cookie cookies consent notice popup modal comment comments response responses reply
    replies""".split()
)
# Words that only describe an element's position or layout.
LAYOUT_WORDS = frozenset(
    """site page main primary secondary top bottom left right inline inner outer bar box block area section container
    wrap wrapper panel list item items links posts articles stories buttons icons slot unit form title post""".split()
)
# Names like "has-sidebar" or "tag-cookies" describe an element's surroundings or topic, not its role.
MODIFIER_PREFIXES = ("has-", "with-", "no-", "tag-", "category-")
# Maps a start tag to the open elements it implicitly closes.
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Elements whose tag does not indicate their role.
GENERIC_TAGS = STRUCTURE_TAGS | {"div", "section", "center"}

_BLOCK_TAGS = CONTAINER_TAGS | STRUCTURE_TAGS | TEXT_BLOCK_TAGS
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    rf"|(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")


class BoilerplateHint(IntEnum):
    """How strongly an element's markup indicates boilerplate."""

    NONE = 0
    SUSPECT = 1
    DECLARED = 2
    CERTAIN = 3


class Branch(NamedTuple):
    """Elements that share a label path from the root. `elements` is their count and `parent` is a branch index."""

    parent: int
    label: str
    hint: int
    elements: int
    link_chars: int

    @property
    def tag(self) -> str:
        """The HTML tag shared by the branch's elements."""
        return self.label.partition(".")[0]


class TextBlock(NamedTuple):
    """A block of text with the index of its innermost `branch` and its `heading` level (0 if not a heading)."""

    branch: int
    heading: int
    text: str


class Outline(NamedTuple):
    """A page's branches (parents before children) and text blocks (in page order), excluding definite boilerplate."""

    branches: list[Branch]
    blocks: list[TextBlock]

    def dump(self) -> str:
        """Serialize the outline to JSON."""
        return json.dumps(self, ensure_ascii=False, separators=(",", ":"))

    @classmethod
    def load(cls, serialized: str) -> "Outline":
        """Deserialize an outline from the JSON produced by `dump`."""
        branches, blocks = json.loads(serialized)
        return cls(
            [Branch(*branch) for branch in branches],
            [TextBlock(*block) for block in blocks],
        )


class Page(NamedTuple):
    """An `outline` with per-branch hashes of the host and label path (`nodes`) and of the child labels (`styles`)."""

    outline: Outline
    nodes: list[int]
    styles: list[int]


@dataclass(eq=False, slots=True)
class _OpenBranch:
    """Mutable branch state used during parsing. `place` is the branch index, or None for definite boilerplate."""

    node: int
    place: int | None
    parent: int = -1
    label: str = ""
    hint: BoilerplateHint = BoilerplateHint.NONE
    in_article: bool = False
    elements: int = 0
    link_chars: int = 0
    layout: list[str] = field(default_factory=list)
    children: dict[str, "_OpenBranch"] = field(default_factory=dict)
    unnamed_children: int = 0


class _Element(NamedTuple):
    label: str
    named: bool
    hint: BoilerplateHint


def hash64(content: bytes, seed: int = 0) -> int:
    """Return a hash that fits in a signed 64-bit column."""
    return xxh3_64_intdigest(content, seed) >> 1


def parse_page(html: str, host: str, names: bool = True) -> Page:
    """Parse an HTML page. If `names` is False, classes, ids and roles still distinguish branches but give no hints."""
    reader = _Reader(host, names).read(_MARKUP.split(html))
    branches = [
        Branch(b.parent, b.label, b.hint, b.elements, b.link_chars)
        for b in reader.branches
    ]
    styles = [hash64(" ".join(b.layout).encode()) for b in reader.branches]
    return Page(
        Outline(branches, reader.blocks), [b.node for b in reader.branches], styles
    )


class _Reader:
    def __init__(self, host: str, names: bool):
        self.branch = _OpenBranch(hash64(host.encode()), 0, elements=1)
        self.branches, self.names = [self.branch], names
        self.stack, self.open_tags = [], Counter()
        self.blocks = []
        self.pending = []
        self.in_link = False
        self.heading = 0

    def read(self, parts: list[str]) -> "_Reader":
        self.text(parts[0])
        for tag, attributes, text in zip(parts[2::4], parts[3::4], parts[4::4]):
            if tag:
                tag = tag.lower()
                if tag[0] == "/":
                    self.end(tag[1:])
                else:
                    self.start(tag, attributes)
            if text:
                self.text(text)
        self.end_block()
        return self

    def text(self, text: str) -> None:
        self.pending.append(unescape(text))
        if self.in_link:
            self.branch.link_chars += len(self.pending[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self.in_link = "href" in attributes.lower()
        elif tag == "hr":
            self.end_block()
        elif tag == "br":
            self.pending.append(" ")
        elif tag in _BLOCK_TAGS:
            self._start_block(tag, self._describe(tag, attributes))
        elif (
            tag not in VOID_TAGS
            and tag not in ("html", "body")
            and not attributes.endswith("/")
        ):
            if self._describe(tag, attributes).hint >= BoilerplateHint.DECLARED:
                self._push(tag, _OpenBranch(0, None), interrupted=self.pending)
                self.pending = []
            elif tag == "code" or self.open_tags[tag]:
                self._push(tag, self.branch)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif self.open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag == "p":
            self.end_block()

    def end_block(self) -> None:
        if self.pending:
            if self.branch.place is not None and (
                text := " ".join("".join(self.pending).split())
            ):
                self.blocks.append(TextBlock(self.branch.place, self.heading, text))
            self.pending = []

    def _start_block(self, tag: str, element: _Element) -> None:
        while self.stack and (
            self.stack[-1][0] == "p"
            or self.stack[-1][0] in IMPLIED_END_TAGS.get(tag, ())
        ):
            self._pop()
        self.end_block()
        branch = self.branch
        if not branch.layout or branch.layout[-1] != element.label:
            branch.layout.append(element.label)
        is_layout = not branch.in_article and (element.named or tag in STRUCTURE_TAGS)
        self._push(
            tag,
            (
                self._child(tag, element)
                if is_layout or element.hint or tag in CONTAINER_TAGS
                else branch
            ),
        )

    def _describe(self, tag: str, attributes: str) -> _Element:
        """Classify an element, ignoring name hints in code blocks, where names like "comment" describe the code."""
        return _describe(
            tag,
            attributes,
            self.names and not (self.open_tags["pre"] or self.open_tags["code"]),
        )

    def _child(self, tag: str, element: _Element) -> _OpenBranch:
        """Get or create a child branch. Siblings with the same label share one; unnamed ones are keyed by position."""
        parent, path = self.branch, element.label
        is_boilerplate = element.hint == BoilerplateHint.CERTAIN or parent.place is None
        if is_boilerplate and tag != "main":
            return _OpenBranch(0, None)
        if not element.named and not parent.in_article and tag in GENERIC_TAGS:
            parent.unnamed_children += 1
            path += f"[{parent.unnamed_children}]"
        if path not in parent.children:
            node = hash64(path.encode(), parent.node)
            in_article = parent.in_article or tag in ("article", "main")
            hint = BoilerplateHint.NONE if tag == "main" else element.hint
            if tag == "header" and not in_article:
                hint = max(
                    hint,
                    (
                        BoilerplateHint.SUSPECT
                        if parent.place
                        else BoilerplateHint.DECLARED
                    ),
                )
            indices = len(self.branches), parent.place or 0
            parent.children[path] = _OpenBranch(
                node, *indices, element.label, hint, in_article
            )
            self.branches.append(parent.children[path])
        parent.children[path].elements += 1
        return parent.children[path]

    def _push(
        self, tag: str, branch: _OpenBranch, interrupted: list[str] | None = None
    ) -> None:
        """Open an element. `interrupted` holds the text before inline boilerplate, which resumes once it closes."""
        self.stack.append((tag, self.branch, self.heading, interrupted))
        self.open_tags[tag] += 1
        self.branch, self.heading = branch, _HEADING_LEVELS.get(tag, self.heading)

    def _pop(self) -> str:
        tag, outer_branch, heading, interrupted = self.stack.pop()
        if interrupted is not None:
            self.pending = interrupted
        elif tag in _BLOCK_TAGS:
            self.end_block()
            self.in_link = False
        self.open_tags[tag] -= 1
        self.branch, self.heading = outer_branch, heading
        return tag


@lru_cache(maxsize=4096)
def _describe(tag: str, attributes: str, by_names: bool) -> _Element:
    """Derive an element's label and boilerplate hint from its tag and attributes.

    The label is the tag plus the words in its class, role and id. Digits are dropped because they vary between pages.
    Heading ids are ignored because they are usually generated from the heading text.
    """
    attrs = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes.lower())
    }
    raw_names = " ".join(
        attrs.get(name, "")
        for name in ("class", "role", *["id"] * (tag not in _HEADING_LEVELS))
    ).split()
    names = [
        re.findall("[a-z]+", name)
        for name in raw_names
        if not name.startswith(MODIFIER_PREFIXES)
    ]
    boilerplate_names = [
        set(words)
        for words in names
        if by_names and not BOILERPLATE_WORDS.isdisjoint(words)
    ]
    if (
        tag in BOILERPLATE_TAGS
        or "hidden" in attrs
        or "display:none" in attrs.get("style", "").replace(" ", "")
    ):
        hint = BoilerplateHint.CERTAIN
    elif tag == "form" or any(
        words <= BOILERPLATE_WORDS | LAYOUT_WORDS for words in boilerplate_names
    ):
        hint = BoilerplateHint.DECLARED
    else:
        hint = BoilerplateHint.SUSPECT if boilerplate_names else BoilerplateHint.NONE
    return _Element(
        ".".join([tag, *(word for words in names for word in words)]), any(names), hint
    )
