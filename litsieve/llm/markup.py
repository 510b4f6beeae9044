"""Parse HTML into a tree of block elements and locate the main article."""

import re
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Elements that contain prose, and all elements that start a new text block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p pre blockquote ul ol dl".split())
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption figure "
    "footer form header hgroup li main menu nav section summary table td th tr".split()
)
# Elements, ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form label menu nav select".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies disclaimer footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= {"td": {"td", "th"}, "th": {"td", "th"}}
_UNTRACKED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_ARTICLE_PART_TAGS = PROSE_TAGS | {"section", ""}
_MAX_DEPTH = 256
_UNIQUE_WEIGHT = 9

# Matches a comment, a declaration, an element with non-text content, or a tag and its attributes.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+>?"
    r"|<(script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)>"
    r".*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/<>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)>?""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Node:
    """A block element, or a text node if `tag` is ''. Its subtree ends before index `end`."""

    tag: str
    parent: int
    end: int = 0
    text: str = ""
    linked_chars: int = 0
    is_furniture: bool = False
    digest: int = 0
    content: list[bytes] = field(default_factory=list)


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, root first. Accepts any string."""
    builder, position = _TreeBuilder(), 0
    for match in _MARKUP.finditer(html):
        if match.start() > position:
            builder.add_text(html[position : match.start()])
        position = match.end()
        if match[3] and match[2]:
            builder.end_tag(match[3].lower())
        elif match[3]:
            builder.start_tag(match[3].lower(), match[4])
    builder.add_text(html[position:])
    return builder.finish()


class _TreeBuilder:
    """Build the block tree, implicitly closing unclosed elements as a browser would."""

    def __init__(self):
        self.nodes, self.open = [Node("body", -1)], [0]
        self.words, self.linked_chars = [], 0
        self.in_link = self.after_break = False
        # Stack of open tags within inline boilerplate. Text is skipped while it is non-empty.
        self.muted = []

    def add_text(self, raw: str) -> None:
        if not self.muted:
            text = unescape(raw)
            self.words.append(text)
            self.linked_chars += len(text.strip()) if self.in_link else 0
            self.after_break &= text.isspace()

    def start_tag(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_run()
            to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (top := self.nodes[self.open[-1]].tag) == "p"
                or top in HEADING_TAGS
                or top in to_close
            ):
                self._close()
            if len(self.open) >= _MAX_DEPTH:
                self._close()
            node = Node(
                tag, self.open[-1], is_furniture=self._is_furniture(tag, attributes)
            )
            self.open.append(len(self.nodes))
            self.nodes.append(node)
        elif tag == "hr" or (tag == "br" and self.after_break):
            self._end_run()
        elif tag == "br":
            self.words.append(" ")
            self.after_break = True
        elif tag not in _UNTRACKED_TAGS and not attributes.endswith(('"/', "'/", " /")):
            self.in_link |= tag == "a" and "href" in attributes.lower()
            if self.muted or self._is_furniture(tag, attributes):
                self.muted.append(tag)

    def end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_run()
            for depth in range(len(self.open) - 1, 0, -1):
                if self.nodes[self.open[depth]].tag == tag:
                    while len(self.open) > depth:
                        self._close()
                    break
        else:
            self.in_link &= tag != "a"
            if tag in self.muted:
                while self.muted.pop() != tag:
                    pass

    def finish(self) -> list[Node]:
        self._end_run()
        while self.open:
            self._close()
        return self.nodes

    def _is_furniture(self, tag: str, attributes: str) -> bool:
        """Return whether the tag or attributes indicate boilerplate. Article headers are exempt."""
        is_header = tag == "header"
        is_boilerplate = tag in BOILERPLATE_TAGS
        if attributes:
            attrs = {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE.findall(attributes)
            }
            is_boilerplate |= (
                "hidden" in attrs or attrs.get("role", "").lower() in BOILERPLATE_ROLES
            )
            is_boilerplate |= bool(_INVISIBLE.search(attrs.get("style", "")))
            # Ignore heading ids, which are usually generated from the heading text.
            names = f"{attrs.get('class', '')} {'' if tag in HEADING_TAGS else attrs.get('id', '')}"
            words = {word.lower() for word in _NAME_PART.findall(names)}
            is_boilerplate |= not BOILERPLATE_WORDS.isdisjoint(words)
            is_header |= "header" in words and words.isdisjoint(
                {"article", "entry", "post"}
            )
        ancestor_tags = (self.nodes[index].tag for index in self.open)
        return is_boilerplate or (
            is_header and {"article", "main"}.isdisjoint(ancestor_tags)
        )

    def _end_run(self) -> None:
        if text := " ".join("".join(self.words).split()):
            self.nodes.append(
                Node("", self.open[-1], len(self.nodes) + 1, text, self.linked_chars)
            )
            self._seal(self.nodes[-1], text.encode())
        self.words, self.linked_chars, self.muted, self.after_break = [], 0, [], False

    def _close(self) -> None:
        node = self.nodes[self.open.pop()]
        node.end, self.in_link = len(self.nodes), False
        if node.content:
            self._seal(node, b"<%b>%b" % (node.tag.encode(), b"".join(node.content)))

    def _seal(self, node: Node, content: bytes) -> None:
        """Hash a completed subtree from its tag and child digests. Empty subtrees keep digest 0."""
        digest = xxhash.xxh3_64_digest(content)
        node.digest = int.from_bytes(digest, signed=True)
        if node.parent >= 0:
            self.nodes[node.parent].content.append(digest)


def article_blocks(
    nodes: list[Node], recurring: set[int], site_wide: set[int]
) -> list[str]:
    """Return the article's text blocks, given the digests of the host's template subtrees.

    Site-wide subtrees are always removed. Other recurring subtrees are removed unless they are
    part of the article's prose, since different articles can quote the same lines. They get a low
    weight when locating the article, so it is still found even if all of it recurs on other pages.
    """
    unique_chars = _count_content_chars(nodes, _subtree_mask(nodes, recurring))
    removed = _subtree_mask(nodes, site_wide, _detect_boilerplate(nodes, unique_chars))
    unique_chars = _count_content_chars(nodes, _subtree_mask(nodes, recurring, removed))
    scores = [
        _UNIQUE_WEIGHT * a + b
        for a, b in zip(unique_chars, _count_content_chars(nodes, removed))
    ]
    root = _find_article_root(nodes, scores)
    descendants = range(root + 1, nodes[root].end)
    content_keys = {
        (nodes[i].parent, nodes[i].tag) for i in descendants if unique_chars[i]
    }
    for i in descendants:
        node = nodes[i]
        is_non_prose = (
            node.tag not in PROSE_TAGS and (node.parent, node.tag) not in content_keys
        )
        is_template = (
            is_non_prose
            and node.digest in recurring
            and scores[i] < 2 * unique_chars[node.parent]
        )
        removed[i] = removed[i] or removed[node.parent] or is_template
    return [nodes[i].text for i in descendants if nodes[i].text and not removed[i]]


def content_digest(nodes: list[Node]) -> int:
    """Hash a page's non-boilerplate text, so that duplicate pages get the same digest."""
    removed = _subtree_mask(
        nodes,
        set(),
        _detect_boilerplate(nodes, _count_content_chars(nodes, [False] * len(nodes))),
    )
    text = "\n".join(
        node.text for node, skip in zip(nodes, removed) if node.text and not skip
    )
    return xxhash.xxh3_64_intdigest(text.encode()) >> 1


def _subtree_mask(
    nodes: list[Node], digests: set[int], flagged: list[bool] | None = None
) -> list[bool]:
    """Return a mask of the nodes in any subtree that is flagged or matches one of `digests`."""
    mask = list(flagged or [False] * len(nodes))
    for index, node in enumerate(nodes[1:], start=1):
        mask[index] = mask[index] or mask[node.parent] or node.digest in digests
    return mask


def _subtree_sums(nodes: list[Node], values: list[int]) -> list[int]:
    for index in range(len(nodes) - 1, 0, -1):
        values[nodes[index].parent] += values[index]
    return values


def _count_content_chars(nodes: list[Node], removed: list[bool]) -> list[int]:
    """Count the characters in each subtree, excluding removed nodes and link text."""
    counts = [
        0 if skip else max(0, len(n.text) - n.linked_chars)
        for n, skip in zip(nodes, removed)
    ]
    return _subtree_sums(nodes, counts)


def _detect_boilerplate(nodes: list[Node], content_chars: list[int]) -> list[bool]:
    """Flag nodes as boilerplate based on their markup or link density.

    This catches boilerplate that varies between pages, and handles hosts with too few pages to
    compare. A wrapper with the title and most of the page's content is kept regardless of markup.
    """
    total_chars = _subtree_sums(nodes, [len(node.text) for node in nodes])
    linked_chars = _subtree_sums(nodes, [node.linked_chars for node in nodes])
    n_titles = _subtree_sums(nodes, [int(node.tag in ("h1", "main")) for node in nodes])
    flags = [False] * len(nodes)
    in_prose = [False] * len(nodes)
    for i, node in enumerate(nodes[1:], start=1):
        may_be_menu = (
            node.tag in ("div", "section", "ul", "ol", "td")
            and not in_prose[node.parent]
        )
        in_prose[i] = in_prose[node.parent] or node.tag in PROSE_TAGS
        is_menu = (
            may_be_menu and not n_titles[i] and linked_chars[i] > 0.6 * total_chars[i]
        )
        is_wrapper = n_titles[i] > 0 and 2 * content_chars[i] > content_chars[0]
        flags[i] = (node.is_furniture or is_menu) and not is_wrapper
    return flags


def _find_article_root(nodes: list[Node], scores: list[int]) -> int:
    """Find the innermost element with the title and much of the content, or else most of it."""
    n_titles = _subtree_sums(
        nodes, [int(n.tag == "h1" and score > 0) for n, score in zip(nodes, scores)]
    )
    n_texts, root = _subtree_sums(nodes, [int(bool(node.text)) for node in nodes]), 0
    for tag in ("main", "article"):
        candidates = [
            i for i in range(root, nodes[root].end) if nodes[i].tag == tag and scores[i]
        ]
        best = max(candidates, key=lambda i: (n_titles[i] > 0, scores[i]), default=root)
        if n_titles[best] == n_titles[root] and (
            n_titles[best] or 2 * scores[best] > scores[root]
        ):
            root = best
    while nodes[root].tag != "article":
        children, index = [], root + 1
        while index < nodes[root].end:
            children += [index] * (scores[index] > 0)
            index = nodes[index].end
        best = max(children, key=lambda i: (n_titles[i] > 0, scores[i]), default=root)
        prose_score = sum(
            scores[i] for i in children if nodes[i].tag in _ARTICLE_PART_TAGS
        )
        if n_titles[root]:
            has_article = (
                n_titles[best] == n_titles[root]
                and scores[best] >= scores[root] / 4 + 4 * prose_score
            )
        else:
            has_article = not prose_score and scores[best] >= 0.6 * scores[root]
        if best == root or n_texts[best] < 2 or not has_article:
            break
        root = best
    return root
