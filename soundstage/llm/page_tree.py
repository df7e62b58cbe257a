"""Web pages as lines of text and outlines of the elements that hold them, and the matching of outlines."""

import re
from hashlib import blake2b
from html import unescape

TOKENS = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))|(/?)([a-z][a-z0-9:-]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|(/?)([a-z][a-z0-9:-]*)([^>]*)>|[!?/][^>]*>)",
    re.S | re.I,
)
ATTRIBUTES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
WORDS = re.compile(r"[a-z]+")
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that hold blocks; an outline consists of these.
HOLDERS = frozenset(
    "article blockquote center details div dl fieldset figure form header hgroup main ol section table ul".split()
)
ARTICLES = frozenset(("article", "main"))
# Elements whose content is markup-free; without an end tag a script or style runs to the end of the page.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
UNSEEN = frozenset("button canvas datalist head math noscript object select svg template".split())
ASIDES = frozenset("aside dialog footer menu nav".split())
LEFT_OUT = (UNSEEN | ASIDES) - {"head"}
# Elements that an article or main element ends if their own end tag is missing.
LEFT_OPEN = frozenset("button footer nav noscript object select".split())
IN_HEAD = frozenset("base bgsound basefont link meta noscript script style template title".split())
TABLE = frozenset("caption table tbody td tfoot th thead tr".split())
# What an opening tag ends if it is still open, and the elements within which that is sought.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"),
        "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
ENDS = {tag: (frozenset(ended.split()), frozenset(within.split())) for tag, (ended, within) in ENDS.items()}
PARAGRAPH = frozenset("p"), frozenset("button caption object table td th".split())

# A class, id or role names a part that is not the article if it consists of these words ...
ASIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent gdpr notice "
    "popup modal newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments "
    "disqus share sharing social related masthead".split()
)
# ... and of these, which say nothing by themselves.
PLAIN_WORDS = frozenset(
    "area article articles bar block bottom box button buttons container entry form global group holder icons inner item "
    "items left link links list main media module outer page panel post posts primary reader right secondary section side "
    "site slot sticky stories top unit user widget widgets wrap wrapper".split()
)
HEADER_NAMES = frozenset("header site-header page-header siteheader".split())
NAMED, HEADER, FORM = 1, 2, 3
LEVELS = 64


def names_aside(name: str) -> bool:
    words = WORDS.findall(name)
    return not ASIDE_WORDS.isdisjoint(words) and all(w in ASIDE_WORDS or w in PLAIN_WORDS for w in words)


def text_key(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


class Node:
    """An element of an outline; in a wrapper, ``pages`` counts the pages that have it."""

    __slots__ = ("label", "above", "level", "kids", "number", "pages")

    def __init__(self, label, above=None, pages=0):
        self.label, self.above, self.pages = label, above, pages
        self.level = above.level + 1 if above else 0
        self.kids, self.number = [], 0

    def part(self, label):
        """The part with this label. Neighbours, and elements nested in their like, count as one part."""
        for node in (self, self.above, *self.kids[-2:]):
            if node and node.above and node.label == label:
                return node
        if self.level == LEVELS:
            return self
        self.kids.append(Node(label, self))
        return self.kids[-1]


class Open:
    """An element whose end has not been read yet."""

    __slots__ = ("tag", "node", "span", "unseen", "silent", "kept", "part")

    def __init__(self, tag, above=None):
        self.tag, self.part = tag, None
        self.node, self.span, self.unseen, self.silent, self.kept = (
            (above.node, above.span, above.unseen, above.silent, above.kept) if above else (Node(""), [0, 0], False, False, False)
        )


class Page:
    """Lines of a page in page order, and the elements around them.

    ``lines``: text of each block, white space joined. ``nodes``: the outline's
    node that holds each line, None inside articles and asides. ``spans``: first
    line of the element around each line and the line after its last. ``parts``:
    [first line, line after the last, kind of aside or 0, is article], outer ones
    first. Missing tags are mended about as browsers do.
    """

    def __init__(self, html: str):
        self.lines, self.nodes, self.spans, self.parts = [], [], [], []
        self.path, self.count, self.text = [Open("html")], {}, []
        self.root = self.path[0].node
        self.html, self.last_end = html, {}
        at = 0
        while token := TOKENS.search(html, at):
            self.add_text(html[at:token.start()])
            at = token.end()
            tag = (token[2] or token[5] or "").lower()
            if not tag:
                continue
            if token[1] or token[4]:
                self.end(tag)
                continue
            attributes = token[3] or token[6] or ""
            if tag in RAW:
                if self.ends_after(tag, at):
                    at = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(html, at).end()
                elif tag in ("script", "style"):
                    at = len(html)
            # A part that is left out and never ends would take the rest of the page with it.
            elif tag not in LEFT_OUT or self.ends_after(tag, at) or attributes.endswith("/"):
                self.start(tag, attributes)
        self.add_text(html[at:])
        self.close(0)

    def ends_after(self, tag, at):
        """Whether the page has an end tag of this kind from here on."""
        if tag not in self.last_end:
            self.last_end[tag] = max((m.start() for m in re.finditer(rf"</{tag}\b", self.html, re.I)), default=-1)
        return self.last_end[tag] >= at

    def add_text(self, text):
        if not text:
            return
        if self.count.get("head") and self.path[-1].tag == "head" and text.strip():
            self.end("head")
        top = self.path[-1]
        if not top.unseen and not top.silent:
            self.text.append(text)

    def end_line(self):
        if not self.text:
            return
        text = " ".join(unescape("".join(self.text)).split())
        self.text.clear()
        if text:
            top = self.path[-1]
            self.lines.append(text)
            self.nodes.append(None if top.kept else top.node)
            self.spans.append(top.span)

    def close(self, depth):
        """End all open elements from ``depth`` on."""
        while len(self.path) > depth:
            top = self.path[-1]
            if top.tag not in INLINE:
                self.end_line()
            self.path.pop()
            self.count[top.tag] = self.count.get(top.tag, 0) - 1
            if not self.path or top.span is not self.path[-1].span:
                top.span[1] = len(self.lines)
            if top.part:
                top.part[1] = len(self.lines)

    def end(self, tag):
        if tag in HEADINGS:
            tags = HEADINGS
        else:
            tags = (tag,)
        if not any(self.count.get(t, 0) > 0 for t in tags):
            if tag == "br":
                self.text.append(" ")
            return
        for depth in range(len(self.path) - 1, 0, -1):
            above = self.path[depth].tag
            if above in tags:
                self.close(depth)
                return
            if above not in INLINE if tag in INLINE else above in ("table",) if tag in TABLE else above in ("td", "th", "caption"):
                return

    def end_open(self, ended, within):
        if any(self.count.get(t, 0) > 0 for t in ended):
            for depth in range(len(self.path) - 1, 0, -1):
                if self.path[depth].tag in ended:
                    self.close(depth)
                    return
                if self.path[depth].tag in within:
                    return

    def start(self, tag, attributes):
        if self.count.get("head") and tag not in IN_HEAD:
            self.end("head")
        if tag in ("html", "body"):
            return
        block = tag not in INLINE
        drawing = self.count.get("svg", 0) > 0 or self.count.get("math", 0) > 0
        if drawing and not self.count.get("foreignobject") and (tag in HOLDERS or tag in HEADINGS or tag in ASIDES or tag in ("p", "li")):
            self.end("svg")
            self.end("math")
            drawing = False
        if tag in ARTICLES:
            while any(self.count.get(t, 0) > 0 for t in LEFT_OPEN):
                self.close(next(d for d, e in enumerate(self.path) if e.tag in LEFT_OPEN))
        if block and not drawing:
            self.end_open(*ENDS.get(tag, PARAGRAPH))
            if tag not in UNSEEN:
                self.end_line()
        if tag in VOID or attributes.endswith("/") and (drawing or tag in ("svg", "math")):
            if tag == "br":
                self.add_text(" ")
            return
        above = self.path[-1]
        element = Open(tag, above)
        element.unseen = above.unseen or tag in UNSEEN or tag in ASIDES
        if not element.unseen:
            self.place(element, above, tag, attributes, block)
        self.path.append(element)
        self.count[tag] = self.count.get(tag, 0) + 1

    def place(self, element, above, tag, attributes, block):
        """Give an element its node, span and part."""
        kind, classes = FORM if tag == "form" else HEADER if tag == "header" and not above.kept else 0, ()
        if "=" in attributes:
            for found in ATTRIBUTES.findall(attributes):
                names = "".join(found[1:]).lower().split()
                if found[0].lower() == "class":
                    classes = names
                if tag == "main" or tag in HEADINGS and found[0].lower() == "id":
                    continue
                if any(map(names_aside, names)):
                    kind = kind or NAMED
                elif tag in HOLDERS and not above.kept and not HEADER_NAMES.isdisjoint(names):
                    kind = kind or HEADER
        if not block:
            element.silent = above.silent or kind > 0
            return
        if above.silent:
            element.silent, kind = False, kind or NAMED
        article = tag in ARTICLES
        if kind or article:
            element.part = [len(self.lines), len(self.lines), kind, int(article)]
            self.parts.append(element.part)
        if tag in HOLDERS:
            element.span = [len(self.lines), 0]
            if not above.kept:
                element.node = above.node.part(".".join([tag, *(c for c in classes if not re.search(r"\d", c))]))
        element.kept = above.kept or article or kind in (NAMED, HEADER)

    def outline(self) -> str:
        return write_outline(self.root)


def write_outline(root: Node) -> str:
    """An outline as text: level, pages and label of each node in page order; numbers the nodes on the way."""
    found, ahead = [], [root]
    while ahead:
        node = ahead.pop()
        node.number = len(found)
        found.append(f"{node.level}:{node.pages}:{node.label}")
        ahead.extend(reversed(node.kids))
    return " ".join(found)


def read_outline(text: str, pages: int = 0) -> Node:
    """The tree of an outline; every node counts for ``pages`` pages if given."""
    path = []
    for number, entry in enumerate(text.split(" ")):
        level, seen, label = entry.split(":", 2)
        del path[int(level):]
        node = Node(label, path[-1] if path else None, pages or int(seen))
        node.number = number
        if path:
            path[-1].kids.append(node)
        path.append(node)
    return path[0]


def match_trees(first: Node, second: Node):
    """Simple tree matching: the largest matching of two trees' parts that keeps labels, order and nesting.

    Returns its size and a chain (chain before, node, its match, chain of their parts), or None for no match.
    """
    row = [(0, None)] * (len(second.kids) + 1)
    for a in first.kids:
        last, row = row, [(0, None)]
        for j, b in enumerate(second.kids):
            best = max(last[j + 1], row[j], key=_size)
            if a.label == b.label:
                size, below = match_trees(a, b)
                size += last[j][0] + 1
                if size > best[0]:
                    best = size, (last[j][1], a, b, below)
            row.append(best)
    return row[-1]


def _size(matching):
    return matching[0]


def matched(chain) -> list:
    """The (node, match, chain of their parts) of one level, in page order."""
    pairs = []
    while chain:
        pairs.append(chain[1:])
        chain = chain[0]
    return pairs[::-1]


def merge_trees(wrapper: Node, other: Node, chain=None, top: bool = True) -> None:
    """Add a tree to a wrapper: matched nodes count together, the others are put between them."""
    if top:
        chain = match_trees(wrapper, other)[1]
    wrapper.pages += other.pages
    kids, i, j = [], 0, 0
    for a, b, below in matched(chain):
        upto_a, upto_b = wrapper.kids.index(a, i), other.kids.index(b, j)
        kids += wrapper.kids[i:upto_a] + other.kids[j:upto_b] + [a]
        merge_trees(a, b, below, top=False)
        i, j = upto_a + 1, upto_b + 1
    wrapper.kids = kids + wrapper.kids[i:] + other.kids[j:]


def prune(wrapper: Node, pages: float) -> None:
    """Leave out nodes that fewer pages have."""
    ahead = [wrapper]
    while ahead:
        node = ahead.pop()
        node.kids = [k for k in node.kids if k.pages >= pages]
        ahead.extend(node.kids)


def slots_of(wrapper: Node, outline: Node) -> list[int | None]:
    """For each node of an outline the number of the wrapper's node that it matches."""
    slots, ahead = {0: 0}, [match_trees(wrapper, outline)[1]]
    while ahead:
        for a, b, below in matched(ahead.pop()):
            slots[b.number] = a.number
            ahead.append(below)
    total, nodes = 0, [outline]
    while nodes:
        total += 1
        nodes.extend(nodes.pop().kids)
    return [slots.get(i) for i in range(total)]
