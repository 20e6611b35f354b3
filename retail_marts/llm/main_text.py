"""Main text of web pages by tag-path ratios.

Every piece of text sits at the end of a path of tags from the page's root. The
article's paths hold long text with punctuation; menus, notices and footers hold
short text with little. Text and punctuation per path are added up, smoothed over
the paths of the same container, and fused into one score; the container with most
of the score is the article, and all its blocks that are not noise give the text.
"""

from __future__ import annotations

import html
import os.path
import re
from collections import defaultdict

from pyspark.sql import DataFrame

from retail_marts.llm.rows import map_documents

#: Elements that start a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre search section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never part of an article.
NEVER = frozenset(
    "head title nav aside footer form menu search dialog button select textarea label iframe object svg math canvas "
    "audio video template noscript".split()
)
#: Words in a class, id or role that mark menus, notices, adverts and comments.
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright disqus footer masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo promotion related replies reply responses share sharing sidebar signup social sponsor sponsored "
    "subscribe subscription toolbar widget".split()
)
#: An open element of the first kind ends where one of the second kind starts.
ENDS = {
    "p": BLOCKS - {"html", "body"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "tbody", "tfoot"},
    "td": {"td", "th", "tr", "tbody", "tfoot"},
    "th": {"td", "th", "tr", "tbody", "tfoot"},
    "option": {"option"},
    "head": {"body"},
}
#: An end tag does not reach beyond these.
BARRIERS = frozenset("html body article main section td th table".split())

_RAW = "script|style|xmp|noembed|noframes"
_TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(?:{_RAW})\b[^>]*>.*?(?:</(?:{_RAW})\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-z][^\s/>]*)([^>]*)(?:>|\Z)|<[!?/][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.IGNORECASE)
_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_PUNCTUATION = re.compile(r"[.,;:!?。、，！？؟،]")

#: Elements that can hold a whole article.
CONTAINERS = frozenset("html body main article section div td".split())
#: Paths count as content from this share of the best path's score.
THRESHOLD = 0.3
#: How much more text counts inside an article or main element.
NAMED = 3
#: An article's container holds at least this share of the content's score.
MOST = 0.9


def _noise(tag: str, attributes: str, path: tuple) -> bool:
    if tag in NEVER or tag == "header" and not any(step[0] in ("article", "main") for step in path):
        return True
    if not attributes:
        return False
    marks = {part.lower() for found in _NAMES.findall(attributes) for part in _PARTS.findall(found)}
    if tag in ("html", "body", "main", "article"):  # these describe the page's layout, but for readers' comments
        marks &= {"comment", "reply"} if tag == "article" else set()
    return bool(marks & MARKS) or bool(_HIDDEN.search(attributes))


def text_blocks(page: str) -> list[tuple[tuple, str]]:
    """The visible blocks of text in page order, each with its path of (tag, number) steps from the root."""
    found: list[tuple[tuple, str]] = []
    stack: list[tuple[str, int, bool]] = []
    pieces: list[str] = []
    place: tuple = ()
    count = at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            found.append((place, text))
        pieces.clear()

    def read(text: str) -> None:
        nonlocal place
        if text and not (stack and stack[-1][2]):
            if not pieces or not "".join(pieces).strip():
                place = tuple(step[:2] for step in stack if step[0] in BLOCKS)
            pieces.append(text)

    for match in _TAG.finditer(page):
        read(page[at : match.start()])
        at = match.end()
        end, tag, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in BLOCKS:
            close()
        if tag == "br":
            read(" ")
        if tag in VOID:
            continue
        if end:
            for depth in range(len(stack) - 1, -1, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
                if stack[depth][0] in BARRIERS and tag not in BARRIERS:
                    break
            continue
        for depth in range(len(stack) - 1, -1, -1):
            if tag in ENDS.get(stack[depth][0], ()):
                del stack[depth:]
                break
            if stack[depth][0] in BLOCKS:
                break
        count += 1
        hidden = bool(stack and stack[-1][2]) or _noise(tag, attributes, tuple(stack))
        stack.append((tag, count, hidden))
    read(page[at:])
    close()
    return found


def scores(blocks: list[tuple[tuple, str]]) -> dict[tuple, float]:
    """One score per tag path: text and punctuation per node, smoothed over the container and fused."""
    sums: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
    for path, text in blocks:
        for key in (kind(path), path[:-1]):
            for i, value in enumerate((len(text), len(_PUNCTUATION.findall(text)), 1)):
                sums[key][i] += value
    found = {}
    for path, _ in blocks:
        (chars, marks, nodes), (all_chars, all_marks, all_nodes) = sums[kind(path)], sums[path[:-1]]
        text, punctuation = chars / nodes + all_chars / all_nodes, marks / nodes + all_marks / all_nodes
        found[kind(path)] = text * (1 + punctuation) * (NAMED if named(path) else 1)
    return found


def named(path: tuple) -> tuple:
    """The path of the outermost article or main element around a block; empty if there is none."""
    return next((path[:depth] for depth, step in enumerate(path, 1) if step[0] in ("article", "main")), ())


def kind(path: tuple) -> tuple:
    """A path without the number of its last element: alike for all paragraphs of one container."""
    return (*path[:-1], path[-1][0], None) if path else (None, None)


def container(blocks: list[tuple[tuple, str]], score: dict[tuple, float]) -> tuple:
    """The path of the innermost element that holds the content and, unless only the page's body holds both, its h1."""
    least = THRESHOLD * max(score.values(), default=0)
    held: dict[tuple, float] = defaultdict(float)
    for path, _ in blocks:
        if score[kind(path)] >= least:
            for depth in range(len(path) + 1):
                if not depth or path[depth - 1][0] in CONTAINERS:
                    held[path[:depth]] += score[kind(path)]
    root = max((path for path, share in held.items() if share >= MOST * held[()]), key=len, default=())
    titles = [path for path, _ in blocks if path and path[-1][0] == "h1"]
    shared = [os.path.commonprefix([root, path]) for path in titles]
    return max((path for path in shared if path and path[-1][0] not in ("html", "body")), key=len, default=root)


def main_text(page: bytes) -> str:
    """The article of one page: its blocks in page order, a line each."""
    blocks = text_blocks(page.decode("utf-8", "replace"))
    score = scores(blocks)
    best: dict[tuple, float] = defaultdict(float)
    for path, _ in blocks:
        best[named(path)] = max(best[named(path)], score[kind(path)])
    top = max(best.values(), default=0)
    if best[()] < top:  # the best text is in an element that the page names as an article; there may be several
        chosen = [text for path, text in blocks if named(path) and best[named(path)] >= THRESHOLD * top]
    else:
        root = container(blocks, score)
        chosen = [text for path, text in blocks if path[: len(root)] == root or path[-1][0] == "h1"]
    return "\n".join(chosen)


def _measure(page: bytes) -> tuple[str, int]:
    text = main_text(page)
    return text, len(text)


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Replace the HTML column by ``text``, the page's article, and ``n_chars``, its code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and readers' comments are left out. Character references are decoded, white
    space inside a block becomes one space, and blocks are joined by a line feed.
    A null or empty page, or one without an article, gives an empty text. Repeated
    rows and other columns stay.
    """
    return map_documents(pages, html_column, _measure, "text string, n_chars long")
