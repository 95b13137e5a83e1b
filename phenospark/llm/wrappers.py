"""Wrappers of web sites: union-free regular expressions over their pages' tags.

A page is read as nested elements.  Neighbours with equal tags, or equal short
series of tags, become one repeated group.  Two expressions are aligned element by element: what only
one of them has becomes optional, and texts that differ become slots.
Alignment never loses an element, so the wrapper of a site has a place for
every text of every page that it was made from.  Series too long to align become one repeated
group for each kind of element, so unlike pages neither take long nor make the wrapper large.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|textarea|title|noscript|template|iframe|svg)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>",
    re.S | re.I,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
VOID = set("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = set(
    "address article aside blockquote body dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4"
    " h5 h6 header hr li main menu nav ol p pre section summary table tr ul".split()
)
# Elements that end an open one of the given kinds without its end tag.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "body"}
TEXT = "#"
# Elements opened deeper than this count as part of the one around them, as browsers do it.
DEEPEST = 200

# Pairs of elements compared to align two series.
MOST_PAIRS = 250_000

# Elements, and words of class, id and role, that mark what is not the article.
NOISE_TAGS = set("nav footer aside form button select menu dialog head".split())
NOISE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent"
    " contentinfo cookie cookies disqus footer menu modal nav navbar navigation newsletter notice notices pagination popup"
    " promo promotion related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE_WORDS = set("article content entry main post story".split())

# Ranks of slots.  Articles and main elements inside marks of noise rank below REST, the lower the more marks.
ARTICLE, MARKED_ARTICLE, MAIN, NAMED, REST = 4, 3, 2, 1, 0


def label_of(tag: str, attributes: str) -> str:
    """The tag with the words of its class, id and role, which name its part of the page."""
    words = {w for _, v in ATTRIBUTE.findall(attributes) for w in re.findall("[a-z]+", v.lower())} if attributes else ()
    return ".".join([tag, *sorted(words)])


def read_page(page: str) -> Iterator[tuple[str, tuple[str, ...], str]]:
    """Events of a page in order: ("text", path, decoded text), ("space", ...) and ("block", ...) where a block begins or ends."""
    path: tuple[str, ...] = ()
    tags: list[str] = []
    # Open elements below the deepest level, by tag.
    below: Counter[str] = Counter()
    at = 0
    for m in TOKEN.finditer(page):
        if m.start() > at:
            yield "text", path, html.unescape(page[at : m.start()])
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if tag in BLOCKS:
            yield "block", path, ""
        elif tag in ("br", "td", "th"):
            yield "space", path, " "
        if m[2]:
            if below[tag]:
                below[tag] -= 1
            elif tag in tags:
                depth = len(tags) - 1 - tags[::-1].index(tag)
                path, tags = path[:depth], tags[:depth]
                below.clear()
        else:
            closes = ENDS.get(tag, ())
            if tag in BLOCKS and tag != "li":
                closes = {"p", *closes}
            for depth in range(len(tags) - 1, -1, -1):
                if tags[depth] in closes:
                    path, tags = path[:depth], tags[:depth]
                    below.clear()
                    break
                if tags[depth] in SCOPES or tags[depth] in BLOCKS - {"p"} and "p" in closes and len(closes) == 1:
                    break
            if tag in VOID or m[4].endswith("/"):
                continue
            if len(tags) == DEEPEST:
                below[tag] += 1
            else:
                path, tags = (*path, label_of(tag, m[4])), [*tags, tag]
    if at < len(page):
        yield "text", path, html.unescape(page[at:])


@dataclass
class Part:
    """One part of an expression.

    ``text`` is the digest of a slot's only text so far and ``page`` that of the only page it was seen on,
    or None once there are several.
    """

    label: str
    parts: list[Part] = field(default_factory=list)
    optional: bool = False
    repeated: bool = False
    text: str | None = ""
    page: str | None = ""

    def to_list(self) -> list:
        return [self.label, [p.to_list() for p in self.parts], self.optional, self.repeated, self.text, self.page]

    @classmethod
    def from_list(cls, x: list) -> Part:
        return cls(x[0], [cls.from_list(p) for p in x[1]], *x[2:])


def align(a: Part, b: Part) -> Part:
    """One expression for both, which have the same label."""
    text = a.text if a.text == b.text else None
    page = a.page if a.page == b.page else None
    return Part(a.label, align_series(a.parts, b.parts), a.optional or b.optional, a.repeated or b.repeated, text, page)


def align_series(a: list[Part], b: list[Part]) -> list[Part]:
    """Align two series on their longest common series of labels; the rest becomes optional."""
    if [p.label for p in a] == [p.label for p in b]:
        return [align(x, y) for x, y in zip(a, b)]
    if len(a) * len(b) > MOST_PAIRS:
        return one_of_each(a + b)
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(len(a) - 1, -1, -1):
        for j in range(len(b) - 1, -1, -1):
            same = a[i].label == b[j].label
            best[i][j] = 1 + best[i + 1][j + 1] if same else max(best[i + 1][j], best[i][j + 1])
    out, i, j = [], 0, 0
    while i < len(a) or j < len(b):
        if i < len(a) and j < len(b) and a[i].label == b[j].label:
            out.append(align(a[i], b[j]))
            i, j = i + 1, j + 1
        elif j == len(b) or i < len(a) and best[i + 1][j] >= best[i][j + 1]:
            out.append(Part(a[i].label, a[i].parts, True, a[i].repeated, a[i].text, a[i].page))
            i += 1
        else:
            out.append(Part(b[j].label, b[j].parts, True, b[j].repeated, b[j].text, b[j].page))
            j += 1
    return fold(out)


def one_of_each(parts: list[Part]) -> list[Part]:
    """One optional, repeated part for each label."""
    found: dict[str, Part] = {}
    for p in parts:
        found[p.label] = align(found[p.label], p) if p.label in found else p
    return [replace(p, optional=True, repeated=True) for p in found.values()]


def fold(parts: list[Part], longest: int = 3) -> list[Part]:
    """Make series of up to ``longest`` labels that follow themselves one repeated series."""
    out: list[Part] = []
    for part in parts:
        out.append(part)
        for n in range(1, longest + 1):
            if len(out) >= 2 * n and [p.label for p in out[-n:]] == [p.label for p in out[-2 * n : -n]]:
                both = [align(x, y) for x, y in zip(out[-2 * n : -n], out[-n:])]
                for p in both:
                    p.repeated = True
                out[-2 * n :] = both
                break
    return out


def digest(text: str) -> str:
    return hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).hexdigest()


def texts_of(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The texts of a page with their paths, white space made single."""
    return [(path, " ".join(text.split())) for kind, path, text in read_page(page) if kind == "text" and text.strip()]


def name_of(texts: list[tuple[tuple[str, ...], str]]) -> str:
    """The digest that names a page by its texts; pages with equal texts count as one page."""
    return digest("\n".join(text for _, text in texts))


def expression(page: str) -> Part:
    """The expression of one page."""
    return expression_of(texts_of(page))


def expression_of(texts: list[tuple[tuple[str, ...], str]]) -> Part:
    root = Part("")
    open_parts = [root]
    name = name_of(texts)
    for path, text in texts:
        same = 0
        while same < len(path) and same + 1 < len(open_parts) and open_parts[same + 1].label == path[same]:
            same += 1
        for part in open_parts[same + 1 :]:
            part.parts = fold(part.parts)
        del open_parts[same + 1 :]
        for label in path[same:]:
            open_parts[-1].parts.append(Part(label))
            open_parts.append(open_parts[-1].parts[-1])
        open_parts[-1].parts.append(Part(TEXT, text=digest(text), page=name))
    for part in open_parts:
        part.parts = fold(part.parts)
    return root


def _words(label: str) -> set[str]:
    return set(label.split(".")[1:])


def _holds(part: Part, tags: set[str], words: set[str] = frozenset()) -> bool:
    """Whether an element in the part has one of the tags or words."""
    return any(p.label.split(".")[0] in tags or _words(p.label) & words or _holds(p, tags, words) for p in part.parts)


def _article_rank(words: set[str], marks: int) -> int:
    """Articles with a noise word may be comments or teasers, so others go before them."""
    marked, named = words & NOISE_WORDS, words & ARTICLE_WORDS
    marks += bool(marked and not named)
    return 1 - 2 * marks if marks else MARKED_ARTICLE if marked else ARTICLE


def article_slots(wrapper: Part) -> dict[str, int]:
    """Paths of the slots that can hold an article, with their rank.

    Best are those in an article element, then in a main one, then in one named
    as content, then any but those with one text that recurs on different pages.
    Parts marked as noise are left out, but for the article or main element that they may wrap.
    """
    slots: dict[str, int] = {}

    def walk(part: Part, path: str, rank: int | None, in_article: bool, marks: int) -> None:
        """``rank`` is None where texts are noise; ``marks`` counts the parts marked as noise around."""
        for p in part.parts:
            if p.label == TEXT:
                if rank is not None and (rank != REST or p.text is None or p.page is not None):
                    slots[path] = rank
                continue
            tag, words, below = p.label.split(".")[0], _words(p.label), f"{path}/{p.label}"
            marked = tag in NOISE_TAGS or words & NOISE_WORDS or tag == "header" and rank == REST
            if tag == "form" and not words & NOISE_WORDS:
                # Some sites put the whole page in a form.
                marked = in_article or not _holds(p, {"article", "main", "h1"}, ARTICLE_WORDS)
            if in_article:
                if not marked:
                    walk(p, below, rank, True, marks)
            elif tag == "article":
                walk(p, below, _article_rank(words, marks), True, marks)
            elif tag == "main":
                walk(p, below, -2 * marks if marks else MAIN, False, marks)
            elif marked and tag not in ("html", "body"):
                if _holds(p, {"article", "main"}):
                    walk(p, below, None, False, marks + 1)
            elif rank is None or rank < REST:
                walk(p, below, rank, False, marks)
            else:
                own = MAIN if "main" in words else NAMED if words & ARTICLE_WORDS else REST
                walk(p, below, max(rank, own), False, marks)

    walk(wrapper, "", REST, False, 0)
    return slots


def _best_rank(sizes: dict[int, int]) -> int:
    """The rank to take of a page with so many characters at each rank.

    An article in a part marked as noise may be the page's own or a teaser or comment beside it: the longer text tells.
    """
    plain = max((r for r in sizes if r >= REST), default=None)
    apart = max((r for r in sizes if r < REST), default=None)
    if plain is None or apart is None:
        return REST if plain is apart else apart if plain is None else plain
    return apart if plain < MARKED_ARTICLE and sizes[apart] > sizes[plain] else plain


def _is_heading(path: tuple[str, ...]) -> bool:
    return any(re.match(r"h[1-6](\.|$)", label) for label in path)


def extract(page: str, slots: dict[str, int], fixed: frozenset[str] = frozenset()) -> str:
    """The text in the best of the slots that the page fills: white space made single, blocks joined by an empty line.

    ``fixed`` holds digests of texts that belong to the site's template.  Blocks of nothing else are left out,
    but for headings, and but for pages where they are more than half of the text: these repeat an article.
    """
    found, sizes = [], {}
    for kind, path, text in read_page(page):
        rank = slots.get("".join(f"/{p}" for p in path)) if kind == "text" else None
        if kind != "text" or rank is not None:
            own = kind == "text" and (not fixed or _is_heading(path) or digest(" ".join(text.split())) not in fixed)
            found.append((kind, rank, text, own and bool(text.strip())))
        if rank is not None and (size := len(text.strip())):
            sizes[rank] = sizes.get(rank, 0) + size
    best = _best_rank(sizes)
    blocks, current, is_own = [], [], False
    for kind, rank, text, own in [*found, ("block", None, "", False)]:
        if kind == "block":
            if block := " ".join("".join(current).split()):
                blocks.append((block, is_own))
            current, is_own = [], False
        elif kind == "space" or rank == best:
            current.append(text)
            is_own |= own
    kept = [block for block, is_own in blocks if is_own]
    if 2 * sum(map(len, kept)) < sum(len(block) for block, _ in blocks):
        kept = [block for block, _ in blocks]
    return "\n\n".join(kept)
