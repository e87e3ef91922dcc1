"""Main text of web pages: page structure, and passages that a host repeats across its pages."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rfmlens.llm.storage import written
from rfmlens.llm.textscan import NOT_SPACE, grams, text_blocks, words

#: Tokens that pages of a host must share in a row before the passage counts as repeated.
SHARED_TOKENS = 8
#: A repeated passage is on at least so many differing pages of its host, and on this part of them.
MIN_PAGES = 3
MIN_SHARE = 0.2
#: Bytes of html whose text is sorted in one suffix array.
GROUP_BYTES = 4 << 20

#: Comments, self-closed icons, elements whose content is never text, tags with attributes, and declarations.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg(?=[\s/])(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+(?<=/)>"
    r"|<(script|style|noscript|template|svg|iframe|title|textarea|select|button)(?=[\s/>])(?:[^<>\"']|\"[^\"]*\"|'[^']*')*+>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[!?][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
ASIDE = frozenset(("nav", "aside", "footer", "form", "dialog", "menu"))
ROOTS = frozenset(("html", "body"))
#: Names in a class, id or role that mark menus, adverts, notices, sharing and comments. Only whole
#: names count: "related-posts" does, but "no-sidebar" describes the layout around the text.
_ASIDE_WORD = (
    r"(?:ads?|advert[a-z]*|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|notice|newsletter|subscri[a-z]*|share|sharing"
    r"|social|related|sidebar|menu|nav[a-z]*|breadcrumbs?|comments?|disqus|footer|popup|modal)"
)
_ASIDE_PART = r"(?:area|bar|block|box|buttons?|form|icons?|items?|links?|list|media|posts?|section|signup|slot|unit|widget|\d[\dx]*)"
ASIDE_NAMES = re.compile(
    r"(?<![\w-])(?:class|id|role)\s*=\s*(?:[\"'](?:[^\"'>]*\s)?)?"
    rf"(?:(?:site|main|top|bottom|page|(?:(?!(?:no|has|with|without)[-_])[a-z]+[-_])+(?=comments?|footer))[-_]?)?{_ASIDE_WORD}(?:[-_](?:{_ASIDE_WORD}|{_ASIDE_PART}))*(?=[\s\"'/>]|\Z)",
    re.IGNORECASE,
)


def page_blocks(page: str) -> list[tuple[str, str]]:
    """All text of a page as (place, text) blocks in order; the place is main, aside or open.

    ``main`` text is the article. ``aside`` text lies in an element that structure marks as menu,
    advert, notice or the like, ``open`` text in neither.
    An article in such an element is the page's article if there is none elsewhere, and the page
    has no other text, or less than its only article. Elements left open end with their parent or
    the page.
    """
    parts, chunks = [], []
    stack: list[tuple[str, bool, bool, bool]] = []  # open elements: name, and the three states outside them
    places: dict[str, list[int]] = {}  # where in the stack the open elements of each name are
    inside = aside = enclosed = False  # in an article, in an aside (of the article), in an article within an aside
    n_enclosed = 0

    def flush() -> None:
        text = " ".join(html.unescape("".join(chunks)).split())
        chunks.clear()
        if text:
            parts.append(("aside" if aside else "enclosed" if enclosed else "article" if inside else "open", text))

    def close(place: int) -> tuple[bool, bool, bool]:
        """End the element at a place in the stack and all within it; the states outside it."""
        states = stack[place][1:]
        while len(stack) > place:
            places[stack.pop()[0]].pop()
        return states

    at = 0
    for tag in MARKUP.finditer(page):
        chunks.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if not name or name in INLINE and not ASIDE_NAMES.search(tag[4]) and not places.get(name):
            continue
        if name not in INLINE:
            chunks.append(" ")
        if name in EMPTY:
            continue
        if tag[2]:
            if places.get(name):
                flush()
                inside, aside, enclosed = close(places[name][-1])
            continue
        if name in ("p", "li") and stack and stack[-1][0] == name:
            flush()
            inside, aside, enclosed = close(len(stack) - 1)
        header = name == "header" and not inside
        marked = name in ASIDE or header or bool(tag[4] and name not in ROOTS and ASIDE_NAMES.search(tag[4]))
        enters = name in MAIN and not inside
        if name not in INLINE or marked:
            flush()
            places.setdefault(name, []).append(len(stack))
            stack.append((name, inside, aside, enclosed))
        if enters:
            inside, aside, enclosed = True, False, aside or marked
            n_enclosed += enclosed
        else:
            aside = aside or marked
    chunks.append(page[at:])
    flush()
    size = Counter()
    for kind, text in parts:
        size[kind] += len(text)
    only = not size["open"] or n_enclosed == 1 and size["enclosed"] > size["open"]
    main = "enclosed" if only and not size["article"] else "article"
    return [("main" if kind == main else "open" if kind == "open" else "aside", text) for kind, text in parts]


def page_parts(page: str) -> tuple[str, list[tuple[bool, str]]]:
    """The text inside a page's article, and all other text as (aside, text) blocks in order."""
    blocks = page_blocks(page)
    article = " ".join(text for place, text in blocks if place == "main")
    return article, [(place == "aside", text) for place, text in blocks if place != "main"]


def _host():
    return F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1)), F.lit(""))


def suffix_array(tokens: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The places in ``tokens``, sorted by the tokens from there to the end of their page.

    ``ends`` has the end of each place's page. Suffixes are sorted by their first token, then by
    twice as many tokens in each step; only those still tied with a neighbour are sorted again.
    """
    n = len(tokens)
    order = np.argsort(tokens, kind="stable")
    slots, keys, rank, known = np.arange(n), tokens[order], np.zeros(n, np.int64), 1
    while len(slots):
        new = np.ones(len(slots) + 1, bool)
        new[1:-1] = keys[1:] != keys[:-1]
        rank[order[slots]] = slots[np.maximum.accumulate(np.where(new[:-1], np.arange(len(slots)), 0))]
        slots = slots[~(new[:-1] & new[1:])]
        tied = order[slots]
        after = tied + known
        longer = after < ends[tied]
        if not longer.any():
            break
        keys = rank[tied] * (n + 1) + np.where(longer, rank[np.minimum(after, n - 1)] + 1, 0)
        by_key = np.argsort(keys, kind="stable")
        order[slots], keys = tied[by_key], keys[by_key]
        known *= 2
    return order


def _shared_runs(texts: pa.Array, n_pages: int, shared_tokens: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of token runs that many pages share, from the suffix array of their texts.

    ``texts`` has the articles of all pages, then what is outside them. The second result has two
    columns: whether the run is frequent in articles, and whether it is so outside.
    """
    found = [(block.first, words(block, NOT_SPACE)) for block in text_blocks(texts)]
    tokens = np.concatenate([w.hash for _, w in found])
    text = np.concatenate([w.row() + first for first, w in found])
    ends = np.searchsorted(text, text, "right")
    order = suffix_array(tokens, ends)
    order = order[order + shared_tokens <= ends[order]]
    if not len(order):
        return np.zeros(0, np.int64), np.zeros((0, 2), bool)
    begins = grams(tokens, shared_tokens)[order]
    run = np.concatenate([[0], np.cumsum(begins[1:] != begins[:-1])])  # neighbours that begin alike
    least = max(MIN_PAGES, MIN_SHARE * n_pages)
    often = np.bincount(run)[run] >= least
    seen = np.unique(run[often] * len(texts) + text[order[often]])  # each text once per run
    place = 2 * (seen // len(texts)) + (seen % len(texts) >= n_pages)
    frequent = np.bincount(place, minlength=2 * run[-1] + 2).reshape(-1, 2) >= least
    shared = np.flatnonzero(frequent.any(axis=1))
    return begins[np.searchsorted(run, shared)].view(np.int64), frequent[shared]


def repeated_passages(pages: DataFrame, shared_tokens: int = SHARED_TOKENS) -> DataFrame:
    """Rows (host, outside, inside): hashes of token runs that many pages of a host share.

    ``pages`` has host and html. A suffix array over the text of a host's pages puts equal
    passages next to each other, wherever they are on a page. Those in ``outside`` are frequent
    outside articles; those in ``inside`` are frequent there and in articles too. Pages with the same
    text are copies and count once, so copying a page does not make its text a repeated passage.

    The pages of a large host are dealt into groups of about ``GROUP_BYTES`` with a suffix array
    each, and a passage counts if it is frequent in one of them. A passage that is frequent on
    the whole host is so in at least one group, so none is lost.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()  # copies within a task need not travel
        for batch in batches:
            hosts = batch.column("host").to_pylist()
            for block in text_blocks(batch.column("html")):
                rows = []
                for host, page in zip(hosts[block.first :], block.texts()):
                    article, rest = page_parts(page.decode("utf-8", "replace"))
                    other = " ".join(text for _, text in rest)
                    key = blake2b(f"{host}\n{article}\n{other}".encode(), digest_size=16).digest()
                    if (article or other) and key not in seen:
                        seen.add(key)
                        rows.append({"host": host, "article": article, "other": other})
                yield pa.RecordBatch.from_pylist(rows, pa.schema([(c, pa.string()) for c in ("host", "article", "other")]))

    def find(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        texts = group.group_by(["article", "other"]).aggregate([])
        both = pa.concat_arrays([*texts["article"].chunks, *texts["other"].chunks])
        passages, frequent = _shared_runs(both, len(texts), shared_tokens)
        host = pa.array([key[0].as_py()] * len(passages), pa.string())
        return pa.table({"host": host, "passage": passages, "inside": frequent[:, 0], "outside": frequent[:, 1]})

    n_groups = F.greatest(F.ceil(F.sum(F.octet_length("html")) / GROUP_BYTES), F.lit(1)).alias("n_groups")
    hosts = written(pages.groupBy("host").agg(n_groups), "hosts")
    texts = pages.select("host", "html").mapInArrow(scan, "host string, article string, other string").join(hosts, "host")
    dealt = texts.select("host", "article", "other", F.expr("pmod(xxhash64(article, other), n_groups)").alias("part"))
    found = dealt.groupBy("host", "part").applyInArrow(find, "host string, passage long, inside boolean, outside boolean")
    found = found.groupBy("host", "passage").agg(F.max("inside").alias("inside"), F.max("outside").alias("outside")).filter("outside")
    inside = F.collect_list(F.when(F.col("inside"), F.col("passage"))).alias("inside")
    return found.groupBy("host").agg(F.collect_list("passage").alias("outside"), inside)


def _own_blocks(blocks: list[str], repeated: np.ndarray) -> list[str]:
    """The blocks of a page that have tokens outside repeated passages; all blocks if none has."""
    ends = np.cumsum([0] + [text.count(" ") + 1 for text in blocks])
    own = np.diff(np.concatenate([[0], np.cumsum(~repeated)])[ends])
    return [text for text, n in zip(blocks, own.tolist()) if n] or blocks


def extract_main_text(pages: DataFrame, shared_tokens: int = SHARED_TOKENS) -> DataFrame:
    """Rows (page_id, url, text) for every row of ``pages`` (page_id, url, html, ...).

    The text of a page is its article (or main) element, or all its text without one, less what
    structure marks as menu, advert, notice, form or comment, and less blocks that lie whole in
    passages which many pages of the host repeat outside articles: those are notices and the like
    even where a page does not mark them. In an article they go only if many articles have them,
    so a story keeps the heading that menus show. What only articles share stays: a copied
    article is still an article. A page of nothing else keeps its text. NULL and empty html give
    empty text, and a page with a NULL url belongs to the host of all such pages.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for pages_read in text_blocks(batch.column("html")):
                for row, page in enumerate(pages_read.texts(), pages_read.first):
                    parts = page_blocks(page.decode("utf-8", "replace"))
                    article = [text for place, text in parts if place == "main"]
                    blocks = article or [text for place, text in parts if place == "open"]
                    passages = batch.column("inside" if article else "outside")[row].values
                    if blocks and passages:
                        (block,) = text_blocks(pa.array(["\n".join(blocks)]))
                        tokens = words(block, NOT_SPACE).hash
                        begins = np.isin(grams(tokens, shared_tokens).view(np.int64), passages.to_numpy())
                        change = np.zeros(len(tokens) + 1, np.int64)
                        change[: len(begins)] += begins
                        change[shared_tokens : shared_tokens + len(begins)] -= begins
                        blocks = _own_blocks(blocks, np.cumsum(change[:-1]) > 0)
                    found.append(" ".join(blocks))
            yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(found, pa.string())], ["page_id", "url", "text"])

    placed = pages.select("page_id", "url", _host().alias("host"), "html")
    repeated = written(repeated_passages(placed, shared_tokens), "passages")
    joined = placed.join(repeated, "host", "left").select("page_id", "url", "html", "inside", "outside")
    return joined.mapInArrow(scan, StructType([pages.schema["page_id"], pages.schema["url"], StructField("text", StringType())]))
