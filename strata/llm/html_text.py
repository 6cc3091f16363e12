"""Main text of web pages through wrappers inferred from pages of the same host.

A page is a stream of text blocks, each labelled with the tags around it; menus, notices and
the like are left out.  Runs of equal groups in a stream fold into one repeated group.  The
streams of a host are then aligned one by one with its wrapper, a regular expression without
unions: a mismatch makes the unmatched blocks optional, and a block whose text differs between
pages becomes a slot.  What fills a page's slots and groups is its main text; a text that most
pages of the host have in the same place is not.  If a page marks its article, all text in there
counts, and nothing else does.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from html import unescape
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import written_copy

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|select|iframe|object|button)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Tags that begin a new block of text.
_BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead title tr ul".split()
)
#: Tags and words of class, id or role names that mark what is not main text.
_ASIDE_TAGS = frozenset("head title nav aside footer form menu dialog".split())
_ASIDE_WORDS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|sidebar|side|menu|nav\w*|breadcrumbs?|footer|masthead|"
    r"comments?|disqus|repl(?:y|ies)|cookies?|consent|notices?|gdpr|popup|modal|newsletter|subscribe|signup|login|"
    r"share|sharing|social|related|recommended|widget|search"
)
#: Words that may follow them in a name: ``related-posts`` is an aside, ``related-work`` is not.
_PART_WORDS = re.compile(
    r"\d+|area|articles?|bar|block|body|box|buttons?|column|container|content|form|icons?|inner|items?|left|links?|"
    r"list|outer|panel|posts?|right|row|section|slot|stories|text|thread|title|top|bottom|unit|wrap|wrapper"
)
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_ASIDE = "!"
#: So many streams of a host are aligned in one go.  A host with more is shared out, and the
#: wrappers of its parts are aligned in turn.
STREAMS = 256
LONGEST_GROUP = 4
#: A text belongs to the template if so many different pages, and more than half of the host's,
#: have it in one place of the wrapper.
FIXED_PAGES = 5


@lru_cache(maxsize=10_000)
def marks_aside(name: str) -> bool:
    """Whether a class, id or role names a menu, notice, advert or the like."""
    words = re.findall(r"[A-Z]?[^\W_A-Z]+|[A-Z]+", name)
    while words and _PART_WORDS.fullmatch(words[-1].lower()):
        words.pop()
    return bool(words) and bool(_ASIDE_WORDS.fullmatch(words[-1].lower()))


def text_blocks(html: str) -> list[tuple[str, str]]:
    """``(label, text)`` of a page's blocks in order; the label joins the block tags around the
    text, with ``!`` after a tag that marks menus, notices and other asides."""
    blocks, path, text, at = [], [], [], 0

    def close() -> None:
        words = " ".join(unescape("".join(text)).split())
        if words:
            blocks.append(("/".join(path), words))
        text.clear()

    for token in _TOKEN.finditer(html):
        text.append(html[at : token.start()])
        at = token.end()
        tag = (token["tag"] or "").lower()
        if tag == "br":
            text.append(" ")
        if tag not in _BLOCKS:
            continue
        close()
        if token["end"]:
            names = [x.rstrip(_ASIDE) for x in path]
            if tag in names:
                del path[len(names) - 1 - names[::-1].index(tag) :]
            continue
        if path and path[-1].rstrip(_ASIDE) in ("p", "li", "td", "tr", "dt", "dd") and (tag == path[-1].rstrip(_ASIDE) or path[-1] == "p"):
            path.pop()
        if tag == "body":
            path = [x for x in path if x == "html"]
        names = [] if tag in _HEADINGS else " ".join(map("".join, _NAMED.findall(token["rest"]))).split()
        inside = any(x in ("article", "main") for x in path)
        aside = tag in _ASIDE_TAGS or (tag == "header" and not inside)
        if tag not in ("body", "article", "main"):
            aside = aside or any(map(marks_aside, names))
        if tag not in ("hr", "html"):
            path.append(tag + _ASIDE * aside)
    text.append(html[at:])
    close()
    return blocks


def fold(stream: list[tuple]) -> list[tuple]:
    """Runs of equal groups as one repeated group.  An item is ``(labels, text, repeated,
    optional, pages)``, where ``text`` is a checksum, or None for a slot."""
    for width in range(1, LONGEST_GROUP + 1):
        out, i = [], 0
        while i < len(stream):
            group = [x[0] for x in stream[i : i + width]]
            end = i + width
            while end + width <= len(stream) and [x[0] for x in stream[end : end + width]] == group:
                end += width
            if end > i + width:
                out.append((tuple(y for x in group for y in x), None, True, False, stream[i][4]))
                i = end
            else:
                out.append(stream[i])
                i += 1
        stream = out
    return stream


def align(wrapper: list[tuple], stream: list[tuple]) -> list[tuple]:
    """The wrapper that also takes ``stream``: what only one of them has becomes optional, and
    differing texts become slots."""
    out = []
    ours, theirs = [x[0] for x in wrapper], [x[0] for x in stream]
    for kind, a, b, c, d in SequenceMatcher(None, ours, theirs, autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(wrapper[a:b], stream[c:d]):
                out.append((x[0], x[1] if x[1] == y[1] else None, x[2] or y[2], x[3] or y[3], x[4] + y[4]))
        else:
            out += [(*x[:3], True, x[4]) for x in wrapper[a:b] + stream[c:d]]
    return fold_options(out)


def fold_options(wrapper: list[tuple]) -> list[tuple]:
    """Neighbouring optional items of one kind are one repeated item."""
    out: list[tuple] = []
    for item in wrapper:
        if out and item[3] and out[-1][3] and item[0] == out[-1][0]:
            out[-1] = (item[0], None, True, True, max(item[4], out[-1][4]))
        else:
            out.append(item)
    return out


def _block_key(label: str, text: int) -> str:
    return f"{text} {label}"


def fixed_blocks(wrapper: list[tuple], pages: int) -> list[str]:
    """The blocks that belong to the template of a host with so many pages."""
    often = max(FIXED_PAGES, pages // 2 + 1)
    return sorted({_block_key(x[0][0], x[1]) for x in wrapper if x[1] is not None and x[4] >= often})


def main_text(blocks: list[tuple[str, str]], fixed: set[str]) -> list[str]:
    """The texts of a page's marked article; without one, those that fill slots and groups of its
    host's wrapper.  A page that has nothing but fixed texts keeps them."""
    plain = [x for x in blocks if _ASIDE not in x[0]]
    own = [x for x in plain if {"article", "main"} & set(x[0].split("/"))]
    if not own:
        own = [x for x in plain if _block_key(x[0], _checksum(x[1])) not in fixed] or plain
    return [text for _, text in own]


def _checksum(text: str) -> int:
    return crc32(text.encode("utf-8", "replace"))


def _pack(wrapper: list[tuple]) -> str:
    return "\n".join("\t".join([" ".join(x[0]), "" if x[1] is None else str(x[1]), "+" * x[2], "?" * x[3], str(x[4])]) for x in wrapper)


def _unpack(text: str, times: int) -> list[tuple]:
    """A packed wrapper that stands for so many equal ones."""
    items = (x.split("\t") for x in text.split("\n") if x)
    return [(tuple(a.split(" ")), int(b) if b else None, bool(c), bool(d), int(e) * times) for a, b, c, d, e in items]


def _streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, pages = [], []
        for html in batch.column(1).to_pylist():
            blocks = [x for x in text_blocks(html or "") if _ASIDE not in x[0]]
            found.append(_pack(fold([((label,), _checksum(text), False, False, 1) for label, text in blocks])))
            pages.append(_checksum("\n".join(text for _, text in blocks)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(found, pa.string()), pa.array(pages, pa.int64())], names=["host", "wrapper", "page"]
        )


def _align_all(rows: pa.Table) -> pa.Table:
    """The wrapper of a host, or of a part of it.  Streams are taken in a fixed order."""
    wrapper: list[tuple] | None = None
    for text, times in sorted(zip(rows.column("wrapper").to_pylist(), rows.column("times").to_pylist())):
        stream = _unpack(text, times)
        wrapper = stream if wrapper is None else align(wrapper, stream)
    pages = sum(rows.column("pages").to_pylist())
    return pa.table(
        {
            "host": pa.array([rows.column("host")[0].as_py()], pa.string()),
            "wrapper": [_pack(wrapper or [])],
            "times": [1],
            "pages": [pages],
            "fixed": pa.array([fixed_blocks(wrapper or [], pages)], pa.list_(pa.string())),
        }
    )


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [
            "\n\n".join(main_text(text_blocks(html.as_py() or ""), set(fixed.as_py() or ())))
            for html, fixed in zip(batch.column(1), batch.column(2))
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(out, pa.string()), pa.array([len(x) for x in out], pa.int64())],
            names=["row", "text", "n_chars"],
        )


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: ``(<id_col>, <url_col>, text, n_chars)``.

    Blocks stand in page order with an empty line between them; white space inside a block is
    one space.  A page without main text, or with null html, gets an empty text.  Pages with a
    null or odd url count as one host.  Ids may be null or repeat.  An empty table gives an empty one.
    """
    host = F.coalesce(F.lower(F.regexp_extract(url_col, r"^[^/]*//([^/?#]+)", 1)), F.lit(""))
    source = pages.select(
        F.struct(F.col(id_col).alias("id"), F.col(url_col).alias("url")).alias("row"),
        host.alias("host"),
        F.col(html_col).cast("string").alias("html"),
    )
    # Copies of a page count once, whatever their menus and notices say.
    distinct = F.count_distinct("page")
    wrappers = written_copy(
        source.select("host", "html")
        .mapInArrow(_streams, "host string, wrapper string, page long")
        .groupBy("host", "wrapper")
        .agg(distinct.alias("times"), distinct.alias("pages"))
    )
    kind = "host string, wrapper string, times long, pages long, fixed array<string>"
    while True:
        counts = wrappers.groupBy("host").agg(F.ceil(F.count(F.lit(1)) / STREAMS).alias("parts"))
        if (counts.agg(F.max("parts")).first()[0] or 1) == 1:
            break
        # The part's name alone is the key: by host and part, all parts of a host would share a task.
        part = F.concat_ws(" ", F.pmod(F.xxhash64("wrapper"), F.col("parts")), "host").alias("part")
        parts = wrappers.join(counts, "host").select("host", "wrapper", "times", "pages", part)
        wrappers = written_copy(parts.groupBy("part").applyInArrow(_align_all, kind).drop("fixed"))
    wrappers = written_copy(wrappers.groupBy("host").applyInArrow(_align_all, kind).select("host", "fixed"))
    row = source.schema["row"].dataType.simpleString()
    return (
        source.join(wrappers, "host", "left")
        .select("row", "html", "fixed")
        .mapInArrow(_texts, f"row {row}, text string, n_chars long")
        .select(F.col("row.id").alias(id_col), F.col("row.url").alias(url_col), "text", "n_chars")
    )
