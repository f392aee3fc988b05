"""Main text of web pages, with a wrapper inferred for each host.

The pages of one host come from few templates.  A page is read as a stream of tags and text slots; neighbouring repetitions in it
become repeated groups.  The streams of a host are aligned one after the other into a wrapper, a regular expression
without alternatives: what only some pages have becomes optional, and a slot whose text differs between pages becomes
variable.  Text that stays the same on all pages belongs to the template.

Where a page marks its article as such, that element is the main text.  Elsewhere the wrapper tells text from template.
In both cases menus, headers, footers, adverts and the like are left out by their tags and class names.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.staging import read_table, staged

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe|noembed|noframes|xmp)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|</?[a-z][^>]*>|<[!?/][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that leave a line as it is; all others begin and end a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
#: Elements that a paragraph or list item inside them does not outlive.
CONTAINERS = frozenset("article aside body div dl fieldset footer form header main nav ol section table td th ul".split())
ARTICLE = frozenset(("article", "main"))
#: Elements without main text; a header inside an article introduces it and stays.
ASIDE = frozenset("aside button dialog footer form head menu nav noscript object select svg template".split())
#: The same by the words of class names, ids and roles.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " disqus footer masthead menu modal nav navbar navigation newsletter notice popup promo related share sidebar social sponsor"
    " sponsored subscribe toolbar widget".split()
)
#: Longest run of tokens that is looked for as a repeated group.
LONGEST_GROUP = 6
#: Pages a host needs before text that never changes counts as template.
LEAST_PAGES = 3
#: Hosts whose wrappers a task holds before it hands them on.
HELD_HOSTS = 2048
#: Up to so many bytes of wrappers are sent to every executor; more are joined by a shuffle.
BROADCAST_BYTES = 64 << 20

#: An item of a wrapper: tokens, whether they repeat, whether they are optional, and the checksum of their text or 0 if it varies.
Item = tuple[str, bool, bool, int]


def page_blocks(html: str) -> tuple[list[tuple[str, int]], list[tuple[str, bool, int]]]:
    """The stream of a page (token, checksum of its text), and its blocks outside menus and the like.

    A block has its text, whether it is in an article, and its place in the stream.
    """
    stream: list[tuple[str, int]] = []
    blocks: list[tuple[str, bool, int]] = []
    stack: list[tuple[str, bool, bool]] = [("", False, False)]  # tag, left out, in an article
    parts: list[str] = []

    def close_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            tag, aside, article = stack[-1]
            if not aside:
                blocks.append((text, article, len(stream)))
            holder = next((t for t, _, _ in reversed(stack) if t not in INLINE), "")
            stream.append((f"{holder}#", zlib.crc32(text.encode("utf-8", "replace")) or 1))

    at = 0
    for found in MARKUP.finditer(html):
        if found.start() > at:
            parts.append(html[at : found.start()])
        at = found.end()
        tag = (found[3] or "").lower()
        if not tag:
            continue
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            parts.append(" ")
        if tag in VOID:
            continue
        if found[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    if tag in CONTAINERS:
                        stream.append((f"/{tag}", 0))
                    break
                if stack[depth][0] in CONTAINERS and tag not in CONTAINERS:
                    break
            continue
        if tag == "body":
            del stack[1:]
        elif tag not in INLINE:  # a new block ends an open paragraph, a new item the one before
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in CONTAINERS:
                    break
                if stack[depth][0] == "p" or stack[depth][0] == tag == "li":
                    del stack[depth:]
                    break
        _, aside, article = stack[-1]
        names = " ".join(filter(None, (x for m in NAMES.findall(found[4]) for x in m))).lower() if found[4] else ""
        if tag != "body" and not aside:
            aside = tag in ASIDE or (tag == "header" and not article) or (
                tag not in ARTICLE and not ASIDE_WORDS.isdisjoint(re.split(r"[^a-z0-9]+", names))
            )
        stack.append((tag, aside, article or tag in ARTICLE))
        if tag in CONTAINERS:
            stream.append((f"{tag}.{names}" if names else tag, 0))
    parts.append(html[at:])
    close_block()
    return stream, blocks


def folded(stream: list[tuple[str, int]]) -> tuple[list[Item], list[int]]:
    """The stream with neighbouring repetitions as repeated groups, and the item that each token went to."""
    items: list[Item] = []
    first: list[int] = []  # first token of each item
    for place, (token, text) in enumerate(stream):
        items.append((token, False, False, text))
        first.append(place)
        size = 1
        while size <= min(LONGEST_GROUP, len(items) - 1):
            tail = items[-size:]
            key = " ".join(i[0] for i in tail)
            before = items[-size - 1]
            if before[0] == key and (before[1] or size == 1):
                begin = -size - 1
            elif size > 1 and len(items) >= 2 * size and [i[:2] for i in items[-2 * size : -size]] == [i[:2] for i in tail]:
                begin = -2 * size
            else:
                size += 1
                continue
            text = zlib.crc32(repr([i[3] for i in items[begin:]]).encode()) if any(i[3] for i in items[begin:]) else 0
            items[begin:] = [(key, True, False, text)]
            first[begin:] = [first[begin]]
            size = 1
    owner = [0] * len(stream)
    for i, (begin, end) in enumerate(zip(first, [*first[1:], len(stream)])):
        owner[begin:end] = [i] * (end - begin)
    return items, owner


def matches(wrapper: list[Item], page: list[Item]) -> list[tuple[int, int, int]]:
    """Runs of items that both have in the same order: where they begin in each, and their length."""
    one, two = [i[0] for i in wrapper], [i[0] for i in page]
    if one == two:
        return [(0, 0, len(one)), (len(one), len(two), 0)]
    return [tuple(m) for m in SequenceMatcher(None, one, two, autojunk=False).get_matching_blocks()]


def merged(wrapper: list[Item], page: list[Item]) -> list[Item]:
    """The wrapper that also fits the other one: mismatches become optional, differing texts variable."""
    if wrapper == page:
        return wrapper
    out: list[Item] = []
    i = j = 0
    for a, b, size in matches(wrapper, page):
        out += [(key, often, True, text) for key, often, _, text in wrapper[i:a] + page[j:b]]
        out += [
            (x[0], x[1] or y[1], x[2] or y[2], x[3] if x[3] == y[3] else 0) for x, y in zip(wrapper[a : a + size], page[b : b + size])
        ]
        i, j = a + size, b + size
    return out


def template_items(wrapper: list[Item], pages: int) -> set[int]:
    """Items whose text all pages share; none if the host has few pages or all its pages are the same."""
    slots = [i for i, item in enumerate(wrapper) if "#" in item[0]]
    fixed = {i for i in slots if wrapper[i][3] and not wrapper[i][2]}
    return fixed if pages >= LEAST_PAGES and len(fixed) < len(slots) else set()


def main_text(html: str, wrapper: list[Item], pages: int) -> str:
    """The page's main text, one line per block."""
    stream, blocks = page_blocks(html)
    if any(article for _, article, _ in blocks):
        return "\n".join(text for text, article, _ in blocks if article)
    template = template_items(wrapper, pages)
    if template and blocks:
        items, owner = folded(stream)
        fixed = {b + k for a, b, size in matches(wrapper, items) for k in range(size) if a + k in template}
        blocks = [block for block in blocks if owner[block[2]] not in fixed]
    return "\n".join(text for text, _, _ in blocks)


def _wrapper_rows(held: dict[str, tuple[list[Item], int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(held, pa.string()), pa.array([json.dumps(w) for w, _ in held.values()], pa.string()),
         pa.array([n for _, n in held.values()], pa.int64())],
        names=["host", "wrapper", "pages"],
    )


def _inferred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper for the pages of a host that a task reads."""
    held: dict[str, tuple[list[Item], int]] = {}
    for batch in batches:
        for host, html in zip(batch.column(0), batch.column(1)):
            name, items = host.as_py(), folded(page_blocks(html.as_py())[0])[0]
            wrapper, pages = held.get(name, (items, 0))
            held[name] = merged(wrapper, items), pages + 1
            if len(held) == HELD_HOSTS:
                yield _wrapper_rows(held)
                held = {}
    yield _wrapper_rows(held)


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One wrapper from neighbouring rows of the same host."""
    held: dict[str, tuple[list[Item], int]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            items = [tuple(i) for i in json.loads(row["wrapper"])]
            if row["host"] not in held and held:
                yield _wrapper_rows(held)
                held = {}
            wrapper, pages = held.get(row["host"], (items, 0))
            held[row["host"]] = merged(wrapper, items), pages + row["pages"]
    yield _wrapper_rows(held)


def host_wrappers(pages: DataFrame) -> DataFrame:
    """host, wrapper and number of pages for every host of ``pages`` (host, html), neither of them null.

    A frequent host is first combined in 32 parts, so that no task receives all its partial wrappers.
    """
    schema = "host string, wrapper string, pages long"
    partial = pages.select("host", "html").mapInArrow(_inferred, schema)
    parts = partial.withColumn("part", F.pmod(F.xxhash64("wrapper"), F.lit(32))).repartition("host", "part")
    combined = parts.sortWithinPartitions("host").select("host", "wrapper", "pages").mapInArrow(_combined, schema)
    return combined.repartition("host").sortWithinPartitions("host", "wrapper").mapInArrow(_combined, schema)


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str | None, list[Item]] = {}
    for batch in batches:
        texts = []
        for html, wrapper, pages in zip(batch.column(2), batch.column(3), batch.column(4)):
            source = wrapper.as_py()
            if source not in known:
                known = known if len(known) < HELD_HOSTS else {}
                known[source] = [tuple(i) for i in json.loads(source or "[]")]
            texts.append(main_text(html.as_py(), known[source], pages.as_py() or 0))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
            names=["page_id", "url", "text", "n_chars"],
        )


def page_texts(pages: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Main text of every row of ``pages`` (page_id, url, html; other columns are not read).

    Returns page_id, url, text and n_chars.  Character references are decoded, white space inside a block becomes one space,
    and blocks are joined by line breaks.  A null or empty html has an empty text, and so has a page of which
    nothing is main text.  Pages without an address share one wrapper.  Repeated rows are extracted one by one.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"://([^/?#]*)", 1))
    read = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
        host.alias("host"),
    )
    wrappers = staged(host_wrappers(read))
    size = wrappers.agg(F.sum(F.length("wrapper") + F.length("host") + 64)).first()[0] or 0
    # Beyond the limit, Spark splits the partitions of frequent hosts while it joins.
    joined = read.join(F.broadcast(wrappers) if size <= broadcast_bytes else wrappers.hint("merge"), "host", "left")
    return joined.select("page_id", "url", "html", "wrapper", "pages").mapInArrow(
        _extracted, "page_id long, url string, text string, n_chars long"
    )


def main_page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all pages."""
    return page_texts(read_table(spark, folder, "pages"))
