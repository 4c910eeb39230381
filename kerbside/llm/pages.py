"""Extracts the main text of web pages, with templates learned from each host's pages."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from kerbside.llm.common import stored

#: What is the same in one place counts as template from so many different pages on.
LEAST_PAGES = 2
#: These must also be such a share of the host's different pages.
LEAST_SHARE = 0.05
#: A path has so many of the innermost elements at most.
DEPTH = 100
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z) | <[!?][^>]*>? | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)> | <(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.DOTALL | re.VERBOSE,
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|/|$)", re.IGNORECASE)
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe xmp".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements within a line of text.
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var".split())
#: Elements that end an open one of the same kind.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Elements, and words in class, id and role, of what isn't the text of a page.
APART = frozenset("head nav footer aside form button select template svg canvas object dialog menu".split())
APART_NAMES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice alert popup modal "
    "overlay dialog newsletter subscribe subscription signup login search sidebar complementary menu nav navbar navigation breadcrumb breadcrumbs "
    "pagination pager toolbar footer contentinfo comment comments disqus reply replies respond share sharing social related recommended".split()
)
#: Words that a name may join to these and still mean the same, as in comments-list. With any other word it means something else, as in notice-board.
PLAIN_WORDS = frozenset(
    "site page top bottom left right main global inner outer box bar block container wrapper wrap section area list widget panel links item items module unit slot post entry js".split()
)
#: Elements that keep what is open around them: an item within one doesn't end the item around it.
HOLDERS = ("table", "ul", "ol", "dl")
#: These are apart unless they head the article itself.
HEADS = frozenset("header masthead".split())
#: Names of these tell the layout of a page, not what they are.
WHOLE = frozenset("html body main article".split())


class Block(NamedTuple):
    """Text between two edges of blocks: its element's path, how sure it is to be main text (0 to 2), the text, and the marked regions around it."""

    path: tuple[str, ...]
    main: int
    text: str
    regions: tuple[int, ...] = ()


class Named(NamedTuple):
    """An element that its names may set apart: its label, and the number of the named one around it or -1."""

    label: str
    around: int


def without_named(found: list[Block], places: list[tuple[int, int]], named: list[Named], free: set[int]) -> list[Block]:
    """The blocks that no name sets apart. Places are each block's innermost named element (or -1) and its region.

    A region is an article, or what is marked as main, or the rest (0); free ones
    aren't within named elements. A name like with-sidebar can also tell the layout
    of what holds the text. So named elements with more than half of a region that
    matters stay, with all of the same label. The free regions that are the most
    surely main matter. So do the first and the longest of the others that are
    longer; the rest may be comments, which can be articles too.
    """
    sizes, loose, main = Counter(), Counter(), {}
    held = [Counter() for _ in range(len(named) + 1)]
    for block, (name, region) in zip(found, places):
        sizes[region] += len(block.text)
        loose[region] += len(block.text) if name < 0 or region else 0
        held[name][region] += len(block.text)
        main[region] = block.main
    most = max((main[x] for x in sizes if x in free), default=0)
    matter = {x for x in sizes if x in free and main[x] == most}
    enough = sum(loose[x] for x in matter)
    if others := [x for x in sizes if main[x] and x not in free and sizes[x] > enough]:
        matter |= {others[0], max(others, key=sizes.__getitem__)}
    layout = set()
    for i in range(len(named) - 1, -1, -1):
        if any(2 * size > sizes[x] for x, size in held[i].items() if x in matter):
            layout.add(named[i].label)
        if named[i].around >= 0:
            held[named[i].around].update(held[i])
    apart: list[bool] = []
    for x in named:
        apart.append(x.label not in layout or x.around >= 0 and apart[x.around])
    return [x for x, (name, _) in zip(found, places) if name < 0 or not apart[name]]


def tells(names: list[list[str]], listed: frozenset[str]) -> bool:
    """Whether one of the names has a listed word and else only plain ones."""
    return any(not listed.isdisjoint(words) and all(w in listed or w in PLAIN_WORDS for w in words if w) for words in names)


def blocks(page: str) -> list[Block]:
    """All text of a page by blocks, without what its elements or their names set apart."""
    found: list[Block] = []
    parts: list[str] = []
    places: list[tuple[int, int]] = []
    named: list[Named] = []
    regions, free = 1, {0}
    # Each open element: tag, label for the path or None, apart, main, innermost named element, regions.
    open_: list[tuple[str, str | None, bool, int, int, tuple[int, ...]]] = []
    # The places of each tag's open elements.
    at_tag: dict[str, list[int]] = {}

    def end_block() -> None:
        if text := " ".join(html.unescape("".join(parts)).split()):
            main, name, inside = open_[-1][3:] if open_ else (0, -1, ())
            found.append(Block(tuple(x[1] for x in open_[-DEPTH:] if x[1]), main, text, inside))
            places.append((name, inside[-1] if inside else 0))
        parts.clear()

    def close(down_to: int) -> None:
        if any(x[1] for x in open_[down_to:]):
            end_block()
        for x in open_[down_to:]:
            at_tag[x[0]].pop()
        del open_[down_to:]

    def last(tags: Iterable[str]) -> int:
        return max((at_tag[x][-1] for x in tags if at_tag.get(x)), default=-1)

    place = 0
    while markup := MARKUP.search(page, place):
        if not (open_ and open_[-1][2]):
            parts.append(page[place : markup.start()])
        place = markup.end()
        closing, tag, rest = markup.group(1, 2, 3) if markup[2] else markup.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            if at_tag.get(tag):
                close(at_tag[tag][-1])
            continue
        if tag in VOID:
            if tag in ("br", "hr"):
                parts.append(" ")
            continue
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.IGNORECASE).search(page, place)
            place = end.end() if end else len(page)
            continue
        if tag not in INLINE:
            at = last(SIBLINGS.get(tag, {"p"}))
            if at > last(HOLDERS):
                close(at)
            end_block()
        each = [re.split(r"[^a-z]+", x) for m in NAMES.finditer(rest) for x in (m[1] or m[2] or m[3] or "").lower().split()] if rest else []
        names = {x for words in each for x in words}
        apart, outer, name, inside = open_[-1][2:] if open_ else (False, 0, -1, ())
        apart = apart or tag in APART or bool(HIDDEN.search(rest)) or not outer and tag in HEADS
        label = f"{tag}.{'.'.join(sorted(names))}"
        if not apart and tag not in WHOLE and (tells(each, APART_NAMES) or not outer and tells(each, HEADS)):
            named.append(Named(label, name))
            name = len(named) - 1
        main = 2 if tag == "article" else max(outer, 1) if tag == "main" or "main" in names else outer
        if main > outer:
            inside, regions = (*inside, regions), regions + 1
            free |= {inside[-1]} if name < 0 else set()
        at_tag.setdefault(tag, []).append(len(open_))
        open_.append((tag, None if tag in INLINE else label, apart, main, name, inside))
    if not (open_ and open_[-1][2]):
        parts.append(page[place:])
    end_block()
    return without_named(found, places, named, free) if named else found


class Tree(dict):
    """Labels of elements and their subtrees, in order; alike siblings are one."""

    @classmethod
    def of(cls, paths: Iterator[tuple[str, ...]]) -> Tree:
        root = cls()
        for path in paths:
            node = root
            for label in path:
                node = node.setdefault(label, cls())
        return root


def matched(one: Tree, other: Tree) -> tuple[int, dict[tuple[str, ...], tuple[str, ...]]]:
    """Simple tree matching: the most elements of both trees that pair up in order, by tag, and one's paths with their partners.

    Siblings that are the same from the first or from the last on are partners; the others are tried in all ways.
    """
    if not one or not other:
        return 0, {}
    left, right = list(one.items()), list(other.items())
    head = next((i for i, (a, b) in enumerate(zip(left, right)) if a[0] != b[0]), min(len(left), len(right)))
    tail = next((i for i, (a, b) in enumerate(zip(left[head:][::-1], right[head:][::-1])) if a[0] != b[0]), min(len(left), len(right)) - head)
    if head or tail:
        same = [*zip(left[:head], right[:head]), *zip(left[len(left) - tail :], right[len(right) - tail :])]
        total, found = matched(Tree(left[head : len(left) - tail]), Tree(right[head : len(right) - tail]))
        for (a, below_a), (_, below_b) in same:
            size, pairs = matched(below_a, below_b)
            total += 1 + size + 1 / 1000
            found |= {(a,): (a,)} | {(a, *x): (a, *y) for x, y in pairs.items()}
        return total, found
    best = [[(0, None)] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, (a, below_a) in enumerate(left):
        for j, (b, below_b) in enumerate(right):
            options = [(best[i][j + 1][0], "up"), (best[i + 1][j][0], "left")]
            if a.partition(".")[0] == b.partition(".")[0]:
                size, pairs = matched(below_a, below_b)
                options.append((best[i][j][0] + 1 + size + (a == b) / 1000, pairs))
            best[i + 1][j + 1] = max(options, key=lambda x: x[0])
    found, i, j = {}, len(left), len(right)
    while i and j:
        step = best[i][j][1]
        if isinstance(step, dict):
            i, j = i - 1, j - 1
            a, b = left[i][0], right[j][0]
            found |= {(a,): (b,)} | {(a, *x): (b, *y) for x, y in step.items()}
        elif step == "up":
            i -= 1
        else:
            j -= 1
    return best[-1][-1][0], found


@lru_cache(maxsize=4096)
def slots(paths: str, reference: str) -> dict[str, str]:
    """Which path of a host's reference page each path of a page stands for.

    What the reference lacks stands for itself, below the last element that both have.
    """
    split = lambda x: [tuple(p.split(">")) for p in x.split("\n")]
    pairs = {(): ()} | matched(Tree.of(split(paths)), Tree.of(split(reference)))[1]
    found = {}
    for path in split(paths):
        both = next(n for n in range(len(path), -1, -1) if path[:n] in pairs)
        found[">".join(path)] = ">".join([*pairs[path[:both]], *(f"+{x}" for x in path[both:])])
    return found


def shape(found: list[Block]) -> str:
    """A page's paths, each once."""
    return "\n".join(dict.fromkeys(">".join(x.path) for x in found))


class Wrapper(NamedTuple):
    """What a host's pages share: a reference page's paths, the slots whose text never varies, and the slot of the element that holds the content."""

    reference: str
    constant: frozenset[str]
    content: str


def with_marked(found: list[Block], kept: Iterable[Block]) -> list[Block]:
    """The kept blocks, all others in their marked regions, and what stands right in the regions around these, such as a headline."""
    own, around = {x.regions[-1] for x in kept if x.regions}, {r for x in kept for r in x.regions}
    kept = {id(x) for x in kept}
    return [x for x in found if id(x) in kept or (x.regions and (x.regions[-1] in around or not own.isdisjoint(x.regions)))]


def marked_text(found: list[Block]) -> list[Block]:
    """The page's articles, or what it marks as main, with what is around; all blocks if most text is outside of them."""
    sizes, main = Counter(), {x.regions: x.main for x in found}
    for x in found:
        sizes[x.regions] += len(x.text)
    largest = max(sizes, key=lambda x: (sizes[x], main[x]), default=())
    return with_marked(found, [x for x in found if x.regions and x.main == main[largest]]) if largest else found


def main_text(page: str, wrapper: Wrapper | None = None) -> str:
    """The page's content.

    The wrapper tells which element has it, and which text is the same on all pages; this goes unless it
    stands in a marked article. A page without a wrapper, or without that element, is told by its marked regions.
    """
    found = blocks(page)
    if wrapper and found:
        slot = slots(shape(found), wrapper.reference)
        place = {x.path: slot[">".join(x.path)] for x in found}
        varying = [x for x in found if x.main == 2 or place[x.path] not in wrapper.constant] or found
        content = [x for x in varying if not wrapper.content or f"{place[x.path]}>".startswith(f"{wrapper.content}>")]
        found = with_marked(varying, content) if wrapper.content and content else marked_text(varying)
    else:
        found = marked_text(found)
    return " ".join(x.text for x in found)


def host(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[^:/?#]+://([^/?#]*)", 1), F.lit("")))


def wrappers(pages: DataFrame) -> DataFrame:
    """For each host with different pages its :class:`Wrapper`.

    Pages with the same text count once. Every page's tree is aligned with the
    reference, the host's most frequent shape. What is kept of a path is its smallest
    and largest text hash and the length of its text, so a host of any size is summed up before rows move.
    The content's element is the innermost one with more than half of the text that varies.
    """
    by_host = pages.select(host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for name, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                if found := blocks(page):
                    hashes: dict[tuple[str, ...], list[int]] = {}
                    sizes = Counter()
                    for x in found:
                        hashes.setdefault(x.path, []).append(xxh64_intdigest(x.text) >> 1)
                        sizes[x.path] += len(x.text)
                    whole = xxh64_intdigest("\n".join(x.text for x in found)) >> 1
                    rows.append((name, whole, shape(found), [min(x) for x in hashes.values()], [max(x) for x in hashes.values()], [*sizes.values()]))
            kinds = [pa.string(), pa.int64(), pa.string(), *[pa.list_(pa.int64())] * 3]
            columns = [*zip(*rows)] or [[]] * 6
            yield pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(columns, kinds)], ["host", "whole", "paths", "low", "high", "size"])

    read = by_host.mapInArrow(summed, "host string, whole long, paths string, low array<long>, high array<long>, size array<long>")
    different = read.groupBy("host", "whole").agg(F.min(F.struct("paths", "low", "high", "size")).alias("page")).select("host", "page.*")
    each_path = F.arrays_zip(F.split("paths", "\n").alias("path"), "low", "high", "size")
    by_path = different.select("host", "paths", F.inline(each_path).alias("path", "low", "high", "size"))
    figures = [F.min("low").alias("low"), F.max("high").alias("high"), F.sum("size").alias("size")]
    parts = stored(by_path.groupBy("host", "paths", "path").agg(*figures, F.count("*").alias("pages")))
    # Each shape has one first path, on all of its pages.
    first = F.when(F.col("path") == F.substring_index("paths", "\n", 1), F.col("pages"))
    references = parts.groupBy(F.col("host").alias("of")).agg(F.max(F.struct("pages", "paths"))["paths"].alias("reference"), F.sum(first).alias("all_pages"))

    @F.arrow_udf("string")
    def slot(paths: pa.Array, path: pa.Array, reference: pa.Array) -> pa.Array:
        return pa.array([slots(a, b)[p] for a, p, b in zip(paths.to_pylist(), path.to_pylist(), reference.to_pylist())], pa.string())

    aligned = parts.join(references, F.col("host") == F.col("of")).withColumn("slot", slot("paths", "path", "reference"))
    by_slot = stored(aligned.groupBy("host", "reference", "all_pages", "slot").agg(*figures, F.sum("pages").alias("pages")).where(F.col("all_pages") >= LEAST_PAGES))
    same, enough = F.col("low") == F.col("high"), F.col("pages") >= F.greatest(F.lit(LEAST_PAGES), F.col("all_pages") * LEAST_SHARE)
    constant = F.sort_array(F.collect_set(F.when(same & enough, F.col("slot")))).alias("constant")
    hosts = by_slot.groupBy("host", "reference").agg(constant, F.sum(F.when(same, 0).otherwise(F.col("size"))).alias("varying"))
    # Every element around a varying slot holds its text.
    split = F.split("slot", ">")
    around = F.transform(F.sequence(F.lit(1), F.size(split) - 1), lambda n: F.array_join(F.slice(split, 1, n), ">"))
    holders = by_slot.where(~same & (F.size(split) > 1)).select(F.col("host").alias("of"), "size", F.explode(around).alias("holder"))
    holders = holders.groupBy("of", "holder").agg(F.sum("size").alias("held")).join(hosts.select("host", "varying"), F.col("of") == F.col("host"))
    inner = holders.where(F.col("held") * 2 > F.col("varying")).groupBy("of").agg(F.max(F.struct(F.size(F.split("holder", ">")), "holder"))["holder"].alias("content"))
    return stored(hosts.join(inner, F.col("of") == F.col("host"), "left").select("host", "reference", "constant", F.coalesce("content", F.lit("")).alias("content")))


def extract_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page: the main text, empty if there is none.

    Blocks come in page order, joined by one space. Null and empty pages have empty
    texts; a null url is a host of its own. Repeated rows are extracted each time.
    """
    learned = wrappers(pages).withColumnRenamed("host", "of")

    @F.arrow_udf("string")
    def text(page: pa.Array, reference: pa.Array, constant: pa.Array, content: pa.Array) -> pa.Array:
        rows = zip(page.to_pylist(), reference.to_pylist(), constant.to_pylist(), content.to_pylist())
        return pa.array([main_text(p, None if r is None else Wrapper(r, frozenset(c), x)) for p, r, c, x in rows], pa.string())

    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host(F.col("url")).alias("host"))
    joined = rows.join(learned, F.col("host") == F.col("of"), "left")
    return joined.select("page_id", "url", text("html", "reference", "constant", "content").alias("text"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.char_length("text").cast("long"))
