"""Main text of web pages: their markup is read into lines, and lines that belong to the site are removed.

What elements and class names mark as menu, advert, footer and the like goes first, unless it holds the article.  All
pages are then compared with those next to them by URL on the same host: lines that these have in the same order are the
site's template and go too, except for those of an article, which articles on one subject may well share.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
ASIDE = frozenset(
    "head title nav footer aside form button select textarea script style noscript template svg canvas iframe object dialog menu".split()
)
#: Elements that stand inside a line; all others begin and end one.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
#: Words in class, id and role that mark a part of the page as not being main text.
SIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disqus footer masthead menu nav navbar navigation newsletter notice popup promo promoted related search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that may end without an end tag when the key's element begins.
CLOSES = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Those of them that mark adverts, which also stand in paragraphs of an article.
ADVERT_WORDS = frozenset("ad ads advert advertisement promo promoted sponsor sponsored".split())
#: Those of them that mark what readers wrote, which may be longer than the article.
READER_WORDS = frozenset("comment comments disqus".split())
#: Words that may follow a marking word in a class name, as in ad-slot; others, as in banner-title, change what it means.
PART_WORDS = frozenset("area bar block box button buttons container content form inner item items links list module panel posts section slot unit wrap wrapper".split())
#: Words that turn a class name into a statement about the whole element, as in has-sidebar.
STATE_WORDS = frozenset("has is no not with without".split())
#: Elements that hold a single paragraph.
PARAGRAPHS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre".split())
#: Articles with a smaller part of the page's text than this are teasers and don't settle what the main text is.
TEASER_SHARE = 0.25
BETWEEN = "\n\n"


def marking_words(attrs: list[tuple[str, str | None]]) -> set[str]:
    """The words in class, id and role that mark an element as not being main text."""
    found = set()
    for name in " ".join(value or "" for key, value in attrs if key in ("class", "id", "role")).lower().split():
        words = [word for word in re.split(r"[^a-z]+", name) if len(word) > 1]
        while len(words) > 1 and words[-1] in PART_WORDS:
            words.pop()
        if words and words[-1] in SIDE_WORDS and not STATE_WORDS.intersection(words):
            found.add(words[-1])
    return found


@dataclass
class Part:
    """A marked part of the page: the marked part around it, whether readers wrote it, and how much text it holds."""

    around: int
    by_readers: bool
    text: int = 0
    in_articles: int = 0


class LineReader(HTMLParser):
    """Collects the lines of a page that no element rules out, with the innermost marked part that holds them."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, bool, int]] = []  # name, whether it is left out, whether in an article, marked part
        self.marked = [Part(0, False)]  # the first is the page itself
        self.lines: list[tuple[str, bool, int]] = []
        self.parts: list[str] = []

    def state(self) -> tuple[bool, bool, int]:
        return self.open[-1][1:] if self.open else (False, False, 0)

    def end_line(self) -> None:
        line = " ".join("".join(self.parts).split())
        if line:
            self.lines.append((line, *self.state()[1:]))
        self.parts = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" or tag in INLINE and tag in VOID:
            self.parts.append(" ")
            return
        if tag not in INLINE:
            self.end_line()
        if tag in VOID:
            return
        if self.open and self.open[-1][0] in CLOSES.get(tag, ()):
            self.open.pop()
        left_out, article, part = self.state()
        words = marking_words(attrs)
        if tag in ("html", "body", "article", "main"):
            words &= READER_WORDS if tag == "article" else set()
        elif article and tag in PARAGRAPHS:
            words &= ADVERT_WORDS
        if words:
            self.marked.append(Part(part, bool(words & READER_WORDS)))
            part = len(self.marked) - 1
        hidden = any(name == "hidden" or name == "aria-hidden" and value == "true" for name, value in attrs)
        site_header = tag == "header" and not article
        self.open.append((tag, left_out or tag in ASIDE or site_header or hidden, article or tag in ("article", "main") and not words, part))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_line()
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                del self.open[depth:]
                break
            if self.open[depth][0] in ASIDE | {"article", "main"} and tag in INLINE | {"p", "li"}:
                break  # a stray end tag doesn't end what surrounds it

    def handle_data(self, data: str) -> None:
        if not self.state()[0]:
            self.parts.append(data)

    def unmarked_lines(self) -> list[tuple[str, bool]]:
        """The lines outside marked parts, and whether an article holds them.

        A mark doesn't count if all articles lie in its part or, on pages without one, most of the text; what
        readers wrote always goes and isn't counted.
        """
        for line, article, part in self.lines:
            self.marked[part].text += len(line)
            self.marked[part].in_articles += len(line) * article
        page = self.marked[0]
        for part in reversed(self.marked[1:]):
            if not part.by_readers:
                self.marked[part.around].text += part.text
                self.marked[part.around].in_articles += part.in_articles
        gone = [False]
        for part in self.marked[1:]:
            main = part.in_articles == page.in_articles if page.in_articles else 2 * part.text > page.text
            gone.append(gone[part.around] or part.by_readers or not main)
        return [(line, article) for line, article, part in self.lines if not gone[part]]


def read_page(html: str | None) -> tuple[str, list[int]]:
    """The page's unmarked text, and the positions of its lines that no article settles to be main text."""
    reader = LineReader()
    reader.feed(html or "")
    reader.close()
    reader.end_line()
    lines = reader.unmarked_lines()
    settled = sum(len(line) for line, inside in lines if inside) > TEASER_SHARE * sum(len(line) for line, _ in lines)
    return BETWEEN.join(line for line, _ in lines), [at for at, (_, inside) in enumerate(lines) if not (settled and inside)]


def shared_lines(lines: list[str], other: list[str]) -> set[int]:
    """Positions of `lines` in a longest common subsequence with `other`.

    The n-th occurrence of a line only pairs with its n-th one there, so that the search is for the longest
    rising run of positions, which takes no quadratic time.
    """
    seen: Counter[str] = Counter()
    places = {}
    for at, line in enumerate(other):
        places[line, seen[line]] = at
        seen[line] += 1
    seen.clear()
    tails: list[int] = []
    chain: list[int] = []  # position in `lines` that ends the best run of each length
    before: dict[int, int] = {}
    for at, line in enumerate(lines):
        place = places.get((line, seen[line]))
        seen[line] += 1
        if place is None:
            continue
        length = bisect_left(tails, place)
        tails[length : length + 1] = [place]
        chain[length : length + 1] = [at]
        before[at] = chain[length - 1] if length else -1
    at, found = chain[-1] if chain else -1, set()
    while at >= 0:
        found.add(at)
        at = before[at]
    return found


def template_lines(lines: list[int], others: list[list[int]]) -> set[int]:
    """Positions of the lines that are shared with each of the `others`."""
    return set.intersection(*(shared_lines(lines, other) for other in others))


def with_neighbours(pages: DataFrame) -> DataFrame:
    """Add before and after: the lines of the pages next to each by path on its host; null at the host's ends.

    Pages are ordered in pieces, as a busy host may hold most of them; the ends of the pieces are then matched up.
    """
    order = ["path", "digest"]
    pieces = pages.repartitionByRange("host", *order).withColumn("piece", F.spark_partition_id()).checkpoint()
    piece = Window.partitionBy("host", "piece").orderBy(*order)
    place = F.struct(*order)
    ends = pieces.groupBy("host", "piece").agg(F.min_by("lines", place).alias("first"), F.max_by("lines", place).alias("last"))
    host = Window.partitionBy("host").orderBy("piece")
    ends = ends.select("host", "piece", F.lag("last").over(host).alias("piece_before"), F.lead("first").over(host).alias("piece_after"))
    placed = pieces.withColumns({"before": F.lag("lines").over(piece), "after": F.lead("lines").over(piece)}).join(ends, ["host", "piece"])
    return placed.select(*pages.columns, F.coalesce("before", "piece_before").alias("before"), F.coalesce("after", "piece_after").alias("after"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and text of every page.

    Character references are decoded, white space within a line becomes one space, and lines are joined by two
    line ends.  A page without main text, or without html, has an empty text.  Outside of articles, a page loses the lines
    that both pages next to it by URL share with it, or the only one at the ends of a host; equal pages count as one
    there.  Pages without a host, and those alone on theirs, have nothing to be compared with: they keep their article, or
    without one all lines that the markup doesn't rule out.  One row per input row, repeated ids included; other columns
    are not read.
    """
    address = F.regexp_replace("url", r"[?#].*$", "")
    host = F.lower(F.regexp_extract(address, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/]*)", 1))
    placed = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("host"), F.regexp_replace(address, r"^[^:]*://[^/]*", "").alias("path"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [read_page(html) for html in batch.pop("html")]
            yield batch.assign(text=[text for text, _ in found], unsettled=[places for _, places in found])

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sides = [[list(one) for one in both if one is not None] for both in zip(batch["before"], batch["after"], strict=True)]
            batch = batch[[len(others) > 0 for others in sides]]
            found = [template_lines(list(lines), others) for lines, others in zip(batch["lines"], filter(None, sides), strict=True)]
            yield batch[["host", "digest"]].assign(template=[sorted(template.intersection(places)) for template, places in zip(found, batch["unsettled"], strict=True)])

    own = [pages.schema["page_id"], pages.schema["url"]]
    schema = StructType(own).add("host", "string").add("path", "string").add("text", "string").add("unsettled", ArrayType(IntegerType()))
    digest = F.sha2(F.concat_ws(BETWEEN, "text", F.col("unsettled").cast("array<string>")), 256)
    texts = placed.mapInPandas(read, schema).withColumn("digest", digest)
    lines = F.split("text", BETWEEN)
    # only hashes of lines are ordered and compared, as texts are long
    hashed = texts.where("host is not null and text <> ''").select("host", "digest", "path", "unsettled", F.transform(lines, lambda line: F.xxhash64(line)).alias("lines"))
    distinct = hashed.groupBy("host", "digest").agg(F.min("path").alias("path"), F.first("unsettled").alias("unsettled"), F.first("lines").alias("lines"))
    templates = with_neighbours(distinct).mapInPandas(compared, "host string, digest string, template array<int>")
    beside_article = F.when(F.size("unsettled") < F.size(lines), F.col("unsettled"))
    dropped = F.coalesce("template", beside_article, F.array().cast("array<int>"))
    kept = F.filter(lines, lambda line, at: ~F.array_contains(dropped, at))
    return texts.join(templates, ["host", "digest"], "left").select("page_id", "url", F.array_join(kept, BETWEEN).alias("text"))
