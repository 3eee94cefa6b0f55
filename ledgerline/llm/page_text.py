"""Main text of web pages, from wrappers inferred for each host.

Pages of one host come from few templates. A wrapper is a regular expression without
unions over the tags and texts of the pages of one template. It starts as one page and is
aligned with the next: a run that occurs again right after itself is a repeated group
``(...)+``, what only one side has becomes an optional group ``[...]?``, and text that
differs becomes a slot ``#``. Text that two different pages share in one place of the wrapper
stays in it as constant text (``!`` and its digest): such text belongs to the site.

A page is then read through its wrapper. Constant text says nothing about the place of the
article; that is the element with most of the page's own text. Its heading may stand before
it, and further parts beside it: slots around the article that the heading encloses belong to
it as well, constant text there (the site's name, a motto) does not.

The pages whose largest element lies in the same place share a template. What is inside this
element is free text to the wrapper, and so is what is beside the article by its tag or name,
so a wrapper stays as small as the frame around an article, for any length of page. Each task
aligns the pages it reads, and their wrappers meet in several levels, ``FAN_IN`` at a time, so
a host of any size is no burden to a single task.

Defined cases: null and empty pages have an empty text; pages without a host are treated as
one host; a page with nothing but menus, notices and the like has an empty text; a template
with one page has no constant text; repeated rows are each reported.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from hashlib import blake2b
from html import unescape
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructType

from ledgerline.session import fresh_dir

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<[/!?a-z][^>]*>",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
# elements that hold others; text belongs to the innermost open one
CONTAINERS = frozenset(
    "body main article section div nav header footer aside form table ul ol dl figure".split()
)
# elements that begin and end a block of text
BLOCKS = CONTAINERS | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre figcaption hr address".split()
)
ARTICLES = ("article", "main")
BESIDE = frozenset("nav header footer aside form".split())  # elements beside the main text
# words that mark an element beside the main text wherever they stand in its class, id or role
BESIDE_WORDS = frozenset(
    """ad ads advert advertisement breadcrumb breadcrumbs comments cookie cookies disqus navbar
    newsletter popup promo sidebar sponsored""".split()
)
# words that do so alone or next to words for a part of a page: a "related-posts" but no "related-work"
BESIDE_NAMES = frozenset(
    """advertising alert banner comment complementary consent contentinfo footer header menu
    modal nav navigation notice notices promotion related share sharing social sponsor subscribe toolbar widget""".split()
)
PART_WORDS = frozenset(
    """area articles bar block bottom box buttons container content global icons inner items left
    links list main media page posts primary right secondary section site stories top wrap
    wrapper""".split()
)
LONGEST_GROUP = 12  # tags and texts in one repetition of a group
FAN_IN = 64  # wrappers of a template that one task aligns


class Part(NamedTuple):
    """A tag or text of a page's frame, a repeated group of them, or its largest element."""

    token: str
    place: str
    texts: list[str]


def beside_by_name(attributes: str) -> bool:
    """Whether an element's class, id or role says that it is beside the main text."""
    for name in " ".join(map("".join, NAMES.findall(attributes))).lower().split():
        words = {word for word in re.split(r"[\W_\d]+", name) if word}
        if words & BESIDE_WORDS or (words & BESIDE_NAMES and words <= BESIDE_NAMES | PART_WORDS):
            return True
    return False


def page_parts(html: str) -> list[Part]:
    """Tags and text blocks of a page in order, without what is inside elements beside the text.

    A class name may also describe the layout around the whole page. It doesn't exclude an
    article in the element, nor an element that has a main heading and most of the page's text.
    """
    found_parts: list[tuple[Part, frozenset[int]]] = []
    pieces: list[str] = []
    # name, place, and the elements beside the main text that it is in: 0 for those that are so
    # by their tag, else a number for each
    open_elements: list[tuple[str, str, frozenset[int]]] = [("", "", frozenset())]
    n_named, titled = 0, set()
    leaf, leaf_beside = "", False  # the open element that holds only text

    def flush() -> None:
        text = " ".join(unescape("".join(pieces)).split())
        pieces.clear()
        if text and not leaf_beside:
            _, place, beside = open_elements[-1]
            found_parts.append((Part(f"#{leaf}", place, [text]), beside))

    at = 0
    for found in MARKUP.finditer(html):
        pieces.append(html[at : found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if name == "br":
            pieces.append(" ")
        if name not in BLOCKS:
            continue
        flush()
        closing = bool(found[2])
        _, place, beside = open_elements[-1]
        named = not closing and len(found[4]) > 1 and beside_by_name(found[4])
        if name not in CONTAINERS:  # pages may leave out the closing tags of these
            leaf, leaf_beside = ("", False) if closing else (name, named)
            if name == "h1":
                titled |= beside
            continue
        leaf, leaf_beside = "", False
        if closing:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth][0] == name:
                    del open_elements[depth:]
                    break
            continue
        found_parts.append((Part(f"<{name}>", f"{place}/{name}", []), beside))
        in_article = any(element[0] in ARTICLES for element in open_elements)
        if name in ARTICLES:
            if not named and 0 not in beside:  # comments may be articles too
                beside = frozenset()
            elif named:
                n_named += 1
                beside |= {n_named}
        elif name in BESIDE and not (name == "header" and in_article and not named):
            beside |= {0}
        elif named and name != "body":
            n_named += 1
            beside |= {n_named}
        open_elements.append((name, f"{place}/{name}", beside))
    pieces.append(html[at:])
    flush()

    sizes, total = Counter(), 0
    for part, beside in found_parts:
        if part.texts and 0 not in beside:
            total += len(part.texts[0])
            for number in beside:
                sizes[number] += len(part.texts[0])
    layout = {n for n, size in sizes.items() if 2 * size > total and n in titled}
    return [part for part, beside in found_parts if beside <= layout]


def main_place(parts: list[Part]) -> str:
    """The place of the element that holds the article, if ``parts`` are a page's own text.

    An article element if there is text in one, else the innermost element with more than
    half of the text. Elements of one kind side by side count as one.
    """
    sizes, within = Counter(), Counter()
    for part in parts:
        sizes[part.place] += sum(map(len, part.texts))
    for place, size in sizes.items():
        steps = place.split("/")
        for depth in range(1, len(steps) + 1):
            within["/".join(steps[:depth])] += size
    for name in ARTICLES:
        named = [p for p in within if within[p] and p.endswith(f"/{name}")]
        if named:
            return max(named, key=lambda p: (within[p], -len(p), p))
    large = [p for p in within if 2 * within[p] > sizes.total()]
    return max(large, key=lambda p: (len(p), p), default="")


def inside(place: str, element: str) -> bool:
    return place == element or place.startswith(f"{element}/")


def page_frame(html: str) -> tuple[str, list[Part]]:
    """The place of a page's largest element, and the page with this element as one part.

    Around it, runs that repeat right after themselves are one part, a repeated group.
    """
    parts = page_parts(html)
    largest = main_place(parts)
    out: list[Part] = []
    for part in parts:
        if inside(part.place, largest):
            if not out or not out[-1].token.startswith("#main"):
                out.append(Part("#main", largest, []))
            if part.token == "#h1":
                out[-1] = out[-1]._replace(token="#main h1")
            out[-1].texts.extend(part.texts)
            continue
        out.append(part)
        for size in range(1, min(LONGEST_GROUP, len(out) - 1) + 1):
            tail = [p.token for p in out[-size:]]
            group = f"({''.join(tail)})+"
            if out[-size - 1].token == group:
                start = len(out) - size - 1
            elif [p.token for p in out[-2 * size : -size]] == tail:
                start = len(out) - 2 * size
            else:
                continue
            if out[start].place != out[-size].place:
                continue
            first, *others = out[start:]
            for other in others:
                first.texts.extend(other.texts)
            out[start:] = [first._replace(token=group)]
            break
    return largest, out


def with_digest(part: Part, mark: str = "=") -> str:
    """The token of a part as one page has it, with the digest of its text."""
    if not part.texts:
        return part.token
    digest = blake2b("\n".join(part.texts).encode("utf-8", "replace"), digest_size=8).hexdigest()
    return f"{part.token}{mark}{digest}"


def align(wrapper: list[str], other: list[str]) -> list[str]:
    """The wrapper that covers both: optional groups for what one lacks, slots where texts differ."""

    def split(token: str) -> tuple[str, str]:
        token = token[1:-2] if token.startswith("[") else token
        key, _, digest = token.replace("!", "=").partition("=")
        return key, digest

    def both(a: str, b: str) -> str:
        (key, ours), (_, theirs) = split(a), split(b)
        token = f"{key}!{ours}" if ours and ours == theirs else key
        return f"[{token}]?" if a.startswith("[") or b.startswith("[") else token

    def optional(tokens: list[str]) -> list[str]:
        return [t if t.startswith("[") else f"[{t}]?" for t in tokens]

    ours, theirs = [split(t)[0] for t in wrapper], [split(t)[0] for t in other]
    if ours == theirs:
        return list(map(both, wrapper, other))
    out: list[str] = []
    for kind, a, b, c, d in SequenceMatcher(None, ours, theirs, autojunk=False).get_opcodes():
        if kind == "equal":
            out += map(both, wrapper[a:b], other[c:d])
        else:
            out += optional(wrapper[a:b]) + optional(other[c:d])
    return out


def article(parts: list[Part], wrapper: str) -> str:
    """The article of a page, read through the wrapper of its template."""
    constant = {token.strip("[]?") for token in wrapper.split("\n") if "!" in token}
    parts = [part for part in parts if part.texts]
    own = [not constant or with_digest(part, "!") not in constant for part in parts]
    if not any(own):  # all pages of the template are alike
        own = [True] * len(parts)
    main = main_place([part for part, is_own in zip(parts, own) if is_own])
    chosen = {i for i, part in enumerate(parts) if inside(part.place, main)}
    if chosen and not any(parts[i].token in ("#h1", "#main h1") for i in chosen):
        titles = [i for i in range(min(chosen)) if own[i] and parts[i].token == "#h1"]
        if titles:
            title, last = titles[-1], max(chosen)
            around = parts[title].place
            while not inside(main, around):
                around = around.rpartition("/")[0]
            for i, part in enumerate(parts):
                near = title <= i <= last if around in ("", "/body") else inside(part.place, around)
                if own[i] and near:
                    chosen.add(i)
    return "\n".join(text for i in sorted(chosen) for text in parts[i].texts)


WRAPPER = "host string, template string, tokens string"


def _page_wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper per host and template for the pages of a task."""
    held: dict[tuple[str, str], list[str]] = {}
    for pages in batches:
        for host, html in zip(pages["host"], pages["html"]):
            template, parts = page_frame(html or "")
            tokens = list(map(with_digest, parts))
            known = held.get((host, template))
            if known is None:
                held[host, template] = tokens
            elif known != tokens:  # a copy of the page tells nothing new
                held[host, template] = align(known, tokens)
    rows = [(host, template, "\n".join(tokens)) for (host, template), tokens in held.items()]
    yield pd.DataFrame(rows, columns=["host", "template", "tokens"])


def _merged(wrappers: pd.DataFrame) -> pd.DataFrame:
    """One wrapper from those of a host and template."""
    first, *others = sorted(set(wrappers["tokens"]))
    merged = first.split("\n")
    for tokens in others:
        merged = align(merged, tokens.split("\n"))
    return wrappers.head(1).assign(tokens="\n".join(merged))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Rows (host, template, tokens): the wrappers of ``pages`` (host, html)."""
    n_tasks = pages.rdd.getNumPartitions()
    found = pages.select("host", "html").mapInPandas(_page_wrappers, WRAPPER)
    found = found.withColumn("task", F.spark_partition_id())
    while n_tasks > 1:
        n_tasks = -(-n_tasks // FAN_IN)
        found = found.withColumn("task", F.floor(F.col("task") / FAN_IN).cast("int"))
        found = found.groupBy("host", "template", "task").applyInPandas(_merged, found.schema)
    return found.drop("task")


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main text of every page, with its length."""
    spark = pages.sparkSession
    host = F.coalesce(F.lower(F.regexp_extract("url", "^[a-zA-Z]+://([^/?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", host.alias("host"), "html")

    # written, so that Spark knows their size and can choose the join by it
    path = fresh_dir(spark, "page_wrappers")
    infer_wrappers(pages).write.parquet(path)
    wrappers = spark.read.parquet(path)

    texts_type = pa.list_(pa.list_(pa.string()))

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            frames = [page_frame(html or "") for html in batch["html"].to_pylist()]
            texts = [[part for part in parts if part.texts] for _, parts in frames]
            columns = [
                batch["page_id"],
                batch["url"],
                batch["host"],
                pa.array([template for template, _ in frames], pa.string()),
                pa.array([[p.token for p in parts] for parts in texts], pa.list_(pa.string())),
                pa.array([[p.place for p in parts] for parts in texts], pa.list_(pa.string())),
                pa.array([[p.texts for p in parts] for parts in texts], texts_type),
            ]
            yield pa.RecordBatch.from_arrays(columns, framed_as.names)

    strings = ArrayType(StringType())
    framed_as = StructType(pages.schema.fields[:3]).add("template", "string")
    framed_as = framed_as.add("parts", strings).add("places", strings).add("texts", ArrayType(strings))

    @F.pandas_udf("string")
    def read(parts: pd.Series, places: pd.Series, texts: pd.Series, wrapper: pd.Series) -> pd.Series:
        found = []
        for page, tokens in zip(zip(parts, places, texts), wrapper):
            found.append(article([Part(p, at, list(t)) for p, at, t in zip(*page)], tokens))
        return pd.Series(found, dtype=object)

    return (
        pages.mapInArrow(framed, framed_as)
        .join(wrappers, ["host", "template"])
        .select("page_id", "url", read("parts", "places", "texts", "tokens").alias("text"))
        .withColumn("n_chars", F.char_length("text").cast("long"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every crawled page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
