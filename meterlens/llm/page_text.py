"""Main text of web pages, with templates deduced from pages of the same host.

The tokens of a page are its containers (element, class and id, below their parents) and
the text blocks that these hold. Tokens that occur on the same pages of a host form an
equivalence class. A class of two or more tokens on enough pages is valid, and it nests
in the page by its containers: a block in one class with its container stands wherever
the container does, so it is template text, also inside an article. The other blocks fill
the slots of the template. Among the slots, elements and names are hints that tell the
article from menus, adverts, comments and the like.

Where most text of a class's pages never changes, the pages are copies of one article,
and the class is no template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm import common
from meterlens.session import Scratch, materialize

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|svg|textarea|select|iframe|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attributes>(?:[^<>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
CONTAINERS = frozenset("body main article section div header footer nav aside form ul ol table dialog figure details".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dl dt dd tr pre blockquote address hr figcaption summary fieldset legend caption".split())
MAIN_TAGS = frozenset(("main", "article"))
#: The page itself, the container of all others.
ROOT = 0
#: Elements and words in class, id or role that never hold article text.
SIDE_TAGS = frozenset("nav aside footer form dialog".split())
SIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|footer|sidebar|aside|widgets?|"
    r"cookies?|consent|notices?|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|"
    r"comments?|replies|disqus|related|recommended|pagination|contentinfo|complementary|masthead)(?:$|[\s_-])",
    re.I,
)
#: The sections of an article are named for their subjects; only these names still count there.
SIDE_SECTIONS = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|comments?|replies|disqus|related|recommended|newsletter)(?:$|[\s_-])", re.I)


def token_key(path: int, text: str) -> int:
    """A token below the container ``path``: another container or a text block."""
    import xxhash

    return xxhash.xxh64_intdigest(f"{path} {text}") - (1 << 63)


@dataclass(slots=True)
class Slot:
    """A container on one page, and how its element and names are judged."""

    path: int
    tag: str
    side: bool
    main: bool
    fenced: bool = False
    link_chars: int = 0


def read_page(source: str) -> tuple[list[Slot], list[tuple[Slot, str]]]:
    """A page's containers, and its text blocks in page order with their container.

    Elements that are never closed end with their parent; a stray end tag is ignored.
    Buttons hold no text. Time and memory grow with the page, however deep it nests.
    """
    root = Slot(ROOT, "", False, False)
    slots, stack, blocks = [root], [root], []
    still_open: Counter[str] = Counter()
    text: list[str] = []
    links = position = button = 0

    def add(piece: str) -> None:
        if piece and not button:
            text.append(piece)
            stack[-1].link_chars += len(piece) * links

    def finish() -> None:
        block = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if block:
            blocks.append((stack[-1], block))

    for m in MARKUP.finditer(source):
        add(source[position : m.start()])
        position = m.end()
        tag = (m["tag"] or "").lower()
        if tag == "a":
            links = 0 if m["end"] else 1
        elif tag == "button":
            button = 0 if m["end"] else len(stack)
            text.append(" ")
        elif tag in ("br", "td", "th", "img", "option", "input"):
            text.append(" ")
        if tag not in BLOCKS:
            continue
        finish()
        links = 0
        if tag not in CONTAINERS:
            continue
        if m["end"]:
            while still_open[tag]:
                closed = stack.pop().tag
                still_open[closed] -= 1
                if closed == tag:
                    break
            if len(stack) < button:
                button = 0
            continue
        above = stack[-1]
        names = " ".join(n.strip("\"'") for n in NAMES.findall(m["attributes"]))
        side_names = SIDE_SECTIONS if tag == "section" and above.main else SIDE_NAMES
        named = tag != "body" and tag not in MAIN_TAGS and bool(side_names.search(names))
        own_side = tag in SIDE_TAGS or tag == "header" and not above.main or named
        is_main = not own_side and (tag in MAIN_TAGS or names.lower() == "main")
        # An article inside a page-wide form, header or named container is still the article,
        # but not one inside a menu, an aside or the like, or a comment below an article.
        fenced = above.fenced or tag in SIDE_TAGS and tag != "form" or own_side and above.main
        side = own_side or above.side and not (is_main and not fenced)
        path = token_key(above.path, f"<{tag} {re.sub(r'[0-9]+', '', names)}>")
        slot = Slot(path, tag, side, is_main or above.main, fenced)
        slots.append(slot)
        stack.append(slot)
        still_open[tag] += 1
    add(source[position:])
    finish()
    return slots, blocks


def main_text(source: str, template: frozenset[int] = frozenset()) -> str:
    """The text blocks in the slots of the template, joined by two line feeds.

    Text in main and article elements goes before other text, unless there is over twice
    as much of the other: then the elements hold teasers.
    """
    own = [(s, b) for s, b in read_page(source)[1] if not s.side]
    if template:
        own = [(s, b) for s, b in own if s.path not in template and token_key(s.path, b) not in template]
    chars = [sum(len(b) for s, b in own if s.main == main) for main in (False, True)]
    in_main = chars[1] > 0 and 2 * chars[1] >= chars[0]
    return "\n\n".join(b for s, b in own if s.main == in_main)


def _token_rows(batch: pa.RecordBatch) -> list:
    """One row per page and token outside the parts that names and elements rule out."""
    rows = []
    for host, page, source in zip(*(c.to_pylist() for c in batch.columns), strict=True):
        slots, blocks = read_page(source)
        own = [(s, b) for s, b in blocks if not s.side]
        page_chars = sum(len(b) for _, b in own)
        tokens: dict[int, list[int]] = {}
        for s in slots:
            if not s.side:
                tokens.setdefault(s.path, [s.path, 0, 0])[2] += 0 if s.main else s.link_chars
        for s, b in own:
            tokens[s.path][1] += len(b)
            tokens.setdefault(token_key(s.path, b), [s.path, 0, 0])[1] += len(b)
        rows += [(host, page, token, *counts, page_chars) for token, counts in tokens.items()]
    return [list(c) for c in zip(*rows, strict=True)] or [[]] * 7


def host_templates(pages: DataFrame, scratch: Scratch, min_pages: int = 5, min_share: float = 0.02) -> DataFrame:
    """Per ``host``, the tokens that are its template text (``template``).

    ``pages`` has ``host``, ``page`` (a hash) and ``html``. A class needs ``min_pages``
    pages, as on fewer a repeated line is no evidence, and ``min_share`` of the host's
    pages. So a template holds at most ``1 / min_share`` times the tokens of a mean page.
    Outside main elements, containers that are mostly links belong to the template too.
    """
    fields = "host string, page long, token long, path long, chars long, link_chars long, page_chars long"
    found = common.map_batches(pages.select("host", "page", "html"), fields, lambda: _token_rows)
    tokens = found.groupBy("host", "token", "path").agg(
        F.count("*").alias("pages"), F.bit_xor("page").alias("vector"), F.sum("chars").alias("chars"),
        F.sum("link_chars").alias("link_chars"), F.sum("page_chars").alias("page_chars"),
    )
    frequent = scratch.materialize(tokens.where(F.col("pages") >= min_pages), "page_tokens")
    hosts = frequent.where(F.col("token") == ROOT).select("host", F.col("pages").alias("host_pages"))
    spread = frequent.join(hosts, "host").where(F.col("pages") >= min_share * F.col("host_pages"))
    # All tokens of a class stand on the same pages, so a class is no longer than a page.
    classes = spread.groupBy("host", "vector", "pages").agg(
        F.collect_list(F.struct("token", "path", "chars", "link_chars")).alias("tokens"),
        F.sum(F.when(F.col("token") != F.col("path"), F.col("chars")).otherwise(0)).alias("fixed_chars"),
        F.max("page_chars").alias("page_chars"),
    )
    containers = "transform(filter(tokens, t -> t.token = t.path), t -> t.path)"
    fixed = "t.token <> t.path AND array_contains(containers, t.path) AND 2 * fixed_chars < page_chars"
    linked = "t.token = t.path AND t.link_chars > 0.6 * t.chars AND 2 * t.chars < page_chars"
    nested = classes.where("size(tokens) > 1").withColumn("containers", F.expr(containers))
    chosen = nested.select("host", F.explode(F.expr(f"filter(tokens, t -> ({fixed}) OR ({linked}))")).alias("t"))
    return chosen.groupBy("host").agg(F.collect_list("t.token").alias("template"))


def extract_text(
    pages: DataFrame, scratch: Scratch, html_column: str = "html", url: str = "url", keep: list[str] | None = None,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Add ``text`` and ``n_chars`` (code points) to every page.

    Character references are decoded, white space inside a block becomes one blank, and
    blocks are joined by two line feeds. A NULL, empty or text-free page gives an empty
    text. Pages without a readable host are read without a template. Repeated pages count
    as pages of their own and get equal texts; very long ones are read whole. Templates go
    to all workers while they take at most ``broadcast_bytes``, and by a join beyond that.
    """
    host = F.lower(F.regexp_extract(F.col(url), r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    known = pages.select(host.alias("host"), F.xxhash64(url, html_column).alias("page"), F.col(html_column).alias("html"))
    found = host_templates(known.where("host <> '' AND html IS NOT NULL"), scratch)
    templates = scratch.materialize(found.toDF("_host", "_template"), "host_templates")
    size = templates.agg(F.sum(F.octet_length("_host") + 8 * F.size("_template") + 64)).first()[0] or 0
    if size <= broadcast_bytes:
        templates = F.broadcast(templates)
    names = [c for c in (pages.columns if keep is None else keep) if c.lower() not in ("text", "n_chars")]
    source = pages.select(*names, host.alias("_host"), F.col(html_column).alias("_html"))
    joined = source.join(templates, "_host", "left")

    def start():
        def work(rows: list[dict]) -> list[list]:
            texts = [main_text(r["html"] or "", frozenset(r["template"] or ())) for r in rows]
            return [texts, [len(t) for t in texts]]

        return work

    page = F.struct(F.col("_html").alias("html"), F.col("_template").alias("template")).alias("_page")
    return common.add_columns(joined.select(*names, page), "_page", "text string, n_chars long", start, names)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    with Scratch(spark) as scratch:
        found = extract_text(common.load(spark, tables_dir, "pages"), scratch, keep=["page_id", "url"])
        return materialize(found, "page_texts")
