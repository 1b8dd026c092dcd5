"""Main text of web pages, with templates learned from pages of the same host.

A page's text blocks lie at paths of its tree, such as html/body/article/p. The
trees of a host are aligned with its most frequent one by simple tree matching,
so that slots of pages with small differences fall together. A slot whose text
is the same on every page is template; slots with varying text hold content.
What varies but is no article, such as menus, adverts or reader comments, is
known by its element, its role or its class names.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlens.llm.tables import read_table

HOST_SHARES = 64
"""Tasks over which the pages of one host are spread."""
TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|title|textarea|svg|object)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][^\s/>]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)(?:>|\Z)"
    r"|<[!?/][^>]*(?:>|\Z)", re.S | re.I)
ATTRIBUTE = re.compile(r"([a-z-]+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
ASIDES = set("aside button dialog footer form head menu nav select".split())
ASIDE_ROLES = set("alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split())
ASIDE_WORDS = set("""ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer
    gdpr masthead menu modal nav navbar navigation newsletter notice notices paywall popup promo promoted promotion related replies reply respond share sharing sidebar
    signup social sponsor sponsored subscribe subscription toolbar widget""".split())
"""Class and id words of parts beside the article."""
STATES = set("allowed closed disabled enabled has hide is no not off on open opened show with without".split())
"""Words that make a class name say something about the part it stands at, as in "has-sidebar" or "comments-open"."""
CLOSED_BY = {"p": BLOCKS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}}
"""Open elements that the start of another one ends."""


def text_blocks(page: str) -> Iterator[tuple[str, bool, bool, str]]:
    """Path, whether it lies beside the article, whether in a main element, and text of each block."""
    opened = [("", "", False, False)]  # name, path, beside, main
    pieces: list[str] = []
    at = 0

    def block():
        text = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        return [(opened[-1][1], opened[-1][2], opened[-1][3], text)] if text else []

    for tag in TAG.finditer(page):
        if tag.start() > at:
            pieces.append(page[at : tag.start()])
        at = tag.end()
        name = (tag["name"] or "").lower()
        if not name:
            continue
        if name not in BLOCKS:
            if name in VOID:
                pieces.append(" ")
                continue
            if name not in ASIDES and "class" not in tag["rest"] and "role" not in tag["rest"] and not any(o[0] == name for o in opened[-1:]):
                continue  # an inline element: its text belongs to the block around it
        if tag["close"]:
            if any(o[0] == name for o in opened):
                yield from block()
                while opened.pop()[0] != name:
                    pass
            continue
        words = {k.lower(): (a or b or c).lower() for k, a, b, c in ATTRIBUTE.findall(tag["rest"])} if tag["rest"].strip() else {}
        marks = re.sub(r"\d+", "", f"{words.get('class', '')} {words.get('id', '')}")
        names = [set(re.split(r"[^a-z]+", mark)) for mark in marks.split()]
        named = set().union(*names)
        beside = (name in ASIDES or name == "header" and not opened[-1][3] or words.get("role") in ASIDE_ROLES
                  or words.get("aria-hidden") == "true" or bool(re.search(r"(^|\s)hidden(\s|$)", tag["rest"])) or "display:none" in words.get("style", "").replace(" ", "")
                  or name not in ("html", "body", "main") and any(n & ASIDE_WORDS and not n & STATES for n in names))
        if name not in BLOCKS and not beside:
            continue
        yield from block()
        if name == "hr":
            continue
        while opened[-1][0] in CLOSED_BY and name in CLOSED_BY[opened[-1][0]]:
            opened.pop()
        _, path, outer, main = opened[-1]
        opened.append((name, f"{path}/{name}" + ("." + ".".join(sorted(named - {""})) if named - {""} else ""), (outer and name != "main") or beside, main or name in ("article", "main")))
    pieces.append(page[at:])
    yield from block()


def _content(page: str) -> list[tuple[str, str]]:
    """Path and text of the blocks that may be content: in the main elements, or anywhere on pages without one."""
    found = [b for b in text_blocks(page) if not b[1]]
    inside = [b for b in found if b[2]]
    return [(path, text) for path, _, _, text in inside or found]


def _tree(paths: list[str]) -> dict:
    root: dict = {}
    for path in paths:
        node = root
        for step in path.split("/")[1:]:
            node = node.setdefault(step, {})
    return root


def _match(one: dict, other: dict, path: str, other_path: str):
    """`match_trees` of two nodes; asks for the matches of their children by yielding the arguments."""
    left, right = list(one), list(other)
    best = [[(0, {})] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, a in enumerate(left, 1):
        for j, b in enumerate(right, 1):
            choices = [best[i - 1][j], best[i][j - 1]]
            if a.split(".")[0] == b.split(".")[0]:
                size, pairs = yield one[a], other[b], f"{path}/{a}", f"{other_path}/{b}"
                before = best[i - 1][j - 1]
                # Equal class names count a little, to settle which of several alike elements match.
                choices.append((before[0] + size + 10 + (a == b), before[1] | pairs | {f"{path}/{a}": f"{other_path}/{b}"}))
            best[i][j] = max(choices, key=lambda c: c[0])
    return best[-1][-1]


def match_trees(one: dict, other: dict) -> tuple[int, dict[str, str]]:
    """Simple tree matching of the children of two nodes: size, and the path in `other` of every matched path.

    Open matches wait in a list, so trees may be of any depth.
    """
    waiting, answer = [_match(one, other, "", "")], None
    while waiting:
        try:
            wanted = waiting[-1].send(answer)
        except StopIteration as done:
            waiting.pop()
            answer = done.value
        else:
            waiting.append(_match(*wanted))
            answer = None
    return answer


def learn_templates(pages: DataFrame, page: str, host: str, min_pages: int = 3) -> DataFrame:
    """`host` and the `template` paths whose text is the same on all its pages.

    At least `min_pages` pages with different content must have the slot, so
    copies of one page don't turn its article into template.
    """
    def slots(batches):
        for batch in batches:
            rows = []
            for name, source in zip(batch.column("host").to_pylist(), batch.column("page").to_pylist()):
                texts: dict[str, list[str]] = {}
                for path, text in _content(source or ""):
                    texts.setdefault(path, []).append(text)
                hashes = [xxhash.xxh64_intdigest("\n".join(t)) >> 1 for t in texts.values()]
                rows.append((name, xxhash.xxh64_intdigest(np.array(hashes).tobytes()) >> 1, "\n".join(texts), hashes))
            kinds = (pa.string(), pa.int64(), pa.string(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)],
                                             ["host", "content", "tree", "hashes"])

    def align(batches):
        for batch in batches:
            matched = []
            for tree, frequent in zip(batch.column("tree").to_pylist(), batch.column("frequent").to_pylist()):
                paths = tree.split("\n")
                pairs = {} if tree == frequent else match_trees(_tree(paths), _tree(frequent.split("\n")))[1]
                matched.append([pairs.get(p, p) for p in paths])
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("tree"), pa.array(matched, pa.list_(pa.string()))], ["host", "tree", "slots"])

    seen = pages.select(F.col(host).alias("host"), F.col(page).alias("page")).filter(F.col("host").isNotNull())
    distinct = (seen.mapInArrow(slots, "host string, content long, tree string, hashes array<long>").filter("tree <> ''")
                .groupBy("host", "content").agg(F.min(F.struct("tree", "hashes")).alias("one")).select("host", "one.*"))
    kept = distinct.select("host", "tree", F.posexplode("hashes").alias("place", "hash")).groupBy("host", "tree", "place").agg(
        F.min("hash").alias("low"), F.max("hash").alias("high"), F.count("*").alias("n"))
    trees = kept.filter("place = 0").select("host", "tree", "n")
    frequent = trees.groupBy("host").agg(F.max_by("tree", F.struct("n", "tree")).alias("frequent"))
    aligned = trees.join(frequent, "host").select("host", "tree", "frequent").mapInArrow(align, "host string, tree string, slots array<string>")
    placed = kept.join(aligned, ["host", "tree"]).select(
        "host", F.col("slots")[F.col("place")].alias("slot"), F.split("tree", "\n")[F.col("place")].alias("path"), "low", "high", "n")
    return (placed.groupBy("host", "slot").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"), F.collect_set("path").alias("paths"))
            .filter((F.col("low") == F.col("high")) & (F.col("n") >= min_pages))
            .groupBy("host").agg(F.array_distinct(F.flatten(F.collect_list("paths"))).alias("template")))


def extract_text(pages: DataFrame, page: str, url: str, text: str = "text") -> DataFrame:
    """Replaces a page's source by its main `text`, one line per block.

    Character references are decoded and white space inside a block becomes one
    space. Pages that are null, empty or without content get an empty text.
    Pages without a host are read without a template. All rows and other
    columns stay.
    """
    hosted = pages.withColumn("__host", F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]+)", 1)))
    hosted = hosted.withColumn("__host", F.when(F.col("__host") != "", F.col("__host")))
    # Pages of one host are spread over several tasks, each of which gets the host's template.
    templates = (learn_templates(hosted, page, "__host").withColumnsRenamed({"host": "__of", "template": "__template"})
                 .withColumn("__share", F.explode(F.sequence(F.lit(0), F.lit(HOST_SHARES - 1)))))
    share = F.pmod(F.xxhash64(url, F.length(page)), F.lit(HOST_SHARES))
    joined = hosted.join(templates, (F.col("__host") == F.col("__of")) & (share == F.col("__share")), "left").drop("__host", "__of", "__share")
    schema = pages.drop(page, text).schema
    kept = list(schema.names)

    def extract(batches):
        for batch in batches:
            texts = ["\n".join(t for path, t in _content(source or "") if not template or path not in template)
                     for source, template in zip(batch.column(page).to_pylist(), batch.column("__template").to_pylist())]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(texts, pa.string())], [*kept, text])

    return joined.mapInArrow(extract, schema.add(text, "string"))


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    pages = read_table(spark, source, "pages").select("page_id", "url", "html")
    return extract_text(pages, "html", "url").select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
