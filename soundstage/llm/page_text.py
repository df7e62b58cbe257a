"""Main text of web pages, by a wrapper induced from the pages of each host.

The trees of a host's pages are aligned by simple tree matching and merged into
one wrapper. Counted over all pages, a text that nearly every page with a node of
the wrapper has there is constant and belongs to the template; all other texts
vary and are content. Pages of one outline are aligned once.

The main text is what the article or main element holds, or else the page's
varying texts, without the parts that are or call themselves menus, headers,
footers, adverts, comments and the like.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from soundstage.llm import page_tree
from soundstage.session import materialize

# Share of the different pages with a node that have a constant text there.
TEMPLATE_SHARE = 0.8
# A wrapper leaves out nodes that a smaller share of a host's pages has; their texts count as varying.
NODE_SHARE = 0.005

INTS = pa.list_(pa.int32())
LINES = {
    "outline": pa.string(), "layout": pa.int64(), "content": pa.int64(), "lines": pa.list_(pa.string()), "nodes": INTS,
    "keys": pa.list_(pa.int64()), "starts": INTS, "ends": INTS, "parts": pa.list_(INTS),
}


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
               template_share: float = TEMPLATE_SHARE) -> DataFrame:
    """One row per page: page_id, url, text (blocks in page order, one per line).

    A null, empty or text-free page has an empty text. A page without a readable
    host, or whose host has no other page, is judged by itself. Repeated rows and
    null ids each give a row. Other columns are not read. Inside an article or
    main element every text stays, constant or not; elsewhere a constant text
    stays only between varying ones of the element that holds it.
    """
    source = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"),
        F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]+)", 1)).alias("host"),
    )
    id_type = source.schema["page_id"].dataType.simpleString()
    read = materialize(source.mapInArrow(
        _read_pages,
        f"page_id {id_type}, url string, host string, outline string, layout bigint, content bigint, lines array<string>, "
        "nodes array<int>, keys array<bigint>, starts array<int>, ends array<int>, parts array<array<int>>",
    ), "page-lines")
    constant = _constant_texts(read, template_share)
    return read.join(constant, ["host", "layout"], "left").select(
        "page_id", "url", "lines", "nodes", "keys", "starts", "ends", "parts", "constant_nodes", "constant_keys"
    ).mapInArrow(_extract, f"page_id {id_type}, url string, text string")


def _read_pages(batches):
    for batch in batches:
        found = {name: [] for name in LINES}
        for html in batch.column("html"):
            page = page_tree.Page(html.as_py())
            outline = page.outline()
            found["outline"].append(outline)
            found["layout"].append(page_tree.text_key(outline))
            found["content"].append(page_tree.text_key("\n".join(page.lines)))
            found["lines"].append(page.lines)
            found["nodes"].append([None if n is None else n.number for n in page.nodes])
            found["keys"].append([None if n is None else page_tree.text_key(t) for n, t in zip(page.nodes, page.lines)])
            found["starts"].append([s[0] for s in page.spans])
            found["ends"].append([s[1] for s in page.spans])
            found["parts"].append([p for p in page.parts if p[0] < p[1]])
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("page_id", "url", "host")] + [pa.array(found[c], t) for c, t in LINES.items()],
            names=["page_id", "url", "host", *LINES],
        )


def _constant_texts(read: DataFrame, share: float) -> DataFrame:
    """(host, layout, constant_nodes, constant_keys): the template's texts on pages of each outline, and their nodes."""
    count = F.count(F.lit(1))
    different = materialize(
        read.where("host != ''").groupBy("host", "content", "layout").agg(
            F.first("outline").alias("outline"),
            F.first(F.array_distinct(F.filter(F.arrays_zip("nodes", "keys"), lambda t: t["nodes"].isNotNull()))).alias("texts"),
        ), "page-frames",
    )
    layouts = materialize(
        different.groupBy("host", "layout").agg(F.first("outline").alias("outline"), count.alias("pages")), "page-outlines"
    )
    slots = materialize(_slots(layouts), "page-slots")
    texts = different.select("host", "layout", F.explode("texts").alias("t")).groupBy(
        "host", "layout", F.col("t.nodes").alias("node"), F.col("t.keys").alias("key")
    ).agg(count.alias("uses"))
    placed = materialize(texts.join(slots.drop("pages"), ["host", "layout", "node"]), "page-texts-placed")
    with_slot = slots.select("host", "layout", "slot", "pages").distinct().groupBy("host", "slot").agg(F.sum("pages").alias("pages"))
    constant = placed.groupBy("host", "slot", "key").agg(F.sum("uses").alias("uses")).where("uses > 1").join(
        with_slot, ["host", "slot"]
    ).where(F.col("uses") >= share * F.col("pages"))
    return materialize(
        placed.join(constant.select("host", "slot", "key"), ["host", "slot", "key"], "left_semi")
        .groupBy("host", "layout").agg(F.collect_list(F.struct("node", "key")).alias("t"))
        .select("host", "layout", F.col("t.node").alias("constant_nodes"), F.col("t.key").alias("constant_keys")),
        "page-templates",
    )


def _slots(layouts: DataFrame) -> DataFrame:
    """(host, layout, pages, node, slot): the wrapper's node that each node of an outline matches.

    Partitions first merge their share of a host's outlines, then the hosts' partial wrappers are merged.
    """
    spark = layouts.sparkSession
    wrappers = layouts.select("host", "outline", "pages")
    for keys in (["host", "outline"], ["host"]):
        wrappers = wrappers.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys).sortWithinPartitions(
            "host", F.desc("pages"), "outline"
        ).mapInArrow(_merge_outlines, "host string, outline string, pages bigint")
    aligned = layouts.join(wrappers.select("host", F.col("outline").alias("wrapper")), "host").select(
        "host", "layout", "pages", "outline", "wrapper"
    ).mapInArrow(_align, "host string, layout bigint, pages bigint, slots array<int>")
    return aligned.select("host", "layout", "pages", F.posexplode("slots").alias("node", "slot")).where("slot IS NOT NULL")


def _merge_outlines(batches):
    """One wrapper for each host in rows sorted by host; only the current one is held."""
    host, wrapper, pruned_at = None, None, 0

    def row():
        page_tree.prune(wrapper, NODE_SHARE * wrapper.pages)
        return pa.RecordBatch.from_pydict({"host": [host], "outline": [page_tree.write_outline(wrapper)], "pages": [wrapper.pages]})

    for batch in batches:
        for next_host, outline, pages in zip(*(batch.column(c).to_pylist() for c in ("host", "outline", "pages"))):
            # Outlines of pages come without counts, partial wrappers with them.
            tree = page_tree.read_outline(outline, pages if outline.startswith("0:0:") else 0)
            if next_host != host:
                if wrapper:
                    yield row()
                host, wrapper, pruned_at = next_host, tree, 2 * pages
                continue
            page_tree.merge_trees(wrapper, tree)
            if wrapper.pages >= pruned_at:
                page_tree.prune(wrapper, NODE_SHARE * wrapper.pages)
                pruned_at = 2 * wrapper.pages
    if wrapper:
        yield row()


def _align(batches):
    known, wrapper = None, None
    for batch in batches:
        slots = []
        for outline, text in zip(batch.column("outline").to_pylist(), batch.column("wrapper").to_pylist()):
            if text != known:
                known, wrapper = text, page_tree.read_outline(text)
            slots.append(page_tree.slots_of(wrapper, page_tree.read_outline(outline)))
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in ("host", "layout", "pages")] + [pa.array(slots, INTS)], names=["host", "layout", "pages", "slots"]
        )


def main_lines(lines: list[str], constant: list[bool], spans: list[tuple[int, int]], parts: list[list[int]]) -> list[str]:
    """Lines of the main text; ``constant`` says which belong to the template, ``spans`` and ``parts`` are those of a page."""
    article, shown = [False] * len(lines), [True] * len(lines)
    aside_until, plain, framed = 0, [], []
    for first, after, kind, is_article in parts:
        if is_article and not kind:
            (plain if first >= aside_until else framed).append((first, after))
        if kind:
            aside_until = max(aside_until, after)
    # An article stands in a part named like an aside only if that part frames the page.
    articles = plain or framed[:1]
    for first, after in articles:
        article[first:after] = [True] * (after - first)
    for first, after, kind, _ in parts:
        frames = not plain and any(first <= a and b <= after for a, b in articles)
        if kind == page_tree.FORM and not frames:
            frames = 2 * sum(map(len, lines[first:after])) > sum(map(len, lines))
        if kind and not frames:
            shown[first:after] = [False] * (after - first)
    varying = [s and not c and not a for s, c, a in zip(shown, constant, article)]
    inside = [s and a for s, a in zip(shown, article)]

    def size(chosen):
        return sum(len(t) for t, c in zip(lines, chosen) if c)

    if articles and size(inside) >= size(varying):
        return [t for t, c in zip(lines, inside) if c]
    if not any(varying) and not any(inside):
        return [t for t, s in zip(lines, shown) if s]
    before = [0]
    for v, i in zip(varying, inside):
        before.append(before[-1] + (v or i))
    return [
        t for i, (t, (first, after)) in enumerate(zip(lines, spans))
        if varying[i] or inside[i] or shown[i] and before[first] < before[i] < before[after]
    ]


def _extract(batches):
    names = ("lines", "nodes", "keys", "starts", "ends", "parts", "constant_nodes", "constant_keys")
    for batch in batches:
        texts = []
        for row in zip(*(batch.column(c) for c in names)):
            lines, nodes, keys, starts, ends, parts, constant_nodes, constant_keys = (v.as_py() for v in row)
            template = set(zip(constant_nodes or (), constant_keys or ()))
            constant = [t in template for t in zip(nodes, keys)]
            texts.append("\n".join(main_lines(lines, constant, list(zip(starts, ends)), parts)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"]
        )
