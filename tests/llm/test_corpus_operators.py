"""Corpus operators against plain versions, round trips and odd rows. All texts here are made up for the test."""

import collections
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from soundstage.llm import licence_scan, ngram_join, packing, page_text, quality, sharding, source_mixing, vector_dedup
from soundstage.llm.components import connected_components, merge_components, tree_roots
from soundstage.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from soundstage.llm.token_counts import chars_within, prefix_token_counts, tokens_within

SCHEMA = "doc_id bigint, text string, lang string, source string, kept string, digest string"
WORDS = [f"w{i}" for i in range(400)]


def rows_with_oddities():
    """Copies, near-copies, null, empty, blank and long texts, and a repeated row."""
    rng = np.random.default_rng(3)
    texts = []
    for _ in range(12):
        words = list(rng.choice(WORDS, rng.integers(8, 120)))
        changed = [*words]
        changed[len(words) // 2] = "changed"
        texts += [" ".join(words), "  " + "\t".join(words) + "\n", " ".join(changed)]
    texts += [None, "", " \n\t ", "one", "one", "One two", "a" * 3000, "é ñ 😀 " * 50, " ".join(rng.choice(WORDS, 9000))]
    rows = [(i, t, "en" if i % 3 else None, "big" if i % 2 else f"s{i % 5}", "clash", None) for i, t in enumerate(texts)]
    return [*rows, rows[0]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows_with_oddities(), SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_components(spark):
    links = spark.createDataFrame([(5, 4), (4, 3), (9, 8), (3, 5), (7, 7), (8, None), (10, 9)], "a int, b int")
    assert dict(connected_components(links).collect()) == {3: 3, 4: 3, 5: 3, 8: 8, 9: 8, 10: 8}


def test_components_from_trees(spark):
    parents = {1: 1, 2: 1, 3: 2, 4: 3, 5: 4, 6: 6, 8: 6, 9: 9}
    roots = tree_roots(spark.createDataFrame(list(parents.items()), "child int, parent int"))
    assert dict(roots.collect()) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 6, 8: 6, 9: 9}
    merged = merge_components(roots, spark.createDataFrame([(8, 5), (5, 8), (2, 3)], "a int, b int"))
    assert dict(merged.collect()) == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 6: 1, 8: 1, 9: 9}


def test_exact_duplicates(docs, no_docs):
    groups = collections.defaultdict(list)
    for i, text, *_ in rows_with_oddities():
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups[hashlib.sha256(bare.encode()).hexdigest()].append((-len(text or ""), i))
    expected = sorted((i, min(g)[1], len(g), i == min(g)[1], h) for h, g in groups.items() for _, i in g)
    for share in (0.001, 0.2):
        assert sorted(map(tuple, exact_duplicates(docs, frequent_share=share).collect())) == expected
    assert drop_exact_duplicates(docs).columns == docs.columns
    assert exact_duplicates(no_docs).count() == 0


def test_near_copies(docs, no_docs):
    for words, percent in ((3, 90), (5, 80), (2, 60)):
        sets = {}
        for i, text, *_ in rows_with_oddities():
            found = [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
            size = min(words, len(found))
            sets[i] = {tuple(found[k:k + size]) for k in range(len(found) - size + 1)} if found else set()
        group = {i: i for i in sets}
        for _ in sets:
            for i, a in sets.items():
                for j, b in sets.items():
                    if a and b and 100 * len(a & b) >= percent * len(a | b):
                        group[i] = group[j] = min(group[i], group[j])
        got = {r[0]: (r[1], r[2]) for r in ngram_join.near_copies(docs, words, percent).collect()}
        assert got == {i: (len(s), group[i]) for i, s in sets.items()}
    assert ngram_join.near_copies(no_docs).count() == 0


def test_sketches_tell_long_texts_apart(spark):
    """Long texts with much in common, but too little, are ruled out before their texts are compared."""
    # Made-up word hashes: 2 shares 85 % with 1, and 3 shares 50 %.
    numbers = np.random.default_rng(1).integers(0, 2 ** 63, 30_000).astype(np.uint64)
    sets = {1: numbers[:10_000], 2: numbers[800:10_800], 3: numbers[3_333:13_333]}
    for a, b in ((1, 2), (1, 3), (2, 3)):
        wide = [ngram_join.wide_parity_bits(sets[i]) for i in (a, b)]
        assert ngram_join.parity_distance(*wide) <= len(np.setxor1d(sets[a], sets[b]))
    short = ngram_join.wide_parity_bits(numbers[:8_000])
    assert len(short) < len(wide[0])
    assert ngram_join.parity_distance(short, ngram_join.wide_parity_bits(sets[1])) <= 2_000
    rows = [(i, len(s), bytearray(ngram_join.wide_parity_bits(s).tobytes())) for i, s in sets.items()]
    sketches = spark.createDataFrame(rows, "doc_id bigint, n bigint, wide binary")
    pairs = spark.createDataFrame([(1, 2), (1, 3)], "a bigint, b bigint")
    assert [tuple(r) for r in ngram_join._close(pairs, sketches, 80).collect()] == [(1, 2)]


def test_prefix_token_counts(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)

    def tokens(text):
        return len(library.encode(text, add_special_tokens=False).ids)

    counts = prefix_token_counts(docs, path).withColumn("cut", tokens_within("prefix_tokens", 17)).withColumn(
        "fits", chars_within("prefix_tokens", 9)
    )
    texts = {r[0]: r[1] or "" for r in rows_with_oddities()}
    for doc_id, size, prefix, cut, fits in counts.collect():
        plain = library.normalizer.normalize_str(texts[doc_id])
        assert size == len(texts[doc_id].encode())
        for end in range(1, len(plain) + 1, max(1, len(plain) // 20)):
            assert prefix[end - 1] == tokens(plain[:end])
        assert cut == tokens(plain[:17])
        assert tokens(plain[:fits]) <= 9
    assert prefix_token_counts(no_docs, path).count() == 0


def test_packing_is_a_round_trip(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs.dropDuplicates(["doc_id"]), path, end_id=1).collect()
    texts = {r[0]: r[1] or "" for r in rows_with_oddities()}
    ids, windows = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        assert zlib.crc32(p.ids) == p.ids_crc32 and len(p.ids) == 4 * p.length
        ids[p.doc_id].append((p.start, list(np.frombuffer(p.ids, "<u4"))))
        windows[p.sequence_id].append((p.offset, p.length, p.window))
    for doc_id, text in texts.items():
        joined = []
        for start, part in sorted(ids[doc_id]):
            assert start == len(joined)
            joined += part
        assert joined == [*library.encode(text, add_special_tokens=False).ids, 1]
    for parts in windows.values():
        at = 0
        for offset, length, window in sorted(parts):
            assert offset == at
            at += length
        assert at <= window
    assert packing.pack_documents(no_docs, path, end_id=1).count() == 0


def test_mixing_reaches_the_weights(spark, docs, no_docs):
    many = spark.range(30000).select(
        F.col("id").alias("doc_id"), F.lit("x" * 9).alias("text"), F.when(F.col("id") % 3 == 0, "a").alias("source")
    )
    weights = spark.createDataFrame([("a", 3.0), (None, 1.0), ("absent", 0.0)], "source string, weight double")
    sizes = {r[0]: r[1] for r in source_mixing.mix_sources(many, weights).groupBy("source").count().collect()}
    assert abs(sizes["a"] / 22500 - 1) < 0.05 and abs(sizes[None] / 7500 - 1) < 0.05
    first = source_mixing.mix_sources(docs).collect()
    assert sorted(map(str, first)) == sorted(map(str, source_mixing.mix_sources(docs).collect()))
    assert source_mixing.mix_sources(no_docs).count() == 0


def test_similar_vectors(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(30, 16))
    rows = [(i, int(i % 2), (base[i % 30] + 0.1 * rng.normal(size=16)).tolist()) for i in range(240)]
    odd = [None, [], [0.0] * 16, [None, *[1.0] * 15], [float("nan")] * 16, [1.0, 2.0]]
    rows += [(1000 + i, 1, v) for i, v in enumerate(odd)] + [(2000, None, rows[0][2]), (2001, 0, rows[0][2])]
    got = {r[0]: (r[1], r[2], r[3]) for r in vector_dedup.similar_vectors(
        spark.createDataFrame(rows, "vec_id bigint, label int, embedding array<double>")).collect()}
    valid = {i: (g, np.array(v, float)) for i, g, v in rows if g is not None and v and len(v) == 16 and None not in v
             and np.isfinite(v).all() and any(v)}
    links = {i: [] for i, *_ in rows}
    for i, (g, a) in valid.items():
        links[i] = [j for j, (h, b) in valid.items()
                    if i != j and g == h and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.93]
    group = {i: i for i in links}
    for _ in range(20):
        for i, near in links.items():
            group[i] = min([group[i], *(group[j] for j in near)])
    assert got == {i: (len(near), group[i], group[i] == i) for i, near in links.items()}


def test_similar_vectors_in_a_crowd(spark):
    """Pairs just above the cosine are found among vectors that all point much the same way."""
    rng = np.random.default_rng(5)
    own = rng.normal(size=(3000, 64)) / 8
    own[100:200] = 0.7 * own[:100] + 0.51 ** 0.5 * own[100:200]
    rows = 2 * np.eye(64)[0] + own
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    near = rows @ rows.T >= 0.93
    table = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(rows)], "vec_id int, label int, embedding array<double>")
    got = {r.vec_id: r.n_links for r in vector_dedup.similar_vectors(table, window=100).collect()}
    assert near.sum() > 3100 and got == {i: int(n) - 1 for i, n in enumerate(near.sum(axis=1))}


def test_quality_is_learnt(spark, no_docs):
    rng = np.random.default_rng(2)
    rows = [(i, " ".join(w + "###" * (i % 2) for w in rng.choice(WORDS, rng.integers(20, 90))), i % 2) for i in range(600)]
    table = spark.createDataFrame([*rows, (9000, None, 1), (9001, "", None)], "doc_id bigint, text string, bad int")
    labels = table.select("doc_id", (1 - F.col("bad")).alias("quality"))
    scored = quality.quality_scores(table, labels).join(table, "doc_id").collect()
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.held_out and r.doc_id < 9000]
    assert np.mean([r.predicted == 1 - r.bad for r in held]) > 0.98
    assert quality.quality_scores(no_docs, labels).count() == 0


def test_shards_are_even(spark, docs, no_docs):
    rows = spark.range(4000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 97).cast("int")).alias("text"),
        F.when(F.col("id") % 3 > 0, "hot").alias("source"), F.lit(None).cast("string").alias("lang"),
    )
    for table, shards in ((rows, 16), (rows, 5), (docs, 3)):
        found = sharding.kd_shards(table, shards).collect()
        sizes, slots = collections.Counter(), collections.defaultdict(list)
        for r in found:
            sizes[r.shard] += r["size"]
            slots[r.shard].append(r.slot)
        assert len(found) == table.count() and set(sizes) <= set(range(shards))
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        if table is rows:
            assert max(sizes.values()) < 1.12 * min(sizes.values())
    assert sharding.kd_shards(no_docs, 4).count() == 0


PAGE = """<!DOCTYPE html><html><head><title>T</title></head><body><header>Site</header>
<div class="cookie-notice"><p>We use cookies</p></div><nav><ul><li>Home<li>About</ul></nav><div id=wrap><div class="side sidebar"><p>Top
ten</p></div><main><h1>Story {0} &amp; more</h1><p>First  line {0}<p><b>Second</b> &lt;line&gt;<br>goes on<script>var a="</p>";</script>
<form><p>Sign up</p></form><div class="comments"><p>Nice {0}</p></div></main></div><footer>&copy; Site</footer></body></html>"""


def test_page_texts(spark):
    rows = [(i, f"https://Example.test/{i}", PAGE.format(i)) for i in range(12)]
    rows += [(50, None, PAGE.format(50)), (51, "nonsense", None), (52, "http://alone.test", "just text"), (53, "http://alone.test/b", "<p>")]
    got = {r.page_id: r.text for r in page_text.page_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    for i in [*range(12), 50]:
        # The last line is the same on every page, but stands inside the article.
        assert got[i] == "\n".join([f"Story {i} & more", f"First line {i}", "Second <line> goes on"])
    assert (got[51], got[52], got[53]) == ("", "just text", "")


def texts_of(spark, pages):
    """Main texts of made-up pages of one host, in their order."""
    rows = [(i, f"http://host.test/{i}", html) for i, html in enumerate(pages)]
    found = page_text.page_texts(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    return [r.text for r in sorted(found)]


def test_page_text_beside_a_long_block_stays(spark):
    for block in ("<ul>{}</ul>", "<section>{}</section>", "<blockquote>{}</blockquote>"):
        pages = [f"<nav>Menu</nav><article><h1>Title {i}</h1><p>Intro {i}</p>"
                 + block.format("".join(f"<li>Item {i} {k} with more words</li>" for k in range(9))) + "</article>" for i in range(6)]
        for i, text in enumerate(texts_of(spark, pages)):
            assert text.split("\n") == [f"Title {i}", f"Intro {i}", *(f"Item {i} {k} with more words" for k in range(9))]


def test_page_text_of_repeated_and_bare_articles(spark):
    section = "<section><p>Part {1} of {0}</p><p>More on {1} in {0}</p></section>"
    parts = [1, 1, 1, 1, 1, 3]
    texts = texts_of(spark, ["".join(section.format(i, k) for k in range(n)) for i, n in enumerate(parts)])
    for i, n in enumerate(parts):
        assert texts[i].split("\n") == [line for k in range(n) for line in (f"Part {k} of {i}", f"More on {k} in {i}")]
    pages = [f"<article><h1>Title {i}</h1><p>Text {i}</p></article>" for i in range(6)]
    texts = texts_of(spark, [*pages, "<article></article>", "<article>Bare text</article>"])
    assert texts == [*(f"Title {i}\nText {i}" for i in range(6)), "", "Bare text"]


def test_page_text_in_frames_named_after_their_sidebar(spark):
    side = '<div class="sidebar"><p>Top ten of {0}</p></div>'
    remarks = '<div class="comments"><article class="comment"><p>Nice {0}</p></article></div>'
    body = "<h1>Title {0}</h1><p>The story of number {0} goes on for a while</p>"
    for page in (
        f'<div class="content-sidebar-wrap"><article>{body}</article>{side}</div>{remarks}',
        f'<main class="main has-sidebar">{body}{side}</main>{remarks}',
        f'<article class="post with-comments">{body}{remarks}</article>{side}',
        f'<div class="has-sidebar"><div>{body}</div>{side}</div>',
    ):
        texts = texts_of(spark, [page.format(i) for i in range(3)])
        assert texts == [f"Title {i}\nThe story of number {i} goes on for a while" for i in range(3)]


def test_template_lines_are_counted_over_all_pages(spark):
    first = "<div><p>Welcome to the site</p><p>{1}</p><p>Text {0} of the first kind</p></div>"
    second = "<section><p>Members only area</p><p>Text {0} of the second kind</p></section>"
    pages = [first.format(i, "In short" if i % 2 else f"Lead {i}") for i in range(30)] + [second.format(i) for i in range(4)]
    pages[7] = "<div><p>One odd page</p></div>"
    texts = texts_of(spark, pages)
    for i in range(30):
        if i != 7:
            assert texts[i] == f"{'In short' if i % 2 else f'Lead {i}'}\nText {i} of the first kind"
    assert texts[7] == "One odd page" and texts[30:] == [f"Text {i} of the second kind" for i in range(4)]
    few = texts_of(spark, [first.format(i, f"Lead {i}") for i in range(3)])
    assert few == [f"Lead {i}\nText {i} of the first kind" for i in range(3)]


def test_licences(spark):
    rows = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "code"), (3, "a/b/d.py", None),
        (4, "a/b/e.py", "x\n# Licensed under the Apache License, Version 2.0.\ny"), (5, "z/f.py", "nothing"),
        (6, "a/b/COPYING", "This work is licensed under the GNU General Public License, version 3."), (7, None, ""),
        (8, "a/g.py", "a licence to kill, he said, is no joke in these parts"),
    ]
    files = spark.createDataFrame(rows, "doc_id int, path string, text string")
    got = {r.doc_id: (r.licence, r.origin, r.licence_dir) for r in licence_scan.file_licences(files).collect()}
    assert got == {
        1: ("MIT", "notice", None), 2: ("GPL-3.0", "directory", "a/b"), 3: ("GPL-3.0", "directory", "a/b"),
        4: ("Apache-2.0", "notice", None), 5: (None, None, None), 6: ("GPL-3.0", "notice", None), 7: (None, None, None),
        8: ("MIT", "directory", "a"),
    }
    assert licence_scan.file_licences(files.limit(0)).count() == 0


def test_the_nearest_licence_file_counts_also_if_unknown(spark):
    mit = dict(licence_scan.standard_templates(spark).collect())["MIT"]
    files = spark.createDataFrame([
        (1, "a/LICENSE", mit), (2, "a/vendor/LICENSE", "All rights reserved. Ask the owner before any use of these files."),
        (3, "a/vendor/x/f.py", "x = 1"), (4, "a/f.py", None), (5, "a/vendor/g.py", "# " + mit.replace("\n", " ")),
        (6, "a/empty/LICENSE", " "), (7, "a/empty/f.py", ""),
    ], "doc_id int, path string, text string")
    found = {r.doc_id: (r.licence, r.licence_dir) for r in licence_scan.file_licences(files).collect()}
    assert found == {1: ("MIT", None), 2: ("unknown", None), 3: ("unknown", "a/vendor"), 4: ("MIT", "a"), 5: ("MIT", None),
                     6: ("MIT", "a"), 7: ("MIT", "a")}


def test_licences_of_whole_headers(spark):
    """Headers that share lines with those of other licences, wrapped as in source files."""
    gnu = """ * This {0} is free software; you can redistribute it and/or
 * modify it under the terms of the GNU {1}
 * as published by the Free Software Foundation; either version {2}
 * of the License, or (at your option) any later version.
 *
 * This {0} is distributed in the hope that it will be useful,
 * but WITHOUT ANY WARRANTY; without even the implied warranty of
 * MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
 * GNU {1} for more details.
"""
    full = dict(licence_scan.standard_templates(spark).where("length(notice) > 1000").collect())
    headers = {name: "/*\n" + gnu.format(*words) + " */\nint x;\n" for name, *words in licence_scan.GNU_LICENCES}
    headers["BSD-2-Clause"] = "\n".join(f"# {line}".rstrip() for line in full["BSD-2-Clause"].split("\n")) + "\nx = 1\n"
    rows = [(name, f"src/{name}.c", text) for name, text in headers.items()]
    rows += [(name, f"{name}/COPYING", text) for name, text in full.items()]
    files = spark.createDataFrame(rows, "doc_id string, path string, text string")
    for r in licence_scan.file_licences(files).collect():
        assert (r.licence, r.origin) == (r.doc_id, "notice")
    assert len(full) == 16
