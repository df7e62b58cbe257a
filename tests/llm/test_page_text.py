"""Main text of pages: alignment of trees against an exhaustive search, and odd markup."""

import random
from itertools import combinations

import pytest

from soundstage.llm import page_text, page_tree


def texts_of(spark, pages, host="host.test"):
    """Main texts of pages that the test makes up for one host, in their order."""
    rows = [(i, f"http://{host}/{i}", html, "clash", 1) for i, html in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id int, url string, html string, host string, layout int")
    return [r.text for r in sorted(page_text.page_texts(frame).collect())]


def made_up_tree(rng, levels=3):
    node = page_tree.Node(rng.choice("ab"), pages=1)
    if levels:
        node.kids = [made_up_tree(rng, levels - 1) for _ in range(rng.randint(0, 3))]
    return node


def largest_matching(first, second):
    """Size of the largest matching below two nodes, by trying every choice of parts."""
    best = 0
    for size in range(1, min(len(first.kids), len(second.kids)) + 1):
        for some in combinations(first.kids, size):
            for others in combinations(second.kids, size):
                if all(a.label == b.label for a, b in zip(some, others)):
                    best = max(best, size + sum(largest_matching(a, b) for a, b in zip(some, others)))
    return best


def test_tree_matching_is_the_largest():
    rng = random.Random(5)
    for _ in range(60):
        first, second = made_up_tree(rng), made_up_tree(rng)
        assert page_tree.match_trees(first, second)[0] == largest_matching(first, second)


def test_merged_wrapper_holds_both_trees():
    wrapper = page_tree.read_outline("0:0: 1:0:div 2:0:ul 1:0:section", 3)
    other = page_tree.read_outline("0:0: 1:0:ul 1:0:div 2:0:table 2:0:ul", 1)
    page_tree.merge_trees(wrapper, other)
    assert page_tree.write_outline(wrapper) == "0:4: 1:1:ul 1:4:div 2:1:table 2:4:ul 1:3:section"
    assert page_tree.slots_of(wrapper, other) == [0, 1, 2, 3, 4]
    page_tree.prune(wrapper, 2)
    assert page_tree.write_outline(wrapper) == "0:4: 1:4:div 2:4:ul 1:3:section"


@pytest.mark.parametrize(("html", "text"), [
    ("<html><head><title>T</title><meta charset=utf-8><body><p>No end of the head", "No end of the head"),
    ("<p>One</p><svg width=1/><p>Two</p><svg><path d=''><text>x</text></svg><p>Three", "One\nTwo\nThree"),
    ("<p>One<select><option>x<p>Two", "One\nx\nTwo"),
    ("<p>One</p><nav><p>Two", "One\nTwo"),
    ("<article><h2 id='social-impact'>Impact</h2><p>a</p><h2 id=related-work>Work</h2><p>b</p></article>", "Impact\na\nWork\nb"),
    ("<header>A site with a very long name</header><p>Short</p><footer>F</footer>", "Short"),
    ("<article><header><h1>Title</h1></header><p>Text</p></article>", "Title\nText"),
    ("<form><input><div>Pages of some tools stand in one form</div></form><p>End</p>", "Pages of some tools stand in one form\nEnd"),
    ("<article><b><p>One</b> two</p>&amp;lt;<br>x</article>", "One two\n&lt; x"),
    ("<div>" * 3000 + "<nav>Menu</nav><p>Deep", "Deep"),
    ("<div class=comments><article><p>First!</p></article></div><article><p>Text</p></article>", "Text"),
    ("<p>a < b and c > d</p><!-- <p>no</p> --><!--><p>yes</p>", "a < b and c > d\nyes"),
])
def test_markup_of_a_lone_page(html, text):
    page = page_tree.Page(html)
    page.outline()
    parts = [p for p in page.parts if p[0] < p[1]]
    assert "\n".join(page_text.main_lines(page.lines, [False] * len(page.lines), page.spans, parts)) == text


def test_headings_that_all_articles_share_stay(spark):
    page = "<div>Shop</div><article><h1>Dish {0}</h1><h2>Ingredients</h2><ul><li>Item {0}</ul><p>Enjoy!</p></article>"
    assert texts_of(spark, [page.format(i) for i in range(5)]) == [f"Dish {i}\nIngredients\nItem {i}\nEnjoy!" for i in range(5)]


def test_wrapper_of_pages_without_an_article_element(spark):
    page = ("<div class=top>Our site</div>{1}<ul><li>Home<li>About</ul><div class=body><p>Dish {0}</p><h2>Ingredients</h2>"
            "<ul><li>Item {0}</ul></div><div class=end>Printed on paper</div>")
    notice = "<section>Closed on Monday</section>"
    pages = [page.format(i, notice if i % 3 == 0 else "") for i in range(9)]
    # Repeated rows give a row each and count once.
    pages += [pages[0]] * 4
    wanted = [f"Dish {i}\nIngredients\nItem {i}" for i in [*range(9), 0, 0, 0, 0]]
    assert texts_of(spark, pages) == wanted


def test_long_texts_and_an_empty_table(spark):
    words = "word " * 200_000
    assert texts_of(spark, [f"<nav>x</nav><p>{words}</p>", None, ""]) == [words.strip(), "", ""]
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert page_text.page_texts(empty).collect() == []
