"""What a site's wrapper adds to its pages' own markup, on made-up pages."""

import time

from phenospark.llm import html_text
from phenospark.llm.wrappers import align, article_slots, expression, extract

PAGE = "<nav>Menu</nav><article><h2>Summary</h2><p>Story {0} has its own long words {0}.</p><p>Read more on <a>our site</a></p><p><b>Note:</b> part {0}</p></article>"


def test_text_of_the_template_inside_articles(spark):
    """A line of every article goes; headings, mixed lines, rare lines and repeated articles stay."""
    rows = [(i, f"http://a.test/{i}", PAGE.format(i), "x", "y") for i in range(100, 112)]
    rows += [(i, f"http://b.test/{i}", PAGE.format(i), "x", "y") for i in (10, 11)]
    rows += [(i, f"http://c.test/{i}", f"<nav>Menu {i}</nav><article><p>The same article on every page.</article>", "x", "y") for i in range(200, 212)]
    rows += [(30, None, PAGE.format(30), "x", "y"), (31, "no url", None, "x", "y"), (32, "http://d.test", "", "x", "y")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, slots string, Main_Text string")
    result = html_text.main_text(table)
    assert result.columns == ["page_id", "url", "html", "slots", "main_text"]
    found = {r["page_id"]: r["main_text"] for r in result.collect()}
    for i in (100, 111):
        assert found[i] == f"Summary\n\nStory {i} has its own long words {i}.\n\nNote: part {i}"
    for i in (10, 11, 30):
        assert found[i] == f"Summary\n\nStory {i} has its own long words {i}.\n\nRead more on our site\n\nNote: part {i}"
    assert {found[i] for i in range(200, 212)} == {"The same article on every page."}
    assert found[31] == found[32] == ""
    assert html_text.main_text(table.limit(0)).count() == 0


def test_unlike_pages_keep_the_wrapper_small():
    kinds = ["p", "div", "h2", "h3", "ul", "table", "pre"]
    pages = []
    for n in range(2, 9):
        blocks = [kinds[(i * i * n if i % n else i) % 7] for i in range(2000)]
        pages.append("<article>" + "".join(f"<{k}>t{n}-{i}</{k}>" for i, k in enumerate(blocks)) + "</article>")
    start = time.process_time()
    wrapper = expression(pages[0])
    for page in pages[1:]:
        wrapper = align(wrapper, expression(page))
    assert len(wrapper.parts[0].parts) < 1000 and time.process_time() - start < 5
    for n, page in enumerate(pages, 2):
        assert extract(page, article_slots(wrapper)).split() == [f"t{n}-{i}" for i in range(2000)]
