import random

from mortstat.llm.page_diff import common_lines, main_texts


def _longest(a, b):
    best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
    return best[-1][-1]


def test_common_lines_are_a_longest_common_subsequence():
    rnd = random.Random(1)
    for _ in range(500):
        a, b = ([rnd.randrange(6) for _ in range(rnd.randrange(20))] for _ in range(2))
        found, rest = sorted(common_lines(a, b)), iter(b)
        assert len(found) == _longest(a, b) and all(a[i] in rest for i in found)


def test_markup_decides_where_it_can_and_neighbours_elsewhere(spark):
    pages = [
        (1, "http://h.example/a/1", "<nav>Menu</nav><article><header><h1>A &amp; B</h1></header><p>one <b>two</b>\n three<p>x<div class='comments'>no</div></article><footer>f</footer>"),
        (2, "http://h.example/b/1", "<div>Our site</div><p>First story</p><div>Call us</div>"),
        (3, "http://h.example/b/2", "<div>Our site</div><p>Second story</p><div>Call us</div>"),
        (4, None, None),
        (5, "http://alone.example/", "<p>Only</p><script>if (a < b) {}</script><aside>no</aside>"),
        (6, "not a url", ""),
    ]
    table = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, text string").coalesce(1)
    found = {r["page_id"]: r["text"] for r in main_texts(table).coalesce(1).collect()}
    assert found[1] == "A & B\none two three\nx" and found[4] == found[6] == "" and found[5] == "Only"
    assert "First story" in found[2] and "Second story" in found[3]
    assert main_texts(table.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_text(spark):
    paths = {"a?x=1": "First", "a?x=2": "First", "a/": "First", "b": "Second", "c": "Third", "c?again": "Third"}
    pages = [(i, f"http://h.example/{p}", f"<div>Our site</div><p>{t} story</p>") for i, (p, t) in enumerate(paths.items())]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = {r["page_id"]: r["text"] for r in main_texts(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {i: f"{t} story" for i, t in enumerate(paths.values())}


def test_articles_that_a_site_repeats_are_not_the_main_text(spark):
    teaser = "<article><p>Read our magazine</p></article>"
    stories = ["First story, which is long", "Second story, which is long", "Second story, which is long"]
    pages = [(i, f"http://h.example/{i}", f"<p>Loose</p><article><p>{t}</p></article>{teaser}<article>Only {i}</article>") for i, t in enumerate(stories)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = {r["page_id"]: r["text"] for r in main_texts(table).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found == {i: f"{t}\nOnly {i}" for i, t in enumerate(stories)}
