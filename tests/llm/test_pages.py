import pytest

from zoneflow.llm.pages import extract_main_text, read_page, shared_lines

ARTICLE = (
    "<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div>"
    "<article><h1>Big &amp; small</h1><p>One<br>two  <b>three</b><p>Four &eacute;</p></article><aside>More</aside>"
    "<section id='comments'><p>First!</p></section><form>Mail</form><footer>End</footer><script>var a='<p>no</p>';</script></body></html>"
)


def test_articles_and_templates(spark):
    def plain(body):
        return f"<div>Shop of the year</div><div>{body}</div><div>Call us today</div>"

    pages = [
        (1, "http://a.example/x/1", ARTICLE),
        (2, "http://b.example/x/1", plain("Apples are red")),
        (3, "http://b.example/x/2?page=2", plain("Pears are green")),
        (4, "http://c.example/", plain("Alone")),
        (5, None, None),
        (6, "no address", ""),
        (7, "http://d.example/", "<p>unclosed <i>text"),
    ]
    table = spark.createDataFrame([(*page, "x") for page in pages], "page_id long, url string, html string, text string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    texts = {r["page_id"]: r["text"] for r in extract_main_text(table).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert texts == {
        1: "Big & small\n\nOne two three\n\nFour é",
        2: "Apples are red",
        3: "Pears are green",
        4: "Shop of the year\n\nAlone\n\nCall us today",
        5: "",
        6: "",
        7: "unclosed text",
    }
    assert extract_main_text(table.limit(0)).count() == 0


def test_shared_lines_keep_their_order():
    assert shared_lines(list("abcxab"), list("axbcb")) == {0, 1, 2, 5}
    assert shared_lines([], ["a"]) == set()


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<div class="has-sidebar content"><article><p>One</p></article></div>', "One"),
        ('<div class="post comments-open"><article><p>One</p></article></div>', "One"),
        ('<div class="widget"><article><p>One</p><div class="ad-slot">Buy</div></article></div>', "One"),
        ('<article><h1 class="banner-title">Big</h1><p class="notice">Mind</p><div class="related-work">Others</div><p class="ad">Buy</p></article>', "Big\n\nMind\n\nOthers"),
        ('<article><p>One</p></article><section id="comments"><article><p>A much longer reply</p></article></section>', "One"),
        ('<article>One</article><div class="related-posts"><article>Another story</article></div>', "One"),
        ('<div class="menu-bar">Home</div><div class="widget">Most of the text is here</div><div class="comments">A reply longer than all the rest of it</div>', "Most of the text is here"),
        ("<article>Teaser</article><p>The story itself stands after it, and is much longer.</p>", "Teaser\n\nThe story itself stands after it, and is much longer."),
    ],
)
def test_marks_leave_the_article(html, text):
    assert read_page(html)[0] == text


def test_templates_go_whatever_the_partitioning(spark):
    template = [f"Shared line {k}" for k in range(6)]
    pages = [(k, f"http://a.example/{k:03}", "".join(f"<p>{line}</p>" for line in [*template[:3], f"Own {k // 2}", *template[3:]])) for k in range(40)]
    table = spark.createDataFrame([*pages, pages[0]], "page_id long, url string, html string")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for count in ("1", "50"):
            spark.conf.set("spark.sql.shuffle.partitions", count)
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
            found = sorted((r["page_id"], r["text"]) for r in extract_main_text(table.repartition(int(count))).collect())
            assert found == sorted([(k, f"Own {k // 2}") for k in range(40)] + [(0, "Own 0")])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_pages_with_articles_are_compared_too(spark):
    def page(number):
        return f"<div>Shop of the year</div><h1>Title {number}</h1><article><p>Shared opening</p><p>Story {number}</p></article><div>Call us today</div>"

    pages = [(k, f"http://a.example/{k}", page(k)) for k in range(5)] + [(5, "http://b.example/", page(5)), (6, None, page(6))]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: (f"Title {k}\n\n" if k < 5 else "") + f"Shared opening\n\nStory {k}" for k in range(7)}
