"""Main text of small pages, and minimum cuts against trying all labellings."""

import itertools
import random

import pytest

from fleetmeter.llm.main_text import cheapest_labels, extract_pages, main_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style><script>var t="</p>";track(1 < 2);</script></head>
<body><header class="site"><h1>My site</h1><p>Welcome to the best site there is, dear reader.</p></header>
<nav><ul><li><a href="/a">Home</a><li><a href=/b>All about us and what we do every day</a></ul></nav><!-- ad <p>no</p> -->
<div class="ad">Buy this, it is a very good thing to buy for everybody.</div><div id='cookie-notice'>We use cookies to be kind to you.</div>
<article><header><h1>Head &amp; tail</h1></header><p><b>First  part<br>goes on.<p>Short</p><p title="a > b">&lt;Tag&gt; with <a href="x">a link</a>,
 caf&eacute;.</p><aside>See also: other things that you may like.</aside><ul><li>one</li><li>two</li></ul>
<section class="comments"><h2>Comments</h2><p>Reader: I liked this article very much, thank you.</p></section></article>
<form><label>Your mail</label><input name="m"><button>Send</button></form><footer>&copy; 2020 My site. All rights reserved.</footer>"""


def test_article_without_its_surroundings():
    assert main_text(PAGE) == "Head & tail\nFirst part goes on.\nShort\n<Tag> with a link, café.\none\ntwo"


def test_pages_without_an_article_element():
    words = "This sentence belongs to the story and is long enough to be told apart. "
    page = f"<div><a href=1>Home</a> <a href=2>News</a></div><div><h2>A story</h2><p>{words * 3}</p><p>Yes.</p><p>{words * 2}</p></div><div><a href=3>Next</a></div>"
    assert main_text(page) == f"A story\n{(words * 3).strip()}\nYes.\n{(words * 2).strip()}"


STORY = "This sentence belongs to the story and is long enough to be told apart. " * 3
MENU = "<nav><a href=1>Home</a></nav>"


@pytest.mark.parametrize("page", [
    f"<body class='has-sidebar'>{MENU}<article><p>{STORY}</p></article></body>",
    f"<body class='home sidebar'>{MENU}<div><p>{STORY}</p></div></body>",
    f"<body>{MENU}<article class='post comments-open tag-social'><p>{STORY}</p></article></body>",
    f"<body><form id='form1'>{MENU}<article><p>{STORY}</p></article><footer>All rights reserved.</footer></form></body>",
    f"<body><form id='form1'>{MENU}<div><p>{STORY}</p></div><footer>All rights reserved.</footer></form></body>",
    f"<body><div class='sidebar-layout'><form>{MENU}<main><p>{STORY}</p></main></form></div></body>",
    f"<body><div><p>{STORY}</p></div><div class='related'><article><p>Another story that you may like.</p></article></div></body>",
    f"<body><h1>{STORY}</h1>{MENU}" + "</body>",
    f"<body>{MENU}<div class='elementor-element elementor-widget'><div class='elementor-widget-container'><p>{STORY}</p></div></div></body>",
    f"<body>{MENU}<div class='story-social-policy'><p>{STORY}</p></div><div id='siteFooter'><p>{'We have told stories since the year 1990, all over the world. ' * 3}</p></div></body>",
    f"<body>{MENU}<div class='social-story'><p>{STORY}</p></div><p>© 2020 My site, the best one there is.</p></body>",
    f"<body>{MENU}<div><p>{STORY}</p></div><div id='discussion'><p>{'I liked this very much, thank you. ' * 20}</p></div></body>",
    f"<body>{MENU}<div><p>{STORY}</p></div><div class='kommentare'><p>{'Das hat mir sehr gefallen, danke. ' * 20}</p></div><div>Alle Rechte vorbehalten.</div></body>",
    f"<body><article><p>{STORY}</p></article><div class='comments'><article><p>{'I liked this very much, thank you. ' * 20}</p></article></div></body>",
])
def test_wrappers_named_like_boilerplate_keep_their_article(page):
    assert main_text(page) == STORY.strip()


@pytest.mark.parametrize("page", ["", "<", "<p", "a < b", "<p title='x", "<!-- x", "<script>x", "</p></div>", "<a href=x\">q</a>", "&am &#0; &#xD800;",
                                  "<div>" * 3000 + "x", "<p>" + "word " * 50000, "<b " * 5000])
def test_broken_pages_do_not_fail(page):
    main_text(page)


def test_cuts_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(400):
        n = rng.randrange(1, 9)
        says = [rng.randrange(-9, 10) for _ in range(n)]
        ties = [{} for _ in range(n)]
        for a, b in itertools.combinations(range(n), 2):
            if rng.random() < 0.5:
                ties[a][b] = ties[b][a] = rng.randrange(1, 7)
        price = lambda x: sum(max(0, -s) if c else max(0, s) for s, c in zip(says, x)) + sum(
            w for a in range(n) for b, w in ties[a].items() if a < b and x[a] != x[b])
        assert price(cheapest_labels(says, ties)) == min(map(price, itertools.product([False, True], repeat=n)))


def test_table(spark):
    pages = spark.createDataFrame([(1, "u", None, "x"), (2, None, "", "x"), (3, "v", PAGE, "x"), (3, "v", PAGE, "x")],
                                  "page_id int, url string, html string, text string")
    rows = sorted((r.page_id, r.url, r.text[:11]) for r in extract_pages(pages).collect())
    assert rows == [(1, "u", ""), (2, None, ""), (3, "v", "Head & tail"), (3, "v", "Head & tail")]
    assert extract_pages(pages.where("false")).count() == 0
