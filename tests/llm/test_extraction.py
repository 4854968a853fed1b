import html
import random

from riskweave.llm import extraction

# Made-up pages throughout.
PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{{}}</style><script>var a="</p><p>no";</script></head>
<body class="page ad-free-theme"><header class="top"><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li><li><a>{word}</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div><!-- <p>no</p> --><div class='ad'><p>Buy {word}</p></div>
<article><header><h1>{title}</h1></header><p>{first}<br>line two<p><b>{second}</b>tail
 of   it</p><div>Share this page</div><form><p>Your mail</p></form><ul><li>item &lt;one&gt;</li><li>item&nbsp;two</li></ul>
<section id="comments"><p>First comment {word}</p></section><script>x</script><footer>By me</footer></article>
<aside><p>Read also {word}</p></aside><footer>&copy; {word}</footer>"""


def test_articles_without_their_surroundings(spark):
    rng = random.Random(1)
    words = ["alpha", "beta", "gamma & co", "d<e", "été"]
    rows, expected = [], {}
    for i in range(40):
        word, title, first, second = (" ".join(rng.choices(words, k=n)) for n in (1, 3, 9, 12))
        first = "The same opening line." if i % 4 else first
        rows.append((i, f"https://A.example:80/{i}?q", PAGE.format(**{k: html.escape(v) for k, v in dict(word=word, title=title, first=first, second=second).items()}), "x"))
        expected[i] = "\n".join([title, f"{first} line two", f"{second}tail of it", "item <one>", "item two"])
    plain = "<div class=x><div class=menu>Home</div><div class=body>{}</div><div class=foot>All rights reserved</div></div>"
    for i in range(40, 60):
        text = " ".join(rng.choices(words[:2], k=30)) + str(i)
        rows.append((i, f"http://b.example/{i}", plain.format(f"<p>{text}</p><p>end {i}</p>"), "x"))
        expected[i] = f"{text}\nend {i}"
    rows += [(60, None, None, "x"), (61, "no address", "", "x"), (None, None, "just text", "x"), (63, "http://c.example", "<p>one page <b", "x")]
    expected |= {60: "", 61: "", None: "just text", 63: "one page <b"}
    got = extraction.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert len(got) == len(rows)
    assert {r.page_id: r.text for r in got} == expected


def test_names_and_styles_do_not_hide_the_article():
    text = "One long sentence of the article, and then another one."
    for page in (
        '<body style="overflow: hidden"><article><p>{}</p></article>', '<body hidden><p>{}</p>',
        '<div class="col hidden-print"><article><p>{}</p></article></div>', '<div class="content has-sidebar"><p>{}</p></div>',
        '<article class="post comments-open"><p>{}</p></article>', '<main><div class="no-sidebar"><p>{}</p></div></main>',
        '<form id="page"><div><p>{}</p></div></form>', '<div title="a hidden gem" data-role="menu"><p>{}</p></div>',
    ):
        extra = '<div class="sidebar"><p>Read also</p></div><p hidden>no</p><p style="display: none">no</p>'
        assert extraction.main_text(page.format(f"{text}</p>{extra}<p>End"), set()) == f"{text}\nEnd", page
    short = '<div class="ad"><p>A long advert beside a short text</p></div><article><p>Hi</p></article>'
    assert extraction.main_text(short, set()) == "Hi"


def test_names_made_from_words_of_the_article():
    start, end = "A sentence that opens the article.", "One more sentence, which ends it."
    for inside, text in {
        '<h2 id="related-work">Related work</h2>': "Related work",
        '<h2 id="comments-on-the-law">Comments on the law</h2>': "Comments on the law",
        '<section id="search-for-meaning"><p>The search</p></section>': "The search",
        '<section class="search-results"><p>What we found</p></section>': "What we found",
        '<p>An icon <svg class="i"/>in a line</p>': "An icon in a line",
        '<div class="related-posts"><p>Other posts</p></div><div id="comments"><p>Nice!</p></div>': None,
        '<div class="share-buttons">Share</div><svg><text>drawn</text></svg>': None,
    }.items():
        for page in ("<article><p>{}</p>{}<p>{}</p></article>", "<main><div><p>{}</p>{}<p>{}</p></div></main>"):
            lines = [start, *([text] if text else []), end]
            assert extraction.main_text(page.format(start, inside, end), set()).split("\n") == lines, inside


def test_all_parts_of_an_article_stay():
    one, two, three = (f"{word} part of the article, with some words more or less." for word in ("First", "The second", "Third"))
    for page in (
        "<div><h1>Title</h1><section><p>{}</p></section><section><p>{}</p></section><div>{}</div></div>",
        "<header><h1>Title</h1><div>Site</div></header><div><p>{}</p></div><ul><li>{}</li><li>{}</li></ul>",
        "<div><header><h1>Title</h1></header><table><tr><td>{}</td></tr><tr><td>{}</td></tr></table>{}</div>",
        "<main><h1>Title</h1><article><p>{}</p></article><article><p>{}</p></article><p>{}</p></main>",
        "<article><h1>Title</h1><p>{}</p></article><article><p>{}</p><p>{}</p></article><div>Stray</div>",
        "<h1>Title</h1><div><p>{}</p><p>{}</p><p>{}</p></div><div class=related><article>Read also</article></div>",
    ):
        assert extraction.main_text(page.format(one, two, three), set()) == "\n".join(["Title", one, two, three]), page


def test_only_shared_vectors_nested_in_the_template_count():
    tokens = [
        {"token": 1, "parent": 0, "vector": 5}, {"token": 2, "parent": 1, "vector": 5}, {"token": 3, "parent": 2, "vector": 9},
        {"token": 4, "parent": 3, "vector": 5}, {"token": 6, "parent": 2, "vector": 7}, {"token": 8, "parent": 6, "vector": 7},
    ]
    assert sorted(extraction.nest(tokens)) == [1, 2, 6, 8]


def test_malformed_pages_are_read_in_linear_time():
    assert extraction.main_text("<a " + "x" * 200_000, set()).startswith("<a")
    assert extraction.main_text("<p>" + "<b>a" * 2_000, set()) == "a" * 2_000


def test_template_finds_fixed_text(spark):
    page = "<div><span>Fixed words</span><div><p>{} {}</p></div></div>"
    df = spark.createDataFrame([("h", i, page.format(i, i * 7)) for i in range(10)], "host string, key long, page string")
    (row,) = extraction.host_templates(df).collect()
    _, texts = extraction.read_page(page.format(1, 7))
    tokens = {t: extraction.text_token(e, t) in set(row.template) for e, _, t in texts}
    assert tokens == {"Fixed words": True, "1 7": False}


def test_fixed_blocks_of_any_tag_leave_with_the_template(spark):
    notice = "<div class=x><p>This site closes in May.</p><table><tr><td>Call us</td></tr></table></div>"
    menu = "<ul><li>Start</li><li>Prices</li></ul>"
    pages = {
        "open": f"{menu}{notice}<div><h1>Title {{0}}</h1><p>Always <b>the same</b> opening.</p><p>Then text {{0}}</p></div>",
        "article": f"{menu}<article><h1>Title {{0}}</h1><p>Always <b>the same</b> opening.</p>{notice}<p>Then text {{0}}</p></article>",
        "copies": "<article><h1>Title {0}</h1><div><p>The text that all pages have.</p><p>And its end.</p></div></article>",
    }
    rows = [(host, i, page.format(i * 7)) for host, page in pages.items() for i in range(10)]
    found = extraction.host_templates(spark.createDataFrame(rows, "host string, key long, page string")).collect()
    templates = {r.host: set(r.template) for r in found}
    got = {host: extraction.main_text(page.format(7), templates[host]).split("\n") for host, page in pages.items()}
    assert got["open"] == got["article"] == ["Title 7", "Always the same opening.", "Then text 7"]
    assert got["copies"] == ["Title 7", "The text that all pages have.", "And its end."]
