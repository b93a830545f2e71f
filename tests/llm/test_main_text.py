"""Tests for main-text extraction on synthetic HTML pages."""

import html
import random
import re
from collections import Counter

import pytest

from embank.llm import queries
from embank.llm.main_text import extract_main_text
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    assert_other_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)

SCHEMA = "page_id bigint, url string, html string"

SINGLE_PAGE_CASES = {
    "furniture": (
        """<head><title>T</title><style>p{}</style><script>w("</p><p>no")</script></head><header>Site</header>
        <nav>Home</nav><div id="cookieNotice">We use them</div><main><article><header><h1>Title</h1></header>
        <p>One.</p><div class="ad-slot">Buy</div><aside>Aside</aside><form>Name<input></form><!-- <p>no</p> -->
        <ul><li><a href=1>Up</a><li><a href=2>Back</a><li><a href=3>Next</a></ul><p hidden>no</p>
        <p>Two.</p><section id="comments"><article><p>First!</p></article></section></article></main>
        <footer>c</footer>""",
        "Title\n\nOne.\n\nTwo.",
    ),
    "markup": (
        "<article><P>a <b>bo</b>ld&nbsp;\n &lt;i&gt; &amp;amp; &#233;<br>next "
        '<a title="x > y" href=/>1 < 2</a></article>',
        "a bold <i> &amp; é next 1 < 2",
    ),
    "unclosed": (
        "<article><p><b>one<br><p>two</span></div><ul><li>three<li>four</ul><table><tr><td>5<td>6</table>seven",
        "one\n\ntwo\n\nthree\n\nfour\n\n5\n\n6\n\nseven",
    ),
    "repeats and links": (
        '<div><p>same</p><p>same</p><h2 id="related-work">x</h2><p><a href=1>a source</a></p></div>',
        "same\n\nsame\n\nx\n\na source",
    ),
    "wrapped in a form": (
        '<form><div class="has-sidebar"><main><p>kept</p></main></div>no</form>',
        "kept",
    ),
    "wrapper named after its sidebar": (
        '<div class="layout-sidebar"><div class="sidebar"><h1>Recent</h1>Other stories</div>'
        '<article class="post comments-open"><h1>Title</h1><p>One.</p><div class="comments">First!</div></article>',
        "Title\n\nOne.",
    ),
    "form around the page": (
        f'<form><div class="menu">Home</div><div class="story"><h1>Title</h1><p>{generate_text(0, 80)}</p></div></form>',
        f"Title\n\n{generate_text(0, 80)}",
    ),
    "titled furniture alone": (
        f'<div class="masthead"><h1>Site</h1><p>{generate_text(0, 80)}</p></div><form><h1>Log in</h1><p>Your name</p></form>',
        "",
    ),
    "titled comments": (
        f'<article><p>One.</p></article><div class="comments"><article><h1>Re</h1><p>{generate_text(0, 80)}</p></article>',
        "One.",
    ),
    "headings called headers": (
        '<main><header><h1>Title</h1></header><h2 class="section-header">Part</h2><p>One.</p>'
        '<h2 class="comments-header">Replies</h2></main>',
        "Title\n\nPart\n\nOne.",
    ),
    "deeply wrapped body": (
        f"<article><h1>Title</h1>{'<div>' * 5}<p>{generate_text(0, 80)}</p></article>",
        f"Title\n\n{generate_text(0, 80)}",
    ),
    "unmarked comments": (
        "<div><div><h1>Title</h1><p>The story.</p></div><div>"
        + "<div>So very true!</div>" * 4,
        "Title\n\nThe story.",
    ),
    **{
        f"{n} linked sources": (
            "<article><p>See:</p><ul>" + "<li><a href=1>A long study</a>" * n,
            "\n\n".join(["See:", *["A long study"] * n]),
        )
        for n in (2, 3, 50)
    },
    **{
        f"{n} characters in a {prefix}": (
            f"{prefix}<h1>Title</h1><p>{'x' * n}</p></form>",
            f"Title\n\n{'x' * n}",
        )
        for n in (1, 190, 210)
        for prefix in ("<form>", "<footer>c</footer><form><div>")
    },
    "names that only hint at furniture": (
        '<article><header class="article__header"><h1>Title</h1></header><section id="related-work">One.</section>'
        '<section id="social-history">Two.</section><table><tr class="header"><th>Year</table>'
        '<pre>x <span class="hljs-comment"># a</span> <i class="comment"># b</i></pre><div class="share-bar">no</div>',
        "Title\n\nOne.\n\nTwo.\n\nYear\n\nx # a # b",
    ),
    "title, lead and body side by side": (
        '<div class="x">Weather</div><div class="title"><h1>Title</h1></div><div class="lead">Lead.</div>'
        f'<div><a href=1>Print</a></div><div class="body"><p>{generate_text(0, 80)}</p></div><div class="y">Buy now</div>',
        f"Title\n\nLead.\n\n{generate_text(0, 80)}",
    ),
    "endless references": (
        f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000};",
        "\ufffd A \ufffd",
    ),
    "plain text": ("just  words", "just words"),
    "only furniture": ("<nav>Home</nav><script>never closed", ""),
    "deep": ("<div>" * 20_000 + "bottom", "bottom"),
    "long": ("<article>" + "<p>word</p>" * 50_000, "\n\n".join(["word"] * 50_000)),
    "cut off": ("<p>kept</p>" + '<a b="' * 50_000, "kept"),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def single_pages(spark):
    rows = [(name, None, page) for name, (page, _) in SINGLE_PAGE_CASES.items()]
    pages = documents(spark, rows, "n string, url string, html string")
    return dict(collect_rows(extract_main_text(pages).select("n", "text")))


@pytest.mark.parametrize("name", SINGLE_PAGE_CASES)
def test_single_page_extraction(single_pages, name):
    assert single_pages[name] == SINGLE_PAGE_CASES[name][1]


def test_host_vote_overrides_page_heuristic_and_keeps_secondary_template(spark):
    def render_post(post_id, article, comments):
        return f'<div class="x{post_id} y"><p>{article}</p></div><div class="z"><p>{comments}</p></div>'

    rows = [
        (
            i,
            f"https://a.example/{i}",
            render_post(i, generate_text(i, 80), "hi"),
            generate_text(i, 80),
        )
        for i in range(8)
    ]
    rows += [
        (
            i,
            "//a.example",
            f"<section>{generate_text(i, 9)}</section><div>hi</div>",
            generate_text(i, 9),
        )
        for i in (8, 9)
    ]
    misleading_page = render_post(77, "Brief.", generate_text("chatter", 200))
    rows += [(10, "HTTP://me@WWW.A.example:80/?x", misleading_page, "Brief.")]
    rows += [(11, "https://b.example/", misleading_page, generate_text("chatter", 200))]
    result = extract_main_text(documents(spark, [row[:3] for row in rows], SCHEMA))
    assert_rows(result, rows)


def test_host_vote_matches_reference_counts(spark):
    rng, rows = random.Random(0), []
    for host in range(12):
        main_classes = rng.choices("abcd", [20, 6, 2, 1], k=rng.choice([1, 3, 40]))
        votes = Counter(main_classes)
        template_votes = {
            name: n
            for name, n in votes.items()
            if n > 1 and 10 * n >= len(main_classes)
        }
        for main_class in main_classes:
            other_class = rng.choice(
                [name for name in "abcde" if votes[name] != votes[main_class]]
            )
            texts = {main_class: generate_text(len(rows), 50), other_class: "Brief."}
            page = "".join(
                f'<div class="{name}">{text}</div>' for name, text in texts.items()
            )
            rows.append(
                (
                    len(rows),
                    f"//h{host}.example",
                    page,
                    texts[max(texts, key=lambda name: template_votes.get(name, 0))],
                )
            )
    assert any(row[3] == "Brief." for row in rows)
    assert_rows(
        extract_main_text(documents(spark, [row[:3] for row in rows], SCHEMA)), rows
    )


def test_empty_template_container_yields_empty_text(spark):
    articles = [*(generate_text(i, 80) for i in range(3)), ""]
    rows = [
        (
            i,
            "https://a.example/",
            f'<div class="x">{article}</div><div class="z">Buy now</div>',
            article,
        )
        for i, article in enumerate(articles)
    ]
    assert_rows(
        extract_main_text(documents(spark, [row[:3] for row in rows], SCHEMA)), rows
    )


def test_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (None, None, None, ""),
        (1, "no url", "<p>a", "a"),
        (1, "http://c.example", None, ""),
    ]
    rows += [
        (2, "http://d.example", "<div class=a>tie</div>", "tie"),
        (3, "http://d.example", "<p>b", "b"),
    ] * 2
    result = extract_main_text(
        with_clashing_columns(documents(spark, rows, f"{SCHEMA}, text string"))
    )
    assert_rows(result.select("page_id", "url", "html", "text"), rows)
    assert_other_columns_preserved(result)


def test_empty_input(spark):
    assert extract_main_text(documents(spark, [], SCHEMA)).collect() == []


def test_page_main_texts_query_on_full_dataset(spark, data_dir, given):
    def extract_article(page):
        fragments = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (
            " ".join(
                html.unescape(
                    re.sub("</?b>", "", fragment).replace("<br>", " ")
                ).split()
            )
            for fragment in fragments
        )
        return "\n\n".join(filter(None, blocks))

    expected = [
        (row["page_id"], row["url"], text := extract_article(row["html"]), len(text))
        for row in given("pages")
    ]
    assert_rows(queries.page_main_texts(spark, data_dir), expected)
