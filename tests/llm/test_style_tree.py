"""Tests for main-text extraction on synthetic HTML pages."""

import math
import re
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import sort_rows, collect_sorted_rows, fetch_sql_rows
from tests.llm.samples import (
    create_df,
    get_conflicting_column_values,
    generate_prose,
    add_conflicting_columns,
)
from wordtide.llm import queries
from wordtide.llm.page_pruning import Page
from wordtide.llm.style_tree import (
    MAX_BROADCAST_NODES,
    extract_main_text,
    build_style_trees,
)

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <h1> <article> <main> <td> <li> <nav> <form> <a/href> < > ' = &# x".split()
BOILERPLATE_NOTICE = "By reading this you agree to very many terms. " * 20


def extract_single_page_text(html):
    """Extract the main text of a page as if it were the only page on its site."""
    return Page("host", html).main_text({}, 0.3)


def generate_sentence(seed, n_words=25):
    return " ".join(generate_prose(seed, n_words).split())


def make_page_without_hints(seed):
    """Return (html, article text) with no markup hints, so the template is only detectable across pages."""
    title = generate_sentence(seed, 4)
    first = generate_sentence(seed + 100)
    second = generate_sentence(seed + 200)
    html = f"""
        <div class=q1><h1>The Daily Example</h1></div><div class=zz>{BOILERPLATE_NOTICE}</div>
        <div class=k7><h2>{title}</h2><p class=m>Read {seed * 37} times</p><p>{first}</p>
            <div class=w><p>Tell your friends how much you like this site!</p></div><p>{second}</p></div>
        <div class=r>{generate_sentence(seed + 300, 8)}</div>"""
    return html, f"{title}\n{first}\n{second}"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain &amp;amp; simple", "plain &amp; simple"),
        (
            "<P>one<b> t</B>wo<br>three<p>\n four&nbsp;&#x1F642;\t</p><p> </p>",
            "one two three\nfour 🙂",
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- <p>no -->a < b<p title='>'>c",
            "a < b\nc",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>1<td>2<tr><td>3</table>",
            "a\nb\nc\n1\n2\n3",
        ),
        (
            "<p>a <span hidden>b <span>c</span></span><button>d</button><svg/>e <a href=x>f</a></p>",
            "a e f",
        ),
        ("<p>&#" + "9" * 5000 + ";&#" + "0" * 5000 + "65;</p><p>cut <a hre", "�A\ncut"),
        ("<nav>menu</nav><article></article><div>unrelated</div>", ""),
        (
            "<form><div class=sidebar-layout><h1>Title</h1><p>All of the text</p><form>Search</form></div>",
            "Title\nAll of the text",
        ),
        (
            "<div><h1>Title</h1><div class=a><p>The story itself</p></div><div class=b><p>Also</p></div></div>",
            "Title\nThe story itself",
        ),
        (
            "<main><section><p>One part</p></section><section><p>Two</p></section></main><p>Outside it all",
            "One part\nTwo",
        ),
        (
            "<table><tr><td>Aside<td><h1>Title</h1><p>The story itself<td><p>Offer</table>",
            "Title\nThe story itself",
        ),
        (
            "<div><header class=post-header><h1>Title</h1></header><p>The story itself</div>",
            "Title\nThe story itself",
        ),
        (
            "<article><p>The story itself</p><div><h3>2 Comments</h3><p>First</div></article>",
            "The story itself",
        ),
        ("<div>" * 3000 + "deep", "deep"),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert extract_single_page_text(html) == text


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>Use <span class=search-term>this</span> <a class=share href=x>too</a>",
            "Use this too",
        ),
        ("<pre>a = 1 <span class=comment># why</span></pre>", "a = 1 # why"),
        (
            "<article><h2 id=binary-search>Binary search</h2><p>Halve it</article>",
            "Binary search\nHalve it",
        ),
        (
            "<div><p><a href=a>One study</a> and <a href=b>another study</a>.</div>",
            "One study and another study.",
        ),
        (
            "<form><div class=content><h2>Title</h2><p>The story</div></form>",
            "Title\nThe story",
        ),
        (
            "<div class=sidebar-left><div id=post><p>The story</div><div class=sidebar>Links</div></div>",
            "The story",
        ),
        ("<article class='post comments-open'><p>The story</article>", "The story"),
        (
            "<article><h2>Comments</h2><p>Begin with #<ul><li>Tip</ul></article>",
            "Comments\nBegin with #\nTip",
        ),
        (
            "<article><h1>Title</h1><article><p>The story</article></article>",
            "Title\nThe story",
        ),
    ],
)
def test_preserves_article_text_that_resembles_boilerplate(html, text):
    assert extract_single_page_text(html) == text


@pytest.mark.parametrize(
    "furniture",
    [
        "<h3>3 Comments</h3><div><p>Nice one</div><ol><li>Thanks</ol>",
        "<section><article><p>Nice one</article><article><p>Thanks</article></section>",
        "<button><div>Load more</div></button>",
        "<video><p>Your browser plays no video.</p></video>",
        "<a class=advert href=x>Buy now</a>",
        "<a class=skip-link href=#end>Skip to the end</a>",
        "<p><span class=sponsored>Buy now</span></p>",
        "<p><a href=a>Read this.</a> <a href=b>And this.</a></p>",
        "<div class=sidebar><div class=content>Links</div></div>",
    ],
)
def test_removes_boilerplate_inside_article(furniture):
    assert (
        extract_single_page_text(
            f"<article><p>The story</p>{furniture}<p>Its end</p></article>"
        )
        == "The story\nIts end"
    )


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_single_page_text(
            f"<form><div class=cookies><div class=content><p>{BOILERPLATE_NOTICE}</div></div></form>"
        )
        == ""
    )


def test_unclosed_media_tags_do_not_hide_text_blocks():
    assert extract_single_page_text("<video><p>word" * 20_000) == "\n".join(
        ["word"] * 20_000
    )


def test_removes_marked_boilerplate_even_when_longer_than_article():
    html = f"""
        <header><h1>Site</h1></header><div id=cookieBar>{BOILERPLATE_NOTICE}</div><div role=navigation>Home</div>
        <main><article class="post tag-social"><header><h1>Title</h1></header>
            <p>Short.</p><div class="ad-slot">Buy</div>
            <ul><li><a href=a>Other story</a><li><a href=b>And another</a></ul><blockquote>Quote</blockquote>
            <footer>Filed under</footer></article>
        <section class=comments><article><p>{BOILERPLATE_NOTICE}</p></article></section></main><aside>{BOILERPLATE_NOTICE}</aside>"""
    assert extract_single_page_text(html) == "Title\nShort.\nQuote"


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_produces_whitespace_normalized_lines(tokens):
    text = extract_single_page_text("".join(tokens))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("max_broadcast_nodes", [MAX_BROADCAST_NODES, 0])
def test_entropy_pruning_removes_unmarked_template_and_handles_edge_cases(
    spark, max_broadcast_nodes
):
    cases = [
        (i, f"https://News.example/{i}", *make_page_without_hints(i)) for i in range(6)
    ]
    assert "very many terms" in extract_single_page_text(cases[0][2])
    long_text = generate_sentence(1, 30_000)
    cases += [
        (7, f"https://mirror.example/{i}", "<p>Always the same</p>", "Always the same")
        for i in range(9)
    ]
    cases += [
        cases[0],
        (8, None, None, ""),
        (9, "no address", "", ""),
        (None, "http://b.example", f"<p>{long_text}", long_text),
    ]
    pages_df = add_conflicting_columns(
        create_df(spark, [case[:3] for case in cases], PAGES_SCHEMA)
    )
    extracted_df = extract_main_text(pages_df, max_broadcast_nodes=max_broadcast_nodes)
    assert collect_sorted_rows(
        extracted_df.select("page_id", "url", "html", "text")
    ) == sort_rows(cases)
    actual, expected = get_conflicting_column_values(extracted_df)
    assert actual == expected


def test_text_shared_by_near_duplicates_is_not_treated_as_template(spark):
    pages_with_quote = [
        f"<p>{generate_sentence(seed)}<blockquote>{generate_sentence(99)}</blockquote>"
        for seed in (0, 1)
    ]
    html_pages = [
        *pages_with_quote,
        *(f"<p>{generate_sentence(seed)}" for seed in range(2, 10)),
    ]
    extracted_df = extract_main_text(
        create_df(
            spark, [(0, "http://a.example", html) for html in html_pages], PAGES_SCHEMA
        )
    )
    assert (
        sum(
            text.endswith(generate_sentence(99))
            for (text,) in collect_sorted_rows(extracted_df.select("text"))
        )
        == 2
    )


def test_node_importance_equals_entropy_across_site_pages(spark):
    html_pages = [
        "<h2>aa</h2><p>one",
        "<h2>aa</h2><p>two",
        "<h2>bb</h2><p>six",
        "<h2>bb</h2><p>ten<ul></ul>",
    ]
    trees_df = build_style_trees(
        create_df(
            spark, [(0, "http://a.example", html) for html in html_pages], PAGES_SCHEMA
        )
    )
    style_entropy = -(0.75 * math.log(0.75, 4) + 0.25 * math.log(0.25, 4))
    heading, paragraph, root = collect_sorted_rows(trees_df.drop("node"))
    assert (heading, paragraph) == ((4, 0, 0.5, 2), (4, 0, 1, 3))
    assert root[:2] == pytest.approx((4, style_entropy))


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(extract_main_text(create_df(spark, [], PAGES_SCHEMA))) == []
    )


def test_query_extracts_exact_article_text_from_stored_pages(spark, medium_data):
    expected = []
    for page_id, url, html in fetch_sql_rows(
        medium_data, "SELECT page_id, url, html FROM pages"
    ):
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(queries.page_main_texts(spark, medium_data)) == sorted(
        expected
    )
