import math
import re
from collections import Counter
from html import unescape

import pytest

from acclaim.llm import jobs
from acclaim.llm.style_tree import (
    PruningConfig,
    extract_main_text,
    extract_page_branches,
    build_site_style_tree,
)
from tests.llm.corpora import to_multiset, documents, prose

PAGES_SCHEMA = "page_id long, url string, html string"
STRUCTURE_ONLY_PRUNING = PruningConfig(names=False, article_weight=1)

# HTML mapped to its expected main text, for single-page hosts. Some pages are deliberately malformed.
STANDALONE_PAGES = {
    """<title>Tab</title><style>p{}</style><header><h1>Site</h1></header><nav>Menu</nav>
    <div class="cookie-bar">Yes?</div><div class="page has-sidebar"><main><article>
    <header><h1>Head &amp; line</h1></header>
    <p>One <b>bold</b>ly\n  said<span class="ad"><span>Buy</span> now</span>, <a href="/x" title="a > b">linked</a>.
    <script>if (a < b) write("</p>")</script><p>Two<br>lines &#233; 1 < 2<!-- <p>gone</p> --><ul><li>a<li>b</ul>
    <table><tr><td>c<td>d</table><form><label>Name</label></form><p hidden>Secret</p><footer>Tags</footer></article>
    <section id="comments"><article><p>First!</p></article></section></main><aside>More</aside></div><p>Imprint""": (
        "Head & line\nOne boldly said, linked.\nTwo lines é 1 < 2\na\nb\nc\nd"
    ),
    '<DIV><A HREF="/">Home</A> <a href="/b">Blog</a></DIV><div><P>Plain text without any hints.</div>': (
        "Plain text without any hints."
    ),
    "<form><nav>Menu</nav><article><h1>Framed</h1><p>by a form.<form>Reply</form></article><footer>End</footer>": (
        "Framed\nby a form."
    ),
    """<div class="content-sidebar"><article class="post comments-open"><h1>Framed</h1><p>by names.</article>
    <div class="sidebar">More</div><div id="comments"><article><h1>Re</h1>No.</article></div></div>""": (
        "Framed\nby names."
    ),
    '<div class="related"><article><h1>Teaser</h1></article></div><div><p>The story itself.</div>': "The story itself.",
    '<div class="masthead"><h1>Site</h1></div><aside><article><h1>Teaser</h1></article></aside>': "",
    '<div class="a"><h1>One</h1>tie</div><div class="b"><h1>Two</h1>tie</div>': "One\ntie",
    "no markup at all": "no markup at all",
    '</div></p><p>cut off <a href="': "cut off",
    "<p>kept<script>never closed": "kept",
    "<nav>only a menu</nav>": "",
    "<div>" * 20_000 + "deep": "deep",
    f"<p>{prose(1, 40_000)}": prose(1, 40_000),
    "": "",
    None: "",
}

# Body templates (between header and footer) and expected main text, for 20 pages per host. {0} to {5} vary by page.
STORY = "<h1>{0}</h1><p>{1}</p><p>{2}</p>"
TEXT = "{0}\n{1}\n{2}"
HOSTED_PAGES = {
    f'<div class="content-sidebar-wrap"><div class="x">{STORY}</div><div class="sidebar">{{3}}</div></div>': TEXT,
    f'<div class="content-sidebar-wrap">{STORY}</div>': TEXT,
    f"<form><div>{STORY}</div></form>": TEXT,
    "<form><p>{1}</p><p>{2}</p></form>": "{1}\n{2}",
    '<article class="post comments-open"><h2>{0}</h2><p>{1}</p><p>{2}</p></article>': TEXT,
    f'<article>{STORY}<section id="related-work">{{3}}</section><h2 id="social">History</h2>{{4}}</article>': (
        f"{TEXT}\n{{3}}\nHistory\n{{4}}"
    ),
    f'<article>{STORY}<pre><code>x = 1 <span class="token comment"># {{5}}</span></code></pre></article>': (
        f"{TEXT}\nx = 1 # {{5}}"
    ),
    f'<article>{STORY}<div class="a"><h2>Results</h2></div><div class="b">Won {{number}}:0</div></article>': (
        f"{TEXT}\nResults\nWon {{number}}:0"
    ),
    f'<article>{STORY}<div><h2>What you need</h2>{{5}}</div><div class="plea">{{fixed}}</div></article>': (
        f"{TEXT}\nWhat you need\n{{5}}"
    ),
    f'<article>{STORY}<div class="responses"><p>{{3}}</p></div></article>': TEXT,
    f'<div class="x">{{5}}</div><div class="y">{STORY}</div><div class="z"><div>{{3}}</div><div>{{4}}</div></div>': (
        TEXT
    ),
    '<div class="x"><div class="y"><h1>{0}</h1></div><div class="z">{1}</div><div class="w">{2}</div></div>': TEXT,
    '<div class="x"><header><h1>{0}</h1></header><p>{1}</p><p>{2}</p></div>': TEXT,
}


def make_templated_page(page_number, article):
    """Build a page with no markup hints that distinguish the article from the boilerplate."""
    return f"""<div class="a"><p>{prose(900, 80)}</p></div><div class="b"><h2>{article[0]}</h2><p>{article[1]}</p>
        <p>The same last words.</p></div><div class="c">{prose(901 + page_number % 2, 20)}</div>
        <p id="d">Page {page_number} of 99"""


def test_standalone_pages_are_cleaned_using_markup_hints(spark):
    rows = [
        (page_id, f"https://site{page_id}.example/", html)
        for page_id, html in enumerate(STANDALONE_PAGES)
    ]
    rows += [
        rows[0],
        (None, None, "<p>no host"),
        (None, None, "<p>no host either"),
        (None, None, None),
    ]
    expected_texts = STANDALONE_PAGES | {
        "<p>no host": "no host",
        "<p>no host either": "no host either",
    }
    assert to_multiset(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA))
    ) == to_multiset((*row[:2], expected_texts[row[2]]) for row in rows)


def test_style_tree_removes_host_boilerplate_when_a_third_of_articles_are_duplicates(
    spark,
):
    articles = [
        (prose(max(page_id, 10), 5), prose(100 + max(page_id, 10), 40))
        for page_id in range(30)
    ]
    rows = [
        (
            page_id,
            f"HTTP://Site.example:80/{page_id}",
            make_templated_page(page_id, article),
        )
        for page_id, article in enumerate(articles)
    ]
    rows.append((30, "http://other.example/", rows[0][2]))
    *same_host_rows, other_host_row = sorted(
        extract_main_text(
            documents(spark, rows, PAGES_SCHEMA), STRUCTURE_ONLY_PRUNING
        ).collect()
    )
    assert [row.text for row in same_host_rows] == [
        "\n".join([*article, "The same last words."]) for article in articles
    ]
    assert prose(900, 80) in other_host_row.text


def test_extracts_full_article_from_any_wrapper_and_drops_comments_and_boilerplate(
    spark,
):
    def render(template, page_id):
        parts = [
            prose(1000 * page_id + i, n_words)
            for i, n_words in enumerate((6, 60, 40, 25, 30, 8))
        ]
        return template.format(*parts, number=page_id, fixed=prose(902, 90))

    layout = '<div class="top"><h1>The site</h1>{{fixed}}</div>{}<div class="end">Page {{number}}</div>'
    cases = [
        (host, page_id, *case)
        for host, case in enumerate(HOSTED_PAGES.items())
        for page_id in range(20)
    ]
    rows = [
        (page_id, f"http://site{host}.example/", render(layout.format(html), page_id))
        for host, page_id, html, _ in cases
    ]
    expected = [
        (*row[:2], render(text, page_id))
        for row, (_, page_id, _, text) in zip(rows, cases)
    ]
    assert to_multiset(
        extract_main_text(documents(spark, rows, PAGES_SCHEMA))
    ) == to_multiset(expected)


def test_entropies_match_reference_implementation(spark):
    def entropy(counts):
        return -sum(
            count / sum(counts) * math.log(count / sum(counts), len(pages))
            for count in counts
        )

    pages = [
        [("h2", "always"), ("p", f"one of three {page % 3}"), ("pre", prose(page, 4))]
        for page in range(12)
    ]
    pages = [blocks[: 3 if page % 4 else 2] for page, blocks in enumerate(pages)]
    rows = [
        (
            0,
            "http://a.example",
            "<div>" + "".join(f"<{tag}>{text}</{tag}>" for tag, text in blocks),
        )
        for blocks in pages
    ]
    (node,) = build_site_style_tree(
        extract_page_branches(documents(spark, rows, PAGES_SCHEMA)), 0.9
    ).collect()
    text_counts = Counter(text for blocks in pages for _, text in blocks)
    mean_entropy = sum(
        len(text) * entropy([1] * text_counts[text]) for text in text_counts.elements()
    ) / len("".join(text_counts.elements()))
    assert (node.pages, node.presentation, node.content) == pytest.approx(
        (12, entropy([9, 3]), 1 - mean_entropy)
    )
    assert node.importance == pytest.approx(
        1 - mean_entropy * (1 - entropy([9, 3]) * (1 - 0.9**2))
    )


def test_extracts_articles_from_sample_pages(spark, sample_tables):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", html)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<[^>]*>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = jobs.read_corpus_table(spark, sample_tables, "pages").collect()
    expected = [
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    ]
    assert to_multiset(jobs.page_texts(spark, sample_tables)) == to_multiset(expected)
    no_name_hints_df = extract_main_text(
        jobs.read_corpus_table(spark, sample_tables, "pages"),
        PruningConfig(names=False),
    )
    assert to_multiset(no_name_hints_df) == to_multiset(row[:3] for row in expected)


def test_empty_input_returns_no_texts(spark):
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).count() == 0
