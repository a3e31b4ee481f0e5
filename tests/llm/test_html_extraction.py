import re
from collections import Counter
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from preyweb.llm import jobs
from preyweb.llm.html_extraction import TemplateDetectionConfig, extract_main_text
from preyweb.llm.page_blocks import extract_blocks
from preyweb.llm.page_elements import ElementCache
from preyweb.llm.suffix_array import shared_ngram_support, suffix_array
from tests.llm.corpora import generate_text, sliding_windows, add_conflicting_columns
from tests.support import create_df, collect_rows, get_sample_dir, measure_shuffle_bytes

SCHEMA = "page_id long, url, html"


def make_paragraph(seed: int, n_words: int = 30) -> str:
    return " ".join(generate_text(seed, n_words).split())


def make_unmarked_page(site_seed: int, *paragraphs: str) -> str:
    """Build a page whose template has no tag or class that identifies it as boilerplate."""
    menu = "".join(
        f"<li>{entry}" for entry in ("Start", "News", "Sport", f"About{site_seed}")
    )
    article = "".join(f"<p>{text}</p>" for text in paragraphs)
    return f"<ul>{menu}</ul><div>{make_paragraph(site_seed)}</div>{article}<div>{make_paragraph(site_seed + 1)}</div>"


@pytest.mark.parametrize("cohort_bytes", [1 << 22, 20_000])
def test_detects_template_from_repetition_alone(spark, cohort_bytes):
    articles = [
        [make_paragraph(n), "Short.", make_paragraph(n + 500)] for n in range(0, 90, 3)
    ]
    articles += [[make_paragraph(n)] for n in range(100, 160)] + [
        [make_paragraph(300)]
    ] * 70
    rows = [
        (n, f"http://a.test/{n}", make_unmarked_page(900, *a))
        for n, a in enumerate(articles)
    ]
    # Text that is boilerplate on one host is article content on another.
    for article in ([make_paragraph(900)], [make_paragraph(301)]):
        rows.append((len(rows), "http://b.test", make_unmarked_page(910, *article)))
        articles.append(article)
    extracted = extract_main_text(
        create_df(spark, SCHEMA, rows),
        TemplateDetectionConfig(cohort_bytes=cohort_bytes),
    )
    texts = dict(extracted.select("page_id", "text").collect())
    assert texts == {n: "\n".join(article) for n, article in enumerate(articles)}


def extract_host_texts(
    spark, pages: list[str], config: TemplateDetectionConfig = TemplateDetectionConfig()
) -> list[str]:
    rows = [(n, f"http://a.test/{n}", html) for n, html in enumerate(pages)]
    extracted = extract_main_text(create_df(spark, SCHEMA, rows), config)
    return [text for _, text in sorted(extracted.select("page_id", "text").collect())]


def test_removes_section_templates_and_rare_notices(spark):
    articles = [make_paragraph(n) for n in range(90)]
    pages = [
        make_unmarked_page(900 + 2 * (n % 3), article)
        + f"<p>{make_paragraph(800)}</p>" * (n % 5 < 2)
        + f"<p>{make_paragraph(801)}</p>" * (n < 3)
        for n, article in enumerate(articles)
    ]
    assert extract_host_texts(spark, pages) == articles


def test_removes_template_but_keeps_near_duplicates_and_quotations(spark):
    articles = [[make_paragraph(n)] for n in range(60)]
    articles += [[make_paragraph(300, 200), f"Edition {n}"] for n in range(8)]
    articles += [[make_paragraph(n), make_paragraph(301)] for n in (100, 101)]
    pages = [
        make_unmarked_page(900 + 2 * (n % 3), *article)
        for n, article in enumerate(articles)
    ]
    assert extract_host_texts(spark, pages) == [
        "\n".join(article) for article in articles
    ]

    articles += [[make_paragraph(n), make_paragraph(302)] for n in range(110, 115)]
    pages = [
        f"<article><p>{'<p>'.join(article)}<div>{make_paragraph(900 + n % 3)}</div></article>"
        for n, article in enumerate(articles)
    ]
    assert extract_host_texts(spark, pages) == [
        "\n".join(article) for article in articles
    ]


def test_removes_host_template_from_all_duplicate_pages(spark):
    articles = [make_paragraph(0)] * 10_000 + [make_paragraph(n) for n in range(1, 21)]
    pages = {article: make_unmarked_page(900, article) for article in set(articles)}
    assert Counter(extract_host_texts(spark, [pages[a] for a in articles])) == Counter(
        articles
    )


def test_result_is_independent_of_cohort_size(spark):
    articles = [make_paragraph(n) for n in range(12)] + [make_paragraph(0)] * 8
    pages = [
        f"<nav>{make_paragraph(700 + n // 5)}</nav><article><p>{article}<p>{make_paragraph(900)}</article>"
        for n, article in enumerate(articles)
    ]
    rows = [(n, "http://a.test", html) for n, html in enumerate([*pages, "", None])]
    rows += [(30 + n, "http://b.test", make_paragraph(900 + n)) for n in range(4)]
    rows += [(40 + n, None, html) for n, html in enumerate(pages)]
    df = create_df(spark, SCHEMA, rows)
    small_cohort_rows = sorted(
        extract_main_text(df, TemplateDetectionConfig(cohort_bytes=500)).collect()
    )
    assert [row.text for row in small_cohort_rows[: len(articles)]] == articles
    assert small_cohort_rows == sorted(extract_main_text(df).collect())


def test_large_host_shuffle_is_smaller_than_input_html(spark):
    rows = [
        (n, "http://a.test", make_unmarked_page(900, make_paragraph(n, 1000)))
        for n in range(300)
    ]
    extracted = extract_main_text(create_df(spark, SCHEMA, rows))
    assert 0 < measure_shuffle_bytes(extracted) < sum(len(html) for *_, html in rows)


def test_element_cache_does_not_merge_containers_with_identical_tags():
    container = '<div class="widget">{}</div>'
    cache = ElementCache()
    page = container.format("Beside") + container.format(
        "<h1>Title</h1><p>The\N{NO-BREAK SPACE}body"
    )
    for html in (page, f"<b></b>{page}"):
        content = [
            block.text
            for block in extract_blocks(html, cache)
            if not block.is_furniture
        ]
        assert content == ["Title", "The body"]


def test_extracts_standalone_and_edge_case_pages_from_markup_alone(spark):
    long_text = make_paragraph(1, 100_000)
    cases = {
        """<!DOCTYPE html><title>T</title><body class="sidebar"><header><h1>Site</h1></header>
        <nav><a href="/a>b">Menu</a></nav><div id=cookie-notice>Cookies</div><p>Teaser
        <article><header><h1>Fish &amp;amp; chips</h1><p>By someone</header>
        <p class="ad">Buy<P>One  <b>bo</b>ld\n line<button>Share</button><br>&#x1F41F; 1 < 2
        <script>"</article>"</script><!-- <p>x --><p hidden>Unseen<form><p>Sign up</form>
        <section class="comments"><article>First!</article></section></article>
        <aside>More</aside><footer>End""": "Fish &amp; chips\nOne bold line\n🐟 1 < 2",
        '<form><p>Outside<main class="x"><p>Body<p><a href=x>Only a link</a></main>': "Body",
        '<div class="post has-sidebar">Text</div></b></div>': "Text",
        "<nav>Nothing else</nav><style>never closed": "",
        f"plain text &#{'9' * 5000};": "plain text \N{REPLACEMENT CHARACTER}",
        "<div>" * 50_000 + long_text: long_text,
        "": "",
        None: "",
    }
    rows = [(n, f"http://{n}.test", html) for n, html in enumerate(cases)]
    rows += [rows[0], *((None, None, html) for html in cases)]
    extracted = extract_main_text(
        add_conflicting_columns(
            create_df(spark, SCHEMA, rows), "host", "cohort", "text"
        )
    )
    expected = Counter((page_id, url, cases[html]) for page_id, url, html in rows)
    assert collect_rows(extracted.select("page_id", "url", "text")) == expected


def assert_extracted(spark, cases: dict[str, str]) -> None:
    """Assert that each page yields its expected text when it is the only page on its host."""
    rows = [(n, f"http://{n}.test", html) for n, html in enumerate(cases)]
    texts = extract_main_text(create_df(spark, SCHEMA, rows)).select("page_id", "text")
    assert dict(texts.collect()) == dict(enumerate(cases.values()))


def test_keeps_article_inside_wrapper_named_like_boilerplate(spark):
    article = "<h1>Title</h1><p>The body</p>"
    long_paragraph = f"<p>{make_paragraph(1)}</p>"
    pages = [
        f"<form><nav>Menu</nav><article>{article}</article><footer>End</footer></form>",
        f'<div class="page sidebar-left">{article}<div class="sidebar">{long_paragraph}</div></div>',
        f'<div class="menu-closed"><form>{article}<div id="comments">{long_paragraph}</div></form></div>',
        f'{article}<div class="sidebar"><h1>About us</h1>{long_paragraph}</div>',
        f"<form><h1>Sign up</h1>{long_paragraph}</form><article>{article}</article>",
        f'{article}<div class="widget"><article>{long_paragraph}</article></div>',
        f'<div class="hasSidebar">{article}</div><div class="siteFooter">{long_paragraph}</div>',
    ]
    assert_extracted(spark, dict.fromkeys(pages, "Title\nThe body"))


def test_headings_and_code_blocks_are_not_classified_as_boilerplate(spark):
    cases = {
        '<article><h2 id="related-work">Related work</h2><p>Text': "Related work\nText",
        "<article><section><header><h2>Part</h2><p>2 min read</header><p>Text": "Part\nText",
        '<div class="post-header"><h1>Title</h1><p>By someone</div><p>Text': "Title\nText",
        '<div class="site-header"><h1>Site</h1></div><p>Text': "Text",
        "<article><header hidden><h1>Unseen</h1></header><p>Text": "Text",
        '<h2><a name="part">Part</a></h2><p>Text<span class="menu">Edit</span>': "Part\nText",
        '<pre><code>x = 1 <span class="comment"># one</span></code></pre>': "x = 1 # one",
    }
    assert_extracted(spark, cases)


def test_extracts_articles_from_sample_pages(spark):
    data_dir, expected = get_sample_dir("sf0.01"), {}
    for page in jobs.read_corpus_table(spark, data_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        expected[page.page_id] = "\n".join(filter(None, blocks))
    texts = jobs.page_main_text(spark, data_dir).select("page_id", "text")
    assert dict(texts.collect()) == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 4))
def test_suffix_array_and_shared_ngram_support_match_brute_force(tokens, length):
    array = np.array(tokens, np.uint64)
    doc_ids = np.arange(len(tokens)) // 7
    ranks = [tokens.index(token) for token in tokens]
    assert suffix_array(array).tolist() == sorted(
        range(len(ranks)), key=lambda i: ranks[i:]
    )
    windows = sliding_windows(tokens, length)
    expected = [0] * len(tokens)
    for start, window in enumerate(windows):
        positions = [i for i, other in enumerate(windows) if other == window]
        for i in range(start, start + length) if len(positions) > 1 else ():
            expected[i] = max(expected[i], len(set(doc_ids[positions])))
    assert shared_ngram_support(array, doc_ids, length).tolist() == expected


def test_empty_table(spark):
    assert extract_main_text(create_df(spark, SCHEMA, [])).isEmpty()
