import random
from collections import Counter
from urllib.parse import urlsplit

from pyspark.sql.functions import col

from preyweb.llm import jobs
from preyweb.llm.line_dedup import remove_boilerplate_lines, visible_text
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns
from tests.support import create_df, get_physical_plan, collect_rows, get_sample_dir

SCHEMA = "page_id long, url, text"


def brute_force(rows: list[tuple], max_share: float, min_pages: int) -> Counter:
    page_counts = Counter()
    line_counts = Counter()
    result = Counter()
    for _, url, text in set(rows):
        host = urlsplit(url or "").hostname
        page_counts[host] += 1
        line_counts.update(
            (host, line) for line in set((text or "").split("\n")) if host and line
        )
    boilerplate = {
        k
        for k, n in line_counts.items()
        if n >= min_pages and n / page_counts[k[0]] > max_share
    }
    for page_id, url, text in rows:
        host, lines = urlsplit(url or "").hostname, text.split("\n") if text else []
        content_lines = [line for line in lines if (host, line) not in boilerplate]
        result[
            page_id,
            url,
            host,
            len(lines),
            len(lines) - len(content_lines),
            "\n".join(content_lines),
        ] += 1
    return result


def test_matches_brute_force(spark):
    rng = random.Random(1)
    urls = [
        "http://a.test/",
        "https://me@A.test:80/x?y",
        "//b.test#top",
        "no address",
        None,
    ]
    repeated_lines = ["Home", "Contact", "", "Rare", "Rarer"]
    texts = [
        "\n".join(
            [*rng.choices(repeated_lines, [9, 5, 3, 2, 1], k=3), generate_text(n, 9)]
        )
        for n in range(90)
    ]
    texts += [*EDGE_CASE_TEXTS, "Home\nbody\n" * 50_000]
    rows = [(page_id, rng.choice(urls), text) for page_id, text in enumerate(texts)]
    rows += [
        *[(7, "http://c.test", "Alone")] * 4,
        (None, urls[0], "Home"),
        (None, None, None),
    ]
    pages = add_conflicting_columns(
        create_df(spark, SCHEMA, rows), "host", "lines", "doomed"
    )
    assert collect_rows(remove_boilerplate_lines(pages, 0.3, 2)) == brute_force(
        rows, 0.3, 2
    )


def test_max_share_applies_per_host_and_keeps_lines_at_threshold(spark):
    rows = [(n, "http://a.test", "Menu" if n < 3 else "Own") for n in range(4)]
    rows += [
        (n, "http://b.test", "Menu" if n < 13 else f"Own {n}") for n in range(10, 16)
    ]
    modified_pages = remove_boilerplate_lines(
        create_df(spark, SCHEMA, rows), max_share=0.5
    ).filter("n_removed > 0")
    assert {row.page_id for row in modified_pages.collect()} == {0, 1, 2}


def test_visible_text(spark):
    cases = {
        "<!DOCTYPE html><title>T</title><P>One <b>bo</b>ld\n line<br/>Two": "One bold line\nTwo",
        '<script>"</p>"</script><!-- <p>x --><a title="a > b">link</a><style>open': "link",
        "&amp;lt; &copy;&#233;&#x1F41F; &nosuch; &#0; R&D &": "&lt; ©é🐟 &nosuch; &#0; R&D &",
        "1 < 2 <li> </li>": "1 < 2",
        "": "",
    }
    pages = create_df(spark, "html", [(html,) for html in cases])
    assert dict(pages.select("html", visible_text(col("html"))).collect()) == cases


def test_empty_table(spark):
    assert remove_boilerplate_lines(create_df(spark, SCHEMA, [])).isEmpty()


def test_job_plan_has_no_python_udfs(spark):
    cleaned = jobs.pages_without_site_lines(spark, get_sample_dir("sf0.01"))
    assert not any(node in get_physical_plan(cleaned) for node in ("Python", "Arrow"))
    assert not cleaned.filter("n_removed > 0").isEmpty()
