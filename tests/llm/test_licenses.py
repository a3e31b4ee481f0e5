import re
from collections import Counter
from itertools import groupby

from preyweb.llm import jobs
from preyweb.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from preyweb.llm.licenses import scan_licenses
from tests.llm.corpora import (
    documents,
    replace_random_words,
    generate_text,
    sliding_windows,
    add_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import get_physical_plan, get_sample_dir


def chain(text: str) -> list[tuple]:
    return sliding_windows(
        re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")), 2
    )


def bigrams(text: str) -> set[tuple]:
    return set(chain(text))


ALL_RIGHTS_RESERVED_ID = "LicenseRef-All-Rights-Reserved"
LICENSE_BIGRAMS = [(name, bigrams(text)) for name, text in COMMON_LICENSES]
KNOWN_BIGRAMS = set().union(
    *(template_bigrams for _, template_bigrams in LICENSE_BIGRAMS)
)


def find_license_blocks(text: str) -> list[str]:
    def is_license_line(line: str) -> bool:
        return 2 * len(bigrams(line)) <= 3 * len(bigrams(line) & KNOWN_BIGRAMS)

    blocks = (
        " ".join(lines)
        for is_license, lines in groupby(text.split("\n"), is_license_line)
        if is_license
    )
    return [block for block in blocks if len(re.findall(r"[^\W_]+", block)) >= 25]


def brute_force(text: str) -> tuple:
    matches = []
    delimiters = (r"[.!?|] |[\t\n]", r"\n", r"\n[^\w\n]*\n")
    segments = (
        segment for delimiter in delimiters for segment in re.split(delimiter, text)
    )
    sequences = list(map(chain, {text, *segments, *find_license_blocks(text)}))
    known_runs = [
        set(run)
        for seq in sequences
        for known, run in groupby(seq, KNOWN_BIGRAMS.__contains__)
        if known
    ]
    for passage in [*map(set, sequences), *known_runs]:
        scores = (
            (-2 * len(passage & template) / (len(passage) + len(template)), name)
            for name, template in LICENSE_BIGRAMS
        )
        if (best := min(scores))[0] <= -0.8:
            matches.append(best)
    if not matches:
        return None, None, ()
    return (
        min(matches)[1],
        -min(matches)[0],
        tuple(sorted({name for _, name in matches})),
    )


def test_pruned_search_matches_brute_force(spark):
    texts = [
        f"{generate_text(seed, 40)}\n{replace_random_words(text, seed % 3, seed)}{' more' * (seed % 4)}\n{generate_text(1, 9)}"
        for seed, (_, text) in enumerate(COMMON_LICENSES)
    ]
    rows = with_edge_case_rows(
        [*texts, f"{generate_text(0, 50_000)}\nAll rights reserved."]
    )
    results = scan_licenses(
        add_conflicting_columns(documents(spark, rows), "license", "bigrams")
    ).collect()
    expected = Counter((doc_id, *brute_force(text or "")) for doc_id, text in rows)
    assert Counter((*row[:3], tuple(row.licenses)) for row in results) == expected
    assert 30 < sum(row.license is not None for row in results) < len(texts)


def test_identifies_licenses_in_notices_and_comment_headers(spark):
    header = max((text for name, text in COMMON_LICENSES if name == "GPL-2.0"), key=len)
    texts = [
        "import os\n#" + header.replace("\n", "\n# ") + "\n" + generate_text(1, 300),
        "RELEASED under the MIT Licence!\nLicensed under CC BY-NC 4.0.",
        "They spoke of the MIT campus and of a license to drive.",
        "Copyright 2020 Example Ltd. All rights reserved. Imprint and contact",
    ]
    results = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.licenses for row in results] == [
        ["GPL-2.0"],
        ["CC-BY-NC-4.0", "MIT"],
        [],
        [ALL_RIGHTS_RESERVED_ID],
    ]


def test_detects_notice_within_longer_sentence(spark):
    # The notices are synthetic.
    cases = {
        "This project is licensed under the MIT License.": ["MIT"],
        "Copyright 2020 Example Ltd, all rights reserved": [ALL_RIGHTS_RESERVED_ID],
        "Our little parser was released under\nthe ISC License some years ago": ["ISC"],
        "Tools licensed under the MIT License, pictures all rights reserved": [
            ALL_RIGHTS_RESERVED_ID,
            "MIT",
        ],
        "All rights of way were reserved under the MIT bridge": [],
    }
    results = (
        scan_licenses(documents(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert [row.licenses for row in results] == list(cases.values())


def test_detects_multi_paragraph_license_within_longer_file(spark):
    names = ["BSD-2-Clause", "BSD-3-Clause", "MIT", "MPL-2.0"]
    texts = []
    for license_id in names:
        license_text = max(
            (text for name, text in COMMON_LICENSES if name == license_id), key=len
        ).strip()
        comment = re.sub(r"(?<=[.:])\n", "\n\n", license_text).replace("\n", "\n * ")
        texts.append(
            f"{generate_text(1, 300)}\n/* {comment} */\n{generate_text(2, 300)}"
        )
    results = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [(row.license, row.dice) for row in results] == [
        (name, 1.0) for name in names
    ]


def test_length_filter_and_tie_breaking(spark):
    templates = [
        LicenseTemplate("B", "a b c d e f g"),
        LicenseTemplate("A", "a b c d e f g"),
    ]
    texts = ["a b c d", "a b c d e", "a b c d e f g h i j", "a b c d e f g h i j k"]
    # With extra words in the middle, no contiguous run matches, so the result depends on total length.
    texts += ["a b c d x y d e f g", "a b c d x y z d e f g"]
    results = scan_licenses(documents(spark, enumerate(texts)), templates).orderBy(
        "doc_id"
    )
    assert [row.license for row in results.collect()] == [
        None,
        "A",
        "A",
        "A",
        "A",
        None,
    ]


def test_empty_table(spark):
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_job_plan_has_no_python_udfs_or_nested_loop_joins(spark):
    plan = get_physical_plan(jobs.document_licenses(spark, get_sample_dir("sf0.001")))
    assert not any(
        node in plan for node in ("Python", "Arrow", "RDD", "NestedLoop", "Cartesian")
    )
