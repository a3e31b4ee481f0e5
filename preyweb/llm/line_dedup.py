"""Removing the lines that a site repeats on many of its pages, in built-in functions only.

A line is judged within its host: a menu that is on every page of one site goes, while a sentence
that a thousand sites quote once stays. Counting moves only line hashes, combined before each
shuffle, and the pages themselves move at most once, by their own key.
"""

from html.entities import name2codepoint

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    count,
    explode,
    get,
    length,
    lit,
    lpad,
    posexplode,
    regexp_replace,
    size,
    str_to_map,
    substr,
    substring,
    substring_index,
    transform,
    trim,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from preyweb.llm.corpus import digest, text_or_empty
from preyweb.llm.markup import BLOCK_TAGS, HIDDEN_CONTENT, TAG_REST, extract_host
from preyweb.operators.relational import null_safe_join
from preyweb.scratch import materialize


def remove_boilerplate_lines(
    pages: DataFrame, max_share: float = 0.1, min_pages: int = 3
) -> DataFrame:
    """Drop the lines that are on over `max_share` of their host's pages, and `min_pages` at least.

    Takes `page_id`, `url` and `text`. Returns per input row `page_id`, `url`, `host`, `n_lines`,
    `n_removed` and the remaining `text`. Lines compare exactly, and empty ones always stay. A line
    counts once per page but goes wherever it stands; one at exactly the share stays.

    Repeated rows count as one page and each get its result. A page without a host loses nothing, a
    null text is empty and has no lines, and an empty table gives an empty result.
    """
    texts = pages.select(
        col("page_id").cast("long"), "url", text_or_empty().alias("text")
    )
    split = texts.select(
        "page_id",
        "url",
        extract_host(col("url")).alias("host"),
        digest("page_id", "url", "text").alias("page_key"),
        when(col("text") != "", F.split("text", "\n"))
        .otherwise(array())
        .alias("lines"),
    )
    # Stored, the texts needn't be derived from their markup a second time.
    split = materialize(split, "page-lines")
    hashes = transform("lines", lambda line: when(line != "", xxhash64(line)))
    hashed = split.select("page_key", "host", hashes.alias("lines")).dropDuplicates(
        ["page_key"]
    )
    hashed = materialize(hashed, "line-hashes").filter("host IS NOT NULL")

    places = hashed.select(
        "page_key", "host", posexplode("lines").alias("place", "line")
    )
    doomed = (
        null_safe_join(
            places,
            _find_boilerplate_lines(hashed, max_share, min_pages),
            ["host", "line"],
            "left_semi",
        )
        .groupBy("page_key")
        .agg(collect_list("place").alias("doomed"))
    )
    doomed_places = coalesce("doomed", array())
    kept_places = array_except(
        transform("lines", lambda _, place: place), doomed_places
    )
    kept_lines = transform(kept_places, lambda place: get("lines", place))
    return split.join(doomed, "page_key", "left").select(
        "page_id",
        "url",
        "host",
        size("lines").cast("long").alias("n_lines"),
        size(doomed_places).cast("long").alias("n_removed"),
        array_join(kept_lines, "\n").alias("text"),
    )


def visible_text(html: Column) -> Column:
    """All the text that a page shows, one trimmed line per block, with references decoded."""
    shown = regexp_replace(html, f"(?is){HIDDEN_CONTENT}", "")
    flowing = regexp_replace(shown, r"[\x09-\x0D]", " ")
    block_tag = rf"(?i)</?(?:{'|'.join(sorted(BLOCK_TAGS))})(?=[ />]){TAG_REST}"
    broken = regexp_replace(flowing, block_tag, "\n")
    plain = _decode_html_entities(regexp_replace(broken, f"</?[A-Za-z]{TAG_REST}", ""))
    lines = F.split(regexp_replace(plain, "  +", " "), "\n")
    return array_join(array_remove(transform(lines, lambda line: trim(line)), ""), "\n")


def _find_boilerplate_lines(
    hashed: DataFrame, max_share: float, min_pages: int
) -> DataFrame:
    """The `host` and `line` hash of all boilerplate."""
    totals = hashed.groupBy("host").agg(count("*").alias("host_pages"))
    repeated = (
        hashed.select(
            "host", explode(array_distinct(array_compact("lines"))).alias("line")
        )
        .groupBy("host", "line")
        .agg(count("*").alias("n_pages"))
        .filter(col("n_pages") >= min_pages)
    )
    shares = null_safe_join(repeated, totals, ["host"])
    return shares.filter(col("n_pages") / col("host_pages") > max_share).select(
        "host", "line"
    )


def _decode_html_entities(text: Column) -> Column:
    """Decode numeric references and HTML 4's named ones. Others stay as they are written."""
    names = ",".join(
        f"{name}:{code}" for name, code in (name2codepoint | {"apos": 39}).items()
    )
    named = str_to_map(lit(names))

    def decode(piece: Column, place: Column) -> Column:
        name = substring_index(piece, ";", 1)
        code = (
            when(name.rlike(r"^#[0-9]{1,7}\z"), substring(name, 2, 7))
            .when(
                name.rlike(r"^#[xX]\p{XDigit}{1,6}\z"),
                conv(substring(name, 3, 6), 16, 10),
            )
            .otherwise(try_element_at(named, name))
        ).cast("int")
        is_character = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        character = F.decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32")
        decoded = concat(character, substr(piece, length(name) + 2))
        return (
            when(place == 0, piece)
            .when(piece.contains(";") & is_character, decoded)
            .otherwise(concat(lit("&"), piece))
        )

    return array_join(transform(F.split(text, "&"), decode), "")
