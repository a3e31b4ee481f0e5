"""Small test corpora made up entirely of synthetic text."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

_SYLLABLES = "ba ke lo mi nu pra sté vo wü ña tri gon".split()
_SHORT_WORDS = "the of and to in a is it".split()
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "no break em\x1cseparator \x00 nul\x00 nul",
    "İstanbul ΟΔΟΣ Straße 🐟🐟 é ́x 漢字",
    "  padded\r\n\r\nlines\n\npadded\r\n",
    "x" * 5000,
    "again " * 200,
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random text of synthetic words, with punctuation and line breaks."""
    rng, parts = random.Random(seed), []
    for _ in range(n_words):
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        word = rng.choice(_SHORT_WORDS) if rng.random() < 0.35 else synthetic_word
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [40, 2, 3, 1])[0])
    return "".join(parts).strip()


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace `n_edits` randomly chosen words with unique placeholders."""
    rng = random.Random(seed)
    edited_words = words(text)
    for index in rng.sample(range(len(edited_words)), n_edits):
        edited_words[index] = f"edit{seed}x{index}"
    return " ".join(edited_words)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return words((text or "").translate(_TO_LOWER))


def sliding_windows(items: Sequence, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def with_edge_case_rows(texts: Iterable[str]) -> list[tuple[int | None, str | None]]:
    """Build (id, text) rows plus edge cases, a duplicate row, a duplicate id and two null ids."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [
        *rows,
        rows[0],
        (1, generate_text(901, 70)),
        (None, generate_text(902, 80)),
        (None, None),
    ]


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return create_df(spark, "doc_id long, text", rows).repartition(3)


def add_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns whose names collide with an operator's internal columns."""
    return df.withColumns({name: lit("clutter") for name in names})
