"""Quality filtering by weak supervision, in built-in functions only.

Simple rules vote on every document or abstain. Instead of demanding that all of them pass, a label
model learns from their agreement how much each vote is worth, and the probability that the document
is good decides. The texts are measured where they are read and never shuffled for that.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    expr,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from preyweb.llm.corpus import (
    WORD,
    doc_key,
    select_id_and_text,
    exclude_documents,
    words_of,
)
from preyweb.llm.label_model import ABSTAIN, BAD, GOOD, fit_label_model
from preyweb.scratch import materialize


@dataclass(frozen=True)
class QualityRule:
    """Two SQL conditions on the columns of `measure_texts`. If neither holds, the rule abstains."""

    name: str
    good_if: str
    bad_if: str

    def vote(self) -> Column:
        silent = when(col("n_words") == 0, ABSTAIN)
        cast = silent.when(expr(self.bad_if), BAD).when(expr(self.good_if), GOOD)
        return cast.otherwise(ABSTAIN)


# Marks of running prose in languages that put spaces between words.
PROSE_RULES = (
    QualityRule("symbols", "n_symbols <= 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    QualityRule(
        "letters",
        "n_non_letters <= 0.1 * word_chars",
        "n_non_letters > 0.25 * word_chars",
    ),
    QualityRule(
        "capitals", "n_capitals <= 0.1 * word_chars", "n_capitals > 0.3 * word_chars"
    ),
    QualityRule(
        "odd_words", "n_odd_words <= 0.1 * n_words", "n_odd_words > 0.25 * n_words"
    ),
    QualityRule(
        "word_length",
        "word_chars / n_words BETWEEN 3.5 AND 8",
        "word_chars / n_words NOT BETWEEN 3 AND 10",
    ),
    QualityRule(
        "short_words",
        "n_short_words >= 0.15 * n_words",
        "n_short_words < 0.05 * n_words",
    ),
    QualityRule(
        "sentences", "n_sentences >= 0.02 * n_words", "n_sentences < 0.005 * n_words"
    ),
    QualityRule(
        "repeated_lines", "n_dup_lines <= 0.1 * n_lines", "n_dup_lines > 0.3 * n_lines"
    ),
    QualityRule(
        "repeated_phrases",
        "n_repeat_words <= 0.2 * n_words",
        "n_repeat_words > 0.4 * n_words",
    ),
    QualityRule(
        "vocabulary",
        "n_distinct >= pow(n_words, 0.8)",
        "n_distinct < pow(n_words, 0.65)",
    ),
)

# Measures that count the matches of a pattern. An odd word ends in neither a letter nor a letter
# and one punctuation mark. Words of up to three letters stand in for a language's function words.
_COUNTED_PATTERNS = {
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_capitals": r"\p{Lu}",
    "n_odd_words": r"[^\p{L}\p{M}\s](?!\S)(?<![\p{L}\p{M}]\p{P})",
    "n_short_words": r"\s\p{L}{1,3}(?!\S)",
    "n_sentences": r"[.!?](?!\S)(?<![.!?]{2})",
}
_SYMBOL = r"[#*$%&|<>]"


@dataclass(frozen=True)
class QualityPolicy:
    """The voters, the probability needed, and two base limits that no vote can overrule."""

    rules: Sequence[QualityRule] = PROSE_RULES
    min_probability: float = 0.5
    min_words: int = 50
    max_repeat_percent: int = 50


def score_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """Per input row, its measures, `base_failed`, `kept`, `p_good` and the rules' `objections`.

    A null or blank text has all measures 0, gets no votes and fails the base limits. Repeated rows
    each get a row and each count in the fit; ids may be null. A probability equal to the limit
    keeps the document. An empty table gives an empty result.
    """
    votes = array(*(rule.vote() for rule in policy.rules))
    voted = materialize(
        compute_text_metrics(docs).withColumn("votes", votes), "quality-votes"
    )
    p_good = fit_label_model(voted, len(policy.rules)).posterior(col("votes"))

    too_repetitive = 100 * col("n_repeat_words") > policy.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < policy.min_words) | too_repetitive
    names = lit([rule.name for rule in policy.rules])
    verdict = {
        "base_failed": base_failed,
        "kept": ~base_failed & (p_good >= policy.min_probability),
        "p_good": p_good,
        "objections": F.filter(names, lambda _, rule: get("votes", rule) == BAD),
    }
    return voted.withColumns(verdict).drop("votes")


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = QualityPolicy()
) -> DataFrame:
    """The rows of `docs`, with all their columns, that `score_quality` keeps."""
    return exclude_documents(docs, score_quality(docs, policy).filter("NOT kept"))


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """`doc_id`, `doc_key` and the counts that rules can use, over each whole text.

    `word_chars` counts the code points in words, `n_dup_lines` the lines with a word that equal an
    earlier line, and `n_repeat_words` the words inside any run of three that occurs twice or more.
    """
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    split = select_id_and_text(docs).withColumns(
        {"words": words_of(col("text")), "lines": lines}
    )
    measures = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": regexp_count("text", lit(_SYMBOL)),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(col("triples")),
        "n_lines": size("lines"),
        "n_distinct": size(array_distinct("words")),
    } | {
        name: regexp_count("text", lit(regex))
        for name, regex in _COUNTED_PATTERNS.items()
    }
    return split.withColumn("triples", _sorted_trigrams(col("words"))).select(
        "doc_id",
        doc_key(),
        *(count.cast("long").alias(name) for name, count in measures.items())
    )


def _sorted_trigrams(words: Column) -> Column:
    """The hash and start of every run of three words. Sorting brings equal runs together."""

    def triple(start: Column) -> Column:
        run = xxhash64(words[start], words[start + 1], words[start + 2])
        return struct(run.alias("run"), start.alias("start"))

    starts = when(size(words) >= 3, sequence(lit(0), size(words) - 3))
    return sort_array(transform(starts.otherwise(array()), triple))


def _count_repeated_words(triples: Column) -> Column:
    def has_twin(triple: Column, place: Column) -> Column:
        before = get(triples, place - 1)
        after = get(triples, place + 1)
        return (triple.run == before.run) | (triple.run == after.run)

    starts = F.filter(triples, has_twin).start
    covered = flatten(
        transform(starts, lambda start: array(start, start + 1, start + 2))
    )
    return size(array_distinct(covered))
