"""Names and file layouts of the published tables."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from preyweb.operators.homonyms import PREY_LINK_COLUMNS
from preyweb.operators.matrix import SPECIES_COLUMNS
from preyweb.parallel import run_concurrently
from preyweb.plans.study import DietStudy
from preyweb.rules import StudyRules
from preyweb.sources.release import Release
from preyweb.sources.schemas import INTERACTION_COLUMNS, PREDATOR_COLUMNS
from preyweb.sources.tsv import Layout

GZIP_LAYOUT = Layout(gzip=True)
CANONICAL_LAYOUT = Layout(order_by=INTERACTION_COLUMNS, gzip=True)
SORTED_LINES_LAYOUT = Layout(sorted_lines=True, gzip=True)
BY_TYPE_LAYOUT = Layout(order_by=["interaction_type"])

# Header row of the published prey hierarchy.
HIERARCHY_HEADER = (
    "predId",
    "predName",
    "preyId",
    "preyName",
    "preyPathIds",
    "preyPath",
)


@dataclass(frozen=True)
class Output:
    """A published study table. If `rank` is set, the rows are filtered to that rank."""

    name: str
    table: Callable[[DietStudy], DataFrame]
    layout: Layout
    rank: str | None = None
    hidden_columns: Sequence[str] = ()

    def at(self, rank: str) -> "Output":
        return replace(self, name=self.name.format(rank=rank), rank=rank)

    @property
    def folder(self) -> str:
        return self.name if self.rank is None else f"{self.rank}/{self.name}"

    def rows(self, study: DietStudy) -> DataFrame:
        return self.share_of(self.table(study))

    def share_of(self, df: DataFrame) -> DataFrame:
        """Filter `df` to this output's rank, if set, and drop the hidden columns."""
        if self.rank is not None:
            df = df.filter(col("rank_label") == self.rank)
        return df.drop(*self.hidden_columns)


UNMATCHED_PREY_OUTPUT = Output(
    "unmatched_prey", lambda study: study.unmatched_edges, GZIP_LAYOUT
)
HIERARCHY_OUTPUT = Output(
    "prey_hierarchy",
    lambda study: study.categories.hierarchy,
    Layout(header=HIERARCHY_HEADER, gzip=True),
)

# Tables that scale with the edge count are left unsorted to avoid a shuffle for each.
RANKED_OUTPUT = Output(
    "resolve_prey_rank", lambda study: study.ranks.matched_edges, GZIP_LAYOUT
)
UNRANKED_OUTPUT = Output(
    "unmatched_terms", lambda study: study.ranks.unmatched_edges, GZIP_LAYOUT
)
HOMONYMS_OUTPUT = Output(
    "likely_homonyms", lambda study: study.ranks.homonyms, Layout(PREY_LINK_COLUMNS)
)
FREQUENCY_OUTPUT = Output(
    "prey_rank_frequency", lambda study: study.ranks.prey_frequency, Layout(["line_no"])
)
MAJORITY_OUTPUT = Output(
    "majority_ranks", lambda study: study.ranks.majority, Layout(["rank_name"])
)
MINORITY_OUTPUT = Output(
    "minority_ranks", lambda study: study.ranks.minority, Layout(["rank_name"])
)
PREDATOR_RANKS_OUTPUT = Output(
    "predator_ranks",
    lambda study: study.ranks.names_eaten,
    Layout([*PREDATOR_COLUMNS, "rank_name"]),
)
BREADTH_OUTPUT = Output(
    "diet_breadth_{rank}",
    lambda study: study.ranks.breadth,
    Layout(PREDATOR_COLUMNS),
    hidden_columns=["rank_label"],
)

# Files that curators edit and compare. The rank is in the folder path, so its column is dropped.
LINKS, UNALIASED, ALIASED = CURATED_OUTPUTS = tuple(
    Output(name, get_table, GZIP_LAYOUT, hidden_columns=["rank_label"])
    for name, get_table in (
        ("prey_links", lambda study: study.ranks.links),
        ("remove_homonyms", lambda study: study.ranks.unaliased_diet),
        ("apply_aliases", lambda study: study.ranks.diet),
    )
)

VOTE_OUTPUTS = (MAJORITY_OUTPUT, MINORITY_OUTPUT, PREDATOR_RANKS_OUTPUT, BREADTH_OUTPUT)
RANK_OUTPUTS = (
    RANKED_OUTPUT,
    LINKS,
    HOMONYMS_OUTPUT,
    UNALIASED,
    ALIASED,
    FREQUENCY_OUTPUT,
    *VOTE_OUTPUTS,
)

# Intermediate study tables that several of these outputs depend on.
SHARED_TABLES = ("named_ancestors", "ranked_edges", "diet", "names_eaten")


def build_matrix_output(rules: StudyRules) -> Output:
    """Build the category matrix output: a single file with one row per species, sorted by code."""
    flag_columns = [category.name for category in rules.categories]
    header = [*SPECIES_COLUMNS, *flag_columns, "Categories_total", "Categories_matched"]
    layout = Layout(SPECIES_COLUMNS, header, single_file=True)
    return Output("prey_category_matrix", lambda study: study.categories.matrix, layout)


def expand_outputs_by_rank(
    outputs: Iterable[Output], rules: StudyRules
) -> list[Output]:
    """Return a copy of each output for every rank in the study."""
    if rules.sorted_files:
        outputs = (
            replace(o, layout=SORTED_LINES_LAYOUT) if o in CURATED_OUTPUTS else o
            for o in outputs
        )
    return [output.at(rank) for output in outputs for rank in rules.ranks]


def get_study_outputs(rules: StudyRules) -> list[Output]:
    """Return all outputs that a full run publishes downstream of the resolved edges."""
    return [
        UNMATCHED_PREY_OUTPUT,
        HIERARCHY_OUTPUT,
        *expand_outputs_by_rank(RANK_OUTPUTS, rules),
        build_matrix_output(rules),
    ]


def publish_outputs(
    release: Release, study: DietStudy, outputs: Iterable[Output]
) -> None:
    """Publish study tables concurrently, writing earlier ones while later ones are being built."""
    run_concurrently(
        release.spark,
        (
            partial(release.publish, output.folder, output.rows(study), output.layout)
            for output in outputs
        ),
    )
