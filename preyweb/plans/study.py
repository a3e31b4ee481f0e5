"""A diet study: every table between the resolved edges and the diet breadths and matrix.

Edges far outnumber prey terms. So whatever depends on the prey alone, which is nearly everything,
is worked out per distinct term, and only the outcome is joined to the edges.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property, wraps
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, explode, expr, lit, size

from preyweb.operators import matrix, voting
from preyweb.operators.aliases import (
    ANCESTOR_COLUMNS,
    DIET_COLUMNS,
    may_merge,
    apply_aliases,
)
from preyweb.operators.homonyms import (
    PREY_LINK_COLUMNS,
    find_ambiguous_ids,
    mark_homonyms,
    drop_ambiguous_ids,
)
from preyweb.operators.interactions import (
    counted_edges,
    orient_feeding_rows,
    explode_copies,
)
from preyweb.operators.lineage import get_ancestors_at_ranks
from preyweb.operators.relational import is_first_occurrence, add_row_numbers
from preyweb.operators.salting import SaltedTable
from preyweb.operators.taxonomy import (
    MATCHED,
    UNMATCHED,
    Taxonomy,
    rename_to_resolved_columns,
    replace_predators,
)
from preyweb.plans.inputs import read_export, read_taxonomy
from preyweb.rules import FISH_STUDY, StudyRules
from preyweb.scratch import materialize, materialize_partitioned
from preyweb.sources.schemas import PREDATOR_COLUMNS, PREY_COLUMNS

# The tables that even a single result reads more than once.
_ALWAYS_MATERIALIZED = ("prey_ids", "candidates", "majority", "prey_masks")

_RESOLUTION_COLUMNS = (
    "resolved_id",
    "resolved_name",
    "resolved_rank",
    *ANCESTOR_COLUMNS,
    "rank_label",
)


def table(build: Callable[..., DataFrame]) -> cached_property[DataFrame]:
    """A table that is built on first use, and computed just once if its name is in `stored`."""

    @wraps(build)
    def get(tables) -> DataFrame:
        rows, name = build(tables), build.__name__
        return tables.store(rows, name) if name in tables.stored else rows

    return cached_property(get)


class DietStudy:
    """The edges of the predators under study, and the taxa of their prey.

    `ranks` leads on from here to diet breadth, and `categories` to the matrix.
    """

    def __init__(
        self,
        resolved: DataFrame,
        taxonomy: Taxonomy,
        rules: StudyRules = FISH_STUDY,
        stored: Collection[str] = (),
        split_by_rank: Mapping[str, Sequence[str]] | None = None,
    ):
        """Start from the counted edges that `replace_predators` gives. This runs a Spark job.

        A caller that wants several results names in `stored` the tables that these share. Those in
        `split_by_rank` are stored apart by rank, and by the boolean columns listed for them.
        """
        for name in stored:
            if not any(
                name in vars(tables)
                for tables in (DietStudy, RankTables, CategoryTables)
            ):
                raise ValueError(f"a study has no table named {name}")
        self.taxonomy = taxonomy
        self.rules = rules
        self.stored = {*_ALWAYS_MATERIALIZED, *stored}
        self._split_by_rank = split_by_rank or {}
        studied = resolved.filter(col("pred_id").startswith(rules.predator_prefix))
        self._edges = SaltedTable(studied, PREY_COLUMNS, "edges")
        self.ranks = RankTables(self)
        self.categories = CategoryTables(self)

    @classmethod
    def from_export(
        cls,
        export: DataFrame,
        taxonomy: Taxonomy,
        rules: StudyRules = FISH_STUDY,
        stored: Collection[str] = (),
    ) -> Self:
        feeding = taxonomy.possibly_within(
            orient_feeding_rows(export, rules), PREDATOR_COLUMNS, rules.predator_prefix
        )
        edges = counted_edges(feeding, rules)
        resolved = replace_predators(edges, taxonomy, rules.predator_prefix)
        return cls(resolved, taxonomy, rules, stored)

    @classmethod
    def from_tables(
        cls,
        spark: SparkSession,
        data_dir: str,
        rules: StudyRules = FISH_STUDY,
        stored: Collection[str] = (),
    ) -> Self:
        taxonomy = read_taxonomy(spark, data_dir, rules.max_links)
        return cls.from_export(read_export(spark, data_dir), taxonomy, rules, stored)

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Compute one of the study's tables now, and return a scan of it."""
        if name not in self._split_by_rank:
            return materialize(rows, name)
        flags = self._split_by_rank[name]
        # Unmatched prey have no rank, and make a part of their own.
        n_parts = len(self.rules.ranks) * 2 ** len(flags) + 1
        return materialize_partitioned(rows, name, ["rank_label", *flags], n_parts)

    @property
    def edges(self) -> DataFrame:
        """The counted edges of the predators under study. A pair may still occur repeatedly."""
        return self._edges.rows

    def with_predators(
        self, prey_rows: DataFrame, only: Column | None = None
    ) -> DataFrame:
        """Each row on a prey term with each of its predators; on `only` some edges, if given."""
        return self._edges.join(prey_rows, only).drop("n_copies")

    def with_distinct_predators(self, prey_rows: DataFrame) -> DataFrame:
        """The distinct rows of `with_predators`."""
        return self._edges.join_distinct(prey_rows, PREDATOR_COLUMNS)

    def with_edges(self, prey_rows: DataFrame) -> DataFrame:
        """`with_predators`, with each edge's `n_copies`."""
        return self._edges.join(prey_rows)

    def with_distinct_edges(self, prey_rows: DataFrame) -> DataFrame:
        """`with_edges`, with one edge for each pair of a predator and a prey term."""
        return self._edges.join_summed(prey_rows, PREDATOR_COLUMNS, "n_copies")

    def with_every_edge(self, prey_rows: DataFrame) -> DataFrame:
        """`with_predators`, repeated for every copy of an edge."""
        return explode_copies(self.with_edges(prey_rows))

    @table
    def prey_ids(self) -> DataFrame:
        """Every prey term with each id that it resolves to, or once with null."""
        return self.taxonomy.match(
            self.edges.select(*PREY_COLUMNS).distinct(), PREY_COLUMNS
        )

    def describe_prey(self, taxa: DataFrame) -> DataFrame:
        """Every prey term with each row of `taxa` that it resolves to."""
        return self.prey_ids.join(rename_to_resolved_columns(taxa), "resolved_id")

    @property
    def taxa_eaten(self) -> DataFrame:
        """The distinct cache rows that some prey term resolves to."""
        return self.taxonomy.taxa_among(self.prey_ids)

    @table
    def prey_taxa(self) -> DataFrame:
        """Every prey term with each of its taxa and that taxon's lineages."""
        return self.describe_prey(self.taxa_eaten)

    @table
    def unmatched_edges(self) -> DataFrame:
        """The edges whose prey resolves to nothing."""
        return _as_unmatched(
            self.with_every_edge(self.prey_ids.filter("resolved_id IS NULL"))
        )


def _as_unmatched(edges: DataFrame) -> DataFrame:
    return edges.select(
        *PREY_COLUMNS, *PREDATOR_COLUMNS, lit(UNMATCHED).alias("relation")
    )


class RankTables:
    """From the prey's ancestors at the study's ranks to the number of those each predator eats."""

    def __init__(self, study: DietStudy):
        self.stored = study.stored
        self.store = study.store
        self._study = study
        self._rules = study.rules
        # Where the largest join is stored, the unmatched edges and the diet are read off it.
        self._joins_once = "ranked_edges" in self.stored

    @table
    def ancestors(self) -> DataFrame:
        """Every prey taxon at every rank, with nulls where it lacks an ancestor there."""
        if "prey_taxa" in self.stored:
            return get_ancestors_at_ranks(self._study.prey_taxa, self._rules.ranks)
        return self._study.describe_prey(
            get_ancestors_at_ranks(self._study.taxa_eaten, self._rules.ranks)
        )

    @table
    def named_ancestors(self) -> DataFrame:
        """The ancestors that have a name, and whether each comes from a homonym."""
        named = self.ancestors.filter("rank_name IS NOT NULL")
        marked = mark_homonyms(named, self._study.taxonomy.max_taxa_per_term)
        if not self._joins_once:
            return marked
        return marked.select(
            "*",
            is_first_occurrence(PREY_LINK_COLUMNS).alias("is_new_link"),
            is_first_occurrence(
                [*voting.RANKED_PREY_COLUMNS, *ANCESTOR_COLUMNS, "is_homonym"]
            ).alias("is_new_group"),
        )

    @table
    def clear_ancestors(self) -> DataFrame:
        """The named ancestors that come from no homonym."""
        return self.named_ancestors.filter("NOT is_homonym")

    @table
    def ranked_edges(self) -> DataFrame:
        """The counted edges with each named ancestor of their prey: the study's largest join.

        If it is stored, it also holds the unmatched edges, without a `resolved_id`. Then `in_diet`
        marks the rows of the unaliased diet, and `may_merge` those of them that an alias may touch.
        """
        if not self._joins_once:
            return self._study.with_edges(self.named_ancestors)
        unmatched = self._study.prey_ids.filter("resolved_id IS NULL")
        terms = self.named_ancestors.unionByName(unmatched, allowMissingColumns=True)
        in_diet = expr("(is_new_group AND NOT is_homonym) IS TRUE")
        merges = in_diet & may_merge(DIET_COLUMNS, self._rules.aliases_in_use)
        edges = self._study.with_distinct_edges(terms)
        return edges.withColumns({"in_diet": in_diet, "may_merge": merges})

    @table
    def matched_edges(self) -> DataFrame:
        """Every edge with each named ancestor of its prey."""
        return explode_copies(
            self.ranked_edges.filter("resolved_id IS NOT NULL")
        ).select(
            *PREY_COLUMNS,
            *PREDATOR_COLUMNS,
            lit(MATCHED).alias("relation"),
            *_RESOLUTION_COLUMNS,
        )

    @table
    def unmatched_edges(self) -> DataFrame:
        """The study's unmatched edges in the columns of `matched_edges`."""
        if self._joins_once:
            edges = _as_unmatched(
                explode_copies(self.ranked_edges.filter("resolved_id IS NULL"))
            )
        else:
            edges = self._study.unmatched_edges
        return edges.withColumns(
            dict.fromkeys(_RESOLUTION_COLUMNS, lit(None).cast("string"))
        )

    @table
    def links(self) -> DataFrame:
        """Per rank, the distinct pairs of a prey term and a taxon with a named ancestor."""
        return self._links_of(self.named_ancestors)

    @table
    def homonyms(self) -> DataFrame:
        """The links of the terms that have several within one taxonomy."""
        return self._links_of(self.named_ancestors.filter("is_homonym"))

    def _links_of(self, ancestors: DataFrame) -> DataFrame:
        if self._joins_once:
            return ancestors.filter("is_new_link").select(*PREY_LINK_COLUMNS)
        return ancestors.select(*PREY_LINK_COLUMNS).distinct()

    @table
    def diet_rows(self) -> DataFrame:
        """Each predator's prey and their ancestors, without homonyms. Rows may repeat."""
        return self.ranked_edges.filter("NOT is_homonym").select(
            "rank_label", *DIET_COLUMNS
        )

    @table
    def unaliased_diet(self) -> DataFrame:
        """Each predator's distinct prey and their ancestors, without homonyms or aliases."""
        if self._joins_once:
            return self.ranked_edges.filter("in_diet").select(
                "rank_label", *DIET_COLUMNS
            )
        ancestors = self.clear_ancestors.select(
            "rank_label", *PREY_COLUMNS, *ANCESTOR_COLUMNS
        )
        return self._study.with_distinct_predators(ancestors).select(
            "rank_label", *DIET_COLUMNS
        )

    @table
    def diet(self) -> DataFrame:
        """The distinct diet rows, with their spellings unified.

        Only the rows that an alias may make equal are compared again.
        """
        return self._unaliased_part(merging=False).union(self.merged_diet)

    @table
    def merged_diet(self) -> DataFrame:
        """The part of the `diet` that comes from rows which an alias may change or make equal."""
        return self.as_diet(self._unaliased_part(merging=True))

    def _unaliased_part(self, merging: bool) -> DataFrame:
        if self._joins_once:
            rows = self.ranked_edges.filter("in_diet")
            merges = col("may_merge")
        else:
            rows = self.unaliased_diet
            merges = may_merge(DIET_COLUMNS, self._rules.aliases_in_use)
        return rows.filter(merges if merging else ~merges).select(
            "rank_label", *DIET_COLUMNS
        )

    def as_diet(self, rows: DataFrame) -> DataFrame:
        """The distinct diet rows among `rows`, with their spellings unified."""
        return self._aliased(
            rows.select("rank_label", *DIET_COLUMNS), DIET_COLUMNS
        ).distinct()

    def _aliased(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        if self._rules.alias_ancestors_only:
            columns = [name for name in columns if name in ANCESTOR_COLUMNS]
        return apply_aliases(rows, self._rules.aliases_in_use, columns)

    @table
    def prey_frequency(self) -> DataFrame:
        """Pairs of prey name and ancestor, numbered per rank from the most frequent down."""
        counts = self.diet.groupBy("rank_label", "prey_name", "rank_name").agg(
            count("*").alias("n")
        )
        order = [desc("n"), desc("prey_name"), desc("rank_name")]
        return add_row_numbers(counts, order, "line_no", group=["rank_label"])

    @table
    def candidates(self) -> DataFrame:
        """The names on offer for every prey term, which is still spelt as in the edges."""
        return voting.candidates(self._aliased(self.clear_ancestors, ANCESTOR_COLUMNS))

    @table
    def standings(self) -> DataFrame:
        """Every prey's candidate names, with numbers in proportion to their votes.

        Predators are counted only for terms that an alias may merge, as these pool their ballots.
        """
        merges = may_merge(PREY_COLUMNS, self._rules.aliases_in_use)
        single = self.candidates.filter(~merges).select(
            *voting.RANKED_PREY_COLUMNS, "rank_name", size("rank_ids").alias("n_votes")
        )
        return single.union(voting.count_votes(self._diet_of_terms(merges)))

    def _diet_of_terms(self, chosen: Column) -> DataFrame:
        """The diet rows, at least those that vote, of the `chosen` terms: all that may merge."""
        if "merged_diet" in self.stored:
            # An alias leaves its new spelling behind, so the same terms are chosen after it.
            return self.merged_diet.filter(chosen)
        if self._joins_once or "unaliased_diet" in self.stored:
            return self.as_diet(self.unaliased_diet.filter(chosen))
        papers = self.candidates.filter(chosen).withColumn(
            "rank_id", explode("rank_ids")
        )
        cast = self._study.with_predators(papers, only=chosen).select(
            "rank_label", *DIET_COLUMNS
        )
        # The candidates' ancestors are aliased already, and a second pass could change them again.
        return self._aliased(cast, [*PREDATOR_COLUMNS, *PREY_COLUMNS]).distinct()

    @table
    def winners(self) -> DataFrame:
        """The name that the vote gives each prey."""
        return voting.pick_winners(self.standings)

    @table
    def majority(self) -> DataFrame:
        """The names that win for at least one prey."""
        return voting.get_distinct_names(self.winners)

    @table
    def minority(self) -> DataFrame:
        """The names that get votes but win for no prey."""
        return voting.get_minority_names(self.candidates, self.majority)

    @table
    def choices(self) -> DataFrame:
        """Each predator's prey with every name that it votes for. Rows may repeat."""
        rows = self._study.with_predators(self.candidates.drop("rank_ids"))
        return self._aliased(rows, [*PREDATOR_COLUMNS, *PREY_COLUMNS])

    @table
    def names_eaten(self) -> DataFrame:
        """The distinct majority names in each predator's diet."""
        if "diet" in self.stored or "merged_diet" in self.stored:
            return voting.names_eaten(
                voting.filter_voting_rows(self.diet), self.majority
            )
        rows = self._study.with_predators(self.candidates)
        return voting.names_eaten(self._aliased(rows, PREDATOR_COLUMNS), self.majority)

    @table
    def breadth(self) -> DataFrame:
        """How many majority names each predator eats, and how many there are."""
        return voting.count_breadth(self.names_eaten, self.majority)


class CategoryTables:
    """From the prey's lineages to the matrix. Aliases and the vote play no part in it."""

    def __init__(self, study: DietStudy):
        self.stored = study.stored
        self.store = study.store
        self._study = study

    @table
    def hierarchy(self) -> DataFrame:
        """The edges with each taxon of their prey and its whole lineage."""
        return self.with_lineages(self._study.prey_taxa)

    def with_lineages(self, prey_taxa: DataFrame) -> DataFrame:
        return self._study.with_every_edge(prey_taxa).selectExpr(
            *PREDATOR_COLUMNS,
            "resolved_id AS prey_id",
            "resolved_name AS prey_name",
            "path_ids AS prey_path_ids",
            "path_names AS prey_path",
        )

    @table
    def prey_masks(self) -> DataFrame:
        """Every prey term with the id, name and category `mask` of each of its taxa."""
        study = self._study
        if "prey_taxa" in self.stored:
            link = [*PREY_COLUMNS, "resolved_id", "resolved_name"]
            return matrix.get_taxon_masks(study.prey_taxa, study.rules.categories, link)
        return study.describe_prey(
            matrix.get_taxon_masks(study.taxonomy.cache, study.rules.categories)
        )

    @table
    def ambiguous_ids(self) -> DataFrame:
        """The prey ids that share a name with another prey id of their taxonomy."""
        return find_ambiguous_ids(self.prey_masks, "resolved_id", "resolved_name")

    @table
    def classified_edges(self) -> DataFrame:
        """The edges that count for the matrix, with the `mask` of their prey.

        A term's taxa are united first, so the join adds one long to an edge and multiplies none.
        """
        clear = drop_ambiguous_ids(self.prey_masks)
        return self._study.with_predators(matrix.merge_masks(clear, PREY_COLUMNS))

    @table
    def masks(self) -> DataFrame:
        """Per species, the mask of the categories it eats."""
        return matrix.aggregate_species_masks(self.classified_edges, self._study.rules)

    @table
    def matrix(self) -> DataFrame:
        """Per species, a 0/1 column for every category, and their totals."""
        return matrix.expand_mask_to_flags(self.masks, self._study.rules.categories)
