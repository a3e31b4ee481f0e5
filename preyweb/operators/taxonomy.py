"""Resolve raw terms from source datasets to taxa across multiple taxonomies."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    lit,
    struct,
    xxhash64,
)

from preyweb.functions.text import blanks_as_null
from preyweb.operators.relational import top_n_per_group, null_safe_join
from preyweb.operators.salting import SaltedTable
from preyweb.operators.sieve import BloomFilter
from preyweb.parallel import run_concurrently
from preyweb.rules import MAX_LINKS_PER_TERM
from preyweb.scratch import (
    materialize,
    create_scratch_folder,
    write_table_with_metric,
    write_table,
)
from preyweb.sources.schemas import PREDATOR_COLUMNS, PREY_COLUMNS, TAXON_COLUMNS

TERM_COLUMNS = ("term_id", "term_name")
LOOKUP_KEY = ("key_kind", "key_text")

# How a resolved row relates to its source term.
MATCHED = "SAME_AS"
UNMATCHED = "NONE"

# Any filter on links must keep one row per id, or that id's terms would fall back to a name lookup.
_IS_KNOWN_ID_MARKER = "(key_kind = 'id' AND place = 1)"


class TaxonIndex:
    """Taxa indexed by lookup key, so a stream need not join the cache in every micro-batch."""

    def __init__(self, table: DataFrame):
        self._table = table

    def describe(self, df: DataFrame, term_cols: Sequence[str]) -> DataFrame:
        """Join each row to the taxa of the term in `term_cols`, dropping unmatched rows.

        Each distinct term is looked up once, and the join is salted to spread hot keys over tasks.
        """
        salted = SaltedTable(df, term_cols, "undescribed")
        term_taxa = _look_up(
            salted.rows.select(*term_cols).distinct(), term_cols, self._table, "taxon"
        )
        return salted.join(term_taxa.filter("taxon IS NOT NULL")).select(
            *df.columns, "taxon.*"
        )


class Taxonomy:
    """A mapping from provided terms to taxon ids, plus a cache of the taxon records for those ids.

    A term is looked up by id if that id is in the map, and otherwise by name. It resolves to the
    `max_links` smallest matching ids that exist in the cache. String matching is exact.

    The limit is applied per lookup key before terms are joined, so an ambiguous name with a million
    links fans out to at most `max_links` rows per term.
    """

    def __init__(
        self,
        taxon_map: DataFrame,
        taxon_cache: DataFrame,
        max_links: int = MAX_LINKS_PER_TERM,
    ):
        if max_links < 1:
            raise ValueError("max_links must be at least 1")
        self.max_links = max_links
        self.term_map = taxon_map.select(
            blanks_as_null(["provided_id", "provided_name", "resolved_id"])
        )
        self.cache = filter_taxa_with_id(taxon_cache)
        # Created eagerly so the lookup tables outlive any scratch scope that first uses them.
        self._folder = create_scratch_folder(taxon_map.sparkSession, "taxonomy")

    @property
    def taxa(self) -> DataFrame:
        """The distinct cache rows. Conflicting entries for the same id are all retained."""
        return self.cache.distinct()

    def taxa_among(self, ids: DataFrame) -> DataFrame:
        """Return the `taxa` with a `resolved_id` in `ids`, deduplicating only those rows."""
        taxon_ids = ids.selectExpr("resolved_id AS taxon_id")
        return self.cache.join(taxon_ids, "taxon_id", "left_semi").distinct()

    @property
    def links(self) -> DataFrame:
        """The retained ids per lookup key, ranked by `place`. A key with none has one null id."""
        links, _ = self._stored_links
        return links.drop("n_entries")

    @property
    def max_taxa_per_term(self) -> int:
        """An upper bound on the number of cache rows a single term resolves to."""
        _, max_entries = self._stored_links
        return self.max_links * max_entries

    @cached_property
    def _stored_links(self) -> tuple[DataFrame, int]:
        top_links = self._first_links(self._key_rows().distinct())
        links = top_links.filter("resolved_id IS NOT NULL OR place = 1")
        return write_table_with_metric(
            links, self._folder / "links", "coalesce(max(n_entries), 0)"
        )

    @cached_property
    def keys(self) -> DataFrame:
        """Every lookup key and whether it resolves to an id. Much cheaper to build than `links`."""
        usable = expr("bool_or(resolved_id IS NOT NULL) AS usable")
        return write_table(
            self._key_rows().groupBy(*LOOKUP_KEY).agg(usable), self._folder / "keys"
        )

    def match(
        self, terms: DataFrame, term_cols: Sequence[str] = TERM_COLUMNS
    ) -> DataFrame:
        """Join each term to its `resolved_id` values. An unmatched term gets a single null."""
        return _look_up(terms, term_cols, self.links, "resolved_id")

    def match_within(
        self, terms: DataFrame, term_cols: Sequence[str], id_prefix: str
    ) -> DataFrame:
        """Return the rows of `match` whose `resolved_id` starts with `id_prefix`."""
        has_prefix = col("resolved_id").startswith(id_prefix)
        links = self.links.filter(has_prefix | expr(_IS_KNOWN_ID_MARKER))
        return _look_up(terms, term_cols, links, "resolved_id").filter(has_prefix)

    def possibly_within(
        self, df: DataFrame, term_cols: Sequence[str], id_prefix: str
    ) -> DataFrame:
        """Pre-filter rows for `match_within` without a shuffle. May keep a few false positives."""
        prefix_links = self.links.filter(col("resolved_id").startswith(id_prefix))
        bloom_filter = BloomFilter(prefix_links, xxhash64(*LOOKUP_KEY))
        for kind, column in zip(("id", "name"), term_cols, strict=True):
            df = bloom_filter.mark(df, xxhash64(lit(kind), column), f"_by_{kind}")
        return df.filter("_by_id OR _by_name").drop("_by_id", "_by_name")

    def match_kind(
        self, terms: DataFrame, term_cols: Sequence[str] = TERM_COLUMNS
    ) -> DataFrame:
        """Add `matched_by`: 'id', 'name', or null if unmatched. The row count is unchanged."""
        match_kinds = self.keys.withColumn(
            "matched_by", expr("IF(usable, key_kind, NULL)")
        )
        return _look_up(terms, term_cols, match_kinds, "matched_by")

    def unmatched(
        self, terms: DataFrame, term_cols: Sequence[str] = TERM_COLUMNS
    ) -> DataFrame:
        """Return the rows whose term does not resolve to any taxon."""
        return (
            self.match_kind(terms, term_cols)
            .filter("matched_by IS NULL")
            .drop("matched_by")
        )

    def resolve(
        self, terms: DataFrame, term_cols: Sequence[str] = TERM_COLUMNS
    ) -> DataFrame:
        """Join terms to their cache rows and add `relation`. Unmatched terms get one null row."""
        # Avoid an outer join, which Spark could not split for a skewed id with many entries.
        term_ids = materialize(self.match(terms, term_cols), "term-ids")
        taxa = rename_to_resolved_columns(self.taxa)
        matched = term_ids.join(taxa, "resolved_id").withColumn(
            "relation", lit(MATCHED)
        )
        unmatched = term_ids.filter("resolved_id IS NULL").withColumn(
            "relation", lit(UNMATCHED)
        )
        combined = matched.unionByName(unmatched, allowMissingColumns=True)
        return combined.select(*terms.columns, "relation", *taxa.columns)

    def index(self, taxa: DataFrame) -> TaxonIndex:
        """Materialize an index of `taxa` by every lookup key that resolves to their `taxon_id`."""
        taxon_structs = rename_to_resolved_columns(taxa).select(
            "resolved_id", struct("*").alias("taxon")
        )
        keyed_taxa = null_safe_join(self.links, taxon_structs, ["resolved_id"], "left")
        index_rows = keyed_taxa.filter(f"taxon IS NOT NULL OR {_IS_KNOWN_ID_MARKER}")
        return TaxonIndex(
            materialize(index_rows.select(*LOOKUP_KEY, "taxon"), "taxon-index")
        )

    def links_per_name(self) -> DataFrame:
        """Count the ids (`n_ids`) that a name-only term resolves to, for each name (`key_text`)."""
        names = self._key_rows().filter("key_kind = 'name'")
        n_ids_sql = f"least(count(DISTINCT resolved_id), {self.max_links}) AS n_ids"
        return names.groupBy("key_text").agg(expr(n_ids_sql))

    def capped_keys(self) -> DataFrame:
        """Return lookup keys that exceed `max_links`, with the dropped count and last id kept."""
        usable_links = self._key_rows().filter("resolved_id IS NOT NULL")
        links = materialize(usable_links.distinct(), "all-links")
        over_limit = (
            links.groupBy(*LOOKUP_KEY)
            .agg(count("*").alias("n_links"))
            .filter(f"n_links > {self.max_links}")
        )
        cutoff_links = self._first_links(
            null_safe_join(links, over_limit, LOOKUP_KEY)
        ).filter(f"place = {self.max_links}")
        return cutoff_links.selectExpr(
            *LOOKUP_KEY,
            "n_links",
            "n_links - place AS n_dropped",
            "resolved_id AS last_kept_id",
        )

    def _key_rows(self) -> DataFrame:
        """Unpivot each map row by lookup key, adding its id's cache row count as `n_entries`.

        Ids missing from the cache are set to null.
        """
        entry_counts = self.cache.groupBy(expr("taxon_id AS resolved_id")).count()
        return (
            null_safe_join(self.term_map, entry_counts, ["resolved_id"], "left")
            .selectExpr(
                "stack(2, 'id', provided_id, 'name', provided_name) AS (key_kind, key_text)",
                "IF(count > 0, resolved_id, NULL) AS resolved_id",
                "count AS n_entries",
            )
            .filter("key_text IS NOT NULL")
        )

    def _first_links(self, links: DataFrame) -> DataFrame:
        return top_n_per_group(
            links, LOOKUP_KEY, [asc_nulls_last("resolved_id")], self.max_links
        )


def _look_up(
    terms: DataFrame, term_cols: Sequence[str], lookup: DataFrame, value_col: str
) -> DataFrame:
    """Join `value_col` from `lookup` onto each term by id, falling back to its name."""
    id_col, name_col = term_cols
    by_id, by_name = (
        lookup.filter(f"key_kind = '{kind}'").selectExpr(
            f"key_text AS _{kind}", f"{value_col} AS _by_{kind}"
        )
        for kind in ("id", "name")
    )
    # Many terms have a null id or name. Coalescing the join key with the other column spreads them
    # across partitions to avoid null-key skew; the IS NOT NULL check keeps them from matching.
    on_id = f"coalesce({id_col}, {name_col}) = _id AND {id_col} IS NOT NULL"
    on_name = f"coalesce({name_col}, {id_col}) = _name AND {name_col} IS NOT NULL"
    return (
        terms.join(by_id, expr(on_id), "left")
        .join(by_name, expr(f"{on_name} AND _id IS NULL"), "left")
        .selectExpr(*terms.columns, f"coalesce(_by_id, _by_name) AS {value_col}")
    )


def filter_taxa_with_id(taxon_cache: DataFrame) -> DataFrame:
    """Return the cache rows that have an id, without deduplicating."""
    return taxon_cache.filter("taxon_id != ''").select(blanks_as_null(TAXON_COLUMNS))


def rename_to_resolved_columns(taxa: DataFrame) -> DataFrame:
    """Rename the id, name and rank columns from `taxon_*` to `resolved_*`."""
    return taxa.withColumnsRenamed(
        {f"taxon_{field}": f"resolved_{field}" for field in ("id", "name", "rank")}
    )


def build_salted_edges(edges: DataFrame | SaltedTable) -> SaltedTable:
    """Salt the edges for `replace_predators`. The result can be reused across taxonomies."""
    if isinstance(edges, SaltedTable):
        return edges
    return SaltedTable(edges, PREDATOR_COLUMNS, "provided-edges")


def replace_predators(
    edges: DataFrame | SaltedTable, taxonomy: Taxonomy, id_prefix: str = ""
) -> DataFrame:
    """Replace each counted edge's predator with each of its taxa whose id starts with `id_prefix`.

    Edges with no such taxon are dropped. Each distinct predator is resolved once, so the edge table
    is joined only once.
    """
    salted_edges, _ = run_concurrently(
        taxonomy.cache.sparkSession,
        [lambda: build_salted_edges(edges), lambda: taxonomy.links],
    )
    predator_ids = taxonomy.match_within(
        salted_edges.rows.select(*PREDATOR_COLUMNS).distinct(),
        PREDATOR_COLUMNS,
        id_prefix,
    )
    prefix_taxa = taxonomy.cache.filter(
        col("taxon_id").startswith(id_prefix)
    ).distinct()
    taxa = predator_ids.join(rename_to_resolved_columns(prefix_taxa), "resolved_id")
    predators = materialize(
        taxa.select(*PREDATOR_COLUMNS, "resolved_id", "resolved_name"), "predators"
    )
    return salted_edges.join(predators).selectExpr(
        *PREY_COLUMNS,
        "resolved_id AS pred_id",
        "resolved_name AS pred_name",
        "n_copies",
    )


def add_mapping_status(term_map: DataFrame, taxa: DataFrame) -> DataFrame:
    """Add each mapping's cache row count and a `status` showing whether it can resolve a term."""
    taxon_counts = (
        taxa.filter("taxon_id IS NOT NULL")
        .groupBy(col("taxon_id").alias("resolved_id"))
        .agg(count("*").alias("n_taxa"))
    )
    status_sql = """
        CASE WHEN provided_id IS NULL AND provided_name IS NULL THEN 'no_key'
             WHEN resolved_id IS NULL THEN 'no_target'
             WHEN n_taxa IS NULL THEN 'dangling'
             ELSE 'usable' END
    """
    return null_safe_join(term_map, taxon_counts, ["resolved_id"], "left").selectExpr(
        *term_map.columns, "coalesce(n_taxa, 0) AS n_taxa", f"{status_sql} AS status"
    )
