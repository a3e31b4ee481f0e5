"""Two filters for homonyms, names that refer to more than one organism.

Diet breadth drops a provided term's links in any taxonomy where it resolves to multiple taxa. The
category matrix drops resolved ids that share a name with another id in the same taxonomy.
Both are evaluated on the prey terms table, before the join to the much larger edges table.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from preyweb.functions.identifiers import id_scheme
from preyweb.operators.relational import null_safe_join
from preyweb.sources.schemas import PREDATOR_COLUMNS, PREY_COLUMNS

PREY_LINK_COLUMNS = ("rank_label", *PREY_COLUMNS, "resolved_id", "resolved_name")

# Maximum number of rows per term that a single task may process.
MAX_WINDOW_ROWS = 100_000

_TERM_SCHEME_KEY = ("prey_name", "prey_id", "rank_label", "scheme")


def mark_homonyms(prey_ranks: DataFrame, max_taxa_per_term: int) -> DataFrame:
    """Add `is_homonym`, true if the term resolves to multiple taxa for the row's rank and scheme.

    If no term is skewed, a window needs only one shuffle by term, which downstream aggregations by
    term can reuse. Otherwise the flags are aggregated separately and joined back.
    """
    df = prey_ranks.withColumn("scheme", id_scheme("resolved_id"))
    taxon = struct("resolved_id", "resolved_name")
    if max_taxa_per_term <= MAX_WINDOW_ROWS:
        term_window = Window.partitionBy(*_TERM_SCHEME_KEY)
        is_homonym = F.min(taxon).over(term_window) != F.max(taxon).over(term_window)
        return (
            df.repartition(*PREY_COLUMNS)
            .withColumn("is_homonym", is_homonym)
            .drop("scheme")
        )
    is_homonym = F.min(taxon) != F.max(taxon)
    homonym_flags = df.groupBy(*_TERM_SCHEME_KEY).agg(is_homonym.alias("is_homonym"))
    return null_safe_join(df, homonym_flags, _TERM_SCHEME_KEY).drop("scheme")


def deduplicate_prey_links(prey_ranks: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per prey link, keeping its minimum predator and minimum ancestor."""
    predators = edges.groupBy(*PREY_COLUMNS).agg(
        F.min(struct(*PREDATOR_COLUMNS)).alias("predator")
    )
    links = prey_ranks.groupBy(*PREY_LINK_COLUMNS).agg(
        F.min(struct("rank_id", "rank_name")).alias("ancestor")
    )
    return null_safe_join(links, predators, PREY_COLUMNS).select(
        *PREY_LINK_COLUMNS, "predator.*", "ancestor.*"
    )


def find_ambiguous_ids(taxa: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Return the distinct ids that share a name, including null, with another id in their scheme."""
    names = (
        taxa.select(id_col, name_col).distinct().withColumn("scheme", id_scheme(id_col))
    )
    duplicates = names.groupBy(name_col, "scheme").count().filter("count > 1")
    return (
        null_safe_join(names, duplicates, [name_col, "scheme"], "left_semi")
        .select(id_col)
        .distinct()
    )


def drop_ambiguous_ids(prey_taxa: DataFrame) -> DataFrame:
    """Drop all rows whose `resolved_id` shares a name and scheme with another id in `prey_taxa`."""
    ambiguous_ids = find_ambiguous_ids(prey_taxa, "resolved_id", "resolved_name")
    return null_safe_join(prey_taxa, ambiguous_ids, ["resolved_id"], "left_anti")
