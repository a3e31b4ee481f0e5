"""Extract ancestors from a taxon's three parallel lineage paths: names, ids and rank labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
)

from preyweb.functions.lineage import delimited_path, split_path, token_index, trimmed
from preyweb.functions.text import blanks_as_null
from preyweb.operators.relational import get_mode_per_group
from preyweb.sources.schemas import LINEAGE_COLUMNS

_ANCESTOR_COLUMNS = ("ancestor_name", "ancestor_id", "ancestor_rank")


def explode_lineages(taxa: DataFrame) -> DataFrame:
    """Explode lineages into one row per distinct taxon id, depth and ancestor."""
    tokens = [
        coalesce(split_path(path), array()).alias(path) for path in LINEAGE_COLUMNS
    ]
    ancestors = [
        trimmed(f"token.{path}").alias(name)
        for path, name in zip(LINEAGE_COLUMNS, _ANCESTOR_COLUMNS)
    ]
    return (
        taxa.select("taxon_id", posexplode(arrays_zip(*tokens)).alias("place", "token"))
        .select("taxon_id", expr("place + 1 AS depth"), *ancestors)
        .select("taxon_id", "depth", *blanks_as_null(_ANCESTOR_COLUMNS))
        .dropna(how="all", subset=_ANCESTOR_COLUMNS)
        .distinct()
    )


def get_ancestors_at_ranks(df: DataFrame, ranks: Sequence[str]) -> DataFrame:
    """Replace the lineage columns with one row per rank, holding the first ancestor of that rank.

    `rank_id` and `rank_name` are null if the `rank_label` is missing or their path is too short.
    """
    passthrough_columns = [name for name in df.columns if name not in LINEAGE_COLUMNS]
    indexes = {
        f"_index_{i}": token_index("_labels", rank) for i, rank in enumerate(ranks)
    }
    ancestors = [
        struct(
            lit(rank).alias("rank_label"),
            trimmed(get("_ids", index)).alias("rank_id"),
            trimmed(get("_names", index)).alias("rank_name"),
        )
        for rank, index in zip(ranks, indexes)
    ]
    return (
        df.select(
            *passthrough_columns,
            split_path("path_ids").alias("_ids"),
            split_path("path_names").alias("_names"),
            delimited_path("path_ranks").alias("_labels"),
        )
        .withColumns(indexes)
        .select(*passthrough_columns, inline(array(*ancestors)))
        .select(
            *passthrough_columns,
            "rank_label",
            *blanks_as_null(["rank_id", "rank_name"]),
        )
    )


def get_most_common_ancestors(
    taxa: DataFrame, keys: Sequence[str], ranks: Sequence[str]
) -> DataFrame:
    """Return the most common `rank_name` per `keys` and rank; ties go to the smallest name."""
    ancestors = get_ancestors_at_ranks(
        taxa.select(*keys, *LINEAGE_COLUMNS), ranks
    ).filter("rank_name IS NOT NULL")
    counts = ancestors.groupBy(*keys, "rank_label", "rank_name").count()
    return get_mode_per_group(counts, [*keys, "rank_label"], "rank_name", "count")
