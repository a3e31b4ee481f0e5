"""Apply term cache revisions: upserts (puts), deletions and replacements of taxon ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from preyweb.functions.text import blanks_as_null
from preyweb.operators.relational import top_n_per_group, null_safe_join
from preyweb.scratch import IterationCheckpoint
from preyweb.sources.schemas import TAXON_COLUMNS

# Sort key that determines the latest revision of an id.
VERSION_COLUMNS = ("revised_at", "revision_id")

_IS_VALID = (
    "coalesce(taxon_id != '' AND change_kind IN ('put', 'delete', 'replace'), false)"
)


def get_invalid_revisions(revisions: DataFrame) -> DataFrame:
    """Return the revisions with a missing taxon id or an unknown `change_kind`."""
    return revisions.filter(f"NOT {_IS_VALID}")


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest valid revision for each taxon id."""
    valid = revisions.filter(_IS_VALID).select(
        *blanks_as_null([*TAXON_COLUMNS, "replaced_by"]),
        "change_kind",
        *VERSION_COLUMNS,
    )
    return top_n_per_group(
        valid, ["taxon_id"], [desc(name) for name in VERSION_COLUMNS], 1
    ).drop("place")


def apply_latest_revisions(taxa: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Apply revisions to `taxa`: a put upserts one row per id; other kinds delete the id's rows."""
    unchanged = null_safe_join(taxa, latest_revisions, ["taxon_id"], "left_anti")
    return unchanged.union(
        latest_revisions.filter("change_kind = 'put'").select(*TAXON_COLUMNS)
    )


def resolve_replacement_chains(latest_revisions: DataFrame) -> DataFrame:
    """Resolve each replaced id to a current or deleted id, or mark its chain as broken or a loop.

    Uses pointer jumping: each iteration doubles the length of every open chain, so a chain of n
    ids takes log n iterations. Once an iteration resolves no chain, only cycles remain.
    """
    successors = latest_revisions.selectExpr(
        "taxon_id AS replaced_by", "change_kind AS next_kind"
    )
    status_sql = """
        CASE WHEN replaced_by IS NULL THEN 'broken'
             WHEN next_kind = 'replace' THEN 'open'
             WHEN next_kind = 'delete' THEN 'deleted'
             ELSE 'current' END
    """
    first_hops = null_safe_join(
        latest_revisions.filter("change_kind = 'replace'"),
        successors,
        ["replaced_by"],
        "left",
    ).selectExpr(
        "taxon_id", f"{status_sql} AS status", "replaced_by AS final_id", "1L AS n_hops"
    )

    checkpoint = IterationCheckpoint("chains")
    count_open_sql = "count_if(status = 'open')"
    chains, n_open = checkpoint.save(first_hops, count_open_sql)
    prev_n_open = None
    while n_open not in (0, prev_n_open):
        prev_n_open = n_open
        chains, n_open = checkpoint.save(_pointer_jump(chains), count_open_sql)

    is_resolved = "status IN ('current', 'deleted')"
    return chains.selectExpr(
        "taxon_id",
        "IF(status = 'open', 'loop', status) AS status",
        f"IF({is_resolved}, final_id, NULL) AS final_id",
        f"IF({is_resolved}, int(n_hops), NULL) AS n_hops",
    )


def _pointer_jump(chains: DataFrame) -> DataFrame:
    open_chains = chains.filter("status = 'open'").selectExpr(
        "taxon_id AS first_id", "final_id AS taxon_id", "n_hops AS n_before"
    )
    extended = null_safe_join(open_chains, chains, ["taxon_id"]).selectExpr(
        "first_id", "status", "final_id", "n_before + n_hops"
    )
    return chains.filter("status != 'open'").union(extended)
