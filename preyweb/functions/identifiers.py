"""Column expressions for taxon ids of the form `scheme:local part`."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, substring_index, when

from preyweb.rules import SPECIES_PREFIX


def id_scheme(taxon_id: Column | str) -> Column:
    """Extract the source taxonomy: the text before the first colon, or the whole id if none."""
    return substring_index(taxon_id, ":", 1)


def species_code(taxon_id: Column | str, prefix: str = SPECIES_PREFIX) -> Column:
    """Remove `prefix` from the id and parse the rest as an int, returning null if invalid."""
    code = replace(taxon_id, lit(prefix), lit(""))
    # A cast alone would also accept whitespace-padded numbers.
    return when(code.rlike(r"\A[+-]?[0-9]+\z"), code.try_cast("int"))
