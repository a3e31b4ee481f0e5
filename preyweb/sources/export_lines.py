"""Parse and profile the export's raw TSV lines, whose column layout can vary between files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by

from preyweb.operators.relational import null_safe_join
from preyweb.scratch import materialize
from preyweb.sources.schemas import INPUT_SCHEMAS, INTERACTION_COLUMNS
from preyweb.sources.text import split_fields
from preyweb.sources.text_tables import ParseResult

_EXPORT_FIELDS = INPUT_SCHEMAS["interaction_export"].fieldNames()

# Zero-based positions of the interaction fields in the standard layout.
STANDARD_POSITIONS = {name: _EXPORT_FIELDS.index(name) for name in INTERACTION_COLUMNS}
MIN_FIELDS = max(STANDARD_POSITIONS.values()) + 1

_IS_HEADER = f"fields[0] = '{_EXPORT_FIELDS[0]}'"
_IS_SHORT = f"size(fields) < {MIN_FIELDS}"
_IS_BLANK = "fields = array('')"


def parse_by_position(lines: DataFrame, skip_headers: bool = True) -> ParseResult:
    """Parse interaction fields at their standard positions, rejecting lines with too few fields."""
    split_lines = split_fields(lines)
    if skip_headers:
        split_lines = split_lines.filter(f"NOT {_IS_HEADER}")
    field_exprs = [
        f"nullif(fields[{position}], '') AS {name}"
        for name, position in STANDARD_POSITIONS.items()
    ]
    return ParseResult(
        rows=split_lines.filter(f"NOT {_IS_SHORT}").selectExpr(*field_exprs),
        rejected=split_lines.filter(_IS_SHORT).select(*lines.columns),
    )


def parse_by_header(lines: DataFrame) -> ParseResult:
    """Parse interaction fields using the column positions in each file's header.

    Files without a header and lines whose field count differs from the header's are rejected.
    """
    data_lines = null_safe_join(
        split_fields(lines), _extract_headers(lines), ["file_id"], "left"
    ).filter("NOT fields <=> header")
    field_exprs = [
        f"nullif(get(fields, {name}_place), '') AS {name}"
        for name in INTERACTION_COLUMNS
    ]
    is_valid = "header IS NOT NULL AND size(fields) = size(header)"
    reason_expr = "IF(header IS NULL, 'no_header', 'field_count') AS reason"
    return ParseResult(
        rows=data_lines.filter(is_valid).selectExpr("file_id", *field_exprs),
        rejected=data_lines.filter(f"NOT ({is_valid})").selectExpr(
            *lines.columns, reason_expr
        ),
    )


def profile_files(lines: DataFrame) -> DataFrame:
    """Report each file's line counts by type and whether its layout supports positional parsing."""
    is_standard_layout = " AND ".join(
        f"get(fields, {position}) <=> '{name}'"
        for name, position in STANDARD_POSITIONS.items()
    )
    classified_lines = split_fields(lines).selectExpr(
        "file_id",
        "line_no",
        f"CASE WHEN {_IS_HEADER} THEN {is_standard_layout} END AS standard",
        f"CASE WHEN {_IS_BLANK} THEN 'blank' WHEN {_IS_HEADER} THEN 'header'"
        f" WHEN {_IS_SHORT} THEN 'short' ELSE 'good' END AS kind",
    )
    count_exprs = {
        f"n_{line_type}": F.expr(f"count_if(kind = '{line_type}')")
        for line_type in ("blank", "header", "short", "good")
    }
    file_stats = classified_lines.groupBy("file_id").agg(
        min_by("standard", "line_no").alias("standard"),
        count("*").alias("n_lines"),
        *(expr.alias(name) for name, expr in count_exprs.items()),
    )
    layout_expr = "CASE standard WHEN true THEN 'standard' WHEN false THEN 'shifted' ELSE 'headerless'"
    return file_stats.selectExpr(
        "file_id", f"{layout_expr} END AS layout", "n_lines", *count_exprs
    )


def _extract_headers(lines: DataFrame) -> DataFrame:
    """Return the header and interaction column positions of each file that starts with a header."""
    first_lines = lines.groupBy("file_id").agg(F.min("line_no").alias("line_no"))
    candidates = lines.filter(col("line_text").startswith(_EXPORT_FIELDS[0]))
    position_exprs = [
        f"int(array_position(fields, '{name}')) - 1 AS {name}_place"
        for name in INTERACTION_COLUMNS
    ]
    headers = (
        split_fields(candidates.join(first_lines, ["file_id", "line_no"], "left_semi"))
        .filter(_IS_HEADER)
        .selectExpr("file_id", "fields AS header", *position_exprs)
    )
    return materialize(headers, "headers")
