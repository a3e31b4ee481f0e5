"""Input table schemas and column groups shared across jobs."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INTERACTION_COLUMNS = (
    "source_id",
    "source_name",
    "interaction_type",
    "target_id",
    "target_name",
)
PREDATOR_COLUMNS = ("pred_id", "pred_name")
PREY_COLUMNS = ("prey_id", "prey_name")
LINEAGE_COLUMNS = ("path_names", "path_ids", "path_ranks")
TAXON_COLUMNS = ("taxon_id", "taxon_name", "taxon_rank", *LINEAGE_COLUMNS)


def build_schema(*names: str, **types: DataType) -> StructType:
    """Build a schema from column names, using `StringType` unless overridden in `types`."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )


INPUT_SCHEMAS = {
    "interaction_export": build_schema(
        "record_id",
        "source_id",
        "source_name",
        "source_rank",
        "source_path",
        "source_specimen",
        "source_sex",
        "source_tissue_id",
        "source_tissue",
        "source_stage_id",
        "source_stage",
        "interaction_type_id",
        "interaction_type",
        "target_specimen",
        "target_id",
        "target_name",
        "target_stage",
        "observed_at",
        "latitude",
        "longitude",
        "locality",
        "citation",
        "dataset_name",
        "indexed_at",
        record_id=LongType(),
        observed_at=TimestampType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
        indexed_at=TimestampType(),
    ),
    "export_lines": build_schema(
        "file_id", "line_no", "line_text", file_id=LongType(), line_no=LongType()
    ),
    "taxon_map": build_schema("provided_id", "provided_name", "resolved_id"),
    "taxon_cache": build_schema(*TAXON_COLUMNS),
    "taxon_revisions": build_schema(
        "revision_id",
        "taxon_id",
        "change_kind",
        "replaced_by",
        "taxon_name",
        "taxon_rank",
        *LINEAGE_COLUMNS,
        "revised_at",
        revision_id=LongType(),
        revised_at=TimestampType(),
    ),
    "name_corrections": build_schema("written_name", "corrected_name"),
    "non_taxon_words": build_schema("word"),
    "category_rules": build_schema(
        "rule_id",
        "rule_set",
        "category",
        "includes",
        "excludes",
        rule_id=LongType(),
        includes=ArrayType(StringType()),
        excludes=ArrayType(StringType()),
    ),
}
