"""Record-level data quality checks for errors that dataset maintainers can fix."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if, expr, lower, regexp_replace

from preyweb.functions.dates import utc_date
from preyweb.functions.text import contains_any
from preyweb.operators.interactions import is_feeding
from preyweb.rules import FISH_STUDY
from preyweb.sources.schemas import INTERACTION_COLUMNS
from preyweb.sources.tsv import SEPARATORS


def count_record_errors(export: DataFrame) -> DataFrame:
    """Count each dataset's records and how many of them fail each check."""
    feeding_types = [name.lower() for name in FISH_STUDY.feeding_types]
    normalized_type = lower(regexp_replace("interaction_type", "[^A-Za-z]", ""))
    error_flags = {
        "misspelt_type": normalized_type.isin(feeding_types) & ~is_feeding(),
        "unwritable": contains_any([*INTERACTION_COLUMNS, "citation"], SEPARATORS),
        "off_the_globe": expr("abs(latitude) > 90 OR abs(longitude) > 180"),
        "zero_position": expr("latitude = 0 AND longitude = 0"),
        "future_date": expr("observed_at > indexed_at"),
        # Upstream software often defaults a missing date to the Unix epoch.
        "placeholder_date": utc_date("observed_at") == date(1970, 1, 1),
    }
    records = (
        export.withColumns(error_flags)
        .select("record_id", "dataset_name", *error_flags)
        .distinct()
    )
    return records.groupBy("dataset_name").agg(
        count("*").alias("n_records"),
        *(count_if(name).alias(f"n_{name}") for name in error_flags),
    )
