"""Test the shuffle cost of merging a batch into RecordCounts."""

from preyweb.plans.stored_tables import RecordCounts
from tests.support import (
    make_timestamp,
    create_df,
    collect_rows,
    get_shuffle_keys,
    written_plans,
)


def test_merge_deduplicates_within_record_id_shuffle(spark, tmp_path):
    rows = [
        (1, "cod", make_timestamp(1)),
        (1, "cod", make_timestamp(1)),
        (2, "cod", make_timestamp(2)),
    ]
    table = RecordCounts(spark, str(tmp_path), ["key"])
    with written_plans() as plans:
        table.merge(
            create_df(spark, "record_id bigint, key, indexed_at timestamp", rows)
        )
    assert collect_rows(table.read()) == {
        ("cod", 2, make_timestamp(1), make_timestamp(2)): 1
    }
    assert not any({"record_id", "key"} <= keys for keys in get_shuffle_keys(*plans))
