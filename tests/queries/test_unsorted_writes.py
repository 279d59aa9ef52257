"""Check that extracts are written to partitioned catalog tables without a sort, so no task buffers its whole input."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from feedwharf.queries.registry import discover_queries
from tests.support.executed import executed_plans

EXTRACTS = {
    "vendor_costs": [
        "vendcost_key",
        "vendcost_venditem_key",
        "vendcost_type",
        "vendcost_pack_cost",
    ],
    "vendor_items": ["venditem_key", "venditem_repl_venditem_key"],
}


@pytest.mark.parametrize("name", ["catalog_read_by_keys", "catalog_read_predicate"])
def test_catalog_table_is_written_without_sort(spark, tmp_path, name):
    # Write synthetic test extracts.
    for table, columns in EXTRACTS.items():
        row = {
            **dict.fromkeys(columns, "1"),
            "ts": "0x01",
            "input_file_name": f"20240731{table}.csv",
        }
        pq.write_table(pa.Table.from_pylist([row]), tmp_path / f"{table}.parquet")
    with executed_plans(spark) as plans:
        discover_queries()[name](spark, str(tmp_path))
    (write_plan,) = [plan for plan in plans if "WriteFiles" in plan]
    assert ") Sort" not in write_plan
