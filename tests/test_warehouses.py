"""Test table isolation between warehouses that share one catalog."""

import pytest
from skyledger.plans import compare
from skyledger.plans.marts import DAILY_MART, STAGING_VIEW
from skyledger.sources.warehouse import NameConflictError, Schemas, Warehouse
from tests.building import time_at, make_df
from tests.comparing import assert_same_rows


def test_layer_uses_custom_schema_or_falls_back_to_target():
    schemas = Schemas("live", marts="Shown")
    assert schemas.catalog_name("marts.extreme_days") == "`Shown`.`extreme_days`"
    assert schemas.catalog_name(STAGING_VIEW) == "`live`.`stg_weather`"
    assert schemas.catalog_name("raw.observations") == "`live`.`raw_observations`"
    assert Schemas().catalog_name("raw.observations") == "`raw`.`observations`"


def test_catalog_names_can_be_reassigned_only_from_scratch_warehouses(
    spark, warehouse, folder
):
    first_scratch, second_scratch = (
        Warehouse.scratch(spark, "names", Schemas()) for _ in range(2)
    )
    for row_count, owner in enumerate((first_scratch, second_scratch, warehouse)):
        owner.replace(DAILY_MART, spark.range(row_count))
        assert spark.table(DAILY_MART).count() == row_count
    with pytest.raises(NameConflictError):
        Warehouse(folder / "other", Schemas()).replace(DAILY_MART, spark.range(9))

    spark.range(3).write.option("path", (folder / "foreign").path).saveAsTable(
        "marts.foreign"
    )
    with pytest.raises(NameConflictError, match="someone else"):
        warehouse.replace("marts.foreign", spark.range(9))


def test_compare_marts_flags_string_null_and_out_of_tolerance_mismatches(
    spark, catalog, monkeypatch
):
    monkeypatch.setattr(compare, "MART_KEYS", {"trend": ["id"]})
    common_rows = [(None, None, None), (1, "a", 1.0)]
    rows_by_warehouse = {
        "old": [
            *common_rows,
            (2, "a", 1.0),
            (3, "a", 1.0),
            (4, "a", 1.0),
            (5, "a", 1.0),
            (6, "a", 1.0),
        ],
        "new": [
            *common_rows,
            (2, "a", 1.0000009),
            (3, "a", 1.0000011),
            (4, "a ", 1.0),
            (5, "a", None),
        ],
    }
    warehouses = {
        name: Warehouse.scratch(spark, name, Schemas(name))
        for name in rows_by_warehouse
    }
    for name, warehouse in warehouses.items():
        warehouse.replace(
            "marts.trend",
            make_df(spark, rows_by_warehouse[name], "id int, x string, y double"),
        )
    expected = [("old", "trend", "old", 7, 1, 3), ("new", "trend", "new", 6, 0, 3)]
    assert_same_rows(compare.compare_marts(warehouses), expected)
