"""Test data quality reports on injected faults. All payloads are synthetic; some are malformed."""

import json
from decimal import Decimal

from skyledger.quality import checks, names, payloads, repair
from skyledger.sources.tables import SnapshotTable
from tests.building import time_at, make_input_df, make_city_geo_row, make_observation
from tests.comparing import assert_same_rows, collect_by_key


def test_failing_ids_are_stored_and_every_check_is_reported(spark, folder):
    observations = [
        make_observation("Alda", time_at(), 60.01, id=1, humidity_pct=101),
        make_observation("Alda", time_at(), 60, id=2, humidity_pct=100),
        make_observation("Alda ", None, -90, id=3),
    ]
    lookup_df = make_input_df(spark, [make_city_geo_row("alda", 0, 0)], "city_geo")
    report = collect_by_key(
        checks.run_checks(make_input_df(spark, observations), lookup_df, folder),
        "check_name",
        "passed",
    )
    expected_failures = [
        (1, "temperature_range"),
        (1, "humidity_range"),
        (1, "repeated_reading"),
        (3, "missing_time"),
        (3, "unknown_city"),
    ]
    assert_same_rows(SnapshotTable(folder).read(), expected_failures)
    assert len(report) == 11
    assert {name for name, passed in report.items() if not passed} == {
        name for _, name in expected_failures
    }


def test_name_variants_map_to_most_frequent_spelling(spark):
    spellings = ["Álda", "Álda", "Álda", " ALDA ", "Al da"]
    variants_df = names.name_variants(
        make_input_df(spark, (make_observation(name, time_at()) for name in spellings))
    )
    expected = {**dict.fromkeys(spellings, "Álda"), "Al da": "Al da"}
    assert collect_by_key(variants_df, "city_name", "standard_name") == expected


def test_aliases_are_grouped_transitively_by_integer_place_id(spark):
    name_id_pairs = [
        ("Cael", 1),
        ("Bree", 1),
        ("Bree", 2),
        ("Alda", 2),
        ("Dorn", "2"),
        ("Erle", 2.5),
    ]
    observations = [
        make_observation(name, time_at(), raw_payload=json.dumps({"id": place_id}))
        for name, place_id in name_id_pairs
    ]
    groups = collect_by_key(
        names.group_city_aliases(make_input_df(spark, observations)),
        "city_name",
        "group_name",
    )
    assert groups == dict(
        Alda="Alda", Bree="Alda", Cael="Alda", Dorn="Dorn", Erle="Erle"
    )


def test_alias_grouping_handles_place_ids_of_any_size_and_notation(spark):
    long_id = "1234567890" * 5
    matching_ids = [
        (2**63, 2**63),
        (long_id, long_id),
        (1200, "1.2e3"),
        (7, "7.00"),
        (0, "-0.0"),
    ]
    non_matching_ids = [
        (2**64, 2**64 + 1),
        (f"9{long_id}", f"9{long_id[:-1]}1"),
        (5, -5),
        ("1e-1", "1e-1"),
    ]
    observations = [
        make_observation(
            f"{pair_index} {side}", time_at(), raw_payload=f'{{"id": {place_id}}}'
        )
        for pair_index, place_ids in enumerate(matching_ids + non_matching_ids)
        for side, place_id in enumerate(place_ids)
    ]
    groups = (
        names.group_city_aliases(make_input_df(spark, observations))
        .orderBy("city_name")
        .collect()
    )
    counts = [(row.name_count, row.place_count) for row in groups[::2]]
    assert counts == [(2, 1)] * 5 + [(1, 1)] * 3 + [(1, 0)]


def test_payload_audit_reports_mismatched_columns(spark):
    payload = json.dumps({"name": "Alda", "main": {"temp": 20.004, "humidity": "high"}})
    observations = [
        make_observation("Alda", None, 20, id=1, raw_payload=payload),
        make_observation("Alda", None, 21, id=2, raw_payload=payload, humidity_pct=90),
        make_observation("Alda", None, 21, id=3, raw_payload=payload[:-1]),
    ]
    assert_same_rows(
        payloads.find_payload_mismatches(make_input_df(spark, observations)).drop(
            "city_name"
        ),
        [(2, "temperature_c"), (2, "humidity_pct"), (3, "raw_payload")],
    )


def test_schema_drift_counts_each_path_and_type_once_per_row(spark):
    documents = [
        {"a": [{"b": 1}, {"b": 2.5}, {"b": "3"}], "empty": {}},
        {"a": [{"b": -1}, None]},
    ]
    observations = [
        make_observation("Alda", time_at(), raw_payload=json.dumps(document))
        for document in documents
    ]
    assert_same_rows(
        payloads.schema_drift(make_input_df(spark, observations)).select(
            "json_path", "json_type", "row_count"
        ),
        [("a[].b", "number", 2), ("a[].b", "string", 1), ("a[]", "null", 1)],
    )


def test_schema_drift_job_count_is_independent_of_nesting_depth(spark):
    def count_spark_jobs(depth: int) -> int:
        spark.sparkContext.setJobGroup(f"depth {depth}", "counting jobs")
        nested_row = make_observation(
            "Alda", time_at(), raw_payload='{"a": [' * depth + "true" + "]}" * depth
        )
        (leaf,) = payloads.schema_drift(make_input_df(spark, [nested_row])).collect()
        assert (leaf.json_path, leaf.json_type) == (
            ".".join(["a[]"] * depth),
            "boolean",
        )
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}")
        )

    assert count_spark_jobs(2) == count_spark_jobs(200)


def test_repairs_handle_boundary_values_and_are_idempotent(spark):
    columns = [
        "temperature_c",
        "temp_min_c",
        "temp_max_c",
        "wind_speed_ms",
        "humidity_pct",
    ]
    cases = [
        ((183.15, -90, 333.15, 0, 100), (-90, -90, 60, 0, 100, 2)),
        ((183.14, 60.01, 333.16, -0.01, 101), (None, None, None, None, None, 5)),
        ((None, 293.15, 5, None, 0), (None, 5, 20, None, 0, 2)),
        ((1, 9, None, 1, -1), (1, 9, None, 1, None, 1)),
    ]
    observations = [
        make_observation("Alda", time_at(), **dict(zip(columns, values)))
        for values, _ in cases
    ]
    repaired_df = repair.repair_measures(make_input_df(spark, observations))
    assert repaired_df.select(*columns, "repaired_values").collect() == [
        expected for _, expected in cases
    ]
    assert repair.repair_measures(repaired_df).filter("repaired_values > 0").isEmpty()


def test_cleaning_merges_name_variants_and_quarantines_null_timestamps(
    spark, warehouse
):
    observations = [
        make_observation("Alda", time_at(), 10, id=1),
        make_observation("ALDA ", time_at(), id=2),
        make_observation("Alda", None, id=3),
    ]
    clean_df = repair.replace_clean_table(warehouse, make_input_df(spark, observations))
    actual_df = clean_df.select("id", "city_name", "source_name", "temperature_c")
    assert_same_rows(actual_df, [(2, "Alda", "ALDA ", None)])
    assert_same_rows(warehouse.read(repair.QUARANTINE_TABLE).select("id"), [(3,)])


def test_missing_cities_are_backfilled_with_most_frequent_payload_coordinates(spark):
    reported_locations = [
        *[("Alda", 9, 9, "XB")] * 2,
        *[("Bree", 90.0001, 0, "XA")] * 4,
        *[("BREE", 90, -180, country) for country in ("XC", "XB", None)],
        *[("Bree", 1, 1, "XA")] * 2,
        *[("Cael", lat, lon, None) for lat, lon in ((2, 0), (1, 5), (1, 4))],
    ]
    observations = [
        make_observation(
            name,
            None,
            country_code=code,
            raw_payload=json.dumps({"coord": {"lat": lat, "lon": lon}}),
        )
        for name, lat, lon, code in reported_locations
    ]
    lookup_df = make_input_df(spark, [make_city_geo_row("alda", 0.5, 0)], "city_geo")
    assert sorted(
        repair.backfill_city_geo(
            make_input_df(spark, observations), lookup_df
        ).collect()
    ) == [
        ("alda", Decimal("0.5"), 0, "XA", "lookup"),
        ("bree", 90, -180, "XB", "payload"),
        ("cael", 1, 4, None, "payload"),
    ]
