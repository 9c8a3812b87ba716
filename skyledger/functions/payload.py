"""Strict, typed field extraction from the provider's JSON payloads.

Each payload is parsed once into a variant. Fields are then cast independently, so an invalid
field does not affect the others, and strings such as "12" are never coerced to numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get_json_object,
    length,
    lit,
    ltrim,
    regexp_extract,
    rtrim,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
    zeroifnull,
)

from skyledger.functions.times import SECOND, from_micros
from skyledger.schemas import RAW_TYPES, TIMESTAMP_TYPE

DOCUMENT = "_document"
ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"

# Maps each raw table column to its JSON path in the provider's payload.
PAYLOAD_PATHS = {
    "city_name": "name",
    "country_code": "sys.country",
    "api_timestamp": "dt",
    "temperature_c": "main.temp",
    "feels_like_c": "main.feels_like",
    "temp_min_c": "main.temp_min",
    "temp_max_c": "main.temp_max",
    "pressure_hpa": "main.pressure",
    "humidity_pct": "main.humidity",
    "wind_speed_ms": "wind.speed",
    "weather_main": "weather[0].main",
    "weather_description": "weather[0].description",
    "clouds_pct": "clouds.all",
    "sunrise_ts": "sys.sunrise",
    "sunset_ts": "sys.sunset",
}

# Valid timestamp range in epoch seconds: year 1 (inclusive) to year 10000 (exclusive).
_FIRST_SECOND = -62_135_596_800
_END_SECOND = 253_402_300_800


def with_document(rows: DataFrame, text_column: str) -> DataFrame:
    """Parse `text_column` into `DOCUMENT`; null unless it is exactly one well-formed JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array with its own hash appended as a sentinel, which is the second element only
    if there is no trailing content. The document stays wrapped because extracting it would copy
    it; `member` indexes into the array.

    Duplicate keys are valid JSON, but Spark only accepts them with a session setting. It is
    enabled here unless the caller has already set it; the last value for a key is then used.
    """
    conf = rows.sparkSession.conf
    if conf.get(ALLOW_DUPLICATE_KEYS_SETTING, None) is None:
        conf.set(ALLOW_DUPLICATE_KEYS_SETTING, "true")
    text = col(text_column)
    sentinel = xxhash64(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))
    is_object = text.rlike(r"^\s*\{") & (
        try_variant_get("_sealed", "$[1]", "bigint") == sentinel
    )
    return (
        rows.withColumn("_sealed", wrapped)
        .withColumn(DOCUMENT, when(is_object, col("_sealed")))
        .drop("_sealed")
    )


def _json_text(path: str) -> Column:
    return expr(f"to_json(try_variant_get({DOCUMENT}, '$[0].{path}'))")


def has_value(path: str) -> Column:
    """Check whether the document has a non-null field at `path`."""
    return coalesce(_json_text(path) != "null", lit(False))


def member(path: str, data_type: str) -> Column:
    """Extract the field at `path` as `data_type`, or null if it is missing or cannot be cast.

    Decimals are rounded, integers must have no fractional part, and timestamps are parsed from
    epoch seconds.
    """
    if data_type == "string":
        return try_variant_get(DOCUMENT, f"$[0].{path}", data_type)
    text = _json_text(path)
    if data_type.startswith("decimal"):
        return text.try_cast(data_type)
    if data_type == TIMESTAMP_TYPE:
        seconds = text.try_cast("decimal(18,6)")
        is_valid = (seconds >= _FIRST_SECOND) & (seconds < _END_SECOND)
        return when(is_valid, from_micros((seconds * SECOND).cast("bigint")))
    # The slower decimal cast is only a fallback for integers written like 50.0 or 5e1.
    decimal_value = text.try_cast("decimal(38,18)")
    int_value = decimal_value.try_cast(data_type)
    return coalesce(
        text.try_cast(data_type), when(decimal_value == int_value, int_value)
    )


def with_whole_number(
    rows: DataFrame, text_column: str, path: str, name: str
) -> DataFrame:
    """Add column `name` with the integer at `path` as a canonical string such as "-12e3".

    Integers of any size are supported; other values yield null. Equal numbers produce the same
    string regardless of notation. `rows` must already have the `DOCUMENT` column.
    """
    parsed = col(name)
    # The parser converts integers over 38 digits to doubles, so re-read those from the raw JSON.
    raw_digits = get_json_object(text_column, f"$.{path}")
    is_rounded = parsed.contains("E") & raw_digits.rlike(r"^-?\d+$")
    sign, int_part, fraction, exponent = (
        regexp_extract(parsed, r"^(-?)(\d+)\.?(\d*)E?(-?\d*)$", group)
        for group in range(1, 5)
    )
    significand = rtrim(concat(int_part, fraction), lit("0"))
    zeros = (
        length(int_part) - length(significand) + zeroifnull(exponent.try_cast("int"))
    )
    canonical = when(
        zeros >= 0, concat(sign, ltrim(significand, lit("0")), lit("e"), zeros)
    )
    return (
        rows.withColumn(name, _json_text(path))
        .withColumn(name, when(is_rounded, raw_digits).otherwise(parsed))
        .withColumn(name, when(significand != "", canonical).when(int_part != "", "0"))
    )


def payload_column(name: str) -> Column:
    """Extract the raw table column `name` from the parsed payload."""
    return member(PAYLOAD_PATHS[name], RAW_TYPES[name])
