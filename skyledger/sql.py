"""SQL fragments shared by the DuckDB reference queries in the `sql` modules.

The reference queries read the input tables by name and favour clarity over speed. The tests
compare the output of the Spark jobs against them.
"""

from skyledger.schemas import OBSERVATION_COLUMNS

OBSERVATION_SELECT_LIST = ", ".join(OBSERVATION_COLUMNS)
IS_RAIN = "coalesce(lower(weather_main) IN ('rain', 'drizzle', 'thunderstorm'), false)"
RISK_LEVEL = "if(temperature_c >= 35, 3, if(wind_speed_ms >= 12, 2, 1))"
RISK_TYPE = f"['Normal', 'High wind', 'Extreme heat'][{RISK_LEVEL}]"
LATEST_INGESTION_FIRST = "ingestion_timestamp DESC, id DESC"
LATEST_OBSERVATION_FIRST = f"api_timestamp DESC NULLS FIRST, {LATEST_INGESTION_FIRST}"
CITY_SERIES_WINDOW = (
    "PARTITION BY city_name ORDER BY api_timestamp NULLS LAST, ingestion_timestamp, id"
)


def deduplicated_observations_sql(source: str = "raw_observations") -> str:
    """Build a subquery for the last ingested row per city and api_timestamp, with weather_date."""
    weather_date = "api_timestamp::DATE AS weather_date"
    columns = OBSERVATION_SELECT_LIST.replace(
        "temperature_c", f"{weather_date}, temperature_c"
    )
    return f"""(
        SELECT DISTINCT ON (city_name, api_timestamp) {columns}
        FROM {source} ORDER BY {LATEST_INGESTION_FIRST})"""


READINGS = f"(FROM {deduplicated_observations_sql()} WHERE api_timestamp IS NOT NULL)"


def rounded_mean(column: str) -> str:
    """Build SQL for the mean, rounded half away from zero to two decimal places.

    Uses integer arithmetic so that the rounding is exact.
    """
    scaled_sum = f"(sum({column}) * 100)::HUGEINT"
    count = f"count({column})"
    rounded = (
        f"sign({scaled_sum}) * ((2 * abs({scaled_sum}) + {count}) // (2 * {count}))"
    )
    return f"({rounded} * 0.01)::DECIMAL(18,2)"


def month_of(column: str) -> str:
    """Build SQL that truncates a timestamp to the first day of its month."""
    return f"date_trunc('month', {column})::DATE"


def json_object(text: str) -> str:
    """Build SQL that returns `text` if it is a single valid JSON object, otherwise null.

    DuckDB also accepts trailing commas, NaN and Infinity, so these are rejected explicitly when
    they appear outside string literals.
    """
    without_strings = rf"""regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    has_nonstandard_syntax = (
        rf"regexp_matches({without_strings}, ',\s*[\]}}]|nan|inf', 'i')"
    )
    is_object = rf"json_valid({text}) AND regexp_matches({text}, '^\s*\{{')"
    return f"if({is_object} AND NOT {has_nonstandard_syntax}, {text}, NULL)"


def json_member(path: str, data_type: str) -> str:
    """Build SQL that extracts `path` from `doc` as a Spark type, or null if it does not fit."""
    text = f"json_extract_string(doc, '$.{path}')"
    if data_type == "string":
        return text
    number = f"if(json_type(doc, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE'), {text}, NULL)"
    if data_type.startswith("decimal"):
        return f"try_cast({number} AS {data_type})"
    as_decimal = f"try_cast({number} AS DECIMAL(30,6))"
    if data_type == "timestamp_ntz":
        seconds = f"if({as_decimal} >= -62135596800 AND {as_decimal} < 253402300800, {as_decimal}, NULL)"
        return f"make_timestamp(({seconds} * 1000000)::BIGINT)"
    return f"if({as_decimal} = trunc({as_decimal}), try_cast({as_decimal} AS {data_type}), NULL)"
