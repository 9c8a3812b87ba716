"""Time series derived from each city's irregularly spaced readings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from skyledger.functions.times import DAY, HOUR, floor_to, from_micros, to_micros
from skyledger.functions.weather import null_if_out_of_range, is_high_wind
from skyledger.observations import (
    CITY_KEY,
    READING_KEY,
    filter_dated,
    reading_slices,
    deduplicate_readings,
)
from skyledger.operators.slices import SLICE_COLUMN, Slices, max_after, max_before

# Largest gap between readings that is filled by linear interpolation.
MAX_INTERPOLATION_GAP = 6 * HOUR
# Minimum pressure decrease within 24 hours that counts as a sharp drop.
SHARP_DROP_HPA = 10
# Time for a reading's weight in the smoothed series to decay by half.
HALF_LIFE = DAY

# Weights within a block grow as 2 ** half-lives, so cap the block length to avoid double overflow.
_HALF_LIVES_PER_BLOCK = 512


def _temperature_series(observations: DataFrame) -> DataFrame:
    return (
        deduplicate_readings(observations, "temperature_c")
        .filter("temperature_c is not null")
        .withColumns(
            {"at": to_micros("api_timestamp"), "value": expr("double(temperature_c)")}
        )
    )


def hourly_temperatures(observations: DataFrame) -> DataFrame:
    """Resample each city's temperatures hourly, interpolating short gaps and skipping long ones."""
    lagged = reading_slices(observations).with_lookback(
        _temperature_series(observations).drop("temperature_c"),
        1,
        lambda window: {"before": lag(struct("at", "value")).over(window)},
    )
    ts = col("at")
    prev_ts = col("before.at")
    hour = col("hour")
    start_ts = when(ts - prev_ts <= MAX_INTERPOLATION_GAP, prev_ts).otherwise(ts - 1)
    first_hour = floor_to(start_ts, HOUR) + HOUR
    last_hour = floor_to(ts, HOUR)
    hours = when(first_hour <= last_hour, sequence(first_hour, last_hour, lit(HOUR)))
    delta = col("value") - col("before.value")
    interpolated_value = col("before.value") + delta * (hour - prev_ts) / (ts - prev_ts)
    return lagged.withColumn("hour", explode(hours)).select(
        "city_name",
        from_micros(hour).alias("hour_at"),
        when(hour == ts, col("value"))
        .otherwise(interpolated_value)
        .alias("temperature"),
        (hour != ts).alias("interpolated"),
    )


def _decay_factor(elapsed: Column) -> Column:
    return F.pow(0.5, elapsed / HALF_LIFE)


def smoothed_temperatures(observations: DataFrame) -> DataFrame:
    """Compute an exponential moving average (EMA) whose weights decay with elapsed time.

    The recurrence is linear, so each block is smoothed independently as a running sum and then
    corrected for the decaying contribution of the previous block. Corrections are propagated
    across a city's blocks using one summary row per block.
    """
    ts = col("at")
    value = col("value")
    block_key = [*CITY_KEY, SLICE_COLUMN, "era"]
    block_window = Window.partitionBy(*block_key).orderBy("at")
    alpha = 1 - coalesce(_decay_factor(ts - lag("at").over(block_window)), lit(0.0))
    block_decay = _decay_factor(ts - col("era"))
    local_ema = (
        reading_slices(observations)
        .assign(_temperature_series(observations))
        .withColumn("era", floor_to(ts, _HALF_LIVES_PER_BLOCK * HALF_LIFE))
        .withColumn("term", alpha * value / block_decay)
        .withColumn("local", F.sum("term").over(block_window) * block_decay)
    )
    block_summaries = local_ema.groupBy(*block_key).agg(
        F.max("at").alias("last_at"),
        min_by("temperature_c", "api_timestamp").cast("double").alias("first_value"),
        max_by("local", "at").alias("last_local"),
    )
    correction = coalesce(col("excess") * _decay_factor(ts - col("since")), lit(0.0))
    return local_ema.join(
        _block_corrections(block_summaries), block_key, "left"
    ).select(
        *READING_KEY, "temperature_c", (col("local") + correction).alias("smoothed_c")
    )


def _block_corrections(block_summaries: DataFrame) -> DataFrame:
    """Compute the EMA correction and its reference time for each block after a city's first."""

    def propagate_correction(acc: Column, block: Column) -> Column:
        previous = try_element_at(acc, lit(-1))
        offset = previous["last_value"] - block["first_value"]
        correction = coalesce(
            offset * _decay_factor(block["last_at"] - previous["last_at"]), lit(0.0)
        )
        corrected_block = struct(
            *(block[name].alias(name) for name in (SLICE_COLUMN, "era", "last_at")),
            (block["last_local"] + correction).alias("last_value"),
            offset.alias("excess"),
            previous["last_at"].alias("since"),
        )
        return array_append(acc, corrected_block)

    initial_acc = array().cast(
        f"array<struct<{SLICE_COLUMN}: int, era: bigint, last_at: bigint, last_value: double, "
        "excess: double, since: bigint>>"
    )
    blocks = collect_list(
        struct("last_at", SLICE_COLUMN, "era", "first_value", "last_local")
    )
    return (
        block_summaries.groupBy(*CITY_KEY)
        .agg(sort_array(blocks).alias("blocks"))
        .filter(size("blocks") > 1)
        .select(
            *CITY_KEY, inline(aggregate("blocks", initial_acc, propagate_correction))
        )
        .filter("excess is not null")
    )


def _explode_adjacent_days(readings: DataFrame) -> DataFrame:
    """Emit each reading on its own `day` (shift 0) and adjacent days (-1, 1), at the same time."""
    ts = to_micros("api_timestamp")
    return readings.withColumn("shift", explode(lit([-1, 0, 1]))).withColumns(
        {
            "day": floor_to(ts, DAY) + col("shift") * DAY,
            "time_of_day": pmod(ts, lit(DAY)),
        }
    )


def pressure_drops(observations: DataFrame) -> DataFrame:
    """Find sharp drops from the trailing 24-hour peak pressure, with the next 24 hours' max wind.

    A sliding window frame is rescanned for every row, which is quadratic for a high-volume city.
    The 24 hours before a reading consist of the earlier part of its day and the later part of the
    previous day, and the 24 hours after it split similarly. Aligning the three days by time of day
    turns both ranges into running maxima.
    """
    pressure = col("pressure_hpa")
    wind = col("wind_speed_ms")
    shift = col("shift")
    readings = deduplicate_readings(
        observations,
        null_if_out_of_range("pressure_hpa").alias("pressure_hpa"),
        "wind_speed_ms",
    )
    slices = Slices(
        _explode_adjacent_days(filter_dated(observations)),
        [*CITY_KEY, "day"],
        ["time_of_day", "shift"],
    )
    running_maxima = slices.with_running(
        _explode_adjacent_days(readings),
        earlier_today=max_before(when(shift == 0, pressure)),
        later_yesterday=max_after(when(shift == 1, pressure)),
        later_today=max_after(when(shift == 0, wind)),
        earlier_tomorrow=max_before(when(shift == -1, wind)),
    )
    return (
        running_maxima.filter(shift == 0)
        .select(
            *READING_KEY,
            pressure,
            (greatest("earlier_today", "later_yesterday") - pressure).alias("drop_hpa"),
            greatest("later_today", "earlier_tomorrow").alias("next_max_wind"),
        )
        .filter(col("drop_hpa") >= SHARP_DROP_HPA)
        .withColumn("high_wind_followed", is_high_wind("next_max_wind"))
    )
