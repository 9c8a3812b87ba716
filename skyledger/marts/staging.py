"""The staging layer: observations with the payload dropped and a rain flag added."""

from pyspark.sql import DataFrame

from skyledger.functions.weather import RAIN_FLAG_SQL
from skyledger.schemas import OBSERVATION_COLUMNS

_SELECT_LIST = (*OBSERVATION_COLUMNS, f"{RAIN_FLAG_SQL} as rain_flag")
_HAS_CITY = "city_name is not null"


def stage_observations(observations: DataFrame) -> DataFrame:
    """Stage raw or deduplicated observations. Drop rows with a null city, as no mart uses them."""
    return observations.filter(_HAS_CITY).selectExpr(*_SELECT_LIST)


def staging_query(source: str) -> str:
    """Return the view SQL equivalent to `stage_observations` for the catalog table `source`."""
    return f"select {', '.join(_SELECT_LIST)} from {source} where {_HAS_CITY}"
