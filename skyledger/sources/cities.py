"""Default city coordinate lookup, used when a job does not specify one."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from skyledger.schemas import CITY_GEO
from skyledger.sources.files import Folder
from skyledger.sources.tables import SnapshotTable

# Nineteen large Spanish cities as (name, latitude, longitude).
SPANISH_CITIES = (
    ("Madrid", "40.4168", "-3.7038"),
    ("Barcelona", "41.3874", "2.1686"),
    ("Valencia", "39.4699", "-0.3763"),
    ("Sevilla", "37.3891", "-5.9845"),
    ("Zaragoza", "41.6488", "-0.8891"),
    ("Málaga", "36.7213", "-4.4214"),
    ("Murcia", "37.9922", "-1.1307"),
    ("Palma", "39.5696", "2.6502"),
    ("Bilbao", "43.2630", "-2.9350"),
    ("Alicante", "38.3452", "-0.4810"),
    ("Córdoba", "37.8882", "-4.7794"),
    ("Valladolid", "41.6523", "-4.7245"),
    ("Vigo", "42.2406", "-8.7207"),
    ("Gijón", "43.5322", "-5.6611"),
    ("A Coruña", "43.3623", "-8.4115"),
    ("Granada", "37.1773", "-3.5986"),
    ("Vitoria", "42.8467", "-2.6726"),
    ("Elche", "38.2699", "-0.7126"),
    ("Oviedo", "43.3614", "-5.8494"),
)


def spanish_cities(spark: SparkSession) -> DataFrame:
    """Return `SPANISH_CITIES` as a DataFrame with the city_geo schema."""
    rows = [
        (name.lower(), Decimal(lat), Decimal(lon), "ES")
        for name, lat, lon in SPANISH_CITIES
    ]
    return spark.createDataFrame(rows, CITY_GEO)


def read_city_geo(spark: SparkSession, path: str | None) -> DataFrame:
    """Read the lookup from Parquet or a warehouse table, or use the default if `path` is unset."""
    if not path:
        return spanish_cities(spark)
    snapshot_folder = SnapshotTable(Folder(spark, path)).location()
    return spark.read.schema(CITY_GEO).parquet(
        snapshot_folder.path if snapshot_folder else path
    )
