"""Batch job entry points that read from a data folder and write to a new shared scratch folder."""

import os
import uuid
from contextlib import suppress
from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import compare, daily, marts, upkeep
from skyledger.sources import inputs
from skyledger.sources.database import SETTING_PREFIX, Database
from skyledger.sources.files import Folder
from skyledger.sources.scratch import new_folder, stored
from skyledger.sources.warehouse import Schemas, Warehouse


def _land_responses(spark: SparkSession, data_dir: str) -> Folder:
    landing = new_folder(spark, "landing")
    inputs.api_responses(spark, data_dir).write.parquet(landing.path)
    return landing


def archive_raw_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the raw table into monthly partitions and return statistics for each partition."""
    archive = upkeep.RawArchive(new_folder(spark, "archive"))
    archive.store(inputs.raw_observations(spark, data_dir))
    return archive.inventory()


def payload_field_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table with backfilled payload fields and return the new columns."""
    backfilled_df = stored(
        upkeep.backfill_from_payloads(inputs.raw_observations(spark, data_dir)),
        "widened",
    )
    return backfilled_df.select(
        "id", "city_name", *upkeep.BACKFILLED_COLUMNS, "local_timestamp"
    )
