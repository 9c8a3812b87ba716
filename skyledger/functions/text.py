"""Text normalisation. Spark has no built-in Unicode normalisation, so that step is a pandas UDF."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import lower, pandas_udf, trim


def normalize_name(column: str) -> Column:
    """Lowercase a name column, strip accents and trim spaces. Values must be non-null."""

    # Nested so that it is serialised with the task and executors need not import this package.
    def strip_accents(names: pd.Series) -> pd.Series:
        return names.str.normalize("NFD").map(
            lambda text: "".join(
                char for char in text if unicodedata.category(char)[0] != "M"
            )
        )

    return trim(pandas_udf(strip_accents, "string")(lower(column)))
