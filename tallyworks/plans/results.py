"""Output type conversion for query results."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after all exact arithmetic is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return (
        df.withColumns({name: col(name).cast("double") for name in decimal_cols})
        if decimal_cols
        else df
    )
