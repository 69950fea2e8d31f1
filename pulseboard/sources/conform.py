"""Bring data stored in an older table shape to the current schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def conform_schema(df: DataFrame, target: StructType) -> DataFrame:
    """Add the target's missing columns as NULL, cast the rest to the target types, in target order.

    Data already in the current shape passes through unchanged; extra columns
    are dropped; every row is kept, repeats included.
    """
    present = set(df.columns)
    cols = [
        (F.col(f.name).cast(f.dataType) if f.name in present else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in target.fields
    ]
    return df.select(*cols)
