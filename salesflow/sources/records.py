"""Small lookup tables built from in-memory records.

Records may be tuples, lists, dictionaries, ``Row`` objects or a pandas
frame; all give the same table.  A single bare tuple (instead of a list of
records) is rejected, because it would otherwise be read as one column per
field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType


def lookup_from_records(spark: SparkSession, records, schema: StructType) -> DataFrame:
    """Build a DataFrame with ``schema`` from in-memory records of any supported form."""
    names = [f.name for f in schema.fields]
    try:
        import pandas as pd
        if isinstance(records, pd.DataFrame):
            records = records[names].astype(object).where(records[names].notna(), None).values.tolist()
    except ImportError:
        pass
    if isinstance(records, tuple):
        raise TypeError("records must be a collection of records, not a single tuple")
    rows = []
    for r in records:
        if isinstance(r, Row):
            d = r.asDict()
            rows.append(tuple(d.get(n) for n in names))
        elif isinstance(r, dict):
            rows.append(tuple(r.get(n) for n in names))
        elif isinstance(r, (tuple, list)):
            if len(r) != len(names):
                raise ValueError(f"record {r!r} does not have {len(names)} fields")
            rows.append(tuple(r))
        else:
            raise TypeError(f"unsupported record {r!r}")
    return spark.createDataFrame(rows, schema)
