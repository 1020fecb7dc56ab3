"""Column defaults of the stored tables, for inputs that lack columns."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartelera import schemas


def with_table_columns(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` with exactly the columns of ``table``; those they lack take the table's default, or NULL without one.

    Columns that the rows do have keep their values, NULL included. A missing ``id`` becomes a fresh one per row.
    """
    defaults = {name: F.lit(value) for name, value in schemas.DEFAULTS.get(table, {}).items()} | {"id": F.expr("uuid()")}
    value = lambda f: F.col(f.name) if f.name in rows.columns else defaults.get(f.name, F.lit(None))
    return rows.select(*(value(f).cast(f.dataType).alias(f.name) for f in schemas.TABLES[table]))


def fill_absent(rows: DataFrame, table: str, file: str) -> DataFrame:
    """Defaults for columns that the rows' own files lack, where a fixed schema has read them as NULL.

    ``file`` is the column with each row's Parquet file; it is dropped. There should be few files: the columns
    of each are looked up in its footer.
    """
    spark = rows.sparkSession
    held = {r[0]: set(spark.read.parquet(unquote(r[0])).columns) for r in rows.select(file).distinct().collect()}
    for name, value in schemas.DEFAULTS.get(table, {}).items():
        lacking = [path for path, columns in held.items() if name not in columns]
        if lacking:
            rows = rows.withColumn(name, F.when(F.col(file).isin(lacking), F.lit(value)).otherwise(F.col(name)))
    return rows.drop(file)
