"""Intermediate tables in the shared checkpoint folder.

Every stage that is read more than once, or that a lost executor would make expensive
to repeat, is written as Parquet and read back, which also cuts the lineage.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import checkpoint_dir


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once to a new folder of the shared checkpoint folder, and read back."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/llm-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def other_columns_aside(*used: str, added: tuple[str, ...] = ()) -> Callable:
    """For a function of a table that reads the columns ``used`` and keeps the others as they are.

    While it works, the others have neutral names, which clash with none of its own. The result
    has the table's columns that are left, then ``added``; an added column replaces one of its name.
    """
    def decorate(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(work)
        def run(table: DataFrame, *args, **kwargs) -> DataFrame:
            names = [c if c in used else f"other_column_{i}" for i, c in enumerate(table.columns)]
            done = work(table.toDF(*names), *args, **kwargs)
            left = [F.col(n).alias(c) for n, c in zip(names, table.columns) if n in done.columns and c.lower() not in added]
            return done.select(*left, *added)
        return run
    return decorate
