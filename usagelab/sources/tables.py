"""Fixed schemas of the input tables and readers that never infer types.

Every table is read with an explicit ``StructType`` so that a column whose
type drifts fails loudly at the scan instead of silently changing encodings
downstream.  Parquet keeps predicate pushdown and column pruning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from usagelab.session import reliable_checkpoint

LONG, INT, DOUBLE, STRING, DATE = (T.LongType(), T.IntegerType(), T.DoubleType(),
                                   T.StringType(), T.DateType())

BEHAVIOUR_COUNTERS = ["boostTimes", "AFuncTimes", "BFuncTimes", "CFuncTimes",
                      "DFuncTimes", "EFuncTimes", "FFuncTimes", "GFuncTimes"]

PROFILE_COLUMNS = ["gender", "city", "prodName", "ramCapacity", "ramLeftRation",
                   "romCapacity", "romLeftRation", "color", "fontSize", "ct",
                   "carrier", "os"]


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


SCHEMAS: dict[str, T.StructType] = {
    "age_train": _struct(("uId", LONG, False), ("age_group", INT, True)),
    "age_test": _struct(("uId", LONG, False)),
    "user_basic_info": _struct(
        ("uId", LONG, False), ("gender", INT, True), ("city", STRING, True),
        ("prodName", STRING, True), ("ramCapacity", DOUBLE, True),
        ("ramLeftRation", DOUBLE, True), ("romCapacity", DOUBLE, True),
        ("romLeftRation", DOUBLE, True), ("color", STRING, True),
        ("fontSize", DOUBLE, True), ("ct", STRING, True), ("carrier", STRING, True),
        ("os", STRING, True)),
    "user_behavior_info": _struct(("uId", LONG, False),
                                  *[(c, DOUBLE, True) for c in BEHAVIOUR_COUNTERS]),
    "user_app_actived": _struct(("uId", LONG, False), ("appId", STRING, True)),
    "app_info": _struct(("appId", STRING, True), ("category", STRING, True)),
    "user_app_usage": _struct(
        ("uId", LONG, False), ("appId", STRING, True), ("duration", INT, True),
        ("times", INT, True), ("use_date", DATE, True)),
}


def check_unique_names(schema: T.StructType) -> None:
    """Reject a schema that names one column twice (case-insensitively, as Spark resolves)."""
    seen: set[str] = set()
    for name in schema.fieldNames():
        key = name.lower()
        if key in seen:
            raise ValueError(f"duplicate column name in schema: {name}")
        seen.add(key)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its fixed schema."""
    schema = SCHEMAS[name]
    check_unique_names(schema)
    return spark.read.schema(schema).parquet(table_path(root, name))


REJECTED = "_rejected_line"
#: Unquoted empty fields are null and quoted ones are empty text; quotes are doubled and blanks kept.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = False,
             multi_line: bool | None = None) -> tuple[DataFrame, DataFrame]:
    """Read delimited text with given column names and types, never inferring.

    Returns the rows, and apart from them the lines that don't fit the schema.
    With ``multi_line``, quoted values may hold line breaks and a file is read by
    one task; without, Spark splits large files.  By default it is on if
    there is a text column.
    """
    if multi_line is None:
        multi_line = any(isinstance(f.dataType, T.StringType) for f in schema)
    check_unique_names(schema)
    nullable = T.StructType([T.StructField(f.name, f.dataType) for f in schema] + [T.StructField(REJECTED, STRING)])
    parsed = reliable_checkpoint(
        spark.read.schema(nullable).options(**CSV_OPTIONS, header=header, multiLine=multi_line, mode="PERMISSIVE",
                                            nullValue="\0", emptyValue="", columnNameOfCorruptRecord=REJECTED).csv(path))
    return parsed.where(f"{REJECTED} IS NULL").drop(REJECTED), parsed.where(f"{REJECTED} IS NOT NULL").select(REJECTED)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a table as CSV with a header; array columns must be rendered first."""
    df.write.mode(mode).options(**CSV_OPTIONS, header=True).csv(path)
