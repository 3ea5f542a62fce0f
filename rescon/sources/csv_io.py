"""CSV sinks and scans for the narrow table.

The narrow table is written as a CSV folder whose every part file starts with
a header row of the original header names (``PSSM_r2_-1_L``, not the snake
name).  Nulls are written as empty fields and read back as nulls.  Writing to
an existing path fails and leaves it untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rescon.names import CLASS, FEATURES, NARROW_COLUMNS, NARROW_TYPES, column_name


#: Text keeps its white space, quotes, backslashes and carriage returns; only ``\n`` ends a row.
LOSSLESS = {
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "lineSep": "\n",
}


def write_csv_folder(df: DataFrame, path: str, header_names: dict[str, str] | None = None,
                     mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder, a header row in each part file.

    ``header_names`` maps column names to the names written in the header.
    The default mode refuses an existing path.
    """
    header_names = header_names or {}
    out = df.select(*[F.col(c).alias(header_names.get(c, c)) for c in df.columns])
    out.write.mode(mode).options(header=True, **LOSSLESS).csv(path)


def narrow_header_names() -> dict[str, str]:
    """Snake column name -> header name for the seven narrow columns."""
    return {column_name(n): n for n in FEATURES + (CLASS,)}


def narrow_schema() -> str:
    return ", ".join(f"`{n}` {NARROW_TYPES[column_name(n)]}" for n in FEATURES + (CLASS,))


def read_narrow_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a narrow CSV folder (header row per part file) into the seven typed snake columns.

    Reading fails if a header names other columns or another order.
    """
    df = spark.read.options(header=True, enforceSchema=False, **LOSSLESS).schema(narrow_schema()).csv(path)
    return df.toDF(*NARROW_COLUMNS)


def read_headerless_csv(spark: SparkSession, path: str, names: list[str], kinds: list[str],
                        sep: str = ",") -> DataFrame:
    """Read a headerless CSV with column names and types given positionally."""
    schema = ", ".join(f"`_c{i}` {k}" for i, k in enumerate(kinds))
    return spark.read.options(header=False, sep=sep, **LOSSLESS).schema(schema).csv(path).toDF(*names)
