"""Header CSV folders that round-trip text losslessly.

Text columns carry commas, doubled quotes, line feeds, carriage returns and
outer spaces.  Writing quotes such fields, never trims, and writes a null as
an empty unquoted field and an empty string as ``""``.  Reading parses
multi-line quoted fields and keeps the null / empty distinction by giving the
parser a null marker no real field holds (a lone NUL character).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import require_columns

# The marker that stands for "field was empty and unquoted" while parsing.
_NULL_MARKER = "\u0000"


def write_csv_folder(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as a folder of UTF-8 header CSV files.

    Non-string columns are written as their string form; nested columns must
    be converted (for example with ``to_json``) by the caller.
    """
    cols = [F.col(c).cast("string").alias(c) for c in df.columns]
    (df.select(*cols).write.mode(mode)
       .option("header", True)
       .option("encoding", "UTF-8")
       .option("escape", '"')
       .option("quoteAll", False)
       .option("nullValue", "")
       .option("emptyValue", '""')
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV folder with every column as a string."""
    return (spark.read
            .option("header", True)
            .option("encoding", "UTF-8")
            .option("multiLine", True)
            .option("escape", '"')
            .option("nullValue", _NULL_MARKER)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("inferSchema", False)
            .option("mode", "FAILFAST")
            .csv(path))


def read_labeled_csv(spark: SparkSession, path: str, text_col: str = "text",
                     label_col: str | None = "label",
                     expected_rows: int | None = None) -> DataFrame:
    """Load a labelled corpus delivered as header CSV files, all columns text.

    Fails naming a missing text or label column.  When ``expected_rows`` is
    given (the writer's count), the rows read are counted against it and a
    difference is an error, so a split or lost row cannot pass silently.
    """
    df = read_csv_folder(spark, path)
    needed = [text_col] + ([label_col] if label_col else [])
    require_columns(df, needed, path)
    if expected_rows is not None:
        got = df.count()
        if got != expected_rows:
            raise ValueError(
                f"read {got} rows from {path}, but {expected_rows} were written")
    return df


def read_text_csv(spark: SparkSession, path: str, text_col: str) -> DataFrame:
    """Load an unlabelled upload (header CSV) holding the task's text column.

    Other columns pass through; a file without ``text_col`` fails naming it.
    """
    df = read_csv_folder(spark, path)
    require_columns(df, [text_col], path)
    return df


def write_predictions_csv(df: DataFrame, path: str) -> None:
    """Export scored rows as header CSV; nested columns (arrays, maps, structs,
    vectors) are written as JSON text so every cell stays one CSV field."""
    flat = []
    for name, dtype in df.dtypes:
        if dtype.startswith(("array", "map", "struct")):
            flat.append(F.to_json(F.col(name)).alias(name))
        elif dtype == "vector":
            from pyspark.ml.functions import vector_to_array
            flat.append(F.to_json(vector_to_array(F.col(name))).alias(name))
        else:
            flat.append(F.col(name))
    write_csv_folder(df.select(*flat), path)
