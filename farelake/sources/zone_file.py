"""Read and write the zone lookup in its published format: a single small CSV file with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from farelake.sources import schemas


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone CSV, skipping the header and lines containing only spaces, tabs or other control characters.

    Quotes are escaped by doubling and backslashes are literal. Names are not trimmed; missing and empty fields
    become null and extra fields are dropped. Rows with a non-integer ID are kept with a null ID.
    """
    string_schema = schemas.to_ddl(dict.fromkeys(schemas.ZONE_LIST, "string"))
    raw_df = spark.read.csv(
        path, schema=string_schema, header=True, escape='"', mode="PERMISSIVE"
    )
    id_expr = r"regexp_extract(LocationID, r'\A *([+-]?[0-9]+) *\z')"
    return raw_df.withColumn("LocationID", expr(f"try_cast({id_expr} AS int)"))


def read_zone_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup from CSV, or from Parquet if the path ends in ``.parquet``."""
    if path.endswith(".parquet"):
        return spark.read.schema(schemas.to_ddl(schemas.ZONE_LIST)).parquet(path)
    return read_zone_csv(spark, path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write the zone file's lines in ``line_no`` order, to a single file because there is only one header."""
    lines.repartition(1).sortWithinPartitions("line_no").select("line").write.text(path)
