"""Test corpora, edge-case documents, and helpers for running reference SQL against corpus tables."""

import random
import zlib

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from farelake import definitions

CORPUS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
TABLE_SCHEMAS = {
    "documents": CORPUS_SCHEMA,
    "labels": pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
    ),
}
# Names that collide with the operators' internal columns, plus one that looks like a nested field path.
CONFLICTING_COLUMNS = (
    "KEY key_ count hash words word row score rank fingerprint group slot shard host path rule verdict tokens toxic "
    "ids matches a.b"
).split()


def generate_text(seed, num_words=60):
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (None, generate_text("no id")),
    (None, generate_text("no id either")),
    (4, generate_text("repeated")),
    (4, generate_text("repeated")),
    (4, generate_text("same id")),
    (5, generate_text("long", 40_000)),
    (6, "a" * 100_000),
    (7, "One"),
    (-8, "Two WORDS"),
    (
        2**63 - 1,
        "ÉCOLE\u00a0İstanbul \u212a \x00 ▁▁ 漢字\U0001f9ab <s> <0x41> \u0085 ǅ",
    ),
]


def create_arrow_table(rows, schema=CORPUS_SCHEMA):
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_dataframe(spark, rows, schema=CORPUS_SCHEMA):
    return spark.createDataFrame(create_arrow_table(rows, schema))


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit(None).cast("string").alias(name) for name in CONFLICTING_COLUMNS)
    )


def create_edge_case_corpus(spark, *extra_rows):
    return with_conflicting_columns(
        create_dataframe(spark, [*EDGE_CASE_DOCUMENTS, *extra_rows])
    )


def read_table_rows(data_dir, name):
    """Read a table as a list of tuples with the columns defined in ``TABLE_SCHEMAS``."""
    table = pq.read_table(
        f"{data_dir}/{name}.parquet", columns=TABLE_SCHEMAS[name].names
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def write_corpus_dataset(output_dir, **tables):
    """Write each corpus table as Parquet and return the directory path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_reference_sql(name, data_dir):
    """Run the named reference query in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(definitions.sql(name)).to_arrow_table()
