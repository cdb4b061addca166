"""CSV exports: typed reads and writes that keep text intact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starlog.sources.schemas import CSV_COLUMNS, RAW_SCHEMAS

# Quoting rules of the exports: fields holding commas, quotes or line ends
# are quoted and a quote inside is doubled; an empty field is NULL.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}

# A quoted empty field ("") is an empty string, an unquoted one is NULL. The
# reader returns quoted empty fields as this marker so the two stay apart;
# csv_scan turns the marker back into an empty string.
_EMPTY_MARK = "\u0001"


def csv_schema(table: str) -> StructType:
    """Header-named schema of one CSV export with the typed column types."""
    typed = {f.name: f.dataType for f in RAW_SCHEMAS[table].fields}
    return StructType(
        [StructField(header, typed[column], True) for header, column in CSV_COLUMNS[table]]
    )


def csv_scan(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one CSV export with a header into typed, snake_case columns.

    The schema is declared, so ids that look like numbers but are text (an
    external id with leading zeros) stay text, and no inference pass reads the
    file twice. Text may hold line ends, so a file with text columns is read by one
    task; files of numbers alone are split.
    """
    schema = csv_schema(table)
    strings = {f.name for f in schema.fields if isinstance(f.dataType, StringType)}
    reader = spark.read.options(**CSV_OPTIONS, emptyValue=_EMPTY_MARK, multiLine=bool(strings))
    raw = reader.schema(schema).csv(path)

    def typed(header: str, column: str):
        c = F.col(header)
        if header in strings:
            c = F.when(c == F.lit(_EMPTY_MARK), F.lit("")).otherwise(c)
        return c.alias(column)

    return raw.select(*[typed(h, c) for h, c in CSV_COLUMNS[table]])


def read_csv_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The export ``<root>/<name>.csv``, a file or a folder of files."""
    return csv_scan(spark, f"{root.rstrip('/')}/{name}.csv", name)


def csv_sink(df: DataFrame, path: str, table: str) -> str:
    """Write a table as a CSV export with the header names of ``table``."""
    cols = [F.col(c).alias(h) for h, c in CSV_COLUMNS[table]]
    (
        df.select(*cols)
        .write.mode("overwrite")
        .options(
            header="true",
            quote='"',
            escape='"',
            quoteAll="false",
            encoding="UTF-8",
            nullValue="",
            emptyValue='""',
            ignoreLeadingWhiteSpace="false",
            ignoreTrailingWhiteSpace="false",
        )
        .csv(path)
    )
    return path


def catalog_with_links(movies: DataFrame, links: DataFrame) -> DataFrame:
    """Each catalog row with its external ids, NULL when it has no link."""
    return movies.join(links, "movie_id", "left").select(
        "movie_id", "title", "genres", "imdb_id", "tmdb_id"
    )
