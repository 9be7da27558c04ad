"""Reading the raw inputs.

A raw table named ``listings`` lives in a source folder as ``listings.parquet``
(file or folder), ``listings.csv.gz`` or ``listings.csv``. Parquet is read
directly, with column pruning and filter pushdown; CSV is read as text with
quoted multi-line fields and then cast. Columns are bound to the declared
types by name.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staykit.sources.schemas import RAW_SCHEMAS, REQUIRED_COLUMNS

# Text tokens that mean "missing" in scraped CSV files.
MISSING_TOKENS = ("", "N/A", "NA", "n/a", "NULL", "null", "None", "NaN", "nan")


TABLE_SUFFIXES = (".parquet", ".csv.gz", ".csv")


class MissingColumnsError(ValueError):
    """A required input column is absent."""

    def __init__(self, table: str, missing: Sequence[str]):
        self.table = table
        self.missing = list(missing)
        super().__init__(f"{table} lacks required column(s): {', '.join(self.missing)}")


def table_location(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}"


def bound_columns(df: DataFrame, schema: T.StructType | None) -> list:
    """Columns of ``df`` cast to their declared types by name; unknown
    columns keep their own type."""
    declared = {f.name: f.dataType for f in schema.fields} if schema is not None else {}
    out = []
    for field in df.schema.fields:
        target = declared.get(field.name)
        if target is None or field.dataType == target:
            out.append(F.col(f"`{field.name}`"))
        else:
            out.append(F.col(f"`{field.name}`").try_cast(target).alias(field.name))
    return out


def bind_columns(df: DataFrame, schema: T.StructType | None) -> DataFrame:
    """Cast declared columns that are present to their declared type; keep
    unknown columns as they are; absent declared columns stay absent."""
    if schema is None:
        return df
    return df.select(*bound_columns(df, schema))


def csv_options(reader):
    """Headed CSV with quoted multi-line fields and doubled quotes, as text;
    for batch and streaming readers."""
    return (
        reader.option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def typed_csv(df: DataFrame, schema: T.StructType | None, missing_tokens: Iterable[str] = MISSING_TOKENS) -> DataFrame:
    """Text columns of a CSV file with missing tokens as NULL and the declared
    columns cast."""
    tokens = list(missing_tokens)
    present = [
        F.when(~F.col(f"`{c}`").isin(*tokens), F.col(f"`{c}`")).alias(c) if tokens else F.col(f"`{c}`")
        for c in df.columns
    ]
    return bind_columns(df.select(*present), schema)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    columns: Sequence[str] | None = None,
    missing_tokens: Iterable[str] = MISSING_TOKENS,
    limit: int | None = None,
) -> DataFrame:
    """Headed CSV, plain or gzip. Every field is read as text, missing tokens
    become NULL and the declared columns are cast. ``limit`` reads that many
    rows at most, for a look at a file. Gzip files do not split; store a
    Parquet copy (see the ingest job) before heavy stages."""
    df = csv_options(spark.read).csv(path)
    if columns is not None:
        df = df.select(*[c for c in columns if c in df.columns])
    if limit is not None:
        df = df.limit(limit)
    return typed_csv(df, schema, missing_tokens)


def table_files(spark: SparkSession, source_dir: str, name: str) -> tuple[str, DataFrame] | None:
    """Suffix under which raw table ``name`` exists, and its files (path,
    length, modification time); None if it is absent."""
    for suffix in TABLE_SUFFIXES:
        try:
            files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(
                table_location(source_dir, name) + suffix
            )
            return suffix, files.select("path", "length", "modificationTime")
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    return None


def source_version(spark: SparkSession, source_dir: str) -> str:
    """A digest that changes when files of any raw table come, go or change."""
    parts = []
    for name in sorted(RAW_SCHEMAS):
        found = table_files(spark, source_dir, name)
        if found:
            count, digest = found[1].agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
            parts.append(f"{name}{found[0]}:{count}:{digest}")
    return " ".join(parts)


def read_table(
    spark: SparkSession,
    source_dir: str,
    name: str,
    columns: Sequence[str] | None = None,
    missing_ok: bool = False,
) -> DataFrame | None:
    """Read raw table ``name`` from ``source_dir`` with its declared schema.

    Returns None for an absent table when ``missing_ok``, else raises."""
    schema = RAW_SCHEMAS.get(name)
    base = table_location(source_dir, name)
    for suffix, reader in ((".parquet", "parquet"), (".csv.gz", "csv"), (".csv", "csv")):
        try:
            if reader == "parquet":
                df = bind_columns(spark.read.parquet(base + suffix), schema)
                if columns is not None:
                    df = df.select(*[c for c in columns if c in df.columns])
            else:
                df = read_csv(spark, base + suffix, schema, columns)
            return df
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    if missing_ok:
        return None
    raise FileNotFoundError(f"no raw table {name!r} under {source_dir}")


def read_table_in_file_order(spark: SparkSession, source_dir: str, name: str) -> tuple[DataFrame, list[str]] | None:
    """The raw table with two extra columns, ``_file`` and ``_row``, that
    give each row's position in its file; None when the table is absent.
    Parquet exposes the position as file metadata; a CSV file is read by one
    task in file order, so a monotonically increasing id gives it."""
    schema = RAW_SCHEMAS.get(name)
    base = table_location(source_dir, name)
    try:
        raw = spark.read.parquet(base + ".parquet")
        df = raw.select(
            *bound_columns(raw, schema),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.row_index").alias("_row"),
        )
        return df, ["_file", "_row"]
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    df = read_table(spark, source_dir, name, missing_ok=True)
    if df is None:
        return None
    return df.select("*", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_row")), ["_file", "_row"]


def missing_required(df: DataFrame, name: str, required: Sequence[str] | None = None) -> list[str]:
    need = REQUIRED_COLUMNS.get(name, ()) if required is None else required
    return sorted(c for c in need if c not in df.columns)


def require_columns(df: DataFrame, name: str, required: Sequence[str]) -> DataFrame:
    missing = missing_required(df, name, required)
    if missing:
        raise MissingColumnsError(name, missing)
    return df


def read_inputs(spark: SparkSession, source_dir: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: read_table(spark, source_dir, n) for n in names}
