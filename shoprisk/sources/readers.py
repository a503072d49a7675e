"""Readers for the raw tables: Parquet (the default), headed CSV and JSON.

Every reader binds columns by name against a declared ``TableSpec``: a missing
required column raises ``MissingColumnError`` before any data is read, a missing
optional column is added as a typed null, and unknown extra columns are dropped.

Some cleaning rules keep "the first row in file order".  Spark has no row order, so a
reader can attach an explicit file position (``_pos``): the file's path and the row's index
inside the file.  Copying a table or writing its parts in parallel does not change it, as
file times would.  It is captured at the scan, before any shuffle, so it survives every
later repartitioning and is recomputed identically after a lost task.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import RAW_TABLES, TableSpec

POSITION = "_pos"


class MissingColumnError(ValueError):
    """A required input column is absent from the stored table."""


def _check_columns(spec: TableSpec, present: list[str], where: str) -> None:
    missing = [c for c in spec.required if c not in present]
    if missing:
        raise MissingColumnError(f"{spec.name}: required column(s) {missing} missing in {where}")


def _conform(df: DataFrame, spec: TableSpec, extra: list[Column] | None = None) -> DataFrame:
    """Select the declared columns by name, casting safely and adding absent optionals."""
    present = set(df.columns)
    cols = []
    for field in spec.schema.fields:
        if field.name in present:
            src = F.col(field.name)
            if df.schema[field.name].dataType != field.dataType:
                src = src.try_cast(field.dataType)
            cols.append(src.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *(extra or []))


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Where a table is stored; ``csv_lines`` is a way to read ``.csv`` files."""
    return f"{root.rstrip('/')}/{name}.{fmt.removesuffix('_lines')}"


def _position(*inside: Column) -> Column:
    return F.struct(F.col("_metadata.file_path").alias("file"), *inside).alias(POSITION)


def _named(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Give columns delivered under another name their declared one."""
    for name, other in spec.other_names:
        if name not in df.columns and other in df.columns:
            df = df.withColumnRenamed(other, name)
    return df


def read_table(spark: SparkSession, root: str, name: str, with_position: bool = False,
               spec: TableSpec | None = None) -> DataFrame:
    """Read one raw Parquet table ``<root>/<name>.parquet`` with its declared schema."""
    spec = spec or RAW_TABLES[name]
    path = table_path(root, name)
    stored = _named(spark.read.parquet(path), spec)
    _check_columns(spec, stored.columns, path)
    return _conform(stored, spec, [_position(F.col("_metadata.row_index").alias("row"))] if with_position else [])


# Stands for a quoted empty text while a CSV file is read, to tell it from a missing one.
_EMPTY = "\ue000"


def read_csv_table(spark: SparkSession, path: str, spec: TableSpec, null_tokens: tuple[str, ...] = (),
                   with_position: bool = False, multi_line: bool = True) -> DataFrame:
    """Read a headed CSV file or folder; columns bind by header name, not position.

    Every field is read as text and converted with ``try_cast``, so a malformed value
    becomes null instead of failing the job.  A field with nothing in it is null, a quoted
    empty one is empty text; ``null_tokens`` lists other texts that mean "missing".  A quoted
    field may hold line breaks; where none does, ``multi_line=False`` lets Spark split large
    files.
    """
    raw = _named(spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
                 .option("emptyValue", _EMPTY).option("multiLine", multi_line).csv(path), spec)
    _check_columns(spec, raw.columns, path)
    fields = [F.when(~F.col(f"`{c}`").isin([*null_tokens, _EMPTY]), F.col(f"`{c}`"))
              .when(F.col(f"`{c}`") == _EMPTY, "").alias(c) for c in raw.columns]
    extra = [_position(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))]
    return _conform(raw.select(*fields, *(extra if with_position else [])), spec, [F.col(POSITION)] if with_position else [])


def read_json_table(spark: SparkSession, path: str, spec: TableSpec, multi_line: bool = True,
                    with_position: bool = False) -> DataFrame:
    """Read JSON: one document holding an array of records (``multi_line=True``) or JSON Lines
    for large inputs (``multi_line=False``).  Numbers are read as they are written and then
    converted to the declared types."""
    reader = spark.read.option("multiLine", multi_line).option("primitivesAsString", True)
    raw = _named(reader.json(path), spec)
    _check_columns(spec, raw.columns, path)
    extra = [_position(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))]
    return _conform(raw, spec, extra if with_position else [])


def stored_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, length, modificationTime) of every file that a table is stored in; only the
    listing is read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            .select("path", "length", "modificationTime"))


def input_signature(spark: SparkSession, root: str, formats: dict[str, str] | None = None) -> str:
    """Identifies the state of the raw tables in a folder: path, size and time of all their
    files, combined in Spark.  Rewriting a table in place changes it."""
    parts = None
    for name in RAW_TABLES:
        files = stored_files(spark, table_path(root, name, (formats or {}).get(name, "parquet")))
        parts = files if parts is None else parts.union(files)
    found = parts.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")),
                      F.sum(F.xxhash64("length", "modificationTime", "path").cast("decimal(38,0)"))).first()
    return "-".join(map(str, found))


# Tables whose cleaning keeps the first row per key in file order.
FIRST_IN_FILE_ORDER = ("users", "sessions", "shop_orders", "coupons", "products")


def read_raw_tables(spark: SparkSession, root: str, formats: dict[str, str] | None = None) -> dict[str, DataFrame]:
    """All nine raw tables, keyed by name; the file position is attached only to the
    tables whose cleaning needs it.  ``formats`` names the tables that are stored as ``csv``,
    ``json`` (one document) or ``jsonl`` (a record per line), as ``<root>/<table>.<format>``,
    instead of Parquet.  ``csv_lines`` is CSV without line breaks in its fields, of which many
    tasks can read one large file."""
    readers = {"csv": read_csv_table, "csv_lines": partial(read_csv_table, multi_line=False), "json": read_json_table, "jsonl": partial(read_json_table, multi_line=False)}
    tables = {}
    for name, spec in RAW_TABLES.items():
        fmt, positioned = (formats or {}).get(name, "parquet"), name in FIRST_IN_FILE_ORDER
        if fmt == "parquet":
            tables[name] = read_table(spark, root, name, with_position=positioned)
        else:
            tables[name] = readers[fmt](spark, table_path(root, name, fmt), spec, with_position=positioned)
    return tables
