"""Reading the raw extracts.

``Tables`` is a lazy name -> DataFrame mapping over a folder that holds one
Parquet (or CSV) dataset per source. Nothing is read until a job asks for a
table, and every read carries the declared schema, so Catalyst prunes columns
and pushes filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.sources.schemas import RAW_SCHEMAS, SOURCES


class SchemaMismatch(ValueError):
    """A source's stored columns or types differ from its declared schema."""


def _check_schema(name: str, df: DataFrame) -> DataFrame:
    declared = RAW_SCHEMAS[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(
                f"{field.name}: declared {field.dataType.simpleString()}, "
                f"found {found[field.name].simpleString()}"
            )
    extra = sorted(set(found) - set(declared.fieldNames()))
    if extra:
        problems.append(f"undeclared columns {extra}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def read_source(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source, failing when its schema differs from the declared one.

    Parquet carries its own schema, which is checked against the declaration
    (metadata only, no data is read). CSV is read with the declared schema and a
    header row, never with inference; a malformed record stops the job (see
    ``read_csv_records``). With ``fmt="table"``, ``folder`` is a schema of Spark's catalog.
    """
    if fmt == "table":
        return _check_schema(name, spark.table(f"{folder}.{name}"))
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    if fmt == "csv":
        return (
            spark.read.schema(RAW_SCHEMAS[name])
            .option("header", True)
            .option("enforceSchema", False)  # the header must name the declared columns, in order
            .option("mode", "FAILFAST")
            .csv(path)
        )
    return _check_schema(name, spark.read.parquet(path))


MALFORMED = "malformed_record"


def read_csv_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every record of a CSV extract, with the text of those that don't fit ``schema`` in ``MALFORMED``.

    Fields may be quoted, with quotes inside doubled, and then hold commas and line breaks.
    A file is therefore read by one task; large extracts should come in several files.
    """
    fields = StructType([*schema.fields, StructField(MALFORMED, StringType())])
    return spark.read.schema(fields).options(
        header=True, enforceSchema=False, mode="PERMISSIVE", columnNameOfCorruptRecord=MALFORMED, multiLine=True, lineSep="\n", escape='"',
    ).csv(path)


def malformed_reason(fields: int) -> Column:
    """Why a record of an extract with so many fields was set aside, from its text."""
    unquoted = F.regexp_replace(MALFORMED, '"(?:[^"]|"")*"', "")
    found = F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","))) + 1
    return F.when(found < fields, "too_few_fields").when(found > fields, "too_many_fields").otherwise("bad_value")


class Tables(Mapping):
    """Lazy mapping of source name to DataFrame.

    Build it from a folder (``Tables.from_folder``) or from DataFrames you
    already hold (``Tables(spark, {"shop_orders": df, ...})``).
    """

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 folder: str | None = None, fmt: str = "parquet"):
        self.spark = spark
        self._frames = dict(frames or {})
        self.folder = folder
        self.fmt = fmt

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
        return cls(spark, folder=folder, fmt=fmt)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.folder is None or name not in RAW_SCHEMAS:
                raise KeyError(name)
            self._frames[name] = read_source(self.spark, self.folder, name, self.fmt)
        return self._frames[name]

    def __iter__(self):
        return iter(SOURCES if self.folder is not None else self._frames)

    def __len__(self) -> int:
        return len(list(iter(self)))

    def with_frames(self, frames: Mapping[str, DataFrame]) -> Tables:
        """A copy where the given tables replace the folder's."""
        merged = Tables(self.spark, {**self._frames, **frames}, self.folder, self.fmt)
        return merged

    def only(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in names}
