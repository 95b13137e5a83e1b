"""Reading and validating the clinical input tables.

The cohort jobs read seven tables of an OMOP-style health-record warehouse.
Only the columns listed in ``REQUIRED_COLUMNS`` are read by the case and
near-case definitions; other columns are passed through for reports.
Validation looks at schemas only and never scans data.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns the cohort definitions read, with the type each must convert to.
REQUIRED_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "person": (("person_id", "bigint"), ("birth_datetime", "timestamp")),
    "condition_occurrence": (
        ("person_id", "bigint"),
        ("visit_occurrence_id", "bigint"),
        ("provider_id", "bigint"),
        ("condition_concept_id", "bigint"),
        ("condition_type_concept_id", "bigint"),
        ("condition_start_date", "date"),
    ),
    "visit_occurrence": (
        ("visit_occurrence_id", "bigint"),
        ("person_id", "bigint"),
        ("care_site_id", "bigint"),
        ("provider_id", "bigint"),
    ),
    "care_site": (("care_site_id", "bigint"), ("specialty_concept_id", "bigint")),
    "provider": (("provider_id", "bigint"), ("specialty_concept_id", "bigint")),
    "procedure_occurrence": (
        ("person_id", "bigint"),
        ("procedure_concept_id", "bigint"),
        ("procedure_date", "date"),
        ("procedure_source_value", "string"),
    ),
    "death": (("person_id", "bigint"),),
}

CLINICAL_TABLES = tuple(REQUIRED_COLUMNS)

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_TIMESTAMPS = (T.TimestampType, T.TimestampNTZType)
_STRINGS = (T.StringType, T.VarcharType, T.CharType)


class InputSchemaError(ValueError):
    """Raised when an input lacks a required column or has an unusable type."""


def table_path(location: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet under directory ``location``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one Parquet table named ``name`` from ``location``."""
    return spark.read.parquet(table_path(location, name))


def read_tables(spark: SparkSession, location: str, names=CLINICAL_TABLES) -> dict[str, DataFrame]:
    return {name: read_table(spark, location, name) for name in names}


def converts_without_loss(data_type: T.DataType, expected: str) -> bool:
    """Whether a column of ``data_type`` can be read as ``expected`` exactly."""
    if expected == "bigint":
        if isinstance(data_type, _INTEGRAL):
            return True
        return isinstance(data_type, T.DecimalType) and data_type.scale == 0 and data_type.precision <= 18
    if expected == "date":
        return isinstance(data_type, T.DateType)
    if expected == "timestamp":
        return isinstance(data_type, _TIMESTAMPS)
    if expected == "string":
        return isinstance(data_type, _STRINGS)
    raise ValueError(f"unknown expected type {expected!r}")


def schema_findings(
    tables: dict[str, DataFrame], names=CLINICAL_TABLES
) -> list[tuple[str, str, str, bool, bool]]:
    """One (table, column, expected type, present, type ok) tuple per required column.

    Column names match case-insensitively; a missing table reports every one of
    its columns as absent.
    """
    findings = []
    for table in names:
        columns = REQUIRED_COLUMNS[table]
        df = tables.get(table)
        by_name = {} if df is None else {f.name.lower(): f for f in df.schema.fields}
        for column, expected in columns:
            field = by_name.get(column.lower())
            present = field is not None
            type_ok = present and converts_without_loss(field.dataType, expected)
            findings.append((table, column, expected, present, type_ok))
    return findings


def validate_inputs(tables: dict[str, DataFrame], names=CLINICAL_TABLES) -> None:
    """Raise ``InputSchemaError`` naming every required column of ``names`` that fails."""
    bad = [f for f in schema_findings(tables, names) if not f[4]]
    if not bad:
        return
    parts = []
    for table, column, expected, present, _ in bad:
        problem = "missing" if not present else "has a type that does not convert to"
        parts.append(f"{table}.{column} {problem} {expected}")
    hint = ""
    if any(t == "care_site" and c == "specialty_concept_id" for t, c, *_ in bad):
        hint = (
            " care_site.specialty_concept_id is needed to find nephrology clinics;"
            " treating it as NULL would silently shrink both cohorts."
        )
    raise InputSchemaError("input tables fail the cohort schema: " + "; ".join(parts) + "." + hint)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Cast the required columns of ``table`` to their expected types, keeping other columns."""
    casts = {}
    by_name = {f.name.lower(): f for f in df.schema.fields}
    for column, expected in REQUIRED_COLUMNS[table]:
        field = by_name[column.lower()]
        target = {"bigint": T.LongType(), "date": T.DateType(), "string": T.StringType()}.get(expected)
        if target is not None and field.dataType != target:
            casts[field.name] = df[field.name].cast(target)
    return df.withColumns(casts) if casts else df


class CohortInputs:
    """The seven clinical tables the cohort definitions read.

    Tables are opened on first use, validated and conformed to the required
    types, so a query touching three tables never lists or reads the others.
    """

    def __init__(self, loader: Callable[[str], DataFrame], validate: bool = True):
        self._loader = loader
        self._validate = validate
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame], validate: bool = True) -> "CohortInputs":
        return cls(tables.__getitem__, validate)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self._loader(name)
            if self._validate and name in REQUIRED_COLUMNS:
                validate_inputs({name: df}, names=(name,))
            self._cache[name] = conform(df, name) if name in REQUIRED_COLUMNS else df
        return self._cache[name]

    def validate_all(self) -> None:
        """Validate every required table at once, naming every failing column."""
        validate_inputs({name: self._loader(name) for name in CLINICAL_TABLES})

    def replace(self, **changes: DataFrame) -> "CohortInputs":
        def loader(name: str) -> DataFrame:
            return changes[name] if name in changes else self.table(name)

        return CohortInputs(loader, self._validate)

    person = property(lambda self: self.table("person"))
    condition_occurrence = property(lambda self: self.table("condition_occurrence"))
    visit_occurrence = property(lambda self: self.table("visit_occurrence"))
    care_site = property(lambda self: self.table("care_site"))
    provider = property(lambda self: self.table("provider"))
    procedure_occurrence = property(lambda self: self.table("procedure_occurrence"))
    death = property(lambda self: self.table("death"))


def load_inputs(spark: SparkSession, location: str, validate: bool = True) -> CohortInputs:
    """The clinical tables stored under ``location``, read and validated on first use."""
    return CohortInputs(lambda name: read_table(spark, location, name), validate=validate)
