"""The diagnosis code list: reading it with its declared schema and validating it."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phenospark.sources.store import ResultStore

CODESET_SCHEMA = (
    "snomed_concept bigint, omop_concept_id bigint, concept_name string, nephrotic_syndrome int, nephritis int"
)


class CodesetError(ValueError):
    """Raised when the code list breaks one of its rules."""


def _typed_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The records of whole CSV files, each with its header."""
    names = [column.split()[0] for column in CODESET_SCHEMA.split(", ")]
    numbers = [name for name in names if name != "concept_name"]
    for batch in batches:
        for text in batch["value"]:
            header, *records = csv.reader(io.StringIO(text.removeprefix("\ufeff"), newline=""), strict=True)
            if header != names:
                raise CodesetError(f"the code list has columns {header} instead of {names}")
            if odd := [r for r in records if len(r) != len(names)]:
                raise CodesetError(f"a code list record has {len(odd[0])} fields instead of {len(names)}: {odd[0]}")
            table = pd.DataFrame(records, columns=names)
            for name in numbers:
                whole = table[name].str.fullmatch("-?[0-9]+").astype(bool)
                if not whole.all():
                    raise CodesetError(f"{name} is no whole number: {table[name][~whole].iloc[0]!r}")
            yield table.astype(dict.fromkeys(numbers, "int64"))


def read_codeset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the code list from its CSV file, strictly.

    The file is UTF-8 with a header of the five column names in order, and quotes
    around names that need them; lines end in LF or CR LF.  Names come back exactly,
    with their commas, quotes, blanks and line breaks, and an empty name is empty,
    not NULL.  The read fails on other column names, a missing or extra field, and
    anything but a whole number in a number column.

    Spark's own reader turns CR LF inside names into LF, so each file, a few
    hundred records at most, is parsed as a whole.
    """
    return spark.read.text(path, wholetext=True).mapInPandas(_typed_records, CODESET_SCHEMA)


def load_codeset(spark: SparkSession, path: str, store: ResultStore) -> DataFrame:
    """Store the code list of a CSV file; a malformed file fails and publishes nothing."""
    store.begin()
    table = store.save("condition_codeset", read_codeset_csv(spark, path))
    store.publish()
    return table


def codeset_violations(codeset: DataFrame) -> dict[str, int]:
    """Counts of broken rules: NULL or repeated codes, NULL names, flags outside 0/1 or both 1."""
    by_snomed = codeset.where(F.col("snomed_concept").isNotNull()).groupBy("snomed_concept").count()
    by_omop = codeset.where(F.col("omop_concept_id").isNotNull()).groupBy("omop_concept_id").count()
    flags_ok = (
        F.col("nephrotic_syndrome").isin(0, 1)
        & F.col("nephritis").isin(0, 1)
        & ~((F.col("nephrotic_syndrome") == 1) & (F.col("nephritis") == 1))
    )
    row = codeset.select(
        F.count_if(F.col("snomed_concept").isNull()).alias("null_snomed_concept"),
        F.count_if(F.col("omop_concept_id").isNull()).alias("null_omop_concept_id"),
        F.count_if(F.col("concept_name").isNull()).alias("null_concept_name"),
        F.count_if(~F.coalesce(flags_ok, F.lit(False))).alias("bad_flags"),
        by_snomed.select(F.count_if(F.col("count") > 1)).scalar().alias("repeated_snomed_concept"),
        by_omop.select(F.count_if(F.col("count") > 1)).scalar().alias("repeated_omop_concept_id"),
    ).first()
    return {k: int(v) for k, v in row.asDict().items()}


def validate_codeset(codeset: DataFrame) -> None:
    """Raise ``CodesetError`` naming every broken rule."""
    bad = {k: v for k, v in codeset_violations(codeset).items() if v}
    if bad:
        raise CodesetError("invalid diagnosis code list: " + ", ".join(f"{k}={v}" for k, v in sorted(bad.items())))
