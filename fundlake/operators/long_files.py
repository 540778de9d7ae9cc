"""Read long-format CSV files of any layout into a common schema, matching columns by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.functions import csv_text
from fundlake.functions.arrays import drop_first, with_pushdown_barrier
from fundlake.functions.numbers import plain_number
from fundlake.functions.periods import is_period
from fundlake.functions.text import metric_name, trim_whitespace
from fundlake.operators.versions import get_last_per_key

# Source header names accepted for each panel column.
HEADER_ALIASES = {
    "period": ("PERIODO",),
    "fund": ("FONDO",),
    "agent": ("AGENTE", "AFP"),
    "metric": ("METRICA",),
    "instrument": ("TipoInstrumento",),
    "value": ("valor",),
}


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the most recently landed file per site and path, even if it is empty or malformed."""
    return get_last_per_key(files, ["site_id", "path"], ["landed_at", "file_id"])


def _find_header_index(aliases: tuple[str, ...]) -> Column:
    """Return the zero-based index of the first ``header`` field that matches any of ``aliases``, or -1."""
    pattern = rf"(?i)\A(?:{'|'.join(aliases)})\z"
    matches = F.transform("header", lambda name: trim_whitespace(name).rlike(pattern))
    return F.array_position(matches, True).cast("int") - 1


def _get_field(column: str) -> Column:
    return csv_text.get_field("fields", F.col("positions")[column])


def _validate_records(files: DataFrame) -> DataFrame:
    """Return one row per record and one per file with no readable records, with a rejection ``reason`` if invalid."""
    files = files.withColumn("records", csv_text.records(F.col("body")))
    files = files.withColumn("header", csv_text.fields(F.get("records", 0)))
    positions = F.struct(
        *[
            _find_header_index(aliases).alias(column)
            for column, aliases in HEADER_ALIASES.items()
        ]
    )
    files = files.withColumns({"positions": positions, "width": F.array_size("header")})
    has_period = F.col("positions.period") >= 0
    data_records = F.when(has_period, drop_first(F.col("records"), 1))
    rows = files.select("*", F.posexplode_outer(data_records).alias("place", "record"))
    rows = rows.withColumn(
        "fields", with_pushdown_barrier(csv_text.split_record(F.col("record")))
    )
    reason = (
        F.when(F.col("width").isNull(), "no_header")
        .when(~has_period, "no_period_column")
        .when(F.col("record").isNull(), "no_records")
        .when(F.array_size("fields") != F.col("width"), "ragged_record")
        .when(~is_period(_get_field("period")).eqNullSafe(True), "bad_period")
    )
    return rows.withColumns({"record_no": F.col("place") + 1, "reason": reason})


def parse_panel_records(files: DataFrame) -> DataFrame:
    """Return one panel row per valid record; columns missing from the source file are null."""
    return (
        _validate_records(files)
        .filter(F.col("reason").isNull())
        .select(
            "file_id",
            "record_no",
            "site_id",
            *[
                _get_field(column).alias(column)
                for column in ("period", "fund", "agent")
            ],
            metric_name(_get_field("metric")).alias("metric"),
            _get_field("instrument").alias("instrument"),
            plain_number(_get_field("value")).alias("value"),
        )
    )


def get_rejected_records(files: DataFrame) -> DataFrame:
    """Return invalid records and files with no readable records, with the rejection ``reason``."""
    rejected = _validate_records(files).filter(F.col("reason").isNotNull())
    return rejected.select(
        "file_id", "site_id", "path", "record_no", "record", "reason"
    )
