"""Catalogues: JSON lists of the table names expected in every period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.functions.json_text import list_strings
from fundlake.functions.text import trim_unicode_whitespace
from fundlake.operators.landed import table_files
from fundlake.operators.links import PUBLICATION_KEYS
from fundlake.operators.versions import get_first_per_key


def get_expected_stems(catalogues: DataFrame) -> DataFrame:
    """Return the stems listed in valid catalogues, with their count (``mentions``) per site and dataset."""
    entries = catalogues.select(
        "site_id", "dataset", F.explode(list_strings(F.col("body"))).alias("stem")
    )
    non_empty_entries = entries.withColumn(
        "stem", trim_unicode_whitespace(F.col("stem"))
    ).filter(F.col("stem") != "")
    return non_empty_entries.groupBy("site_id", "dataset", "stem").agg(
        F.count("*").alias("mentions")
    )


def find_invalid_catalogues(catalogues: DataFrame) -> DataFrame:
    """Return the catalogues whose body is not a JSON list."""
    return catalogues.filter(list_strings(F.col("body")).isNull()).withColumn(
        "reason", F.lit("not_a_list")
    )


def catalogue_problems(catalogues: DataFrame, audited: DataFrame) -> DataFrame:
    """Return invalid catalogues, plus the sites and datasets in ``audited`` that have no catalogue."""
    join_keys = ["site_id", "dataset"]
    missing = (
        audited.select(*join_keys)
        .distinct()
        .join(catalogues.select(*join_keys).distinct(), join_keys, "left_anti")
    )
    missing = missing.withColumn("reason", F.lit("absent"))
    return (
        find_invalid_catalogues(catalogues)
        .drop("body")
        .unionByName(missing, allowMissingColumns=True)
    )


def build_period_catalogues(files: DataFrame) -> DataFrame:
    """Collect the sorted names of the non-empty tables in each period's folder."""
    files_by_period = (
        table_files(files).filter(F.col("bytes") > 0).groupBy(*PUBLICATION_KEYS)
    )
    return files_by_period.agg(
        F.sort_array(F.collect_set("stem")).alias("stems")
    ).withColumn("n_stems", F.array_size("stems"))


def get_earliest_catalogues(files: DataFrame) -> DataFrame:
    """Return the earliest catalogue from :func:`build_period_catalogues` for each site and dataset."""
    return get_first_per_key(
        build_period_catalogues(files), ["site_id", "dataset"], ["period"]
    )
