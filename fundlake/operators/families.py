"""Group tables into families to track them across renumbering and title changes.

Two stems are linked if they share a fingerprint: the same title, or the same instruments in any periods.
Each stem is linked only to the minimum stem with that fingerprint, so a fingerprint shared by many
tables produces one edge per table rather than one per pair.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlake.operators.components import find_connected_components
from fundlake.operators.groups import attach_by_salted_join
from fundlake.operators.landed import instruments
from fundlake.storage import Scratch

_DATASET_KEYS = ["site_id", "dataset"]
_TABLE_NUMBER_PATTERN = r"\Acuadro_no_[0-9]+_"


def _period_range_aggs(start_col: str, end_col: str) -> list[Column]:
    return [F.min(start_col).alias("first_period"), F.max(end_col).alias("last_period")]


def _extract_table_fingerprints(tables: DataFrame) -> DataFrame:
    """Return each stem's fingerprints (title and label set hashes), with the first and last period of each."""
    title = F.concat(
        F.lit("wording "), F.regexp_replace("stem", _TABLE_NUMBER_PATTERN, "")
    )
    labels_hash = F.when(F.array_size("labels") > 0, F.sha2(F.to_json("labels"), 256))
    fingerprints = tables.withColumn("labels", instruments()).withColumn(
        "trait", F.explode(F.array(title, labels_hash))
    )
    return (
        fingerprints.filter(F.col("trait").isNotNull())
        .groupBy(*_DATASET_KEYS, "stem", "trait")
        .agg(*_period_range_aggs("period", "period"))
    )


def assign_table_families(tables: DataFrame, staging: Scratch) -> DataFrame:
    """Assign each stem in the wide ``tables`` a ``family``: the minimum stem of its connected component."""
    fingerprints = staging.stage(_extract_table_fingerprints(tables)).withColumnRenamed(
        "stem", "node"
    )
    edges = attach_by_salted_join(
        fingerprints.select(*_DATASET_KEYS, "node", "trait"),
        [*_DATASET_KEYS, "trait"],
        root=F.min("node"),
    )
    roots = find_connected_components(
        edges.filter(F.col("node") != F.col("root")), _DATASET_KEYS, staging
    )
    members = fingerprints.unionByName(roots, allowMissingColumns=True).groupBy(
        *_DATASET_KEYS, "node"
    )
    members = members.agg(
        F.least(F.min("root"), "node").alias("family"),
        *_period_range_aggs("first_period", "last_period")
    )
    return members.withColumnRenamed("node", "stem")


def with_family_sizes(members: DataFrame) -> DataFrame:
    """Add ``family_size``, the number of stems per family, to the output of :func:`assign_table_families`."""
    members_with_size = attach_by_salted_join(
        members, [*_DATASET_KEYS, "family"], family_size=F.count("*")
    )
    return members_with_size.select(
        *_DATASET_KEYS, "stem", "family", "family_size", "first_period", "last_period"
    )
