"""Customer version history (SCD Type 2) and a customer dimension (SCD Type 1) that retains deleted customers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from lakeloom.customers.inputs import CUSTOMER_KEY, get_snapshot
from lakeloom.operators.changes import build_version_history
from lakeloom.operators.dimensions import (
    DimensionMerge,
    merge_dimensions,
    build_unknown_member,
)
from lakeloom.sources.schema import BIGINT, DATE, STRING, build_schema
from lakeloom.sources.tables import Lakehouse, ProgressMarker, TableSpec

CUSTOMER_HISTORY = TableSpec("silver.customer_history")
CURRENT_CUSTOMERS = TableSpec("silver.customer_current")
DIM_CUSTOMER = TableSpec(
    "gold.dim_customer",
    build_schema(
        customer_id=BIGINT,
        customer_sk=BIGINT,
        first_name=STRING,
        last_name=STRING,
        email=STRING,
        city=STRING,
        added_on=DATE,
    ),
)


def write_history(lake: Lakehouse, snapshot: DataFrame, changes: DataFrame) -> None:
    """Write the full customer version history and a separate table of current versions."""
    history = lake.save(
        CUSTOMER_HISTORY, build_version_history(snapshot, changes, CUSTOMER_KEY)
    )
    lake.table(CURRENT_CUSTOMERS).replace(
        history.filter("closed_by IS NULL").drop("valid_to", "closed_by")
    )


def merge_customer_dimension(lake: Lakehouse, snapshots: DataFrame) -> None:
    """Merge unprocessed snapshots into the dimension, oldest first. Surrogate keys are stable across reruns."""
    dimension = lake.table(DIM_CUSTOMER)
    unknown_member = build_unknown_member(
        lake.spark, DIM_CUSTOMER.schema, ["customer_id", "customer_sk"], added_on=None
    )
    source_df = snapshots.select(
        "snapshot_date", "customer_id", "first_name", "last_name", "email", "city"
    )
    for (snapshot_date,) in sorted(
        source_df.select("snapshot_date").distinct().collect()
    ):
        marker = ProgressMarker("export", snapshot_date.toordinal())
        if not dimension.reached(marker):
            members = get_snapshot(source_df, lit(snapshot_date)).withColumn(
                "added_on", lit(snapshot_date)
            )
            merge = DimensionMerge(
                dimension,
                members,
                "customer_id",
                "customer_sk",
                unknown_member,
                set_once=["added_on"],
            )
            merge_dimensions([merge], marker)
    if not dimension.exists():
        dimension.replace(unknown_member)
