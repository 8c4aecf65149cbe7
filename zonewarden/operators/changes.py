"""What differs between a device's current policy and the one planned for it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Fields that make two rules differ; member order, regrouping and renamed objects don't.
COMPARED = ("action", "dst", "dst_zones", "enabled", "ports", "src", "src_zones")


def policy_changes(current: DataFrame, planned: DataFrame) -> DataFrame:
    """One row per rule of either policy: added, removed, changed or same.

    Both have ``device, position, policy_name`` and the fields of
    :data:`COMPARED`, lists in canonical form.  Rules pair by device, name and
    ``nth``, their rank by position among the rules of that name.  ``moved``
    tells whether a rule's place among the paired ones differs.  Windows hold
    one device's rules, which its capacity bounds.
    """
    by_name = Window.partitionBy("device", "policy_name").orderBy("position")

    def side(rules: DataFrame, name: str) -> DataFrame:
        return rules.select(
            "device", F.col("policy_name").alias("name"), F.row_number().over(by_name).cast("long").alias("nth"),
            F.col("position").alias(f"{name}_position"), F.struct(*COMPARED).alias(name))

    both = side(current, "old").join(side(planned, "new"), ["device", "name", "nth"], "full_outer")
    paired = F.col("old_position").isNotNull() & F.col("new_position").isNotNull()
    place = lambda position: F.row_number().over(Window.partitionBy("device", "paired").orderBy(position))
    both = both.withColumn("paired", paired).withColumn("moved", F.col("paired") & (place("old_position") != place("new_position")))
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in COMPARED]))
    fields = F.when(F.col("paired"), differing).otherwise(F.array().cast("array<string>"))
    change = (F.when(F.col("old_position").isNull(), "added").when(F.col("new_position").isNull(), "removed")
              .when(F.size("fields") > 0, "changed").otherwise("same"))
    return both.withColumn("fields", fields).select(
        "device", "name", "nth", change.alias("change"), "fields", "old_position", "new_position", "moved")
