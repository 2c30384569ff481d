"""Each user's highest role and whether it marks staff."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.params import ReportParams
from branchlens.sources.tables import SourceTables


def staff_flag(role_name: Column | str, staff_roles: tuple[str, ...]) -> Column:
    """``'Yes'`` when the role name is exactly one of ``staff_roles``, else
    ``'No'`` (also for a NULL role)."""
    rn = F.col(role_name) if isinstance(role_name, str) else role_name
    if not staff_roles:
        return F.lit("No")
    return F.when(rn.isin(list(staff_roles)), "Yes").otherwise("No")


def highest_role(src: SourceTables, params: ReportParams) -> DataFrame:
    """One row per granted user: the largest role id after demoting trial,
    suspended and undefined roles to 0, its name (NULL when the role has no
    definition) and the staff flag of that one role.

    The grants are reduced per user before the role names are joined, so
    the join never fans out and the reduction is combined map-side."""
    demoted = list(params.demoted_role_ids)
    grants = (src["mdl_role_assignments"].where(F.col("userid").isNotNull())
              .select(F.col("userid").alias("user_id"),
                      F.when(F.col("roleid").isin(demoted), F.lit(0).cast("bigint"))
                      .otherwise(F.col("roleid")).alias("role_id")))
    top = grants.groupBy("user_id").agg(F.max("role_id").alias("role_id"))
    names = src.dim("mdl_role").select(F.col("id").alias("role_id"),
                                       F.col("shortname").alias("role_name"))
    return (top.join(names, "role_id", "left")
            .select("user_id", "role_id", "role_name",
                    staff_flag("role_name", params.staff_roles).alias("staff")))
