"""Product catalogue: category hierarchy lookups and the reporting category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.config import CATEGORY_RULES, OTHER_CATEGORY


def category_rule(dept_code: Column, main_group: Column) -> Column:
    """First matching (department, main group) rule; anything else is the other category."""
    expr = None
    for dept, group, category in CATEGORY_RULES:
        cond = dept_code == F.lit(dept)
        if group is not None:
            cond = cond & (main_group == F.lit(group))
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr.otherwise(F.lit(OTHER_CATEGORY))


def product_category(products: DataFrame, departments: DataFrame) -> DataFrame:
    """(sku, category, ...) for every product.

    The department code counts only when it equals a department code exactly, so an
    orphan code falls to the other category. Departments is a fixed, small table.
    """
    dept = F.broadcast(departments.select(F.col("code").alias("_dept_code")).distinct())
    joined = products.join(dept, products["department"] == dept["_dept_code"], "left")
    return joined.withColumn("category", category_rule(F.col("_dept_code"), F.col("main_group"))).drop(
        "_dept_code"
    )


def with_level_names(df: DataFrame, departments: DataFrame, main_groups: DataFrame,
                     sub_groups: DataFrame | None = None) -> DataFrame:
    """Adds department, main group (and sub group) names matched on exact codes, else NULL.

    The level tables are fixed in size, so they are broadcast.
    """
    out = df.join(
        F.broadcast(departments.select(F.col("code").alias("department"), F.col("name").alias("department_name"))),
        "department", "left",
    ).join(
        F.broadcast(main_groups.select(F.col("code").alias("main_group"), F.col("name").alias("main_group_name"))),
        "main_group", "left",
    )
    if sub_groups is not None:
        out = out.join(
            F.broadcast(sub_groups.select(F.col("code").alias("sub_group"), F.col("name").alias("sub_group_name"))),
            "sub_group", "left",
        )
    return out
