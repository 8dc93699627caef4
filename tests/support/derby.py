"""Helpers for embedded in-memory Derby databases, which run in Spark's JVM without opening a port."""

import os
import uuid

import pyarrow.parquet as pq
from wattshed.sources.schemas import COLUMNS

# All three ignore trailing spaces. The second sorts by locale, and the third is also case- and accent-insensitive.
COLLATIONS = {
    "binary": "",
    "linguistic": ";territory=en_AU;collation=TERRITORY_BASED:TERTIARY",
    "case-blind": ";territory=en_AU;collation=TERRITORY_BASED:PRIMARY",
}
SQL_TYPES = {"string": "varchar(100)", "timestamp_ntz": "timestamp"}


def count_jdbc_rows(df):
    """Execute the DataFrame and return the number of rows read by its JDBC scans."""

    def count_scanned_rows(node):
        if node.nodeName().endswith("QueryStage"):
            return count_scanned_rows(node.plan())
        if "JDBCRelation" in node.nodeName():
            return node.metrics().apply("numOutputRows").value()
        return sum(
            count_scanned_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    plan = df._jdf.queryExecution().executedPlan()
    return count_scanned_rows(
        plan.executedPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def _format_field(value):
    if isinstance(value, str):
        return '"' + value.replace('"', '""') + '"'
    return "" if str(value) in ("None", "nan", "inf", "-inf") else str(value)
