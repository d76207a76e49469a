"""Five plain Spark SQL reports over the `members` and `claims` tables.

Unlike the marts, they follow standard SQL semantics: null keys form groups, rows without a claim id
are counted, a sum over no values is null, and ties are rounded away from zero. The files can be
pasted into any Spark SQL client.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from wardlens.errors import InvalidSettingError

REPORTS = (
    "monthly_trend",
    "cost_drivers",
    "provider_scorecard",
    "cohort_analysis",
    "followup_impact",
)


def load_report_sql(name: str) -> str:
    """Load the SQL text of the named report."""
    if name not in REPORTS:
        raise InvalidSettingError(
            f"Unknown report {name}; choose from {', '.join(REPORTS)}"
        )
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def run_report(spark: SparkSession, name: str, **tables: DataFrame) -> DataFrame:
    """Run a report on the given DataFrames, resolving any other tables from the session catalog."""
    if not tables:
        return spark.sql(load_report_sql(name))
    ctes = ", ".join(f"{table} AS (SELECT * FROM {{{table}}})" for table in tables)
    return spark.sql(f"WITH {ctes} (\n{load_report_sql(name)}\n)", **tables)
