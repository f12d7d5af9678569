"""Reliability metrics for weather API calls."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbside.operators.payloads import PARSED_PAYLOADS_SQL, parse_payloads
from curbside.sources.snapshots import load


def summarize_failed_calls(parsed: DataFrame) -> DataFrame:
    """Count failed calls per business date and problem, flagging dates on which all calls failed.

    ``parsed`` is the output of ``parse_payloads``. Calls are deduplicated by ``fetch_id``.
    """
    date_window = Window.partitionBy("business_date")
    has_problem = F.col("problem").isNotNull()
    return (
        parsed.groupBy("business_date", "problem")
        .agg(F.count_distinct("fetch_id").alias("calls"))
        .withColumns(
            {
                "call_share": F.col("calls") / F.sum("calls").over(date_window),
                "date_lost": F.bool_and(has_problem).over(date_window),
            }
        )
        .filter(has_problem)
    )


def weather_call_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weather payload failures by date and reason, flagging dates with no valid payload."""
    return summarize_failed_calls(
        parse_payloads(load(spark, data_dir, "weather_payloads"))
    )


FAILED_CALLS_SQL = f"""
WITH parsed AS ({PARSED_PAYLOADS_SQL}),
dates AS (SELECT business_date, count(*) AS made, count(problem) AS failed FROM parsed GROUP BY 1)
SELECT business_date, problem, count(*) AS calls, count(*) / made AS call_share,
       failed = made AS date_lost
FROM parsed JOIN dates USING (business_date)
WHERE problem IS NOT NULL GROUP BY business_date, problem, made, failed
"""
