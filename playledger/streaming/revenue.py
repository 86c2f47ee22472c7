"""Streaming revenue aggregation over subscriptions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from playledger.functions.numbers import MONEY_TOTAL
from playledger.functions.periods import Year
from playledger.operators.aggregates import sum_or_zero, union_all
from playledger.plans import billing
from playledger.sources.stored_table import StoredTable
from playledger.streaming.core import StreamJob, merge_each_batch

_PLAN_HOLDER_KEYS = ["plan_id", "user_registration_id"]
_MEASURES = ("subscriptions", "unique_users", "accrual")


def revenue_by_plan(
    subscriptions: DataFrame, terms: DataFrame, out_dir: str, year: Year
) -> StreamJob:
    """Maintain the subscription count, distinct registration count and revenue in ``year`` for each known plan.

    Stateful deduplication emits each (plan, registration) pair once, so all measures are additive across batches.
    """
    schema = f"plan_id bigint, billing_type string, subscriptions bigint, unique_users bigint, accrual {MONEY_TOTAL}"
    totals_table = StoredTable(
        subscriptions.sparkSession, f"{out_dir}/totals", schema, lit(0)
    )
    matched_df = billing.with_terms(subscriptions, terms, "inner")
    one = lit(1).cast("bigint")
    increments_df = union_all(
        [
            matched_df.select(
                "plan_id",
                "billing_type",
                one.alias("subscriptions"),
                billing.accrual(year).alias("accrual"),
            ),
            matched_df.select(*_PLAN_HOLDER_KEYS)
            .dropna()
            .dropDuplicates()
            .select("plan_id", one.alias("unique_users")),
        ]
    )

    def aggregate_by_plan(df: DataFrame) -> DataFrame:
        sum_exprs = (sum_or_zero(name).alias(name) for name in _MEASURES)
        return df.groupBy("plan_id").agg(
            F.max("billing_type").alias("billing_type"), *sum_exprs
        )

    def read_revenue() -> DataFrame:
        return (
            totals_table.read()
            .withColumn("revenue", year.revenue(col("accrual")))
            .drop("accrual")
        )

    return StreamJob(
        merge_each_batch(increments_df, totals_table, ["plan_id"], aggregate_by_plan),
        read_revenue,
    )
