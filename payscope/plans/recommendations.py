"""Which service a customer is likely to take up next, from what customers use together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payscope.schemas import SUCCESS_STATUS_ID
from payscope.session import written
from payscope.sources.tables import broadcast_if_small

#: Customers that a service's overall share counts for, beside those who use the known service.
PRIOR = 20


def paid_services(fact: DataFrame, scenario: DataFrame) -> DataFrame:
    """(customer_id, services): the sub-categories each customer has paid for, sorted."""
    payments = scenario.where((F.col("transaction_type") == "Payment") & F.col("sub_category").isNotNull())
    return (
        fact.where((F.col("status_id") == SUCCESS_STATUS_ID) & F.col("customer_id").isNotNull())
        .select("customer_id", "scenario_id")
        .join(payments.select("scenario_id", "sub_category"), "scenario_id")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("sub_category")).alias("services"))
    )


def recommend_services(used: DataFrame, k: int = 3) -> DataFrame:
    """(customer_id, position, sub_category, score): up to ``k`` services a customer lacks, best first.

    ``used`` has customer_id and a sorted list of services. A service's score is
    the probability of using it given one of the customer's services, averaged
    over these. Rarely used services lend from the overall share.
    Customers with the same services get the same advice, so it is worked out
    once for each distinct list. Lists take far more room than their compressed
    files, by whose size Spark would choose to broadcast them, so their joins ask
    for a merge.
    """
    used = written(used, "paid-services")
    lists = written(used.groupBy("services").agg(F.count("*").alias("customers")), "service-lists")
    together = (
        lists.select("services", "customers", F.explode("services").alias("known"))
        .select("known", "customers", F.explode("services").alias("sub_category"))
        .groupBy("known", "sub_category")
        .agg(F.sum("customers").alias("both"))
    )
    together = written(together, "services-together")
    alone = together.where("known = sub_category")
    users = alone.select("known", F.col("both").alias("users"))
    everyone = lists.agg(F.sum("customers").alias("everyone"))
    shares = alone.crossJoin(F.broadcast(everyone)).select("sub_category", (F.col("both") / F.col("everyone")).alias("share"))
    # One row for each pair of services, of which a catalogue has few.
    likely = (
        users.crossJoin(shares)
        .join(together, ["known", "sub_category"], "left")
        .select(
            "known",
            "sub_category",
            ((F.coalesce("both", F.lit(0)) + PRIOR * F.col("share")) / (F.col("users") + PRIOR)).alias("likely"),
        )
    )
    best = Window.partitionBy("services").orderBy(F.desc("score"), "sub_category")
    advice = (
        lists.select("services", F.explode("services").alias("known"))
        .hint("merge")
        .join(broadcast_if_small(written(likely, "likely-services")), "known")
        .where(~F.array_contains("services", F.col("sub_category")))
        .groupBy("services", "sub_category")
        .agg(F.avg("likely").alias("score"))
        .withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= k)
    )
    return used.hint("merge").join(advice, "services").select("customer_id", "position", "sub_category", "score")
