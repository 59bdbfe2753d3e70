"""Recommended services: shape of the result, and how often a hidden service is found again."""

import os

from pyspark.sql import functions as F

from payscope.plans.recommendations import paid_services, recommend_services
from payscope.sources.tables import PaymentTables
from tests.conftest import data_root
from tests.helpers import facts, scenario, ts


def test_services_and_positions_of_small_histories(spark):
    now = ts(2020, 1, 1)
    rows = [(i, c, s, 1, 5, now) for i, (c, s) in enumerate([(1, 1), (1, 2), (2, 1), (2, 2), (2, 3), (3, 1), (4, 3), (4, 3)])]
    # Failed, refunded, topped up, without a label, without a customer: none of these counts.
    rows += [(90, 5, 1, 2, 5, now), (91, 3, 8, 1, 5, now), (92, 3, 6, 1, 5, now), (93, 3, 9, 1, 5, now), (94, None, 4, 1, 5, now)]
    rows += [(100 + s, 6, s, 1, 5, now) for s in (1, 2, 3, 4, 5, 7)]
    used = paid_services(facts(spark, rows), scenario(spark))
    found = {}
    for r in recommend_services(used, k=2).orderBy("position").collect():
        found.setdefault(r["customer_id"], []).append((r["position"], r["sub_category"], r["score"]))
    assert found.keys() == {1, 2, 3, 4}
    assert all([p for p, *_ in own] == [1, 2] and own[0][2] >= own[1][2] for own in found.values())
    assert found[3][0][1] == "Internet" and found[1][0][1] == "Water"
    assert recommend_services(used.where("false")).count() == 0


def test_hidden_services_are_found_more_often_than_by_chance(spark):
    tables = PaymentTables(spark, os.path.join(data_root(), "sf0.01"))
    used = paid_services(tables.stacked(), tables.scenario).where("size(services) > 1")
    at = F.pmod(F.xxhash64("customer_id"), F.size("services")).cast("int")
    hidden = used.withColumn("hidden", F.get("services", at))
    rest = hidden.withColumn("services", F.array_remove("services", F.col("hidden")))
    everything = used.select(F.explode("services")).distinct().count()
    advice = recommend_services(rest.select("customer_id", "services"), k=3)
    hits = advice.join(hidden, "customer_id").where("sub_category = hidden").count()
    by_chance = rest.agg(F.sum(3 / (everything - F.size("services")))).first()[0]
    assert hits > 1.2 * by_chance, (hits, by_chance)


def test_lists_of_services_are_not_broadcast(spark):
    used = spark.createDataFrame([(1, ["a", "b"]), (2, ["b", "c"])], "customer_id bigint, services array<string>")
    advice = recommend_services(used)
    # Only the table of pairs of services is sent to every task.
    assert advice._jdf.queryExecution().executedPlan().toString().count("BroadcastExchange") == 1
    assert {(r["customer_id"], r["sub_category"]) for r in advice.collect()} == {(1, "c"), (2, "a")}
