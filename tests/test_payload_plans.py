"""Payload bodies are parsed once, however many columns come from them."""

from holdlake.plans import core
from holdlake.plans.jobs import landed_records
from holdlake.sources.payloads import classify_payloads, payload_records


def test_each_body_is_parsed_once(spark, sf0001):
    payloads = core.payloads(spark, sf0001)
    for query in (payload_records, classify_payloads, landed_records):
        plan = query(payloads)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("concat([, body") == 1, plan
