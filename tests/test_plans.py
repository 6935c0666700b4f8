"""Physical plans: columns are pruned at the scan, and built-in rules stay in generated code."""

from __future__ import annotations

import re

from ordergate.plans import customer_queries, event_queries, order_queries


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_count_by_province_reads_only_the_columns_its_rules_need(spark, small_tables):
    plan = executed_plan(order_queries.count_by_province(spark, small_tables))
    (schema,) = read_schemas(plan)
    columns = {c.split(":")[0] for c in schema.split(",")}
    assert columns == {"province", "amount", "order_date"}


def test_replays_read_only_envelope_fields_they_group_on(spark, small_tables):
    plan = executed_plan(event_queries.replayed_events(spark, small_tables))
    (schema,) = read_schemas(plan)
    columns = {c.split(":")[0] for c in schema.split(",")}
    assert columns == {"key", "value", "partition", "offset"}


def test_report_path_has_no_python_evaluation(spark, small_tables):
    plan = executed_plan(customer_queries.province_report(spark, small_tables))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "WindowGroupLimit" in plan


def test_custom_python_rule_runs_arrow_batched(spark, small_tables):
    plan = executed_plan(order_queries.custom_rule_validation(spark, small_tables))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
