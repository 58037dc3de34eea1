"""Physical plan tests for how many times jobs scan and shuffle their large inputs."""

import pytest
from pyspark.sql.functions import desc

from shoptrail.operators.ranking import top
from shoptrail.plans import catalog
from tests.support import data_dir, collect_rows


@pytest.fixture
def nodes_of(spark, plans_run):
    def collect_plan_nodes(name: str) -> list[str]:
        plans = plans_run(
            lambda: collect_rows(catalog()[name](spark, data_dir("sf0.1")))
        )
        return [node for plan in plans for node in plan]

    return collect_plan_nodes


@pytest.mark.parametrize(
    "name, scans",
    [
        ("training_set", 3),
        ("batch_cart_scoring", 3),
        ("dashboard_refresh_job", 2),
        ("minute_sales_upsert", 1),
    ],
)
def test_fact_table_scan_count(nodes_of, name, scans):
    nodes = nodes_of(name)
    assert (
        sum(node.startswith("FileScan") and "raw_events" in node for node in nodes)
        == scans
    )


def test_cart_purchase_extract_sorts_once_without_joins(nodes_of):
    nodes = nodes_of("cart_purchase_extract")
    assert sum(node.startswith("Exchange rangepartitioning") for node in nodes) == 1
    assert not any("Join" in node for node in nodes)


def test_large_top_n_preserves_scan_parallelism(spark, plans_run):
    df = spark.range(9_000, numPartitions=40).selectExpr("id * 7 % 9000 AS id")
    top_rows = []
    (plan,) = plans_run(lambda: top_rows.extend(top(df, [desc("id")], 100).collect()))
    assert [row.id for row in top_rows] == list(range(8_999, 8_899, -1))
    operators = [
        node.split()[0]
        for node in plan
        if node.startswith(("Coalesce", "Exchange", "Range"))
    ]
    assert operators == ["Coalesce", "Exchange", "Range"]
