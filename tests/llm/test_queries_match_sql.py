import pytest

from shoptrail.llm import queries, sql
from tests.support import assert_matches_sql, data_dir


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.minhash_dedup, sql.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.benchmark_contamination, sql.CONTAMINATION_SQL),
        (queries.line_dedup, sql.REPEATED_RUNS_SQL),
    ],
    ids=["near duplicates", "contamination", "repeated runs"],
)
def test_query_matches_sql(spark, query, statement):
    assert_matches_sql(query(spark, data_dir("sf0.01")), data_dir("sf0.01"), statement)
