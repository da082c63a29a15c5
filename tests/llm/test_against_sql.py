import pytest

from tests.support import assert_matches_sql, collect_sql_test_cases


@pytest.mark.parametrize(("query", "sql"), collect_sql_test_cases("shelfwork.llm"))
def test_matches_reference_sql_on_sample_tables(spark, data_dir, query, sql):
    folder = data_dir / "sf0.01"
    assert_matches_sql(query(spark, str(folder)), folder, sql)
