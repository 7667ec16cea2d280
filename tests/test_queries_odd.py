"""Each job against its plain-SQL statement on the small tables with nulls, repeated rows and repeated keys."""

import pytest
from rentledger.plans import relational as RL
from support import assert_same, duck, duck_rows, rows_of

ORDERED = {"sort_ascending", "active_leases"}


@pytest.fixture(scope="module")
def odd_duck(odd):
    return duck(odd)


def test_source_scan_keeps_every_row_and_declared_types(spark, odd, odd_duck):
    df = RL.source_scan(spark, odd)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "bigint", "bigint", "string", "bigint", "date", "date", "date", "decimal(14,2)", "string", "bigint",
        "bigint"]
    assert df.count() == odd_duck.execute("SELECT COUNT(*) FROM conta_receber").fetchone()[0]


def test_unknown_source_is_an_error(spark, odd):
    with pytest.raises(KeyError):
        RL.source_scan(spark, odd, "conta_corrente")


def test_lookup_fails_when_a_code_is_held_twice(spark, scratch):
    # Made-up chart of accounts with one code held by two accounts.
    from rentledger.schemas import TABLES
    rows = [(1, "3.1.01", "a", "receita", "operacional"), (2, "3.1.01", "b", "receita", "operacional")]
    spark.createDataFrame(rows, TABLES["plano_contas"]).write.parquet(f"{scratch}/plano_contas.parquet")
    with pytest.raises(Exception, match="held by several accounts"):
        RL.lookup_scalar(spark, scratch).collect()


def test_issue_month_spine(spark, odd, odd_duck):
    assert_same(rows_of(RL.issue_month_spine(spark, odd)), duck_rows(odd_duck, RL.ISSUE_MONTH_SPINE_SQL))


def test_stored_chart_matches_the_seed(spark, odd):
    rows = RL.chart_of_accounts_check(spark, odd).collect()
    assert len(rows) == 10 and all(r.confere for r in rows)
    assert_same(rows_of(RL.chart_of_accounts_check(spark, odd)),
                duck_rows(duck(odd), RL.chart_of_accounts_check_sql()))
