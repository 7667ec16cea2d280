"""The command line and the JDBC connection settings (no database is started)."""

import pytest

from rentledger.__main__ import JOBS, main
from rentledger.sources.jdbc import connection_from_env


def test_jdbc_settings_come_from_the_environment():
    # Made-up connection settings for the test.
    env = {"ERP_JDBC_URL": "jdbc:derby://db.example:1527/erp", "ERP_JDBC_USER": "leitor",
           "ERP_JDBC_PASSWORD": "not-a-real-password"}
    url, props = connection_from_env(env)
    assert url == env["ERP_JDBC_URL"] and props == {"user": "leitor", "password": "not-a-real-password"}
    with pytest.raises(RuntimeError):
        connection_from_env({})


def test_cli_lists_and_runs_a_job(capsys, spark, sf0001, scratch):
    assert main(["--list"]) == 0
    assert "income_statement" in capsys.readouterr().out
    assert main(["income_statement", sf0001, "--out", f"{scratch}/dre", "--master", "local[2]"]) == 0
    assert spark.read.parquet(f"{scratch}/dre").count() > 0
    assert len(JOBS) > 30


def test_cli_fails_on_violations_and_on_a_false_reconciliation(capsys, monkeypatch, spark, sf0001):
    assert main(["data_quality_suite", sf0001, "--show", "1", "--master", "local[2]"]) == 1
    assert "data-quality violations" in capsys.readouterr().err
    assert main(["reconcile_ledger", sf0001, "--master", "local[2]"]) == 0
    monkeypatch.setitem(JOBS, "reconcile_ledger", lambda spark, root: spark.sql("SELECT 1 AS linhas_razao, false AS ok"))
    assert main(["reconcile_ledger", sf0001, "--master", "local[2]"]) == 1
