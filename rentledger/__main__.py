"""Command line: ``python -m rentledger JOB ROOT [--out FOLDER] [--show N]``.

Runs one job over the tables under ROOT. With ``--out`` the result is written there as
Parquet (replacing an earlier result); otherwise up to ``--show`` rows are printed.
``python -m rentledger --list`` names the jobs. The exit code is 1 when the quality suite
finds violations or the ledger does not reconcile.
"""

from __future__ import annotations

import argparse
import sys

from rentledger.operators.quality import DataQualityError, raise_on_violations
from rentledger.plans import analytics, books, lease_book, quality, relational, reports, scalar, titles
from rentledger.session import build_session
from rentledger.streaming import income_statement, receivable_checks

JOBS = {
    "ledger": reports.ledger,
    "income_statement": reports.monthly_income_statement,
    "income_statement_from_orders": reports.income_statement_from_orders,
    "statement_by_account": reports.statement_by_account,
    "cash_statement": reports.cash_statement_by_month,
    "reconcile_ledger": reports.reconcile_ledger,
    "publish_analytics": reports.publish_analytics,
    "publish_schemas": reports.publish_schemas,
    "refresh_dashboards": reports.refresh_dashboards,
    "consolidate_titles": titles.consolidate_titles,
    "spend_by_supplier": titles.spend_by_supplier,
    "title_balances": titles.title_balances,
    "audit_billing": titles.audit_billing,
    "agent_renewals": titles.agent_renewals,
    "vacancy_periods": titles.vacancy_periods,
    "access_layouts": titles.access_layouts,
    "bill_rent_fees": books.bill_rent_fees,
    "commission_installments": books.commission_installments,
    "recurring_expenses": books.recurring_expenses,
    "variable_expenses": books.variable_expenses,
    "accrue_revenue_tax": books.accrue_revenue_tax,
    "close_books": books.close_books,
    "open_leases": lease_book.open_leases,
    "select_renewals": lease_book.select_renewals,
    "apply_renewals": lease_book.apply_renewals,
    "cancel_leases": lease_book.cancel_leases,
    "record_sales": lease_book.record_sales,
    "property_status": lease_book.property_status,
    "delete_cascade": lease_book.delete_cascade,
    "maintain_lease_book": lease_book.maintain_lease_book,
    "annual_close": lease_book.annual_close,
    "monthly_lease_replay": lease_book.monthly_lease_replay,
    "check_not_null": quality.check_not_null,
    "check_unique": quality.check_unique,
    "check_accepted_values": quality.check_accepted_values,
    "check_range": quality.check_range,
    "check_date_order": quality.check_date_order,
    "check_foreign_keys": quality.check_foreign_keys,
    "data_quality_suite": quality.data_quality_suite,
    "load_erp_tables": quality.load_erp_tables,
    "overdue_receivables": analytics.overdue_receivables,
    "active_leases_by_month": analytics.active_leases_by_month,
    "revenue_by_property_month": analytics.revenue_by_property_month,
    "commission_by_agent_month": analytics.commission_by_agent_month,
    "approx_active_tenants_by_month": analytics.approx_active_tenants_by_month,
    "rent_quantiles_by_type": analytics.rent_quantiles_by_type,
    "receivables_aging": analytics.receivables_aging,
    "agent_performance": analytics.agent_performance,
    "lease_expiry_outlook": analytics.lease_expiry_outlook,
    "month_spine": relational.issue_month_spine,
    "chart_of_accounts_check": relational.chart_of_accounts_check,
    "date_functions": scalar.date_functions,
    "stream_income_statement": income_statement.stream_income_statement,
    "stream_receivable_checks": receivable_checks.stream_receivable_checks,
}

#: Jobs whose result can fail the run, after it has been written or shown.
VERDICTS = {"data_quality_suite": raise_on_violations, "reconcile_ledger": reports.assert_reconciled}


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m rentledger", description=__doc__.splitlines()[0])
    p.add_argument("job", nargs="?", help="job name (see --list)")
    p.add_argument("root", nargs="?", help="folder holding the tables as <name>.parquet")
    p.add_argument("--out", help="write the result here as Parquet")
    p.add_argument("--show", type=int, default=50, help="rows to print when --out is not given")
    p.add_argument("--master", default=None, help="Spark master (default: as set by spark-submit)")
    p.add_argument("--list", action="store_true", help="list the jobs and exit")
    a = p.parse_args(argv)
    if a.list or not a.job:
        print("\n".join(sorted(JOBS)))
        return 0
    if a.job not in JOBS or not a.root:
        p.error(f"unknown job {a.job!r} or missing root")
    spark = build_session(a.master)
    df = JOBS[a.job](spark, a.root)
    if a.out:
        df.write.mode("overwrite").parquet(a.out)
    else:
        df.show(a.show, truncate=False)
    try:
        if a.job in VERDICTS:
            VERDICTS[a.job](df)
    except (DataQualityError, reports.ReconciliationError) as e:
        print(e, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
