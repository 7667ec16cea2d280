"""Pieces of SQL text shared by the statements that restate jobs in plain SQL."""

from __future__ import annotations

from rentledger.functions.dates import Horizon
from rentledger.functions.draws import uniform_sql


def clean(col: str) -> str:
    """The SQL form of ``functions.text.clean_enum``."""
    return f"lower(regexp_replace({col}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g'))"


def months_cte(horizon: Horizon | None = None, name: str = "meses") -> str:
    """A CTE with one row per horizon month (``mes``, its first day)."""
    ms = Horizon.of(horizon).months()
    values = ", ".join(f"(DATE '{m.isoformat()}')" for m in ms)
    return f"{name}(mes) AS (VALUES {values})"


def account(code: str) -> str:
    return f"(SELECT id_conta FROM plano_contas WHERE codigo = '{code}')"


__all__ = ["clean", "months_cte", "account", "uniform_sql"]
