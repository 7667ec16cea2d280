"""Declared schemas, enum domains, defaults and constraints of the ERP tables.

Money is ``decimal(14,2)``, rates ``decimal(6,4)``, dates are ``date`` and the
creation stamps are ``timestamp_ntz``. Everything here is data; the checks in
``operators.quality`` and the readers in ``sources.tables`` are driven by it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import types as T

MONEY = T.DecimalType(14, 2)
RATE = T.DecimalType(6, 4)
TOTAL = T.DecimalType(24, 2)

_L, _S, _D, _TS, _B = T.LongType(), T.StringType(), T.DateType(), T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLES: dict[str, T.StructType] = {
    "plano_contas": _schema(
        ("id_conta", _L), ("codigo", _S), ("descricao", _S), ("tipo", _S), ("categoria", _S)
    ),
    "pessoa": _schema(("id_pessoa", _L), ("nome", _S), ("tipo", _S), ("criado_em", _TS)),
    "imovel": _schema(
        ("id_imovel", _L), ("tipo", _S), ("valor_venda", MONEY), ("valor_aluguel", MONEY),
        ("status", _S), ("criado_em", _TS),
    ),
    "contrato_locacao": _schema(
        ("id_contrato", _L), ("id_cliente", _L), ("id_imovel", _L), ("id_consultor", _L),
        ("data_inicio", _D), ("data_fim", _D), ("valor_aluguel", MONEY),
        ("taxa_administracao", RATE), ("status", _S), ("criado_em", _TS),
    ),
    "renovacao_contrato": _schema(
        ("id_renovacao", _L), ("id_contrato", _L), ("data_renovacao", _D),
        ("nova_data_fim", _D), ("criado_em", _TS),
    ),
    "fechamento_renovacao": _schema(("id_renovacao", _L), ("id_consultor", _L)),
    "venda_imovel": _schema(
        ("id_venda", _L), ("id_imovel", _L), ("id_cliente", _L), ("id_consultor", _L),
        ("data_venda", _D), ("valor_venda", MONEY), ("percentual_comissao", RATE), ("criado_em", _TS),
    ),
    "conta_receber": _schema(
        ("id_titulo", _L), ("id_conta", _L), ("origem", _S), ("id_referencia", _L),
        ("data_emissao", _D), ("data_vencimento", _D), ("data_pagamento", _D), ("valor", MONEY),
        ("status", _S), ("id_pessoa", _L), ("id_imovel", _L),
    ),
    "conta_pagar": _schema(
        ("id_titulo", _L), ("id_conta", _L), ("origem", _S), ("fornecedor", _S),
        ("data_emissao", _D), ("data_vencimento", _D), ("data_pagamento", _D), ("valor", MONEY),
        ("status", _S), ("recorrente", _B),
    ),
    "pedido_locacao": _schema(
        ("id_pedido", _L), ("id_imovel", _L), ("id_cliente", _L), ("id_consultor", _L),
        ("data_inicio", _D), ("taxa_administracao", RATE), ("criado_em", _TS),
    ),
    "pedido_venda": _schema(
        ("id_pedido", _L), ("id_imovel", _L), ("id_cliente", _L), ("id_consultor", _L),
        ("data_venda", _D), ("percentual_comissao", RATE), ("criado_em", _TS),
    ),
    "cancelamento_contrato": _schema(
        ("id_cancelamento", _L), ("id_contrato", _L), ("data_efetiva", _D), ("motivo", _S),
        ("criado_em", _TS),
    ),
    "gasto_marketing": _schema(
        ("id_gasto", _L), ("mes", _D), ("canal", _S), ("valor", MONEY), ("criado_em", _TS)
    ),
}

# The eight tables of the ERP proper, in load order (parents before children).
ERP_TABLES = [
    "plano_contas", "pessoa", "imovel", "contrato_locacao", "renovacao_contrato",
    "venda_imovel", "conta_receber", "conta_pagar",
]

LEDGER = _schema(
    ("data_lancamento", _D), ("data_baixa", _D), ("valor", MONEY), ("tipo", _S), ("categoria", _S),
    ("codigo", _S), ("descricao", _S), ("origem_sistema", _S), ("origem_negocio", _S),
    ("id_pessoa", _L), ("id_imovel", _L),
)

STATEMENT = _schema(("mes", _D), ("receita", TOTAL), ("despesa", TOTAL), ("resultado_liquido", TOTAL))

# Posted titles of both sides in one relation; ``lado`` is AR or AP.
POSTING = _schema(
    ("lado", _S), ("id_titulo", _L), ("id_conta", _L), ("origem", _S), ("id_referencia", _L),
    ("fornecedor", _S), ("data_emissao", _D), ("data_vencimento", _D), ("data_pagamento", _D),
    ("valor", MONEY), ("status", _S), ("recorrente", _B), ("id_pessoa", _L), ("id_imovel", _L),
)


def key_of(table: str) -> str:
    """The primary key column: the first column of the table."""
    return TABLES[table].fieldNames()[0]


# Enum domains of the ERP, as declared by its types.
TIPO_PESSOA = ["cliente", "consultor", "gerente", "socio"]
TIPO_IMOVEL = ["apartamento", "casa", "comercial"]
STATUS_IMOVEL = ["disponivel", "alugado", "vendido"]
STATUS_CONTRATO = ["ativo", "cancelado", "encerrado"]
TIPO_CONTA = ["receita", "despesa"]
CATEGORIA_CONTA = ["operacional", "administrativa", "financeira", "tributaria"]
ORIGEM_TITULO = ["aluguel", "comissao_venda", "despesa_fixa", "despesa_variavel", "imposto"]
STATUS_TITULO = ["aberto", "pago", "cancelado", "vencido"]

# (table, column) -> accepted values.
DOMAINS: dict[tuple[str, str], list[str]] = {
    ("pessoa", "tipo"): TIPO_PESSOA,
    ("imovel", "tipo"): TIPO_IMOVEL,
    ("imovel", "status"): STATUS_IMOVEL,
    ("contrato_locacao", "status"): STATUS_CONTRATO,
    ("plano_contas", "tipo"): TIPO_CONTA,
    ("plano_contas", "categoria"): CATEGORIA_CONTA,
    ("conta_receber", "origem"): ORIGEM_TITULO,
    ("conta_receber", "status"): STATUS_TITULO,
    ("conta_pagar", "origem"): ORIGEM_TITULO,
    ("conta_pagar", "status"): STATUS_TITULO,
}

# Columns of the eight ERP tables that may hold NULL; every other column is required.
NULLABLE: dict[str, list[str]] = {
    "conta_receber": ["id_referencia", "data_pagamento", "id_pessoa", "id_imovel"],
    "conta_pagar": ["data_pagamento"],
}


def required_columns(table: str) -> list[str]:
    return [c for c in TABLES[table].fieldNames() if c not in NULLABLE.get(table, [])]


# Range rules: (table, column, low, high, low is strict). None means unbounded.
RANGES: list[tuple[str, str, Decimal, Decimal | None, bool]] = [
    ("imovel", "valor_venda", Decimal(0), None, True),
    ("imovel", "valor_aluguel", Decimal(0), None, True),
    ("contrato_locacao", "valor_aluguel", Decimal(0), None, True),
    ("contrato_locacao", "taxa_administracao", Decimal(0), Decimal(1), False),
    ("venda_imovel", "valor_venda", Decimal(0), None, True),
    ("venda_imovel", "percentual_comissao", Decimal(0), Decimal(1), False),
    ("conta_receber", "valor", Decimal(0), None, True),
    ("conta_pagar", "valor", Decimal(0), None, True),
]

# Date-order rules: (table, earlier, later, later must be strictly after).
DATE_ORDERS: list[tuple[str, str, str, bool]] = [
    ("contrato_locacao", "data_inicio", "data_fim", True),
    ("renovacao_contrato", "data_renovacao", "nova_data_fim", True),
    ("conta_receber", "data_emissao", "data_vencimento", False),
    ("conta_pagar", "data_emissao", "data_vencimento", False),
]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("contrato_locacao", "id_cliente", "pessoa", "id_pessoa"),
    ("contrato_locacao", "id_consultor", "pessoa", "id_pessoa"),
    ("contrato_locacao", "id_imovel", "imovel", "id_imovel"),
    ("renovacao_contrato", "id_contrato", "contrato_locacao", "id_contrato"),
    ("venda_imovel", "id_imovel", "imovel", "id_imovel"),
    ("venda_imovel", "id_cliente", "pessoa", "id_pessoa"),
    ("venda_imovel", "id_consultor", "pessoa", "id_pessoa"),
    ("conta_receber", "id_conta", "plano_contas", "id_conta"),
    ("conta_receber", "id_pessoa", "pessoa", "id_pessoa"),
    ("conta_receber", "id_imovel", "imovel", "id_imovel"),
    ("conta_pagar", "id_conta", "plano_contas", "id_conta"),
]

# Unique keys: the primary key of each ERP table, plus the account code.
UNIQUE_KEYS: list[tuple[str, str]] = [(t, key_of(t)) for t in ERP_TABLES] + [("plano_contas", "codigo")]

# Column defaults applied when an insert omits the column.
DEFAULTS: dict[str, dict[str, object]] = {
    "imovel": {"status": "disponivel"},
    "contrato_locacao": {"status": "ativo"},
    "conta_receber": {"status": "aberto", "data_pagamento": None},
    "conta_pagar": {"status": "aberto", "recorrente": False, "data_pagamento": None},
}

# The chart of accounts the ERP is seeded with: (codigo, tipo, categoria), ids 1-10 in this order.
CHART_OF_ACCOUNTS = [
    ("3.1.01", "receita", "operacional"),
    ("3.1.02", "receita", "operacional"),
    ("4.1.01", "despesa", "administrativa"),
    ("4.1.02", "despesa", "administrativa"),
    ("4.1.03", "despesa", "administrativa"),
    ("4.2.01", "despesa", "administrativa"),
    ("4.2.02", "despesa", "administrativa"),
    ("4.2.03", "despesa", "administrativa"),
    ("4.3.01", "despesa", "operacional"),
    ("4.9.01", "despesa", "tributaria"),
]

# Account codes with a fixed role in posting.
RENT_FEE_ACCOUNT = "3.1.01"
COMMISSION_ACCOUNT = "3.1.02"
MARKETING_ACCOUNT = "4.3.01"
TAX_ACCOUNT = "4.9.01"
