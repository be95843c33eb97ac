"""Declared schemas of the ledger tables and the constants of the domain.

Tables are always read with these schemas, never inferred, so that a file with
a drifting type fails loudly instead of silently changing a balance.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

QTY = DecimalType(18, 3)
BALANCE = DecimalType(28, 3)
DEFICIT = DecimalType(29, 3)


def _fields(spec):
    return StructType([StructField(n, t, True) for n, t in spec])


_AUDIT = [("created_at", TimestampNTZType()), ("updated_at", TimestampNTZType())]

CATEGORIES = _fields([("id", LongType()), ("nome", StringType())] + _AUDIT)

STOCK_ITEMS = _fields(
    [
        ("id", LongType()),
        ("nome", StringType()),
        ("categoria", StringType()),
        ("category_id", LongType()),
        ("quantidade_minima", QTY),
        ("ativo", BooleanType()),
    ]
    + _AUDIT
)

LOCATIONS = _fields(
    [
        ("id", LongType()),
        ("nome", StringType()),
        ("tipo", StringType()),
        ("status_ocupacao", StringType()),
        ("ativo", BooleanType()),
    ]
    + _AUDIT
)

MOVEMENTS = _fields(
    [
        ("id", LongType()),
        ("item_id", LongType()),
        ("origem_id", LongType()),
        ("destino_id", LongType()),
        ("quantidade", QTY),
        ("tipo", StringType()),
        ("observacao", StringType()),
    ]
    + _AUDIT
)

MOVEMENT_REQUESTS = _fields(
    [
        ("request_id", LongType()),
        ("formulario", StringType()),
        ("edit_of", LongType()),
        ("item_id", LongType()),
        ("origem_id", LongType()),
        ("destino_id", LongType()),
        ("quantidade", StringType()),
        ("tipo", StringType()),
        ("observacao", StringType()),
        ("requested_at", TimestampNTZType()),
    ]
)

CATALOG_CHANGES = _fields(
    [
        ("change_id", LongType()),
        ("entity", StringType()),
        ("action", StringType()),
        ("item_id", LongType()),
        ("location_id", LongType()),
        ("category_id", LongType()),
        ("nome", StringType()),
        ("quantidade_minima", QTY),
        ("requested_at", TimestampNTZType()),
    ]
)

LEGACY_ITEMS = _fields(
    [
        ("id", LongType()),
        ("nome", StringType()),
        ("categoria", StringType()),
        ("quantidade_minima", QTY),
        ("ativo", BooleanType()),
    ]
)

LEGACY_MOVEMENTS = _fields(
    [
        ("id", LongType()),
        ("item_id", LongType()),
        ("origem_id", LongType()),
        ("destino_id", LongType()),
        ("quantidade", QTY),
        ("tipo", StringType()),
        ("observacao", StringType()),
        ("data", StringType()),
    ]
)

LEDGER_CORRECTIONS = _fields(
    [
        ("id", LongType()),
        ("corrige_id", LongType()),
        ("item_id", LongType()),
        ("origem_id", LongType()),
        ("destino_id", LongType()),
        ("quantidade", QTY),
        ("tipo", StringType()),
        ("observacao", StringType()),
        ("created_at", TimestampNTZType()),
    ]
)

SCHEMAS = {
    "categories": CATEGORIES,
    "stock_items": STOCK_ITEMS,
    "locations": LOCATIONS,
    "movements": MOVEMENTS,
    "movement_requests": MOVEMENT_REQUESTS,
    "catalog_changes": CATALOG_CHANGES,
    "legacy_items": LEGACY_ITEMS,
    "legacy_movements": LEGACY_MOVEMENTS,
    "ledger_corrections": LEDGER_CORRECTIONS,
}

ERRORS = ArrayType(StringType())

# The central store is location 1 by convention; every other location is an apartment.
STORE_ID = 1

# Movement kinds as stored: purchase, transfer, return, loss, adjustment.
COMPRA = "Compra"
TRANSFERENCIA = "Transferência"
RETORNO = "Retorno"
PERDA = "Perda"
AJUSTE = "Ajuste"
# Kinds that take stock out of a source location and are checked against its balance.
OUTGOING_KINDS = [TRANSFERENCIA, PERDA, AJUSTE, RETORNO]

# Kind of the entries that reverse a corrected movement, in lower case.
ESTORNO = "estorno"

# Location kind and occupancy values.
APARTAMENTO = "APARTAMENTO"
DISPONIVEL = "DISPONIVEL"
OCUPADO = "OCUPADO"
INATIVO = "INATIVO"

# Display labels: a missing reference, an unknown reference, a missing category.
LABEL_NONE = "-"
LABEL_UNKNOWN = "Desconhecido"
LABEL_GENERAL = "Geral"
LABEL_NO_ITEMS = "Nenhum item encontrado"

# Entry forms of movement requests.
FORM_MOVEMENT = "MOVIMENTACAO"
FORM_ITEM_CARD = "CARTAO_ITEM"
FORM_APARTMENT = "APARTAMENTO"
FORM_DASHBOARD = "PAINEL"
