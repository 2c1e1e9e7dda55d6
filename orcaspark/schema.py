"""Fixed names and types of the ledger and of the raw reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 ledger columns, in their fixed order.
LEDGER_COLUMNS: list[str] = [
    "fiscal_year",
    "institution",
    "entity_id",
    "state",
    "population",
    "stage",
    "account",
    "account_type",
    "account_code",
    "account_name",
    "function_code",
    "function_name",
    "subfunction_code",
    "subfunction_name",
    "account_id",
    "amount",
]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("fiscal_year", T.IntegerType()),
        T.StructField("institution", T.StringType()),
        T.StructField("entity_id", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("population", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("account_type", T.StringType()),
        T.StructField("account_code", T.StringType()),
        T.StructField("account_name", T.StringType()),
        T.StructField("function_code", T.StringType()),
        T.StructField("function_name", T.StringType()),
        T.StructField("subfunction_code", T.StringType()),
        T.StructField("subfunction_name", T.StringType()),
        T.StructField("account_id", T.StringType()),
        T.StructField("amount", T.DecimalType(18, 2)),
    ]
)

# Columns that must never be null in a ledger.
REQUIRED_COLUMNS: list[str] = [
    "fiscal_year",
    "institution",
    "entity_id",
    "state",
    "population",
    "stage",
    "account",
    "account_type",
    "account_name",
    "account_id",
    "amount",
]

# Header line of a raw report (line 4 of each file), in order.
REPORT_HEADER: list[str] = [
    "Instituição",
    "Cod.IBGE",
    "UF",
    "População",
    "Coluna",
    "Conta",
    "Identificador da Conta",
    "Valor",
]

# Our names for the eight raw report fields, in header order.
REPORT_FIELDS: list[str] = [
    "institution",
    "entity_id",
    "state",
    "population",
    "stage",
    "account",
    "account_id",
    "amount",
]

# Account labels that carry whole-report totals.
TOTAL_LABELS: tuple[str, ...] = ("Despesas Exceto Intraorçamentárias", "Despesas Intraorçamentárias")

# Account levels written by the classifier.
TYPE_TOTAL = "total"
TYPE_FUNCTION = "função"
TYPE_SUBFUNCTION = "subfunção"
TYPE_RESIDUAL = "demais_subfunções"
TYPE_UNCLASSIFIED = "não_classificada"

# The four levels a valid ledger holds, no more and no fewer.
VALID_ACCOUNT_TYPES: tuple[str, ...] = (TYPE_FUNCTION, TYPE_SUBFUNCTION, TYPE_RESIDUAL, TYPE_TOTAL)
# Levels that belong to a function (the function row and its children).
FUNCTION_LEVELS: tuple[str, ...] = (TYPE_FUNCTION, TYPE_SUBFUNCTION, TYPE_RESIDUAL)
CHILD_LEVELS: tuple[str, ...] = (TYPE_SUBFUNCTION, TYPE_RESIDUAL)

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)

# Keys of one execution row: a year, an entity as reported, and a function.
EXECUTION_KEYS: list[str] = [
    "fiscal_year",
    "institution",
    "entity_id",
    "state",
    "population",
    "function_code",
    "function_name",
]

EXECUTION_COLUMNS: list[str] = [
    "fiscal_year",
    "institution",
    "entity_name",
    "entity_id",
    "state",
    "population",
    "function_code",
    "function_name",
    "committed",
    "paid",
    "rate",
    "rate_pct",
    "unpaid",
    "paid_per_capita",
    "is_partial_year",
]

# Government functions by their two-digit code, as Brazilian budgets number them.
FUNCTION_NAMES: dict[str, str] = {
    "01": "Legislativa",
    "02": "Judiciária",
    "03": "Essencial à Justiça",
    "04": "Administração",
    "05": "Defesa Nacional",
    "06": "Segurança Pública",
    "07": "Relações Exteriores",
    "08": "Assistência Social",
    "09": "Previdência Social",
    "10": "Saúde",
    "11": "Trabalho",
    "12": "Educação",
    "13": "Cultura",
    "14": "Direitos da Cidadania",
    "15": "Urbanismo",
    "16": "Habitação",
    "17": "Saneamento",
    "18": "Gestão Ambiental",
    "19": "Ciência e Tecnologia",
    "20": "Agricultura",
    "22": "Indústria",
    "23": "Comércio e Serviços",
    "24": "Comunicações",
    "25": "Energia",
    "26": "Transporte",
    "27": "Desporto e Lazer",
    "28": "Encargos Especiais",
}
