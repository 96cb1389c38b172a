"""Fixed texts and parameters of the regulator's file formats and reports."""

# Ledger account whose movement is the claims expense (matched exactly).
CLAIMS_ACCOUNT = "Despesas com Eventos / Sinistros"

# Written where enrichment finds no registry value.
UNMATCHED_SENTINEL = "Registro sem match no cadastro"

# Appended to every value of a conflicting registry column in the wide report.
CONFLICT_MARK = " [INCONSISTENTE]"

# Header names that may carry the operator registration number, in priority order.
REGISTRATION_ALIASES = (
    "REGISTRO_OPERADORA",
    "REG_ANS",
    "CD_REGISTRO_ANS",
    "REGISTRO_ANS",
    "CD_REG_ANS",
)

# Exact header names of the other ledger columns.
DATE_COLUMN = "DATA"
ACCOUNT_CODE_COLUMN = "CD_CONTA"
DESCRIPTION_COLUMN = "DESCRICAO"
OPENING_COLUMN = "VL_SALDO_INICIAL"
CLOSING_COLUMN = "VL_SALDO_FINAL"

# Weights of the two modulo-11 check digits of a 14-digit company tax ID (CNPJ).
CNPJ_WEIGHTS_FIRST = (5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)
CNPJ_WEIGHTS_SECOND = (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)

# Archive names carry the period as <quarter>T<year>.
ARCHIVE_NAME_PATTERN = r"^(\d)T(\d{4})\.zip$"
PERIOD_IN_NAME_PATTERN = r"(\d)T(\d{4})"

# How many of the latest quarterly archives one run reads.
LATEST_ARCHIVES = 3

# Width of the wide registry-conflict report (registry rows per tax ID shown).
CONFLICT_REPORT_WIDTH = 3

# Money types: parsed balances and expenses, and their sums.
MONEY = "decimal(18,2)"
MONEY_SUM = "decimal(28,2)"
