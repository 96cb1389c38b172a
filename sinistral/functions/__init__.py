"""Column expressions: pure, JVM-side building blocks used by the operators."""

from sinistral.functions.cnpj import cnpj_defect, cnpj_digits, cnpj_invalid_reason, cnpj_is_valid
from sinistral.functions.money import parse_balance, round_money
from sinistral.functions.period import archive_period, date_quarter, is_archive_name
from sinistral.functions.text import loose_description, registration_key

__all__ = [
    "archive_period",
    "cnpj_defect",
    "cnpj_digits",
    "cnpj_invalid_reason",
    "cnpj_is_valid",
    "date_quarter",
    "is_archive_name",
    "loose_description",
    "parse_balance",
    "registration_key",
    "round_money",
]
