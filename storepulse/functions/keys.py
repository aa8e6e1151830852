"""Store-code parsing and tax-id resolution as column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions.text import strip_unicode_space

# Leading store code: optional ASCII spaces, one optional capital L, digits.
STORE_CODE_PATTERN = r"^[ \t\n\r\f]*L?([0-9]+)"


def parse_store_id(store_ref: Column | str) -> Column:
    """Numeric store code of a free-text reference, NULL when absent.

    ``+`` (URL-encoded space) becomes a space first, so ``L1620+-+NAME``,
    ``L1620 - NAME`` and ``1620`` all give 1620.  Codes that overflow a
    64-bit integer give NULL.
    """
    ref = F.col(store_ref) if isinstance(store_ref, str) else store_ref
    digits = F.regexp_extract(F.translate(ref, "+", " "), STORE_CODE_PATTERN, 1)
    return digits.try_cast("bigint")


def is_placeholder_ref(store_ref: Column | str, placeholders: Iterable[str]) -> Column:
    """True when the trimmed, lowercased reference names a channel."""
    ref = F.col(store_ref) if isinstance(store_ref, str) else store_ref
    return F.lower(strip_unicode_space(ref)).isin(list(placeholders))


def order_line_tax_id() -> Column:
    """Tax id of an order line: personal, company, wallet-app, then staff id."""
    return F.coalesce(
        F.col("customer_cpf"),
        F.col("customer_cnpj"),
        F.col("exclusive_physical.customer_cpf_ame"),
        F.col("exclusive_physical.employee_cpf"),
    )


def profile_tax_id() -> Column:
    """Tax id of a profile: the company id when present, else the personal id."""
    return F.coalesce(F.col("customer_cnpj"), F.col("customer_cpf"))


def padded_tax_id(customer_ref: Column | str, width: int) -> Column:
    """Numeric respondent id as text, zero-padded (and cut) to ``width``."""
    ref = F.col(customer_ref) if isinstance(customer_ref, str) else customer_ref
    return F.lpad(ref.cast("string"), width, "0")
