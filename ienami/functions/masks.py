"""Role-based column masks for PII. Unknown roles are treated as viewers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ienami.config import ADMIN, ANALYST

MASK_PLACEHOLDER = "***"

_DIGITS = "0-9０-９"
_DIGIT_BEFORE_LAST_FOUR = f"[{_DIGITS}](?=(?:[^{_DIGITS}]*+[{_DIGITS}]){{4}})"
_TOWN_PREFIX_PATTERN = rf"(?s)\A(.*?丁目|[^{_DIGITS}]*+(?=[{_DIGITS}]))"

# Anchor matches to the start of a token or the end of the previous match to keep matching linear on long tokens.
_EMAIL_LOCAL_CHARS = "[A-Za-z0-9._+-]"
EMAIL_PATTERN = (
    rf"(?:\G|(?<!{_EMAIL_LOCAL_CHARS})){_EMAIL_LOCAL_CHARS}++@[A-Za-z0-9.-]++"
)
PHONE_PATTERN = "(?<![0-9-])0(?:-*+[0-9]){9,10}+-*+(?![0-9-])"


def mask_name(role: Column, name: Column) -> Column:
    """Mask the name for non-admins, preserving nulls."""
    return F.when(role == ADMIN, name).when(name.isNotNull(), MASK_PLACEHOLDER)


def mask_phone(role: Column, phone: Column) -> Column:
    """Mask all but the last four digits for non-admins, preserving punctuation."""
    return F.when(role == ADMIN, phone).otherwise(
        F.regexp_replace(phone, _DIGIT_BEFORE_LAST_FOUR, "*")
    )


def mask_address(role: Column, address: Column) -> Column:
    """For non-admins, mask everything after the town, or the whole address if the town cannot be parsed."""
    town = F.regexp_extract(address, _TOWN_PREFIX_PATTERN, 1)
    return F.when(role == ADMIN, address).otherwise(
        F.concat(town, F.lit(MASK_PLACEHOLDER))
    )


def restrict_to_roles(role: Column, allowed_roles: list[str], value: Column) -> Column:
    """Return `value` for the allowed roles and null otherwise."""
    return F.when(role.isin(allowed_roles), value)


def select_coordinate_by_role(
    role: Column, exact_coord: Column, analyst_coord: Column, viewer_coord: Column
) -> Column:
    """Select the role's precomputed coordinate. A null generalised value never falls back to a more precise one."""
    return (
        F.when(role == ADMIN, exact_coord)
        .when(role == ANALYST, analyst_coord)
        .otherwise(viewer_coord)
    )


def without_emails(text: Column) -> Column:
    """Redact email addresses in NFKC-normalised text."""
    return F.regexp_replace(text, EMAIL_PATTERN, "[EMAIL]")


def redact_phone_numbers(text: Column) -> Column:
    """Redact domestic phone numbers (10 or 11 digits starting with 0) in NFKC-normalised text."""
    return F.regexp_replace(text, PHONE_PATTERN, "[PHONE]")
