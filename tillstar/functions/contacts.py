"""Validation and normalization of email addresses and phone numbers."""

from __future__ import annotations

from tillstar.functions.literals import literal

# Placeholders that the cleaning step substitutes for missing contact details.
UNKNOWN_EMAIL = "unknown@example.com"
UNKNOWN_PHONE = "000-000-0000"

# Possessive quantifiers prevent backtracking, so matching stays linear in the input length.
_EMAIL_PATTERN = r"\A[^@\s]++@[^@\s.]++(?:\.[^@\s.]++)++\z"
_PHONE_PATTERN = r"\A(?:[ +\-().]*+[0-9]){7,15}+[ +\-().]*+(?:x[0-9]++)?\z"


def _contact_status(contact: str, placeholder: str, pattern: str) -> str:
    return (
        f"CASE WHEN coalesce({contact}, '') IN ('', {literal(placeholder)}) THEN 'missing' "
        f"WHEN {contact} RLIKE {literal(pattern)} THEN 'valid' ELSE 'invalid' END"
    )


def email_status(email: str) -> str:
    """Classify an email as 'valid' (local part, one '@', dotted domain), 'missing' or 'invalid'."""
    return _contact_status(email, UNKNOWN_EMAIL, _EMAIL_PATTERN)


def phone_status(phone: str) -> str:
    """Classify a phone number as 'valid', 'missing' or 'invalid'.

    A valid number has 7 to 15 digits, ignoring punctuation and any extension.
    """
    return _contact_status(phone, UNKNOWN_PHONE, _PHONE_PATTERN)


def normalize_email(email: str) -> str:
    """Trim and lowercase an email for matching; null if it has no '@' or is the placeholder."""
    return f"IF(contains({email}, '@'), nullif(lower(trim({email})), '{UNKNOWN_EMAIL}'), NULL)"


def normalize_phone(phone: str) -> str:
    """Extract a phone number's digits; null if there are fewer than seven or all are zero."""
    digits = f"regexp_replace({phone}, '[^0-9]+', '')"
    return f"IF(length({digits}) >= 7 AND {phone} RLIKE '[1-9]', {digits}, NULL)"
