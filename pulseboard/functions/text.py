"""Text rules: Unicode-aware stripping, name and e-mail checks, team names, hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulseboard.constants import (
    COMPANY_SEPARATOR,
    DEMO_TEAM,
    FALLBACK_COMPANY,
    UNICODE_WHITESPACE,
    WORKLOAD_SCORES,
)

# Java regular expressions. (?U) makes \s the Unicode White_Space set; adding
# U+001C..U+001F gives exactly the characters Python treats as whitespace.
# A valid name: 1 to 60 of ASCII letters, digits, äöüÄÖÜß, whitespace, '-' and '·'.
NAME_PATTERN = r"(?U)\A[a-zA-Z0-9äöüÄÖÜß\s\x1c-\x1f\-·]{1,60}\z"
# A valid e-mail: three non-empty runs without '@' or whitespace, joined by '@' and '.'.
EMAIL_PATTERN = r"(?U)\A[^@\s\x1c-\x1f]+@[^@\s\x1c-\x1f]+\.[^@\s\x1c-\x1f]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (all 29 characters Python strips)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def is_valid_name(c: Column | str) -> Column:
    """True when the stripped value is a valid pseudonym, team or company name; NULL is False."""
    return F.coalesce(strip_ws(c).rlike(NAME_PATTERN), F.lit(False))


def is_valid_email(c: Column | str) -> Column:
    """True when the stripped value is shaped like local@domain.tld; NULL is False."""
    return F.coalesce(strip_ws(c).rlike(EMAIL_PATTERN), F.lit(False))


def is_valid_workload(c: Column | str) -> Column:
    """True for exactly one of the stored workload codes (case and spaces count)."""
    return F.coalesce(_col(c).isin(list(WORKLOAD_SCORES)), F.lit(False))


def is_demo_team(c: Column | str, demo_team: str = DEMO_TEAM) -> Column:
    """Exact, NULL-safe match with the demo team."""
    return _col(c).eqNullSafe(F.lit(demo_team))


def is_reserved_team(c: Column | str, demo_team: str = DEMO_TEAM) -> Column:
    """True when the name equals the demo team after stripping and lower-casing; NULL is False."""
    return F.coalesce(F.lower(strip_ws(c)) == F.lit(demo_team.lower()), F.lit(False))


def company_prefix(team: Column | str, separator: str = COMPANY_SEPARATOR) -> Column:
    """Stripped text before the first separator, or NULL when the name has none."""
    t = _col(team)
    return F.when(F.instr(t, separator) > 0, strip_ws(F.substring_index(t, separator, 1)))


def company_of(
    team: Column | str,
    fallback: str | None = FALLBACK_COMPANY,
    separator: str = COMPANY_SEPARATOR,
) -> Column:
    """Company parsed from a team name, or ``fallback`` (which may be None) without a separator."""
    prefix = company_prefix(team, separator)
    return prefix if fallback is None else F.coalesce(prefix, F.lit(fallback))


def pseudonymize(pseudonym: Column | str, team: Column | str) -> Column:
    """Anonymous token: lower-case hex SHA-256 of strip(pseudonym) + '|' + strip(team).

    The hash is unsalted and includes the team name, so anyone holding the roster
    can recompute it; the stored responses are pseudonymous, not anonymous.
    """
    return F.sha2(F.concat(strip_ws(pseudonym), F.lit("|"), strip_ws(team)), 256)


def random_token() -> Column:
    """A new access token per row, from the JVM's cryptographically strong generator."""
    return F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
