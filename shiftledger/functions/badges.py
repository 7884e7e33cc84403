"""Column expressions for normalizing and classifying badges, logins and direction keys."""

import string
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, substring, translate, trim, when

from shiftledger.rules import DEFAULT_RULES, Rules


def ascii_lower(text: Column) -> Column:
    """Lowercase the letters A to Z, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_key(text: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Normalize a mapping key or activity type for comparison."""
    return lower(text) if rules.ignore_case else text


def is_hr_eligible(badge: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether HR accepts a badge's punches. Prefix checks, unlike a regex, support predicate pushdown."""
    return reduce(
        or_, (badge.startswith(prefix) for prefix in rules.hr_prefixes), lit(False)
    )


def to_hr_id(badge: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Truncate a badge to its HR id, removing suffixes such as the `T` of a temporary card."""
    return substring(badge, 1, rules.hr_id_width)


def badge_owner(badge: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Return a badge's employee id. Company codes, which start with a digit, are truncated; logins are unchanged."""
    return when(
        substring(badge, 1, 1).between("0", "9"), to_hr_id(badge, rules)
    ).otherwise(badge)


def normalize_direction(key: Column) -> Column:
    """Normalize a direction key to `in` or `out`, ignoring case and padding. Return null for any other value."""
    trimmed = trim(key)
    return when(trimmed.isin(_case_variants("in")), "in").when(
        trimmed.isin(_case_variants("out")), "out"
    )


def _case_variants(word: str) -> list[str]:
    """Return all case variants of a short word. An `isin` lookup on them is cheaper than lowercasing every key."""
    return ["".join(letters) for letters in product(*zip(word, word.upper()))]
