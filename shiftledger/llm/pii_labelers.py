"""PII kinds, their candidate patterns, and the labeling functions that vote on each candidate.

A labeling function returns 1 for PII, -1 for not PII and 0 to abstain. All patterns are Java regular expressions,
written with possessive quantifiers and lookbehinds to keep matching linear in the length of the text.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    length,
    lit,
    regexp_replace,
    reverse,
    split,
    transform,
    when,
)

from shiftledger.llm.arrays import let

# Number of characters before a candidate that are available to context-based labeling functions.
CONTEXT_CHARACTERS = 40

# Gazetteers: common top-level domains, card issuer prefixes, calling codes, API key prefixes, IBAN country codes,
# and given names.
_TOP_LEVEL_DOMAINS = "com org net edu gov info io de fr es it nl uk in jp br"
_CARD_ISSUER_PREFIXES = "2[2-7] 3[0468] 3[57] 4 5[1-5] 6011 62 65"
_CALLING_CODES = "1 7 20 27 3[0-469] 4[013-9] 5[1-8] 6[0-6] 8[1246] 9[0-58]"
_API_KEY_PREFIXES = "AKIA AIza eyJ gh[opsu]_ glpat- hf_ sk[-_] xox[abp]-"
_IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE"
_GIVEN_NAMES = (
    "Ahmed Alice Amit Andrea Anna Antonio Barbara Carlos Carmen Charles Claire Daniel David Elena Elizabeth Emily "
    "Emma Fatima Francisco Hans Isabel Jacques James Jane Javier Jean Jennifer John José Juan Julia Klaus Laura "
    "Linda Lucas Luis Manuel Maria María Marie Mark Mary Michael Michel Mohammed Monika Olivia Patricia Paul Peter "
    "Pierre Priya Rahul Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
)
# Context words indicating that the following number or code is usually not PII.
_NEGATIVE_CUES = "build checksum commit hash invoice isbn md5 order release revision section serial sha1 sha256 version"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_card_number(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            product = digit.cast("int") * (1 + index % 2)
            return when(product > 9, product - 9).otherwise(product)

        checksum = aggregate(
            transform(split(reversed_digits, ""), weight_digit),
            lit(0),
            lambda acc, term: acc + term,
        )
        return when(
            length(reversed_digits).between(14, 19), checksum % 10 == 0
        ).otherwise(False)

    return let(reverse(_extract_digits(value)), passes_luhn)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    Candidates are the leftmost non-overlapping matches of `pattern` with at least `shortest` characters. `clue` is a
    prefilter: only texts that contain it are searched. A candidate that passes the `valid` check is PII regardless
    of the votes. `layout` is a regex for the usual format, and `listed` is a regex for gazetteer matches; if
    `telling` is set, a gazetteer miss is a negative vote. `cues` are context words that often precede this kind.
    """

    name: str
    pattern: str
    clue: str | None
    cues: str
    layout: str | None = None
    listed: str | None = None
    telling: bool = False
    valid: Callable[[Column], Column] | None = None
    shortest: int = 1

    def is_valid(self, value: Column) -> Column:
        return self.valid(value) if self.valid else lit(False)

    def votes(
        self, value: Column, valid: Column, before: Column, after: Column
    ) -> list[Column]:
        """Return the labeling function votes for one candidate, in the order of `LABELERS`."""

        def vote(condition: Column, if_true: int, if_false: int = 0) -> Column:
            return when(condition, if_true).otherwise(if_false)

        def is_preceded_by(words: str) -> Column:
            return before.rlike(
                rf"(?i)(?<![a-z]){_regex_alternation(words)}(?![a-z])\W*+(?:\w++\W*+)?\z"
            )

        abstain = lit(0)
        is_partial_token = before.rlike(r"[\p{L}\p{N}]\z|\d[.,]\z") | after.rlike(
            r"^[\p{L}\p{N}]|^[.,]\d"
        )
        is_well_formed = (
            value.rlike(rf"^(?:{self.layout})\z") if self.layout else lit(False)
        )
        return [
            vote(valid, 1, -1) if self.valid else abstain,
            vote(is_well_formed, 1, -1) if self.layout else abstain,
            vote(value.rlike(r"^(\w)(?:\1|\W)*+\z|^(\p{L}++)(?: \2)++\z"), -1),
            (
                vote(value.rlike(self.listed), 1, -int(self.telling))
                if self.listed
                else abstain
            ),
            vote(is_preceded_by(self.cues), 1),
            vote(is_preceded_by(_NEGATIVE_CUES), -1),
            when(is_partial_token | is_preceded_by(_NEGATIVE_CUES), -1).otherwise(
                vote(is_well_formed, 1)
            ),
        ]


LABELERS = (
    "validation",
    "layout",
    "filler",
    "gazetteer",
    "cue",
    "counter_cue",
    "stands_alone",
)
DIGIT = "digit"

PII_KINDS = (
    PiiKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        clue="@",
        cues="contact e-?mail from mailto write",
        layout=r"[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,24}",
        listed=rf"\.{_regex_alternation(_TOP_LEVEL_DOMAINS)}\z",
        valid=lambda value: lit(True),
    ),
    PiiKind(
        "ip",
        r"\d(?<!\d\d)\d*+\.\d++\.\d++\.\d++",
        clue=DIGIT,
        cues="address client host ip server",
        layout=rf"{_OCTET}(?:\.{_OCTET}){{3}}",
        valid=lambda value: value.rlike(rf"^(?:(?:0*+{_OCTET}|0++)(?:\.|\z)){{4}}\z"),
    ),
    PiiKind(
        "card",
        r"\d(?:[ -]?\d)++",
        clue=DIGIT,
        cues="amex card carte karte mastercard tarjeta visa",
        layout=r"\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5}",
        listed=f"^{_regex_alternation(_CARD_ISSUER_PREFIXES)}(?=.{{13,18}}\\z)",
        valid=_is_valid_card_number,
        shortest=14,
    ),
    PiiKind(
        "phone",
        r"\+\d[ ().0-9-]+\d",
        clue="+",
        cues="call fax mobile phone tel telefon teléfono téléphone",
        layout=r"\+[1-9]\d{0,2}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){5,11}",
        listed=rf"^\+{_regex_alternation(_CALLING_CODES)}[ (-]",
        valid=lambda value: length(_extract_digits(value)).between(10, 15),
        shortest=9,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(\d])(?<![\w+.)-]|[\d)] )(?:\(\d{2,4}\) ?|\d{3,4}[.-])\d{3,4}[ .-]\d{4}(?![ .-]?\d)",
        clue=DIGIT,
        cues="call fax mobile phone tel telefon teléfono téléphone",
        layout=r"\(\d{2,4}\) ?\d{3,4}[ -]\d{4}|\d{3}([.-])\d{3}\1\d{4}",
    ),
    PiiKind(
        "national_id",
        r"\d(?<![\d-]\d)\d\d-\d\d-\d{4}(?!-?\d)",
        clue=DIGIT,
        cues="id security ssn",
        layout=r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}",
    ),
    PiiKind(
        "bank_account",
        r"[A-Z](?<!\w\w)[A-Z]\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        clue=DIGIT,
        cues="account compte cuenta iban konto",
        layout=r"(?=.*\d{4} ?\d{4}).{15,42}",
        listed=f"^{_regex_alternation(_IBAN_COUNTRIES)}",
        telling=True,
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{20})(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]++",
        clue=DIGIT,
        cues="apikey bearer key passwd password secret token",
        layout=r"[0-9a-f]{32,64}|[A-Z0-9]{20}|(?=.*?[A-Za-z0-9]{16})(?=.*?[a-z])(?=.*?[A-Z]).{20,512}",
        listed=f"^{_regex_alternation(_API_KEY_PREFIXES)}",
    ),
    PiiKind(
        "person",
        r"[A-ZÀ-Þ](?<!\p{L}.)(?!(?:r|rs|s|rof|ear) )\p{Ll}++(?: [A-ZÀ-Þ]\p{Ll}++){1,2}+",
        clue=None,
        cues="dear dr frau herr madame monsieur mr mrs ms name prof señor señora",
        listed=f"(?:^| ){_regex_alternation(_GIVEN_NAMES)} ",
        telling=True,
    ),
)


def extra_features(value: Column, before: Column, after: Column) -> list[Column]:
    """Return the classifier features used in addition to the votes, in the order of `EXTRA_FEATURES`."""
    conditions = (
        before.rlike(r"[:=]\W*+\z"),
        before.rlike(r"""["'<(]\z""") & after.rlike(r"""^["'>)]"""),
        before.rlike(r"(?:^|[.!?]\s|\n)\z"),
        value.rlike(r"\d[ -]\d"),
    )
    return [condition.cast("int") for condition in conditions]


EXTRA_FEATURES = ("assigned", "enclosed", "opens_sentence", "grouped_digits")
