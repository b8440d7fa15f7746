"""Regex patterns that detect PII in text and split each mention into its parts."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names that are not also ordinary words, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Amanda Angela Anna Barbara Camille Carmen Charlotte Claudia Elena
        Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen Laura
        Linda Lisa Lucia Margaret Maria Marie Mary Michelle Monika Nancy Olivia Patricia Priya
        Rebecca Sarah Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Ahmed Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David
        Edward Francisco George Hans Henry Jacques James Javier John Joseph Juan Kevin Klaus Luis
        Matthew Michael Miguel Mohammed Paul Pedro Peter Pierre Rahul Richard Robert Stefan Steven
        Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
}

# Honorifics. A capitalised word that follows one is treated as a name.
_TITLE_PATTERN = (
    r"(?:Mrs?|Ms|Miss|Dr|Prof|Herr|Frau|Mme|Mlle|Monsieur|Madame|Sra?|Señora?)\.? "
)
_GIVEN_NAME_PATTERN = (
    "(?:" + "|".join(name for names in GIVEN_NAMES.values() for name in names) + ")"
)
_SURNAME_PATTERN = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_PREFIX_PATTERN = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?(?:= ?["']?|: ?["'])"""
)
_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"


class PiiFormat(NamedTuple):
    """A PII format as (regex, kind) parts. Parts whose kind is ``None`` are left unchanged."""

    parts: tuple[tuple[str, str | None], ...]

    def pattern(self, group_prefix: str = "(?:") -> str:
        """Return the regex for a full mention, with each part in a group opened by ``group_prefix``."""
        return "".join(f"{group_prefix}{part})" for part, _ in self.parts)


def _make_format(*parts: tuple[str, str | None]) -> PiiFormat:
    return PiiFormat(parts)


_EMAIL_FORMAT = _make_format(
    (r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@[\p{L}\p{N}.-]{1,255}", "email"),
    (r"\.\p{L}{2,24}", None),
)
_NUMERIC_FORMATS = (
    _make_format((r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}", "card")),
    _make_format(
        (rf"(?<!\d\.){_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}(?!\.\d)", "ip")
    ),
    _make_format((r"\d{3}-\d\d-\d{4}", "national_id")),
    _make_format(
        (r"(?:\+\d{1,3}[ .-]?)?", None),
        (r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", "phone"),
    ),
    _make_format((r"\+(?:[17]|\d\d)", None), (r"(?:[ .-]?\d){7,12}", "phone")),
)
_CAPITALISED_FORMATS = (
    _make_format(("A[KS]IA", None), ("[0-9A-Z]{16}", "secret")),
    _make_format(
        ("[A-Z]{2}", None), (r"\d\d(?: ?[0-9A-Z]{4}){3,7}(?: ?\d{1,3})?", "account")
    ),
    _make_format(
        (f"(?:{_TITLE_PATTERN})?", None),
        (_GIVEN_NAME_PATTERN, "given_name"),
        (" ", None),
        (_SURNAME_PATTERN, "surname"),
    ),
    _make_format((f"(?:{_TITLE_PATTERN})?", None), (_GIVEN_NAME_PATTERN, "given_name")),
    _make_format(
        (_TITLE_PATTERN, None),
        (_SURNAME_PATTERN, "surname"),
        (" ", None),
        (_SURNAME_PATTERN, "surname"),
    ),
    _make_format((_TITLE_PATTERN, None), (_SURNAME_PATTERN, "surname")),
)
_SECRET_FORMATS = (
    _make_format(
        (_SECRET_PREFIX_PATTERN, None),
        (r"""(?=[^\s"',;]{0,8}\p{Alnum})[^\s"',;]{6,}+""", "secret"),
    ),
    _make_format(("gh[pousr]_|sk-|xox[bp]-", None), ("[0-9A-Za-z]{20,}+", "secret")),
)
_PII_FORMATS = (
    _EMAIL_FORMAT,
    *_NUMERIC_FORMATS,
    *_CAPITALISED_FORMATS,
    *_SECRET_FORMATS,
)


def _build_alternation(formats: tuple[PiiFormat, ...]) -> str:
    return "(?:" + "|".join(pii_format.pattern() for pii_format in formats) + ")"


# A lookahead on the first character rules out most formats early.
_ANY_FORMAT_PATTERN = (
    rf"{_EMAIL_FORMAT.pattern()}|(?=[\d+(]){_build_alternation(_NUMERIC_FORMATS)}"
    rf"|(?=\p{{Lu}}){_build_alternation(_CAPITALISED_FORMATS)}|{_build_alternation(_SECRET_FORMATS)}"
)


def contains_pii(text: Column) -> Column:
    """Return whether the text contains any PII."""
    return text.rlike(f"{_START}(?:{_ANY_FORMAT_PATTERN}){_END}")


def build_mention_pattern(text: Column) -> Column:
    """Build a per-row regex that matches all PII mentions in the text.

    A surname that follows a title or given name anywhere in the text is matched at every occurrence.
    """
    prefixed_surname_pattern = rf"(?=\p{{Lu}}){_START}(?:{_TITLE_PATTERN}(?:{_SURNAME_PATTERN} )?|{_GIVEN_NAME_PATTERN} )({_SURNAME_PATTERN}){_END}"
    surnames = F.array_distinct(
        F.regexp_extract_all(text, F.lit(prefixed_surname_pattern), 1)
    )
    alternatives = F.concat_ws("|", F.lit(_ANY_FORMAT_PATTERN), surnames)
    return F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}"))


def split_mention(mention: Column) -> Column:
    """Split a mention into structs of raw text (``written``) and ``kind``, null for non-PII parts."""

    def build_part(raw_value: Column, kind: str | None) -> Column:
        return F.struct(
            raw_value.alias("written"), F.lit(kind).cast("string").alias("kind")
        )

    def parse_format(pii_format: PiiFormat) -> Column:
        anchored_pattern = rf"\A{pii_format.pattern('(')}\z"
        group_kinds = enumerate((kind for _, kind in pii_format.parts), 1)
        parts = [
            build_part(F.regexp_extract(mention, anchored_pattern, group), kind)
            for group, kind in group_kinds
        ]
        return F.when(mention.rlike(anchored_pattern), F.array(*parts))

    return F.coalesce(
        *map(parse_format, _PII_FORMATS), F.array(build_part(mention, "surname"))
    )
