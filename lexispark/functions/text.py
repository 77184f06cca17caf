"""Column expressions for text: tokens, cleaning, parsing and recoding.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexispark.functions.patterns import BREAKS, LETTERS, PUNCT, WORD


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_array(text: Column | str, pattern: str = WORD, to_lower: bool = True) -> Column:
    """The words of a text, in order, as an array; NULL text gives NULL."""
    c = _col(text)
    if to_lower:
        c = F.lower(c)
    return F.regexp_extract_all(c, F.lit(pattern), 0)


def word_count(text: Column | str, pattern: str = WORD) -> Column:
    """Number of words in a text; NULL text counts 0."""
    return F.coalesce(F.size(word_array(text, pattern)), F.lit(0)).cast("long")


def keep_letters(term: Column | str, pattern: str = LETTERS) -> Column:
    """The first run of lower-case letters and apostrophes of a term; NULL when there is none.

    Strips emphasis marks such as ``_any_`` down to ``any`` before counting.
    """
    return F.regexp_substr(_col(term), F.lit(pattern))


def remove_marks(term: Column | str, marks: str = "_") -> Column:
    """The term with every occurrence of ``marks`` (a regex) deleted, such as emphasis underscores."""
    return F.regexp_replace(_col(term), F.lit(marks), F.lit(""))


def literal_body(text: Column | str) -> Column:
    """What stands inside a bytes literal such as ``b'Goed!'``: all but the first two characters and the last."""
    c = _col(text)
    return c.substr(F.lit(3), F.greatest(F.length(c) - 3, F.lit(0)))


def clean_review(text: Column | str, breaks: str = BREAKS, punct: str = PUNCT) -> Column:
    """Clean a scraped review stored as a bytes literal such as ``b'Goed,snel\\nLekker!'``.

    In order: drop the first two characters and the last one (the ``b'...'``
    wrapper), lower-case, turn every escaped line break and every ``.``, ``,``
    and ``;`` into one space, and delete every run of punctuation or symbols.
    Spaces are kept as they are; NULL stays NULL.
    """
    lowered = F.lower(literal_body(text))
    spaced = F.regexp_replace(lowered, F.lit(breaks), F.lit(" "))
    return F.regexp_replace(spaced, F.lit(punct), F.lit(""))


def review_validity(
    cleaned: Column | str,
    placeholders: Sequence[str] = ("recensie is momenteel in behandeling",),
    allowed_two: Sequence[str] = ("ok",),
    allowed_three: Sequence[str] = ("top", "wow", "oke"),
) -> Column:
    """1 for a usable review text, 0 for a placeholder or a too-short text.

    A text is invalid when it contains a placeholder phrase, has fewer than two
    characters, has exactly two characters without an allowed two-letter word,
    or has exactly three without an allowed three-letter word.  NULL is valid,
    as no rule fires on it.
    """
    c = _col(cleaned)
    n = F.length(c)

    def any_of(words: Sequence[str]) -> Column:
        cond = F.lit(False)
        for w in words:
            cond = cond | F.contains(c, F.lit(w))
        return cond

    return (
        F.when(any_of(placeholders), 0)
        .when(n < 2, 0)
        .when((n == 2) & ~any_of(allowed_two), 0)
        .when((n == 3) & ~any_of(allowed_three), 0)
        .otherwise(1)
    )


# Dutch month abbreviations, January to December, as used in day-first review dates.
DUTCH_MONTHS = ("jan", "feb", "mrt", "apr", "mei", "jun", "jul", "aug", "sep", "okt", "nov", "dec")


def parse_day_first_date(text: Column | str, months: Sequence[str] = DUTCH_MONTHS) -> Column:
    """Parse ``d-m-yyyy``, ``dd/mm/yyyy`` or ``d mon yyyy`` (mon an abbreviation).

    Both separators must be the same.  Anything else, an impossible date, a two-digit year, empty text or NULL
    gives NULL.  Only four-digit years are read.  One pattern captures day,
    numeric month or month name, and year, and the month name is looked up
    by its position in ``months``, so the expression stays small enough for
    whole-stage code generation.
    """
    c = _col(text)
    pattern = r"^(\d{1,2})(?:([-/])(\d{1,2})\2| ([a-z]{3}) )(\d{4})$"
    day = F.regexp_extract(c, pattern, 1)
    month_num = F.regexp_extract(c, pattern, 3)
    month_name = F.regexp_extract(c, pattern, 4)
    year = F.regexp_extract(c, pattern, 5)
    by_name = F.nullif(F.array_position(F.array(*[F.lit(m) for m in months]), month_name), F.lit(0))
    month = F.when(month_num != "", month_num.cast("int")).when(month_name != "", by_name.cast("int"))
    return F.when(year != "", _checked_date(year.cast("int"), month, day.cast("int")))


def _checked_date(year: Column, month: Column, day: Column) -> Column:
    """The date with these parts, or NULL when they name no real day."""
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    parsed = F.try_to_date(iso, "yyyy-MM-dd")
    return F.when(
        (F.year(parsed) == year) & (F.month(parsed) == month) & (F.dayofmonth(parsed) == day), parsed
    )


def decimal_comma(text: Column | str) -> Column:
    """Read a decimal-comma number such as ``7,5``; anything unparsable is NULL."""
    return F.regexp_replace(_col(text), F.lit(","), F.lit(".")).try_cast("double")


def recode(text: Column | str, codes: Mapping[str, int], default: int = 0) -> Column:
    """Map exact labels to integer codes; unknown labels and NULL get ``default``."""
    c = _col(text)
    expr = F.lit(default)
    for label, code in reversed(list(codes.items())):
        expr = F.when(c == F.lit(label), F.lit(code)).otherwise(expr)
    return expr.cast("int")


def iso_date(text: Column | str) -> Column:
    """Read a strict ISO ``yyyy-mm-dd`` date that exists; anything else is NULL."""
    c = _col(text)
    parsed = F.try_to_date(c, "yyyy-MM-dd")
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$") & (F.date_format(parsed, "yyyy-MM-dd") == c), parsed)


def level_index(value: Column | str, levels: Sequence[str]) -> Column:
    """The 1-based position of a value among listed levels; NULL for an unlisted value or NULL."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in levels]), _col(value)), F.lit(0))
