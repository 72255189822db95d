"""Column expressions shared by the operators; all built-in, so they stay in generated code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing runs of Unicode white space (the White_Space property, which covers
# space, tab, CR, LF, form feed, no-break space and the wide spaces).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# Any run of Unicode white space, for collapsing inner runs to one space.
_ANY_SPACE = r"(?U)\s+"
# A finite decimal number: optional sign, digits, optional fraction and exponent.
_DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A decimal integer: optional sign and digits.
_DECIMAL_INTEGER = r"^[+-]?[0-9]+$"
# ISO calendar date text YYYY-MM-DD.
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strip_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode white space, keeping everything else."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def collapse_spaces(col: Column) -> Column:
    """Strip the ends and turn inner white-space runs into one space."""
    return F.regexp_replace(strip_unicode(col), _ANY_SPACE, " ")


def header_value(headers: Column, name: str) -> Column:
    """Value of the first header whose name equals ``name`` ignoring case, else NULL."""
    wanted = name.lower()
    matches = F.filter(headers, lambda h: F.lower(h["name"]) == F.lit(wanted))
    return F.try_element_at(matches, F.lit(1))["value"]


def finite_decimal(text: Column) -> Column:
    """Trimmed text read as a finite double when it is a plain decimal number, else NULL."""
    trimmed = strip_unicode(text)
    value = F.when(trimmed.rlike(_DECIMAL_NUMBER), trimmed.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def decimal_integer(text: Column) -> Column:
    """Trimmed text read as a BIGINT when it is a plain decimal integer, else NULL."""
    trimmed = strip_unicode(text)
    return F.when(trimmed.rlike(_DECIMAL_INTEGER), trimmed.try_cast("bigint"))


def strict_iso_date(text: Column) -> Column:
    """DATE for text ``YYYY-MM-DD`` that names a real calendar date (year 1 on), else NULL."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(text.rlike(_ISO_DATE) & (F.substring(text, 1, 4) != "0000"), parsed)


# --- reading VARIANT documents -------------------------------------------------------


def json_kind(doc: Column, path: str) -> Column:
    """Schema name of the value at ``path``: 'STRING', 'VOID' for JSON null, NULL when absent."""
    return F.schema_of_variant(F.try_variant_get(doc, path, "variant"))


def json_string(doc: Column, path: str) -> Column:
    """The JSON string at ``path``, else NULL (numbers are never turned into text)."""
    return F.when(json_kind(doc, path) == "STRING", F.try_variant_get(doc, path, "string"))


def is_json_object(doc: Column) -> Column:
    """True when the VARIANT is a JSON object."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def string_or_null(kind: Column) -> Column:
    """True when a field is absent, JSON null or a JSON string."""
    return kind.isNull() | kind.isin("VOID", "STRING")
