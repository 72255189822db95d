"""Reading response bodies the way the loader that landed them reads them.

Spark's own JSON readers differ from the loader in exactly the places that decide
outcomes and digests: the loader accepts ``NaN``/``Infinity``, keeps the last value of a
repeated key, rejects text after the value, and digests the document re-serialised with
sorted keys, ``", "``/``": "`` separators and ASCII escapes. Those rules cannot be stated
with built-in expressions, so this module holds one small per-value helper and an
Arrow-batched pandas UDF around it. Everything downstream (contracts, field reads,
item explosion) works on the ``doc`` text it emits, parsed by Spark into a VARIANT.
"""

from __future__ import annotations

import hashlib
import json
import math
import re
import sys
from decimal import Decimal

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Fields of the struct returned by ``inspect_json``.
INSPECT_SCHEMA = T.StructType(
    [
        T.StructField("parsed", T.BooleanType()),
        T.StructField("json_type", T.StringType()),
        T.StructField("top_keys", T.IntegerType()),
        T.StructField("digest", T.StringType()),
        T.StructField("doc", T.StringType()),
    ]
)

# Ship this module's helpers inside the task closure, so executors need only the
# standard library and pandas, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LARGEST = 1.7976931348623157e308
_INT_LIMIT = 10**38
# Found in a text whose digits are all turned into zeros; several times faster than a pattern.
_LONG_NUMBER = b"0" * 39
_DIGITS_AS_ZERO = bytes.maketrans(b"123456789", b"0" * 9)
# Containers nested deeper than this are emptied in ``doc``: no field is read there, and
# Spark's parser refuses a document of over 1,000 levels.
_DEEPEST = 200
_STRING_OR_NUMBER = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"|-?\d[\d.e+-]*')


def _navigable(value, depth: int = 0):
    """Copy of a parsed value that Spark's strict parser accepts.

    Non-finite floats keep the number type as the largest finite double of their sign,
    and integers beyond the 38-digit decimal range become floats. Whole floats stay
    floats (``5.0`` is read by Spark as a decimal, so it is not taken for a JSON integer,
    while its JSON text still compares equal to ``5``). Containers below ``_DEEPEST`` levels
    are emptied.
    """
    if isinstance(value, bool) or value is None or isinstance(value, str):
        return value
    if isinstance(value, int):
        if abs(value) < _INT_LIMIT:
            return value
        try:
            return float(value)
        except OverflowError:
            return _LARGEST if value > 0 else -_LARGEST
    if isinstance(value, float):
        if math.isnan(value):
            return _LARGEST
        if math.isinf(value):
            return _LARGEST if value > 0 else -_LARGEST
        return value
    if depth >= _DEEPEST:
        return type(value)()
    if isinstance(value, dict):
        return {key: _navigable(item, depth + 1) for key, item in value.items()}
    return [_navigable(item, depth + 1) for item in value]


def _json_type(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, list):
        return "array"
    if isinstance(value, str):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if value is None:
        return "null"
    return "number"


def canonical_text(value) -> str:
    """The loader's canonical serialisation: sorted keys, default separators, ASCII escapes."""
    return json.dumps(value, sort_keys=True)


def inspect_text(text: str | None) -> tuple:
    """(parsed, json_type, top_keys, digest, doc) for one body, as the loader would read it."""
    if text is None:
        return (False, None, None, None, None)
    try:
        value = json.loads(text)
        canonical = canonical_text(value)
    except (ValueError, RecursionError):
        return (False, None, None, None, None)
    digest = hashlib.sha256(canonical.encode("utf-8")).hexdigest()
    # Spark reads the canonical text too, unless it may hold a number or a depth that Spark refuses.
    doc = canonical
    long_number = _LONG_NUMBER in doc.encode("ascii").translate(_DIGITS_AS_ZERO)
    if long_number or "NaN" in doc or "Infinity" in doc or doc.count("[") + doc.count("{") > _DEEPEST:
        doc = json.dumps(_navigable(value), separators=(",", ":"), allow_nan=False)
    top_keys = len(value) if isinstance(value, dict) else None
    return (True, _json_type(value), top_keys, digest, doc)


@pandas_udf(INSPECT_SCHEMA)
def _inspect_batch(bodies: pd.Series) -> pd.DataFrame:
    rows = [inspect_text(body) for body in bodies]
    frame = pd.DataFrame(rows, columns=["parsed", "json_type", "top_keys", "digest", "doc"])
    frame["parsed"] = frame["parsed"].astype(bool)
    frame["top_keys"] = frame["top_keys"].astype("Int32")
    return frame


# Marked non-deterministic so that Catalyst never duplicates the call (for example by
# pushing a filter on its result below the projection that computes it): each body is
# decoded exactly once per plan.
_INSPECT = _inspect_batch.asNondeterministic()


def inspect_json(body: Column) -> Column:
    """Struct ``(parsed, json_type, top_keys, digest, doc)`` for a body column.

    ``parsed`` is false for NULL and for text the loader rejects; ``digest`` is the
    lowercase SHA-256 of the canonical text; ``doc`` is the parsed value as strict JSON for
    ``parse_json`` (repeated keys resolved, non-finite numbers replaced).
    """
    return _INSPECT(body)


def _by_value(token: re.Match) -> str:
    """A number as digits and exponent, the same for every spelling; a string unchanged."""
    if token[0].startswith('"'):
        return token[0]
    sign, digits, exponent = Decimal(token[0]).as_tuple()
    kept = "".join(map(str, digits)).rstrip("0")
    return f"{'-' * sign}{kept}e{exponent + len(digits) - len(kept)}" if kept.strip("0") else "0"


def field_values(text: str | None) -> dict[str, str] | None:
    """Each top-level field's value as text that is equal exactly when the JSON values are.

    None unless the text is an object the loader accepts.
    """
    if text is None:
        return None
    try:
        value = json.loads(text)
        if not isinstance(value, dict):
            return None
        # Half a surrogate pair in a name has no UTF-8 form.
        return {k.encode("utf-8", "replace").decode(): _STRING_OR_NUMBER.sub(_by_value, canonical_text(v)) for k, v in value.items()}
    except (ValueError, RecursionError):
        return None


@pandas_udf(T.MapType(T.StringType(), T.StringType()))
def _field_values_batch(payloads: pd.Series) -> pd.Series:
    return pd.Series([field_values(p) for p in payloads], dtype=object)


_FIELD_VALUES = _field_values_batch.asNondeterministic()


def comparable_fields(payload: Column) -> Column:
    """Map of top-level field to comparable text (see :func:`field_values`)."""
    return _FIELD_VALUES(payload)


# Follows a text when Spark parses it, to tell that nothing but the text came before.
_END = "end of text"
# Half a surrogate pair may be escaped in a text, and Spark can't hold it.
_SURROGATE = r"\\u[dD][89a-fA-F]"


def spark_value(text: Column) -> Column:
    """VARIANT array of the text's value and an end mark, parsed by Spark alone.

    Spark's parser is the stricter one, but for text after the value, which it ignores.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def parsers_agree(text: Column, parsed: Column) -> Column:
    """Whether ``parsed`` (see :func:`spark_value`) is what the loader reads in the text."""
    whole = F.try_variant_get(parsed, "$[1]", "string") == _END
    return F.coalesce(whole & ~text.contains(_END) & ~text.rlike(_SURROGATE), F.lit(False))


def variant_of(doc: Column) -> Column:
    """VARIANT of an ``inspect_json`` document (NULL when the body did not parse)."""
    return F.try_parse_json(doc)
