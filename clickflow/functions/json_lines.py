"""Strict validation and exact decoding of JSON-lines messages.

A delivered line is accepted when, white space around it aside, it is exactly one
strict JSON value that is an object: double quotes only, nothing after the value.
NaN, Infinity and repeated member names are allowed, as in Python's ``json`` module.

Validation runs in the JVM. Spark's JSON reader accepts single quotes by default and
ignores trailing text, so the line is wrapped as ``[<line>,<marker>]`` and parsed as
an array: only a line that is exactly one value yields two elements of which the
second is the marker.

Decoding keeps a number's literal as written (``55.7500`` stays ``55.7500``), which
Spark's JSON functions do not, so it runs Python's ``json`` module in an Arrow-batched
pandas UDF over accepted lines only.
"""

from __future__ import annotations

import json
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACCEPTED = "accepted"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"

# Characters that Python's str.strip() removes: the white space that may surround a line.
_SPACES = ("\t\n\x0b\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
           "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")

_MARKER_NAME = "~clickflow~end~of~line~"
_MARKER_JSON = '{"' + _MARKER_NAME + '":true}'
_STRICT = {
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowNonNumericNumbers": "true",
    "maxNumLen": str(2**31 - 1),
    "maxNestingDepth": "1001",  # the array around a line is one level
}

# What strings hold does not matter once their escapes are right and no control character is in
# them, so they are emptied before parsing: the JSON reader has a limit for the length of names.
_ESCAPED = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
_STRING = r'"[^"\\\x00-\x1F]*+"'

# The JSON reader takes INF and signed forms for infinity, which are not JSON even by the
# usual extension (NaN, Infinity, -Infinity).
_NO_NUMBER = r"INF|\+I|\+N|-N"


def stripped(line: Column) -> Column:
    """The line without surrounding white space."""
    return F.btrim(line, F.lit(_SPACES))


def json_status(line: Column) -> Column:
    """'accepted', 'malformed' or 'not_object' for one delivered line.

    A NULL line is malformed, like a blank one, and so is one nested over 1,000 deep.
    """
    body = F.regexp_replace(F.regexp_replace(stripped(line), _ESCAPED, "_"), _STRING, '""')
    wrapped = F.concat(F.lit("["), body, F.lit("," + _MARKER_JSON + "]"))
    parts = F.from_json(wrapped, T.ArrayType(T.StringType()), _STRICT)
    one_value = (F.size(parts) == 2) & (F.element_at(parts, 2) == F.lit(_MARKER_JSON)) & ~body.rlike(_NO_NUMBER)
    return (
        F.when(F.coalesce(one_value, F.lit(False)) & body.startswith("{"), F.lit(ACCEPTED))
        .when(F.coalesce(one_value, F.lit(False)), F.lit(NOT_OBJECT))
        .otherwise(F.lit(MALFORMED))
    )


class _Literal(str):
    """A JSON number or NaN/Infinity constant, kept as the text it was written as."""


def _to_json_text(value) -> str:
    """Compact JSON text of a parsed value, however deeply it is nested."""
    out, left = [], [value]
    while left:
        value = left.pop()
        if isinstance(value, _Literal):
            out.append(str(value))
        elif isinstance(value, (dict, list)):
            parts = []
            for item in value.items() if isinstance(value, dict) else value:
                parts += [_Literal(",")] if parts else []
                parts += [item[0], _Literal(":"), item[1]] if isinstance(value, dict) else [item]
            begin, end = "{}" if isinstance(value, dict) else "[]"
            left += [_Literal(end), *reversed(parts), _Literal(begin)]
        else:
            out.append(json.dumps(value, ensure_ascii=False))
    return "".join(out)


def _as_text(value) -> str:
    """A member value as raw-table text: strings unchanged, numbers as written."""
    if value is None:
        return ""
    if isinstance(value, _Literal):
        return str(value)
    if isinstance(value, str):
        return value
    if value is True:
        return "true"
    if value is False:
        return "false"
    return _to_json_text(value)


_HALF_PAIR = re.compile("[\ud800-\udfff]")


def _parse(line) -> dict:
    """The members of one accepted line; anything but a JSON object is an error."""
    obj = json.loads(line, parse_float=_Literal, parse_int=_Literal, parse_constant=_Literal)
    if not isinstance(obj, dict):
        raise ValueError(f"not a JSON object: {line[:200]!r}")
    return obj


def _decode_one(line, names) -> tuple:
    obj = _parse(line)
    return tuple(_HALF_PAIR.sub("\ufffd", _as_text(obj.get(n))) for n in names)


def member_texts(line: Column, names: list[str]) -> Column:
    """Struct of the named top-level members of a JSON object line, as text.

    Members match by exact name and a repeated name takes its last value. A string
    gives its value, a number its literal as written, true/false 'true'/'false', an
    object or array its JSON text; an absent member or null gives ''. Half of a surrogate
    pair, which truncated text can leave behind, becomes U+FFFD. Pass accepted lines only.
    """
    names = list(names)
    schema = T.StructType([T.StructField(n, T.StringType(), False) for n in names])

    @F.pandas_udf(schema)
    def decode(lines: pd.Series) -> pd.DataFrame:
        rows = [_decode_one(x, names) for x in lines]
        return pd.DataFrame(rows, columns=names, dtype=object)

    return decode(stripped(line))


def _kind(value) -> str:
    if value is None:
        return "null"
    return "text" if isinstance(value, str) and not isinstance(value, _Literal) else "other"


def member_kinds(line: Column) -> Column:
    """Map of every top-level member name of a JSON object line to 'null', 'text' or 'other'.

    Escapes in names are resolved, and a repeated name takes its last value. Pass accepted
    lines only.
    """

    @F.pandas_udf("map<string, string>")
    def kinds(lines: pd.Series) -> pd.Series:
        return pd.Series([{_HALF_PAIR.sub("\ufffd", name): _kind(value)
                           for name, value in _parse(x).items()} for x in lines], dtype=object)

    return kinds(stripped(line))


# The decoder runs in Python workers. Shipping this module's helpers by value means
# executors need only pandas, not this package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
