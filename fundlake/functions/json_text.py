"""Strictly parse the string elements of a JSON array."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def list_strings(body: Column) -> Column:
    """Return the string elements of a JSON array, or null if the body is malformed or not an array.

    ``from_json`` coerces elements of any type to strings and ignores content after the first value.
    Each string is therefore prefixed with a quote as a type marker, and the body is wrapped in an
    object whose final sentinel field is parsed only if the array has no trailing content.
    """
    tagged_json = F.regexp_replace(body, _STRING_PATTERN, r'"\\"$1"')
    parsed = F.from_json(
        F.concat(F.lit('{"list":'), tagged_json, F.lit(',"end":true}')),
        "list array<string>, end boolean, broken string",
        _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "broken"},
    )
    strings = F.filter(parsed["list"], lambda element: element.startswith('"'))
    return F.when(
        parsed["end"] & parsed["broken"].isNull(),
        F.transform(strings, lambda element: F.substr(element, F.lit(2))),
    )
