"""The text formats in DuckDB SQL.

The ``*_sql`` modules state in DuckDB's dialect what the jobs beside them return, over views named
like the input tables. The tests compare the two; no job runs this SQL.
"""

WHITESPACE_CHARS = "' ' || chr(9) || chr(13) || chr(10)"
VALID_PERIOD = "regexp_full_match(period, '[1-9][0-9]{3}(0[1-9]|1[0-2])')"


def parse_number_sql(text: str) -> str:
    """SQL for the finite dot-decimal number in a text, else null."""
    bare = f"trim({text}, {WHITESPACE_CHARS})"
    return rf"""CASE WHEN regexp_full_match({bare}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast({bare} AS DOUBLE)) THEN try_cast({bare} AS DOUBLE) END"""


def parse_month_sql(text: str) -> str:
    """SQL for the first day of the month of the date in a text, else null."""
    bare = f"trim({text}, {WHITESPACE_CHARS})"
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
    return f"""CASE WHEN regexp_full_match({bare}, '{pattern}') AND left({bare}, 4) <> '0000'
        THEN date_trunc('month', try_cast(left({bare}, 10) AS DATE))::DATE END"""
