"""The cleaning expressions as Spark SQL text.

Building a large expression through many small Column calls costs a round trip from Python
to the JVM per call; the hot cleaning projection is therefore written as SQL text and
parsed once on the JVM (``selectExpr``).  Each builder takes the SQL text of its input and
returns the SQL text of its result; ``expr`` makes a Column of it.  Times and dates are parsed
strictly: the text must have the exact shape and be a real calendar time, or the result is null.
"""

from __future__ import annotations

from shelterstar.codes import MISSING_OUTCOME_TYPE_ID, MISSING_TOKENS, OUTCOME_LABELS, OUTCOME_TYPE_IDS, SEX_CODES

US_TIME = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)\z"
ISO_MINUTE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z"
US_DATE = r"^\d{2}/\d{2}/\d{4}\z"


def quote(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def in_list(values) -> str:
    return "(" + ", ".join(quote(v) for v in values) + ")"


def missing_to_null(x: str) -> str:
    return f"CASE WHEN NOT ({x} IN {in_list(MISSING_TOKENS)}) THEN {x} END"


def _int(x: str, pos: int, length: int) -> str:
    return f"try_cast(substring({x}, {pos}, {length}) AS INT)"


def us_time(x: str) -> str:
    h12 = _int(x, 12, 2)
    hour = f"CASE WHEN substring({x}, 21, 2) = 'PM' THEN {h12} % 12 + 12 ELSE {h12} % 12 END"
    ts = f"try_make_timestamp_ntz({_int(x, 7, 4)}, {_int(x, 1, 2)}, {_int(x, 4, 2)}, {hour}, {_int(x, 15, 2)}, {_int(x, 18, 2)})"
    return f"CASE WHEN {x} RLIKE r'{US_TIME}' AND {h12} BETWEEN 1 AND 12 AND {_int(x, 18, 2)} < 60 THEN {ts} END"


def iso_minute_time(x: str) -> str:
    ts = f"try_make_timestamp_ntz({_int(x, 1, 4)}, {_int(x, 6, 2)}, {_int(x, 9, 2)}, {_int(x, 12, 2)}, {_int(x, 15, 2)}, 0)"
    return f"CASE WHEN {x} RLIKE r'{ISO_MINUTE}' THEN {ts} END"


def outcome_time(x: str) -> str:
    return f"coalesce({us_time(x)}, {iso_minute_time(x)})"


def us_date(x: str) -> str:
    d = f"try_make_timestamp_ntz({_int(x, 7, 4)}, {_int(x, 1, 2)}, {_int(x, 4, 2)}, 0, 0, 0)"
    return f"CASE WHEN {x} RLIKE r'{US_DATE}' THEN to_date({d}) END"


def sex_code(x: str) -> str:
    whens = " ".join(f"WHEN {quote(k)} THEN {quote(v[0])}" for k, v in SEX_CODES.items() if v[0] is not None)
    return f"CASE {x} {whens} END"


def fixed_status(x: str) -> str:
    whens = " ".join(f"WHEN {quote(k)} THEN {str(v[1]).lower()}" for k, v in SEX_CODES.items() if v[1] is not None)
    return f"CASE {x} {whens} END"


def outcome_type_id(x: str) -> str:
    whens = " ".join(f"WHEN {quote(k)} THEN {OUTCOME_TYPE_IDS[k]}" for k in OUTCOME_LABELS)
    return f"CAST(CASE WHEN {x} IS NULL THEN {MISSING_OUTCOME_TYPE_ID} ELSE CASE {x} {whens} END END AS INT)"


def is_outcome_label(x: str) -> str:
    return f"{x} IN {in_list(OUTCOME_LABELS)}"


def strip_marker(x: str, marker: str = "*") -> str:
    return f"replace({x}, {quote(marker)}, '')"
