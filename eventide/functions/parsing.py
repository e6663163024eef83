"""Column expressions that parse comma-separated log lines by a fixed schema.

The logs carry no header and no quoting.  A line is split at commas and its
trailing empty fields are dropped (so ``"1,2,3,,"`` has three fields and an
empty line one empty field).  Integer fields must be an optional sign and ASCII
digits that fit the target type; anything else -- spaces, decimals, letters,
other separators -- makes the whole line malformed.  Extra fields are ignored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits and nothing else (\z: no trailing line break).
INTEGER_TEXT = r"^[+-]?[0-9]+\z"

INTEGER_TYPES = ("int", "bigint")

# Fixed record schemas of the four record logs, in field order.
SENSOR_FIELDS = (("id", "int"), ("ts", "bigint"), ("vc", "int"))
BEHAVIOR_FIELDS = (
    ("user_id", "bigint"),
    ("item_id", "bigint"),
    ("category_id", "int"),
    ("behavior", "string"),
    ("ts", "bigint"),
)
ORDER_FIELDS = (
    ("order_id", "bigint"),
    ("event_type", "string"),
    ("tx_id", "string"),
    ("event_time", "bigint"),
)
RECEIPT_FIELDS = (("tx_id", "string"), ("pay_channel", "string"), ("event_time", "bigint"))


def split_fields(line: Column) -> Column:
    """Split at commas, dropping trailing empty fields."""
    return F.split(F.regexp_replace(line, r",+\z", ""), ",")


def integer_field(text: Column, dtype: str) -> Column:
    """The integer in ``text`` when it is well formed and fits ``dtype``, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def parsed_fields(parts: Column, fields: Sequence[tuple[str, str]]) -> tuple[list[Column], Column]:
    """Typed columns for ``fields`` from the split ``parts``, and a boolean that says the line is well formed.

    ``parts`` should be a column that holds ``split_fields(line)`` already
    computed (see ``ingest.parse_log``), so the split runs once per line.
    """
    typed: list[Column] = []
    checks: list[Column] = [F.size(parts) >= len(fields)]
    for pos, (name, dtype) in enumerate(fields):
        text = F.get(parts, pos)
        if dtype in INTEGER_TYPES:
            value = integer_field(text, dtype)
            checks.append(value.isNotNull())
        else:
            value = text.cast(dtype)
        typed.append(value.alias(name))
    valid = checks[0]
    for check in checks[1:]:
        valid = valid & check
    return typed, F.coalesce(valid, F.lit(False))
