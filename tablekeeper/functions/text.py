"""Column helpers that keep the source dialect's NULL and text rules.

* ``concat_skip_null`` - ``concat(a, ' ', b)`` of the source dialect: a NULL argument reads as empty text.
  (Spark's ``concat_ws(' ', a, b)`` would drop the separator too.)
* ``concat_strict``    - ``a || ' ' || b``: any NULL gives NULL (Spark's ``concat``).
* ``trimmed_length``   - characters after dropping trailing spaces, the way a ``varchar(n)`` limit counts them.
* ``uid``              - a stable UUID-shaped key: md5 hex of ``tag:key`` grouped 8-4-4-4-12.
* ``is_uuid_text``     - true for 36-character lowercase hexadecimal UUID text.
* ``refusal_message``  - an English sentence for a refusal reason, naming the key that caused it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def concat_skip_null(*parts: str | Column) -> Column:
    """Concatenate, reading NULL parts as empty text."""
    return F.concat(*[F.coalesce(_col(p), F.lit("")) for p in parts])


def concat_strict(*parts: str | Column) -> Column:
    """Concatenate; NULL when any part is NULL."""
    return F.concat(*[_col(p) for p in parts])


def full_name(first: str | Column, last: str | Column, strict: bool = True) -> Column:
    """``first``, one space, ``last``."""
    join = concat_strict if strict else concat_skip_null
    return join(first, F.lit(" "), last)


def trimmed_length(c: str | Column) -> Column:
    """Length in characters (code points) once trailing spaces are dropped."""
    return F.char_length(F.rtrim(_col(c)))


def uuid_format(hex32: Column) -> Column:
    """Group 32 hex digits as 8-4-4-4-12."""
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8),
        F.substring(hex32, 9, 4),
        F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4),
        F.substring(hex32, 21, 12),
    )


def uid(tag: str, key: str | Column) -> Column:
    """Stable UUID text for ``key`` in the namespace ``tag``."""
    return uuid_format(F.md5(F.concat(F.lit(f"{tag}:"), _col(key).cast("string"))))


def is_uuid_text(c: str | Column) -> Column:
    return _col(c).rlike(UUID_PATTERN)


# Message templates per refusal reason; ``%s`` takes the key named in the request.
REFUSAL_MESSAGES = {
    "unknown_customer": "customer %s does not exist",
    "unknown_order": "order %s does not exist",
    "unknown_product": "product %s does not exist",
    "non_positive_quantity": "quantity for product %s must be greater than zero",
    "null_quantity": "quantity for product %s is missing",
    "insufficient_stock": "not enough stock for product %s",
}


def refusal_message(reason: str | Column, key: str | Column) -> Column:
    """The message for ``reason`` with ``key`` filled in; NULL for a reason without a template."""
    out = F.lit(None).cast("string")
    for code, template in REFUSAL_MESSAGES.items():
        out = F.when(_col(reason) == F.lit(code), F.format_string(template, _col(key).cast("string"))).otherwise(out)
    return out
