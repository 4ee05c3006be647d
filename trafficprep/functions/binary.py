"""Column helpers that read fixed-width fields out of a binary column.

Offsets are zero-based byte positions given as Columns or ints.  Every reader returns
NULL when any byte of the field lies past the end of the value, so truncated frames
never raise and never yield a partial number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrInt = Column | int


def _c(x: ColumnOrInt) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def uint(data: Column, pos: ColumnOrInt, width: int) -> Column:
    """Unsigned big-endian integer of ``width`` bytes at ``pos``; NULL if cut short."""
    pos = _c(pos)
    value = F.conv(F.hex(F.substring(data, pos + 1, F.lit(width))), 16, 10)
    kind = "int" if width < 4 else "bigint"
    return F.when((pos >= 0) & (F.length(data) >= pos + width), value.cast(kind))


def u8(data: Column, pos: ColumnOrInt) -> Column:
    return uint(data, pos, 1)


def u16(data: Column, pos: ColumnOrInt) -> Column:
    return uint(data, pos, 2)


def u24(data: Column, pos: ColumnOrInt) -> Column:
    return uint(data, pos, 3)


def bytes_from(data: Column, pos: ColumnOrInt) -> Column:
    """All bytes from ``pos`` to the end (empty when ``pos`` is past the end)."""
    pos = _c(pos)
    return F.substring(data, pos + 1, F.greatest(F.length(data) - pos, F.lit(0)))


def bytes_at(data: Column, pos: ColumnOrInt, length: ColumnOrInt) -> Column:
    """Up to ``length`` bytes from ``pos``; fewer when the value ends first."""
    return F.substring(data, _c(pos) + 1, F.greatest(_c(length), F.lit(0)))


def overwrite(data: Column, pos: ColumnOrInt, replacement: bytes) -> Column:
    """Replace the bytes at ``pos`` with ``replacement`` where they exist.

    A value that ends inside the replaced range keeps its length: only the bytes it
    has are replaced.  A value that ends before ``pos`` is returned unchanged.
    """
    pos = _c(pos)
    n = len(replacement)
    present = F.least(F.greatest(F.length(data) - pos, F.lit(0)), F.lit(n))
    return F.when(
        F.length(data) > pos,
        F.concat(
            F.substring(data, F.lit(1), pos),
            F.substring(F.lit(replacement), F.lit(1), present),
            bytes_from(data, pos + n),
        ),
    ).otherwise(data)


def ipv4_text(data: Column, pos: ColumnOrInt) -> Column:
    """Dotted-quad text of the 4 bytes at ``pos``."""
    pos = _c(pos)
    parts = [u8(data, pos + i).cast("string") for i in range(4)]
    return F.when(F.length(data) >= pos + 4, F.concat_ws(".", *parts))


def ipv6_groups(data: Column, pos: ColumnOrInt) -> Column:
    """``:g0:g1:...:g7:`` for the 16 bytes at ``pos``: lower-case hex groups, no leading zeros.

    Feed the result, materialised as its own column, to :func:`ipv6_compress`.
    """
    pos = _c(pos)
    groups = [
        F.lower(F.conv(F.hex(F.substring(data, pos + 1 + 2 * i, F.lit(2))), 16, 16))
        for i in range(8)
    ]
    joined = F.concat(F.lit(":"), F.concat_ws(":", *groups), F.lit(":"))
    return F.when(F.length(data) >= pos + 16, joined)


def ipv6_zero_run(groups: Column) -> Column:
    """Length of the longest run of two or more zero groups in an ``ipv6_groups`` value."""
    run = F.lit(None).cast("int")
    for n in range(2, 9):
        pattern = ":" + "0:" * n
        run = F.when(F.instr(groups, pattern) > 0, F.lit(n)).otherwise(run)
    return run


def ipv6_compress(groups: Column, zero_run: Column) -> Column:
    """RFC 5952 text: the first longest zero run becomes ``::``; edge colons are dropped."""
    pattern = F.concat(F.lit(":"), F.repeat(F.lit("0:"), zero_run))
    at = F.position(pattern, groups)
    shortened = F.concat(
        F.substring(groups, F.lit(1), at - 1),
        F.lit("::"),
        F.substring(groups, at + 1 + 2 * zero_run, F.lit(64)),
    )
    text = F.when(zero_run.isNull(), groups).otherwise(shortened)
    return F.regexp_replace(text, r"^:(?!:)|(?<!:):$", "")


def mac_text(data: Column, pos: ColumnOrInt) -> Column:
    """Lower-case ``aa:bb:cc:dd:ee:ff`` text of the 6 bytes at ``pos``."""
    pos = _c(pos)
    raw = F.lower(F.hex(F.substring(data, pos + 1, F.lit(6))))
    return F.when(F.length(data) >= pos + 6, F.regexp_replace(raw, "(..)(?!$)", "$1:"))
