"""Saved flow datasets: the 96-column CSV layout, read back with declared types.

The parsers work on a table of text lines (file, line_no, line) of CSV part files.
Line 1 of each file is its header; fields map to header names
by position, so files whose columns come in another order still parse correctly.  The
header of each file reaches its data lines through an equi-join on ``file``: header
rows are one per part file, so Spark broadcasts them when the size estimate allows and
otherwise sort-merges, with adaptive skew handling for one very large file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEQ_LEN = 30
SCALARS = ["http2", "https", "label", "num_bytes", "num_packets", "tls"]


def flow_csv_columns(n: int = SEQ_LEN) -> list[str]:
    """The flow CSV header: sizes ``p_``, directions ``d_``, gaps ``t_`` and six scalars, sorted."""
    cols = [f"{p}_{i:05d}" for p in ("d", "p", "t") for i in range(1, n + 1)] + SCALARS
    return sorted(cols)


FLOW_CSV_COLUMNS = flow_csv_columns()

# Whole fields only: ``$`` would also match before a line break at the end.
_INT = r"\A[+-]?[0-9]+\z"
_DECIMAL = r"\A[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_NAN = r"\A(?i)[+-]?nan\z"
_INF = r"\A(?i)[+-]?inf(inity)?\z"


def int_field(text: Column, kind: str = "int") -> Column:
    """Optional sign and digits only; anything else (or overflow) is NULL."""
    return F.when(text.rlike(_INT), text.try_cast(kind))


def double_field(text: Column) -> Column:
    """A decimal number, or NaN / Inf / Infinity with optional sign in any case; else NULL."""
    special = (
        F.when(text.rlike(_NAN), F.lit(float("nan")))
        .when(text.rlike(_INF) & text.startswith("-"), F.lit(float("-inf")))
        .when(text.rlike(_INF), F.lit(float("inf")))
    )
    return F.when(text.rlike(_DECIMAL), text.try_cast("double")).otherwise(special)


def field_reason(text: Column) -> Column:
    """Why a text field fails the flow field check, or NULL when it passes."""
    return (
        F.when(text.isNull() | (text == ""), F.lit("null"))
        .when(text.rlike(_NAN) | text.rlike(_INF), F.lit("not_finite"))
        .when(~text.rlike(_DECIMAL), F.lit("not_numeric"))
    )


def split_lines(lines: DataFrame, columns: list[str] = FLOW_CSV_COLUMNS) -> DataFrame:
    """(file, line_no, positions, texts) for every non-blank data line.

    ``texts`` holds the field under each of ``columns``, in that order (NULL where the
    header lacks the column or the line is cut short), and ``positions`` the column's place
    in the header, from 1 (0 where it is missing).  A trailing carriage return is
    not part of a line.  Header positions are looked up once per file, on its header
    row, and reach the data lines through the join on ``file``.
    """
    clean = lines.select("file", "line_no", F.regexp_replace("line", r"\r\z", "").alias("text"))
    header = F.split("text", ",", -1)
    positions = F.array(*[F.array_position(header, F.lit(c)).cast("int") for c in columns])
    headers = (
        clean.where(F.col("line_no") == 1)
        .select("file", positions.alias("positions"))
        .dropDuplicates(["file"])
    )
    data = clean.where((F.col("line_no") > 1) & (F.trim("text") != ""))
    data = data.select("file", "line_no", F.split("text", ",", -1).alias("fields"))
    joined = data.join(headers, "file", "left")
    places = F.coalesce(F.col("positions"), F.array_repeat(F.lit(0), len(columns)))
    texts = F.transform(places, lambda i: F.get(F.col("fields"), i - 1))
    return joined.select("file", "line_no", places.alias("positions"), texts.alias("texts"))


def _slice(prefix: str, n: int, columns: list[str] = FLOW_CSV_COLUMNS) -> Column:
    start = columns.index(f"{prefix}_{1:05d}") + 1
    return F.slice(F.col("texts"), start, n)


def _scalar(name: str, columns: list[str] = FLOW_CSV_COLUMNS) -> Column:
    return F.get(F.col("texts"), columns.index(name))


def typed_fields(n: int = SEQ_LEN) -> list[Column]:
    """The typed columns of a flow, from the ``texts`` of :func:`split_lines`."""
    return [
        F.transform(_slice("p", n), lambda x: int_field(x)).alias("sizes"),
        F.transform(_slice("d", n), lambda x: int_field(x)).alias("directions"),
        F.transform(_slice("t", n), lambda x: double_field(x)).alias("gaps"),
        int_field(_scalar("tls")).alias("tls"),
        int_field(_scalar("https")).alias("https"),
        int_field(_scalar("http2")).alias("http2"),
        int_field(_scalar("label")).alias("label"),
        int_field(_scalar("num_packets"), "bigint").alias("num_packets"),
        int_field(_scalar("num_bytes"), "bigint").alias("num_bytes"),
    ]


def parse_flow_lines(lines: DataFrame, n: int = SEQ_LEN) -> DataFrame:
    """Typed flow rows: file, line_no, sizes, directions, gaps and the six scalars."""
    return split_lines(lines).select("file", "line_no", *typed_fields(n))


def first_failure() -> Column:
    """The failing field that comes first in the header (its index ``i`` and ``reason``), or NULL.

    Columns that the header lacks fail too, after all that it has.
    """

    def check(text: Column, i: Column) -> Column:
        place = F.get("positions", i)
        return F.struct((place == 0).alias("missing"), place.alias("place"), i.alias("i"), field_reason(text).alias("reason"))

    return F.array_min(F.filter(F.transform("texts", check), lambda c: c["reason"].isNotNull()))


def invalid_flow_lines(lines: DataFrame) -> DataFrame:
    """(file, line_no, column, reason) for each line with a failing field, first one in header order."""
    names = F.array(*[F.lit(c) for c in FLOW_CSV_COLUMNS])
    first = split_lines(lines).select("file", "line_no", first_failure().alias("first")).where("first is not null")
    return first.select("file", "line_no", F.get(names, F.col("first.i")).alias("column"), F.col("first.reason").alias("reason"))


def flag_counts(lines: DataFrame) -> DataFrame:
    """Flows per (tls, https, http2) of a saved flow dataset; NULL is its own group."""
    flags = ["tls", "https", "http2"]
    split = split_lines(lines, flags)
    parsed = split.select(*[int_field(F.get(F.col("texts"), i)).alias(c) for i, c in enumerate(flags)])
    return parsed.groupBy(*flags).agg(F.count("*").alias("num_flows"))


# Flows per (tls, https, http2) of saved flow CSV lines, stated in DuckDB SQL.
TLS_STATS_REPORT_SQL = r"""
WITH clean AS (
    SELECT file, line_no, regexp_replace(line, '\r$', '') AS text FROM flow_csv_lines
),
headers AS (
    SELECT file, any_value(string_split(text, ',')) AS header
    FROM clean WHERE line_no = 1 GROUP BY file
),
data AS (
    SELECT string_split(c.text, ',') AS fields, h.header
    FROM clean c LEFT JOIN headers h USING (file)
    WHERE c.line_no > 1 AND trim(c.text) <> ''
),
texts AS (
    SELECT fields[list_position(header, 'tls')] AS t,
           fields[list_position(header, 'https')] AS s,
           fields[list_position(header, 'http2')] AS h
    FROM data
)
SELECT
    CASE WHEN regexp_matches(t, '^[+-]?[0-9]+$') THEN TRY_CAST(t AS INTEGER) END AS tls,
    CASE WHEN regexp_matches(s, '^[+-]?[0-9]+$') THEN TRY_CAST(s AS INTEGER) END AS https,
    CASE WHEN regexp_matches(h, '^[+-]?[0-9]+$') THEN TRY_CAST(h AS INTEGER) END AS http2,
    CAST(count(*) AS BIGINT) AS num_flows
FROM texts
GROUP BY ALL
"""


# Lines of saved flow CSV with a failing field (first one in header order), stated in
# DuckDB SQL.
VALIDATE_FLOWS_SQL = r"""
WITH clean AS (
    SELECT file, line_no, regexp_replace(line, '\r$', '') AS text FROM flow_csv_lines
),
headers AS (
    SELECT file, any_value(string_split(text, ',')) AS header
    FROM clean WHERE line_no = 1 GROUP BY file
),
data AS (
    SELECT c.file, c.line_no, string_split(c.text, ',') AS fields, h.header
    FROM clean c LEFT JOIN headers h USING (file)
    WHERE c.line_no > 1 AND trim(c.text) <> ''
),
checked AS (
    SELECT file, line_no,
        list_sort(list_concat(
            list_transform(range(1, 31), lambda i: 'd_' || lpad(CAST(i AS VARCHAR), 5, '0')),
            list_transform(range(1, 31), lambda i: 'p_' || lpad(CAST(i AS VARCHAR), 5, '0')),
            list_transform(range(1, 31), lambda i: 't_' || lpad(CAST(i AS VARCHAR), 5, '0')),
            ['http2', 'https', 'label', 'num_bytes', 'num_packets', 'tls']
        )) AS cols,
        fields, header
    FROM data
),
reasons AS (
    SELECT file, line_no, cols,
        list_transform(cols, lambda c: CASE
            WHEN fields[list_position(header, c)] IS NULL OR fields[list_position(header, c)] = '' THEN 'null'
            WHEN regexp_full_match(lower(fields[list_position(header, c)]), '[+-]?(nan|inf|infinity)') THEN 'not_finite'
            WHEN NOT regexp_full_match(fields[list_position(header, c)], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'not_numeric'
        END) AS why
    FROM checked
)
SELECT file, line_no, cols[k] AS "column", why[k] AS reason
FROM (
    SELECT *, list_position(list_transform(why, lambda r: r IS NOT NULL), true) AS k FROM reasons
)
WHERE k IS NOT NULL AND k > 0
"""


def _duck_field(name_sql: str) -> str:
    return f"fields[list_position(header, {name_sql})]"


def _duck_int(text: str, kind: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS {kind}) END"


def _duck_double(text: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({text} AS DOUBLE) "
        f"WHEN regexp_full_match(lower({text}), '[+-]?nan') THEN CAST('nan' AS DOUBLE) "
        f"WHEN regexp_full_match(lower({text}), '-inf(inity)?') THEN CAST('-inf' AS DOUBLE) "
        f"WHEN regexp_full_match(lower({text}), '[+]?inf(inity)?') THEN CAST('inf' AS DOUBLE) END"
    )


def _duck_seq(prefix: str, parse) -> str:
    name = f"'{prefix}_' || lpad(CAST(i AS VARCHAR), 5, '0')"
    return f"list_transform(range(1, 31), lambda i: {parse(_duck_field(name))})"


# Typed rows of saved flow CSV lines, stated in DuckDB SQL.
CSV_SCAN_SQL = rf"""
WITH clean AS (
    SELECT file, line_no, regexp_replace(line, '\r$', '') AS text FROM flow_csv_lines
),
headers AS (
    SELECT file, any_value(string_split(text, ',')) AS header
    FROM clean WHERE line_no = 1 GROUP BY file
),
data AS (
    SELECT c.file, c.line_no, string_split(c.text, ',') AS fields, h.header
    FROM clean c LEFT JOIN headers h USING (file)
    WHERE c.line_no > 1 AND trim(c.text) <> ''
)
SELECT file, line_no,
    {_duck_seq("p", _duck_int)} AS sizes,
    {_duck_seq("d", _duck_int)} AS directions,
    {_duck_seq("t", _duck_double)} AS gaps,
    {_duck_int(_duck_field("'tls'"))} AS tls,
    {_duck_int(_duck_field("'https'"))} AS https,
    {_duck_int(_duck_field("'http2'"))} AS http2,
    {_duck_int(_duck_field("'label'"))} AS label,
    {_duck_int(_duck_field("'num_packets'"), "BIGINT")} AS num_packets,
    {_duck_int(_duck_field("'num_bytes'"), "BIGINT")} AS num_bytes
FROM data
"""
