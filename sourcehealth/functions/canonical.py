"""Canonical values, canonical JSON and row fingerprints.

A row's fingerprint is the lowercase hex SHA-256 of the UTF-8 bytes of a
compact JSON array: the contract's domain marker, then every contract column in
ordinal order.  Each value is rendered by its hash class:

* ``string``   - Unicode NFC; white space and empty text kept; null stays null.
* ``integer``  - a JSON number.
* ``decimal``  - a JSON string: ``"0"`` for zero, otherwise the plain value with
  trailing fraction zeros and a bare point removed; never an exponent.
* ``datetime`` - the source text unchanged; any invalid non-null text makes the
  whole row unhashable (null JSON and null hash).

The array is serialised by Spark's ``to_json`` (see :func:`canonical_json_unfixed`),
which keeps each element's JSON type.  Spark writes control-character escapes in
upper-case hex while the canonical form uses lower case, so those escapes are
rewritten afterwards.  The only Python on the hot path is NFC, which Spark has
no built-in for; it runs as an Arrow-batched pandas UDF and only sees values
that contain non-ASCII characters (ASCII text is always NFC).
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sourcehealth.contract import Contract, ContractColumn
from sourcehealth.functions.timetext import is_invalid_datetime_text


@F.pandas_udf(StringType())
def _nfc_udf(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


def nfc(c: Column | str) -> Column:
    """Unicode NFC form of a string column; ASCII values never leave the JVM."""
    col = F.col(c) if isinstance(c, str) else c
    # Only characters outside ASCII take more than one byte; counting is cheaper than a pattern for every value.
    non_ascii = F.when(F.octet_length(col) != F.char_length(col), col)
    return F.coalesce(_nfc_udf(non_ascii), col)


def canonical_decimal_text(c: Column | str, scale: int | None = None) -> Column:
    """Plain canonical text of a decimal: ``100.00`` -> ``100``, ``90.50`` -> ``90.5``, zero -> ``0``.

    The value is rendered at its own scale and never rounded; only zeros after a
    decimal point are trimmed.  With a known positive ``scale`` the text always
    has a point, so trimming trailing '0' then a trailing '.' is exact and needs
    no regular expression.
    """
    col = F.col(c) if isinstance(c, str) else c
    text = col.cast("string")
    if scale is not None and scale > 0:
        # "0.00" -> "0." -> "0": zero needs no special case, and null stays null.
        return F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    if scale == 0:
        return text
    trimmed = F.when(text.contains("."), F.regexp_replace(text, r"\.?0+$", "")).otherwise(text)
    return F.when(col == 0, F.lit("0")).otherwise(trimmed)


_KEY = "_"


# Spark writes the escapes of U+0000..U+001F (other than \b \f \n \r \t) as
# \u00XY with upper-case hex; the canonical form uses lower case.  Only the
# letters A-F can occur in the last position, and an escape is real only when
# preceded by an even number of backslashes.
_HEX_LETTERS = "ABCDEF"


def lowercase_control_escapes(json_text: Column) -> Column:
    fixed = json_text
    for letter in _HEX_LETTERS:
        fixed = F.regexp_replace(fixed, r"(?<!\\)((?:\\\\)*\\u00[01])" + letter, "$1" + letter.lower())
    return F.when(json_text.contains("\\u00"), fixed).otherwise(json_text)


def _value_expression(column: ContractColumn) -> Column:
    col = F.col(f"`{column.name}`")
    if column.hash_class == "string":
        return nfc(col)
    if column.hash_class == "integer":
        return col
    if column.hash_class == "decimal":
        return canonical_decimal_text(col, column.numeric_scale)
    if column.hash_class == "datetime":
        return col
    raise ValueError(f"unsupported hash class {column.hash_class!r} for column {column.name!r}")


def any_invalid_datetime(columns: Sequence[ContractColumn]) -> Column:
    """True when any non-null datetime text of the row is invalid."""
    checks = [is_invalid_datetime_text(F.col(f"`{c.name}`")) for c in columns if c.hash_class == "datetime"]
    if not checks:
        return F.lit(False)
    out = checks[0]
    for check in checks[1:]:
        out = out | check
    return out


def canonical_json_unfixed(columns: Sequence[ContractColumn], domain_marker: str) -> Column:
    """Spark's serialisation of the canonical array (upper-case control escapes); null when unhashable.

    The values are written by ``to_json`` over a struct whose fields all share
    the one-character name ``_``, which keeps each value's JSON type (numbers,
    strings, explicit nulls).  The struct is then turned into an array by
    dropping the keys: inside a JSON string every quote is escaped, so the
    sequence ``,"_":`` can only occur between fields and a plain replace is exact.
    """
    fields = [F.lit(domain_marker).alias(_KEY)] + [_value_expression(c).alias(_KEY) for c in columns]
    obj = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    body = F.replace(obj, F.lit(',"_":'), F.lit(","))
    # Swap the leading '{"_":' (5 characters) and the closing '}' for the array brackets.
    inner = body.substr(F.lit(6), F.length(body) - F.lit(6))
    return F.when(~any_invalid_datetime(columns), F.concat(F.lit("["), inner, F.lit("]")))


def canonical_json(columns: Sequence[ContractColumn], domain_marker: str) -> Column:
    """Canonical JSON text of each row as one expression; null when a non-null datetime text is invalid.

    Prefer :func:`with_canonical_json` on DataFrames: it serialises each row once.
    """
    return lowercase_control_escapes(canonical_json_unfixed(columns, domain_marker))


# Columns serialised per projection: small enough that each projection's generated code
# stays under the JVM's limit for compiling a method (larger ones run interpreted).
_CHUNK = 28


def _chunk_body(columns: Sequence[ContractColumn], marker: str | None) -> Column:
    fields = ([F.lit(marker).alias(_KEY)] if marker is not None else []) + [_value_expression(c).alias(_KEY) for c in columns]
    return F.replace(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), F.lit(',"_":'), F.lit(","))


def with_canonical_json(df: DataFrame, contract: Contract, name: str = "canonical_json",
                        invalid_flag: str | None = None) -> DataFrame:
    """Add the canonical JSON of each row as column ``name``.

    The values are serialised in chunks of columns, each in its own projection,
    and the chunks are then joined into one array text.  A chunk's text is read
    twice when its braces are stripped, and the optimizer does not merge a
    projection whose expensive result would be computed twice, so each chunk
    stays a separate, small piece of generated code.  ``invalid_flag`` names an
    existing column that already says whether a datetime text is invalid.
    """
    columns = list(contract.columns)
    chunks = [columns[i:i + _CHUNK] for i in range(0, len(columns), _CHUNK)]
    staged = df
    names = []
    for i, chunk in enumerate(chunks):
        chunk_name = f"__{name}_chunk{i}"
        staged = staged.withColumn(chunk_name, _chunk_body(chunk, contract.domain_marker if i == 0 else None))
        names.append(chunk_name)
    pieces = [F.lit("[")]
    for i, n in enumerate(names):
        if i:
            pieces.append(F.lit(","))
        # Strip the chunk's leading '{"_":' (5 characters) and closing '}'.
        pieces.append(F.col(n).substr(F.lit(6), F.length(F.col(n)) - F.lit(6)))
    pieces.append(F.lit("]"))
    invalid = F.col(invalid_flag) if invalid_flag else any_invalid_datetime(contract.columns)
    unfixed = f"__{name}_unfixed"
    return (
        staged.withColumn(unfixed, F.when(~invalid, F.concat(*pieces)))
        .withColumn(name, lowercase_control_escapes(F.col(unfixed)))
        .drop(unfixed, *names)
    )


def with_fingerprint(df: DataFrame, contract: Contract, json_name: str = "canonical_json",
                     hash_name: str = "source_row_hash", invalid_flag: str | None = None) -> DataFrame:
    """Add canonical JSON and its SHA-256 fingerprint."""
    return with_canonical_json(df, contract, json_name, invalid_flag).withColumn(hash_name, fingerprint(F.col(json_name)))


def fingerprint(json_text: Column) -> Column:
    """Lowercase hex SHA-256 of the UTF-8 canonical JSON (null stays null)."""
    return F.sha2(json_text, 256)
