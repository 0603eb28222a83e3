"""Typed access to JSON text through Spark's Variant type.

`try_parse_json` is strict (no single quotes, no trailing garbage) and keeps the JSON type of every
value, so these helpers can tell an absent key from an explicit null, and an integer from a quoted
number or a decimal. All of them are built-in expressions and stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def parse(text: Column) -> Column:
    """Variant of a JSON text; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def _path(key: str) -> str:
    return "$." + key


def field(doc: Column, key: str) -> Column:
    """The variant at a top-level key: SQL NULL when absent, a variant null for JSON null."""
    return F.try_variant_get(doc, _path(key), "variant")


def json_type(value: Column) -> Column:
    """Type name of a variant value: 'OBJECT<...>', 'ARRAY<...>', 'STRING', 'BIGINT', 'VOID', ..."""
    return F.schema_of_variant(value)


def is_object(doc: Column) -> Column:
    return F.coalesce(json_type(doc).startswith("OBJECT"), F.lit(False))


def is_object_text(text_col: Column, doc: Column) -> Column:
    """True when a JSON text that parsed (``doc`` not NULL) is an object.

    Checks the first non-whitespace character instead of walking the parsed value.
    """
    return doc.isNotNull() & F.coalesce(text_col.rlike(r"^[ \t\r\n]*\{"), F.lit(False))


def is_array(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("ARRAY"), F.lit(False))


def has_key(doc: Column, key: str) -> Column:
    """True when the object holds the key, even with a JSON null value."""
    return field(doc, key).isNotNull()


def is_json_null(value: Column) -> Column:
    return F.coalesce(F.is_variant_null(value), F.lit(False))


def is_string(value: Column) -> Column:
    return F.coalesce(json_type(value) == "STRING", F.lit(False))


def is_integer(value: Column) -> Column:
    return F.coalesce(json_type(value) == "BIGINT", F.lit(False))


def text(value: Column) -> Column:
    """A JSON string as its text, any other value as its JSON text, NULL for absent or null."""
    return F.try_variant_get(value, "$", "string")


def is_number(value: Column) -> Column:
    kind = json_type(value)
    return F.coalesce(kind.isin("BIGINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL"), F.lit(False))


def with_quoted_numbers(json_text: Column, *values: Column) -> Column:
    """Variant of a JSON text in which every number is a string; NULL unless one of ``values`` is a number.

    Variants keep the value of a number, not how it was written. The pattern steps over whole strings, so digits
    inside them stay as they are.
    """
    others = r'(?:[^"0-9\-]++|"(?:[^"\\]++|\\.)*+")*+'
    quoted = F.regexp_replace(json_text, rf"\G({others})(-?[0-9][0-9.eE+\-]*+)", '$1"$2"')
    needed = F.lit(False)
    for value in values:
        # The first character rules most texts out before their type is looked up.
        needed = needed | (F.coalesce(text(value).substr(1, 1).between("-", "9"), F.lit(False)) & is_number(value))
    return F.when(needed, parse(quoted))


def text_as_written(value: Column, quoted: Column, key: str) -> Column:
    """Like :func:`text`, but a number comes back as it was written: ``1.50``, ``1e3``, or any number of digits.

    ``quoted`` is what :func:`with_quoted_numbers` gives for the document, and ``key`` the value's key in it.
    """
    return F.when(quoted.isNotNull() & is_number(value), F.try_variant_get(quoted, _path(key), "string")).otherwise(text(value))


def whole_number_text(value: Column) -> Column:
    """Like :func:`text`, but a number written with an exponent gives its whole part in plain digits."""
    exponent = F.coalesce(json_type(value) == "DOUBLE", F.lit(False))
    return F.coalesce(F.when(exponent, F.try_variant_get(value, "$", "bigint").cast("string")), text(value))


def _int_in_range(digits: Column) -> Column:
    as_long = digits.try_cast("long")
    return F.when(as_long.between(INT_MIN, INT_MAX), as_long.cast("int"))


def strict_int(value: Column, allow_signed_text: bool) -> Column:
    """Integer from a JSON integer, or from text of ASCII digits, when it fits an int; else NULL.

    With ``allow_signed_text`` the text may carry a leading minus.
    """
    pattern = r"^-?[0-9]+\z" if allow_signed_text else r"^[0-9]+\z"
    as_text = text(value)
    return (
        F.when(is_integer(value), _int_in_range(as_text))
        .when(is_string(value) & as_text.rlike(pattern), _int_in_range(as_text))
    )


def is_valid_strict_int(value: Column, allow_signed_text: bool) -> Column:
    """True when the value is JSON null or converts under :func:`strict_int`."""
    return is_json_null(value) | strict_int(value, allow_signed_text).isNotNull()
