"""Typed access to fields of JSON message payloads.

Payloads are parsed once into Spark's ``VARIANT`` type, which keeps the JSON
type of every value. Field readers then take a value only when its JSON type
matches: text from JSON strings, whole numbers from JSON integers, and numbers
from any JSON number. ``from_json`` would silently turn a number into a string
(or a quoted number into a number), which the validation rules must tell apart.
All of this runs inside the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Leading whitespace allowed before a JSON value.
_JSON_SPACE = " \t\r\n"

_ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$"


def payload_text(value: Column | str) -> Column:
    """Message value as UTF-8 text; invalid byte sequences are replaced."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def parse_payload(text: Column) -> Column:
    """Parse JSON text into a variant; NULL when the text is not valid JSON."""
    return F.try_parse_json(text)


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when the text parsed and its first non-space character opens an object."""
    stripped = F.ltrim(text, F.lit(_JSON_SPACE))
    return parsed.isNotNull() & F.startswith(stripped, F.lit("{"))


def field(v: Column, name: str) -> Column:
    """The raw variant value of a top-level field (NULL when absent)."""
    return F.variant_get(v, f"$.{name}", "variant")


def json_type(v: Column, name: str) -> Column:
    """JSON type name of a top-level field: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; NULL when absent."""
    return F.schema_of_variant(field(v, name))


def has_key(v: Column, name: str) -> Column:
    """True when the object names the key, even if its value is JSON null."""
    return json_type(v, name).isNotNull()


def is_present(v: Column, name: str) -> Column:
    """True when the key exists with a non-null value."""
    t = json_type(v, name)
    return t.isNotNull() & (t != F.lit("VOID"))


def is_text(v: Column, name: str) -> Column:
    return json_type(v, name) == F.lit("STRING")


def is_whole(v: Column, name: str) -> Column:
    return json_type(v, name).isin(*INTEGER_TYPES)


def is_number(v: Column, name: str) -> Column:
    t = json_type(v, name)
    return t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")


def text(v: Column, name: str) -> Column:
    """Field as string, only when it is a JSON string."""
    return F.when(is_text(v, name), F.try_variant_get(v, f"$.{name}", "string"))


def whole(v: Column, name: str, dtype: str = "int") -> Column:
    """Field as an integer, only when it is a whole JSON number in range."""
    return F.when(is_whole(v, name), F.try_variant_get(v, f"$.{name}", dtype))


def number(v: Column, name: str) -> Column:
    """Field as double, from any JSON number."""
    return F.when(is_number(v, name), F.try_variant_get(v, f"$.{name}", "double"))


def number_text(v: Column, name: str) -> Column:
    """Any scalar field as text (strings unquoted; numbers in normalized form)."""
    return F.try_variant_get(v, f"$.{name}", "string")


def number_literal(text_col: Column, v: Column, name: str) -> Column:
    """The digits of a top-level number as written in the payload."""
    written = F.regexp_extract_all(text_col, F.lit(f'"{name}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    value = F.try_variant_get(v, f"$.{name}", "double")
    return F.get(F.filter(written, lambda digits: digits.try_cast("double") == value), F.lit(0))


def literal_text(text_col: Column, v: Column, name: str) -> Column:
    """A top-level field as text, numbers exactly as written in the payload.

    The variant keeps a number's value, not its spelling (``7.0`` reads back as
    ``7``), so a number's literal is taken from the raw text after its key. Nested
    objects may use the same key; only a literal with the top-level value counts.
    """
    t = json_type(v, name)
    numeric = t.isin(*INTEGER_TYPES) | t.startswith("DECIMAL") | t.isin("DOUBLE", "FLOAT")
    literal = number_literal(text_col, v, name)
    return (F.when(t.isNull() | (t == "VOID"), F.lit(None).cast("string"))
            .when(numeric, literal)
            .otherwise(F.try_variant_get(v, f"$.{name}", "string")))


def iso_time(text_col: Column) -> Column:
    """ISO-8601 date-time text without zone, read as UTC; any other text is NULL,
    also a date alone, a time alone and a time with a zone."""
    return F.when(text_col.rlike(_ISO_TIME), F.try_to_timestamp(text_col))


def timestamp(v: Column, name: str) -> Column:
    """A JSON string field parsed as an ISO-8601 time."""
    return iso_time(text(v, name))


def try_whole_long(v: Column, name: str) -> Column:
    """Whole JSON number as bigint (for checks that must not overflow)."""
    return whole(v, name, "bigint")


def decimal(v: Column, name: str, dtype: str = "decimal(20,6)") -> Column:
    """Any JSON number as an exact decimal."""
    return F.when(is_number(v, name), F.try_variant_get(v, f"$.{name}", dtype))
