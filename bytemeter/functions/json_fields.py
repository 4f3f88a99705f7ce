"""Strictly typed access to JSON message payloads.

Payloads are parsed once into Spark's VARIANT type. Unlike a schema-driven
``from_json``, a variant keeps the JSON type of every value, so a byte count
sent as the text "123" or as 1.5 is told apart from the integer 123, and an
integer beyond BIGINT is told apart from a bad one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bytemeter.functions.zoned_time import _col

END_MARK = "#end#"
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"


def framed_json(text) -> Column:
    """Variant of the array of a JSON object text and the end mark; see ``parse_json_object``."""
    t = _col(text)
    return F.when(t.rlike(r"^\s*\{") & F.is_valid_utf8(t), F.try_parse_json(F.concat(F.lit("["), t, F.lit(f',"{END_MARK}"]'))))


def is_alone(framed) -> Column:
    """Whether the framed text was one JSON object and nothing else."""
    v = _col(framed)
    return (F.variant_get(v, "$[1]", "string") == END_MARK) & F.variant_get(v, "$[2]", "variant").isNull()


def parse_json_object(text) -> Column:
    """Variant of a JSON object text; null for broken JSON, invalid UTF-8 or another JSON value.

    The parser stops after the first value, so the text is parsed as the first
    element of an array whose second and last one must be the mark put there.
    """
    def first_if_alone(v: Column) -> Column:
        return F.when(is_alone(v), F.variant_get(v, "$[0]", "variant"))
    # Inside the array function the parsed text is a variable, so each text is parsed once.
    return F.transform(F.array(framed_json(text)), first_if_alone)[0]


def field(variant, name: str) -> Column:
    return F.variant_get(_col(variant), f"$.{name}", "variant")


def field_type(variant, name: str) -> Column:
    """JSON type of a top-level field as Spark names it ('STRING', 'BIGINT', ...).

    Null when the field is missing; 'VOID' when it is JSON null.
    """
    return F.schema_of_variant(field(variant, name))


def is_string_field(variant, name: str) -> Column:
    return F.coalesce(field_type(variant, name) == "STRING", F.lit(False))


def is_integer_field(variant, name: str, text) -> Column:
    """A JSON integer of any size (in BIGINT range or not).

    Parsing turns 5.0 into a whole decimal and a very long integer into a
    double, so numbers other than BIGINT are told apart by how ``text`` writes them.
    """
    return is_integer_type(field_type(variant, name), name, text)


def is_integer_type(t: Column, name: str, text) -> Column:
    """As ``is_integer_field``, for a field whose type is known."""
    written = _col(text).rlike(rf'"{name}"\s*:\s*-?[0-9]+\s*[,}}]')
    return F.coalesce((t == "BIGINT") | (t.rlike(r"^(DECIMAL|DOUBLE|FLOAT)") & written), F.lit(False))


def is_bigint_field(variant, name: str) -> Column:
    return F.coalesce(field_type(variant, name) == "BIGINT", F.lit(False))


def string_field(variant, name: str) -> Column:
    return F.variant_get(_col(variant), f"$.{name}", "string")


def text_field(variant, name: str, of: str = "$") -> Column:
    """A field that is a JSON string, else null: of all JSON values, only strings convert to binary."""
    return F.try_variant_get(_col(variant), f"{of}.{name}", "binary").cast("string")


def bigint_field(variant, name: str) -> Column:
    return F.try_variant_get(_col(variant), f"$.{name}", "bigint")


def is_uuid(text) -> Column:
    return F.coalesce(_col(text).rlike(UUID_PATTERN), F.lit(False))


def first_failure(*checks: tuple[Column, str]) -> Column:
    """Name of the first failing check, or null when all pass.

    Each check is (condition that holds for good rows, reason).
    """
    expr = None
    for ok, reason in reversed(checks):
        expr = F.when(~ok, F.lit(reason)) if expr is None else F.when(~ok, F.lit(reason)).otherwise(expr)
    return expr


def rows_where(df, condition: Column, columns: list[str]):
    """The rows of ``df`` where ``condition`` holds, with ``columns``.

    A plain filter would be pushed below the projections that define its
    columns, copying every expensive per-row expression (JSON parsing, time
    parsing) into the filter and evaluating it again. Emitting each row
    through a zero-or-one element array keeps the work at one evaluation.
    """
    packed = F.when(condition, F.array(F.struct(*columns)))
    return df.select(F.explode(packed).alias("_row")).select("_row.*")
