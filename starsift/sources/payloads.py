"""Parse app store responses ingested as JSON text in a ``payload`` column."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starsift.functions.expressions import (
    with_derived_columns,
    with_columns_no_pushdown,
    literal,
)
from starsift.functions.numbers import parse_count, parse_number

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_CONVERSIONS = {"text": str, "number": parse_number, "count": parse_count}


@dataclass(frozen=True)
class PayloadField:
    """Definition of a field to extract from a payload.

    Attributes:
        key: the case-sensitive JSON key.
        kind: ``text``, ``number`` or ``count``. Quoted numbers are parsed and invalid ones become null.
        default: SQL expression for the string to use when the key is missing.
    """

    key: str
    kind: str = "text"
    default: str | None = None

    @property
    def is_absent(self) -> str:
        """SQL predicate that is true when the key is missing from the payload."""
        return f"(NOT map_contains_key(fields, {literal(self.key)}))"

    def text(self, use_default: bool) -> str:
        """Build a SQL expression for the string value. The default applies to missing keys, not explicit nulls."""
        value_expr = f"fields[{literal(self.key)}]"
        return (
            f"coalesce({value_expr}, if({self.is_absent}, {self.default}, NULL))"
            if use_default and self.default
            else value_expr
        )


def parse_payload(payloads_df: DataFrame) -> DataFrame:
    """Add ``fields``, the payload's top-level keys and values as a map of strings.

    The map is null unless the payload is exactly one well-formed JSON object. A single parse can
    therefore distinguish a failed fetch from ``{}``, and a missing key from an explicit null.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in an array that ends with a sentinel (``seal``) holding the payload's hash. The
    sentinel is the second element only if the payload is exactly one value.
    """
    sentinel_expr = "string(xxhash64(payload))"
    wrapped_expr = f"""concat('[', payload, ',{{"seal":"', {sentinel_expr}, '"}}]')"""
    parsed_expr = f"from_json({wrapped_expr}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
    fields_expr = f"transform(array({parsed_expr}), items -> if(get(items, 1)['seal'] = {sentinel_expr}, items[0], NULL))[0]"
    return with_columns_no_pushdown(payloads_df, fields=fields_expr)


def extract_typed_columns(
    parsed_df: DataFrame,
    field_specs: Mapping[str, PayloadField],
    use_defaults: bool = True,
) -> DataFrame:
    """Replace ``fields`` with one typed column per entry of ``field_specs``."""
    strings_df = with_derived_columns(
        parsed_df,
        **{f"_{name}": field.text(use_defaults) for name, field in field_specs.items()},
    )
    typed_df = with_columns_no_pushdown(
        strings_df,
        **{
            name: _CONVERSIONS[field.kind](f"_{name}")
            for name, field in field_specs.items()
        },
    )
    return typed_df.drop("fields", *(f"_{name}" for name in field_specs))


def readable(payloads_df: DataFrame) -> DataFrame:
    """Return the rows from successful fetches, with their parsed ``fields``."""
    return parse_payload(payloads_df).filter("fields IS NOT NULL")


def unreadable(payloads_df: DataFrame) -> DataFrame:
    """Return the rows from failed fetches, with a ``reason`` of ``no_payload`` or ``not_an_object``."""
    failed_df = parse_payload(payloads_df).filter("fields IS NULL").drop("fields")
    return with_derived_columns(
        failed_df, reason="if(payload != '', 'not_an_object', 'no_payload')"
    )
