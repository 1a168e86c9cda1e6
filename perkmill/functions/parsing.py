"""Parse CSV fields and JSON members into typed values. Invalid values become null."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from perkmill.functions.flags import finite_or_null
from perkmill.functions.money import round_cents

_NUMBER_PATTERN = r"^-?[0-9]{1,15}(\.[0-9]+)?\z"
_INTEGER_PATTERN = r"^-?[0-9]{1,9}\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_JSON_WHITESPACE = " \t\r\n"
# Spark's parser rejects numbers of 1,000+ characters. Matches the next one outside JSON strings.
_LONG_NUMBER_PATTERN = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++|[-+.eE0-9]{1,999}+(?![-+.eE0-9]))*+)'
    r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][-+]?[0-9]++)?"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_number(text: Column) -> Column:
    """Check whether text is a plain decimal number: no padding, commas, exponent or letters."""
    return text.rlike(_NUMBER_PATTERN)


def parse_number(text: Column) -> Column:
    """Parse a plain decimal number as a double."""
    return F.when(is_number(text), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an integer of up to nine digits."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def parse_money(text: Column) -> Column:
    """Parse a plain decimal number of any scale and round to cents, half to even.

    Digits after the third decimal place only break ties, so a nonzero tail is replaced with 1.
    """
    shortened = F.regexp_replace(text, r"(?<=\.[0-9]{3})0*+[1-9][0-9]*+\z", "1")
    return F.when(is_number(text), round_cents(shortened.try_cast("decimal(19,4)")))


def parse_date(text: Column) -> Column:
    """Parse a valid calendar date in `yyyy-MM-dd` format."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_json_object(text: Column, field_names: Iterable[str]) -> Column:
    """Parse the named fields into a struct of variants; null unless text is exactly one JSON object.

    Spark ignores anything after the first JSON value. To detect trailing content, the text is
    wrapped in an array whose second element must parse as a sentinel. The sentinel is the text's
    own digest, so the input cannot forge it. Numbers too long to parse become null.
    """
    field_names, sentinel = list(field_names), F.md5(text)

    def unwrap_if_valid(items: Column) -> Column:
        parsed_sentinel = F.try_variant_get(
            F.get(items, 1)[field_names[0]], "$", "string"
        )
        return F.when(parsed_sentinel == sentinel, F.get(items, 0))

    schema = (
        "array<struct<" + ", ".join(f"{name}: variant" for name in field_names) + ">>"
    )
    is_long = F.octet_length(text) >= 1_000
    sanitized = F.when(
        is_long, F.regexp_replace(text, _LONG_NUMBER_PATTERN, "$1null")
    ).otherwise(text)
    wrapped = F.concat(
        F.lit("["), sanitized, F.lit(f',{{"{field_names[0]}":"'), sentinel, F.lit('"}]')
    )
    items = F.from_json(wrapped, schema, _STRICT_JSON_OPTIONS)
    ends_with_brace = F.rtrim(text, F.lit(_JSON_WHITESPACE)).endswith("}")
    return F.when(
        ends_with_brace, F.get(F.transform(F.array(items), unwrap_if_valid), 0)
    )


def json_text(member: Column) -> Column:
    """Extract a JSON string. Numbers, booleans and nested values become null."""
    is_string = F.schema_of_variant(member) == "STRING"
    return F.when(is_string, F.try_variant_get(member, "$", "string"))


def json_date(member: Column) -> Column:
    """Parse a JSON string as a `yyyy-MM-dd` date."""
    return parse_date(F.try_variant_get(member, "$", "string"))


def json_integer(member: Column) -> Column:
    """Extract an unquoted JSON integer that fits in 32 bits."""
    is_integer = F.schema_of_variant(member) == "BIGINT"
    return F.when(is_integer, F.try_variant_get(member, "$", "bigint").try_cast("int"))


def json_number(member: Column) -> Column:
    """Extract an unquoted JSON number as a finite double."""
    type_name = F.substring_index(F.schema_of_variant(member), "(", 1)
    number = finite_or_null(F.try_variant_get(member, "$", "double"))
    return F.when(type_name.isin("BIGINT", "DECIMAL", "DOUBLE"), number)
