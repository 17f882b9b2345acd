"""Strict JSON object parsing without type coercion.

``from_json`` coerces the number 12 to the string "12", cannot distinguish a missing field from a null,
and returns partial results for malformed input. Spark's variant type avoids these problems, so it is
used for validation and type checks. Values are extracted with ``json_tuple`` because casting a
variant is slow and decodes strings with the JVM's default charset, which may not be UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO 8601 extended format: date, hour and minute, with optional seconds, fraction and UTC offset.
_DATE_TIME = (
    r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?\z"
)
# Also matches the basic format (no separators), hour-only times and decimal commas.
_ANY_DATE_TIME = r"\A(?!0000)(\d{4})-?(\d\d)-?(\d\d)T(\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?\z"
# An ISO 8601 ordinal date (day of year) or week date (week number and weekday).
_ORDINAL_OR_WEEK_DATE = r"\A(\d{4})-?(?:(\d{3})|W(\d\d)-?([1-7]))(?=T)"
_INTEGER = r"\A-?\d+\z"

# Limits of Spark's JSON parser, which are not configurable.
_MAX_TEXT_BYTES = 16 << 20
_MAX_DEPTH = 998
_OVERLONG_TOKEN = r"(?<![\d.])[\d.]{1000}"
_OVERLONG_NAME = r'"[^"]{50000,}+"\s*:'
_STRING = r'"(?:[^"\\]++|\\.)*+"?'


class JsonObject:
    """Typed accessors for selected fields of a JSON string column. Apply them to the output of ``parse``.

    Each ``as_*`` method returns null unless the named field has the expected JSON type.
    """

    def __init__(self, column: str, names: Iterable[str]) -> None:
        self._column, self._names = column, list(names)
        self._values = f"_{column}"

    def parse(self, df: DataFrame) -> DataFrame:
        """Add the parsed JSON columns to ``df``. Never fails on invalid input."""
        # The parser ignores trailing content after the first value. To detect it, wrap the input in an array
        # with its hash as a sentinel: trailing content either fails to parse or changes the second element.
        sentinel = F.xxhash64(self._column)
        wrapped = F.try_parse_json(
            F.concat(
                F.lit("["),
                self._column,
                F.lit(","),
                sentinel.cast("string"),
                F.lit("]"),
            )
        )
        is_single_value = F.try_variant_get("_sealed", "$[1]", "long") == sentinel
        fields_ddl = ", ".join(f"`{name}`: variant" for name in self._names)
        variant_fields = F.when(
            is_single_value,
            F.try_variant_get("_sealed", "$[0]", f"struct<{fields_ddl}>"),
        )
        string_fields = F.json_tuple(self._column, *self._names).alias(
            *(f"{self._values}_{name}" for name in self._names)
        )
        return (
            df.withColumn("_sealed", _evaluate_once(wrapped))
            .withColumn(self._values, _evaluate_once(variant_fields))
            .select("*", string_fields)
        )

    def is_malformed(self) -> Column:
        """Return true unless the input is exactly one well-formed JSON object."""
        return F.col(self._values).isNull()

    def is_oversized(self) -> Column:
        """Return whether the input could not be validated because it exceeds the parser's size or nesting limits."""
        num_bytes = F.octet_length(self._column)
        without_strings = F.regexp_replace(self._column, _STRING, "")
        brackets = F.translate(
            F.regexp_replace(without_strings, r"[^\[\]{}]+", ""), "{}", "[]"
        )
        # Strip the innermost pairs: long flat arrays collapse, while deep nesting leaves a run of opening brackets.
        for _ in range(3):
            brackets = F.replace(brackets, F.lit("[]"))
        is_too_deep = brackets.contains("[" * (_MAX_DEPTH - 3))
        has_overlong_token = without_strings.rlike(_OVERLONG_TOKEN) | F.col(
            self._column
        ).rlike(_OVERLONG_NAME)
        exceeds_limits = (
            (num_bytes > _MAX_TEXT_BYTES) | is_too_deep | has_overlong_token
        )
        # With a plain AND, Spark would evaluate the common subexpression without_strings for every row.
        return F.when(
            self.is_malformed() & (num_bytes > _MAX_DEPTH), exceeds_limits
        ).otherwise(False)

    def has(self, name: str) -> Column:
        """Return whether the field is present, even if its value is JSON null."""
        return self._value(name).isNotNull()

    def is_given(self, name: str) -> Column:
        """Return whether the field is present and non-null."""
        return self.has(name) & ~F.is_variant_null(self._value(name))

    def as_text(self, name: str) -> Column:
        return F.when(self._type(name) == "STRING", self._text(name))

    def as_boolean(self, name: str) -> Column:
        return F.when(
            self._type(name) == "BOOLEAN", self._value(name).try_cast("boolean")
        )

    def as_long(self, name: str) -> Column:
        """Extract an integer that fits in 64 bits. ``2.0`` is not treated as an integer."""
        return F.when(self._type(name) == "BIGINT", self._text(name).try_cast("long"))

    def as_int(self, name: str) -> Column:
        """Extract an integer that fits in 32 bits."""
        return self.as_long(name).try_cast("int")

    def as_number(self, name: str) -> Column:
        return F.when(self._type(name) != "STRING", self._text(name).try_cast("double"))

    def as_identifier(self, name: str) -> Column:
        """Return the field as a string if it is a JSON string or an integer of any size."""
        is_integer = self.is_given(name) & self._text(name).rlike(_INTEGER)
        return F.when((self._type(name) == "STRING") | is_integer, self._text(name))

    def as_timestamp(self, name: str) -> Column:
        """Parse an ISO 8601 date-time string, assuming UTC if it has no offset."""
        text = self._text(name)
        with_seconds = F.overlay(
            text, F.when(F.substring(text, 17, 1) == ":", "").otherwise(":00"), 17, 0
        )
        fallback_match = F.regexp_extract(_with_calendar_date(text), _ANY_DATE_TIME, 0)
        with_separators = F.regexp_replace(
            fallback_match, _ANY_DATE_TIME, r"$1-$2-$3T$4:$5:$6.$7\0$8"
        )
        normalised = F.when(text.rlike(_DATE_TIME), with_seconds).otherwise(
            F.regexp_replace(with_separators, ":(?=[:.])", ":00")
        )
        return F.when(self._type(name) == "STRING", normalised.try_cast("timestamp"))

    def as_object_texts(self, name: str) -> Column:
        """Extract an array of objects as JSON strings, with null for each non-object element."""
        return F.zip_with(
            F.try_variant_get(self._value(name), "$", "array<struct<>>"),
            F.from_json(self._text(name), "array<string>"),
            lambda element, text: F.when(element.isNotNull(), text),
        )

    def _value(self, name: str) -> Column:
        return F.col(self._values)[name]

    def _type(self, name: str) -> Column:
        return F.schema_of_variant(self._value(name))

    def _text(self, name: str) -> Column:
        # json_tuple returns null for every field if any string contains an unpaired surrogate.
        return F.coalesce(f"{self._values}_{name}", self._value(name).cast("string"))


def _with_calendar_date(text: Column) -> Column:
    """Convert a leading ordinal or week date in ``text`` to a calendar date, if it is valid for its year."""
    year, day_of_year, week, weekday = (
        F.regexp_extract(text, _ORDINAL_OR_WEEK_DATE, group).try_cast("int")
        for group in range(1, 5)
    )
    # January 4 is always in ISO week 1.
    jan_4 = F.make_date(year, F.lit(1), F.lit(4))
    date = F.date_add(
        jan_4,
        F.coalesce(day_of_year - 4, 7 * (week - 1) + weekday - 1 - F.weekday(jan_4)),
    )
    is_valid = (F.dayofyear(date) == day_of_year) | (F.weekofyear(date) == week)
    return F.when(
        is_valid,
        F.regexp_replace(text, F.lit(_ORDINAL_OR_WEEK_DATE), date.cast("string")),
    ).otherwise(text)


def _evaluate_once(expr: Column) -> Column:
    """Evaluate ``expr`` once per row. Otherwise Spark inlines the parsing expression into every downstream filter."""
    return F.explode(F.array(expr))
