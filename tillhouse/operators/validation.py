"""Validation rules for submitted customer, seller, product and purchase records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import all_matching_labels
from tillhouse.functions.strict_json import JsonObject

_EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\.[^@\s]+\z"


@dataclass(frozen=True)
class FieldSpec:
    """The JSON reader and validation constraints for a field."""

    read: Callable[[JsonObject, str], Column] = JsonObject.as_text
    optional: bool = False
    max_length: int | None = None
    pattern: str | None = None
    above: int | None = None
    at_least: int | None = None

    def allows(self, value: Column) -> Column:
        """Check that a typed value is non-null and satisfies all constraints."""
        is_valid = value.isNotNull()
        if self.max_length is not None:
            is_valid &= F.length(value) <= self.max_length
        if self.pattern is not None:
            is_valid &= value.rlike(self.pattern)
        if self.above is not None:
            is_valid &= value > self.above
        if self.at_least is not None:
            is_valid &= value >= self.at_least
        return is_valid


FIELD_SPECS = {
    "customers": {
        "first_name": FieldSpec(max_length=100),
        "last_name": FieldSpec(max_length=100),
        "email": FieldSpec(max_length=255, pattern=_EMAIL_PATTERN),
        "phone": FieldSpec(max_length=20, optional=True),
    },
    "sellers": {
        "name": FieldSpec(),
        "email": FieldSpec(pattern=_EMAIL_PATTERN),
        "phone": FieldSpec(),
        "address": FieldSpec(),
    },
    "products": {
        "name": FieldSpec(),
        "description": FieldSpec(),
        "category": FieldSpec(),
        "price": FieldSpec(JsonObject.as_number, above=0),
        "stock": FieldSpec(JsonObject.as_int, at_least=0),
        "image": FieldSpec(optional=True),
    },
    "purchases": {
        "customer_id": FieldSpec(JsonObject.as_long),
        "product_id": FieldSpec(),
        "seller_id": FieldSpec(JsonObject.as_long),
        "quantity": FieldSpec(JsonObject.as_int, above=0),
        "price_at_time": FieldSpec(JsonObject.as_number, optional=True),
        "purchased_at": FieldSpec(JsonObject.as_timestamp, optional=True),
    },
}


def select_requests(requests: DataFrame, entity: str, *verbs: str) -> DataFrame:
    """Filter requests to the given entity and verbs."""
    return requests.filter((F.col("entity") == entity) & F.col("verb").isin(*verbs))


def extract_bulk_records(requests: DataFrame, entity: str) -> DataFrame:
    """Replace ``body`` with ``records``, the JSON strings in its ``entity`` array, or null if it has no such array.

    ``oversized`` flags rows where ``records`` is null because the body exceeds the parser's limits.
    """
    body = JsonObject("body", [entity])
    extracted_cols = body.as_object_texts(entity).alias(
        "records"
    ), body.is_oversized().alias("oversized")
    return body.parse(requests).select(*requests.drop("body").columns, *extracted_cols)


def parse_request_bodies(
    requests: DataFrame, entity: str, partial: Column | bool = False
) -> DataFrame:
    """Replace the record in ``body`` with its typed fields, its ``bad_fields`` and its ``sent_fields``.

    In a ``partial`` record every field may be absent or null.
    """
    body = JsonObject("body", FIELD_SPECS[entity])
    return body.parse(requests).select(
        *requests.drop("body").columns,
        *(
            spec.read(body, name).alias(name)
            for name, spec in FIELD_SPECS[entity].items()
        ),
        _find_invalid_fields(body, entity, partial).alias("bad_fields"),
        all_matching_labels(
            {name: body.has(name) for name in FIELD_SPECS[entity]}
        ).alias("sent_fields"),
    )


def is_invalid() -> Column:
    """Check whether a row from ``parse_request_bodies`` has any invalid fields."""
    return F.size("bad_fields") > 0


def validate_records(requests: DataFrame) -> DataFrame:
    """Validate every record in create requests and bulk uploads."""
    upload_json = JsonObject("body", FIELD_SPECS)
    record_json = JsonObject(
        "body", sorted({name for fields in FIELD_SPECS.values() for name in fields})
    )
    entity_requests = requests.filter(F.col("entity").isin(*FIELD_SPECS))
    create_records = entity_requests.filter(F.col("verb") == "create").select(
        "seq", "entity", F.lit(0).alias("record_index"), "body"
    )
    uploads = upload_json.parse(entity_requests.filter(F.col("verb") == "bulk"))
    bulk_records = uploads.select(
        "seq", "entity", F.posexplode(_dispatch_by_entity(upload_json.as_object_texts))
    )
    invalid_fields = _dispatch_by_entity(
        lambda entity: _find_invalid_fields(record_json, entity)
    )
    # Rebalance so that a single very large upload is validated across many tasks.
    validated = record_json.parse(
        create_records.union(bulk_records).hint("rebalance")
    ).withColumn("bad_fields", invalid_fields)
    return validated.select(
        "seq", "record_index", "entity", (~is_invalid()).alias("valid"), "bad_fields"
    )


def _find_invalid_fields(
    body: JsonObject, entity: str, partial: Column | bool = False
) -> Column:
    """Return the invalid field names in alphabetical order, or ``['body']`` if the record is not a JSON object.

    A record that exceeds the parser's limits yields ``['body_size']``.
    """
    failure_conditions = {}
    for name, spec in FIELD_SPECS[entity].items():
        skip_validation = F.lit(spec.optional or partial) & ~body.is_given(name)
        failure_conditions[name] = ~skip_validation & ~spec.allows(
            spec.read(body, name)
        )
    body_error = F.when(body.is_oversized(), "body_size").otherwise("body")
    return F.when(body.is_malformed(), F.array(body_error)).otherwise(
        all_matching_labels(failure_conditions)
    )


def _dispatch_by_entity(build_expr: Callable[[str], Column]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("entity") == entity, build_expr(entity))
            for entity in FIELD_SPECS
        )
    )
