"""Model-reply expressions: recover one JSON object from free text and read its fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keys a reply must carry, per task, to be used.
REQUIRED_KEYS = {
    "product": ["canonical_startup_name", "primary_product_name", "pricing_model"],
    "job": ["company", "is_remote", "role_family"],
}
# All reply fields read as text; numbers keep their written form and JSON null stays null.
REPLY_FIELDS_SCHEMA = (
    "struct<canonical_startup_name string, primary_product_name string, pricing_model string, "
    "company string, is_remote string, role_family string>"
)
# Strings are kept verbatim while white space between JSON tokens is dropped. The possessive repetition
# keeps long strings from filling the matcher's stack.
_JSON_TOKENS = r"(\"(?:[^\"\\]|\\.)*+\")|[ \t\n\r]+"


def recover_json_expr(reply: Column) -> Column:
    """The text from the first '{' to the last '}' when it is exactly one JSON object, compacted."""
    candidate = F.regexp_extract(reply, r"(?s)\{.*\}", 0)
    wrapped = F.try_parse_json(F.concat(F.lit("["), candidate, F.lit("]")))
    is_one = F.array_size(F.try_variant_get(wrapped, "$", "array<variant>")) == 1
    is_object = F.schema_of_variant(F.variant_get(wrapped, "$[0]", "variant")).startswith("OBJECT")
    compact = F.regexp_replace(candidate, _JSON_TOKENS, "$1")
    ok = (candidate != "") & wrapped.isNotNull() & is_one & is_object
    return F.when(ok, compact)


def reply_fields(json_text: Column) -> Column:
    """Struct of the reply fields, each as text."""
    return F.from_json(json_text, REPLY_FIELDS_SCHEMA)


def has_keys(json_text: Column, keys: list[str]) -> Column:
    present = F.json_object_keys(json_text)
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.array_contains(present, k)
    return cond


def reply_valid_expr(task: Column, json_text: Column) -> Column:
    return (
        F.when(task == "product", has_keys(json_text, REQUIRED_KEYS["product"]))
        .when(task == "job", has_keys(json_text, REQUIRED_KEYS["job"]))
        .otherwise(F.lit(False))
    )


def remote_flag_expr(raw: Column) -> Column:
    """A reply's is_remote: boolean true, or a string equal to 'true' in any case."""
    return F.coalesce(F.lower(raw) == "true", F.lit(False))
