"""Fetched API payloads: splitting bodies into records by declared shape.

A body that is a JSON array yields its elements whatever shape was declared.
An object yields itself when declared ``object`` and the elements of its
``items`` array when declared ``items`` (none if the key is absent).  Every
other body is a dead letter: ``not_json`` if it does not parse, else
``unexpected_shape``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.functions.parsing import opens_with, single_json


def _classified(payloads: DataFrame) -> DataFrame:
    """Adds ``_parsed``: the body's records as ``elements`` (NULL if it has none to give), and whether it is ``json``."""
    body, shape = F.col("body"), F.col("response_shape")

    def split(value: Column) -> Column:
        items = F.try_variant_get(value, "$.items", "variant")
        # An absent or JSON-null ``items`` gives zero records.
        listed = F.when(items.isNull() | F.is_variant_null(items), F.array().cast("array<variant>")).otherwise(
            F.try_variant_get(value, "$.items", "array<variant>")
        )
        elements = (
            F.when(value.isNull(), F.lit(None))
            .when(opens_with(body, "["), F.try_variant_get(value, "$", "array<variant>"))
            .when(opens_with(body, "{") & (shape == "object"), F.array(value))
            .when(opens_with(body, "{") & (shape == "items"), listed)
        )
        return F.struct(elements.alias("elements"), value.isNotNull().alias("json"))

    # The body is parsed where the function's argument is computed, and nowhere else.
    return payloads.withColumn("_parsed", F.get(F.transform(F.array(single_json(body)), split), F.lit(0)))


def _reason(parsed: Column) -> Column:
    return F.when(~parsed["json"], F.lit("not_json")).when(parsed["elements"].isNull(), F.lit("unexpected_shape"))


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Payload rows with ``record_count`` (0 for dead letters) and ``reason`` (NULL if accepted)."""
    parsed = F.col("_parsed")
    count = F.coalesce(F.size(parsed["elements"]), F.lit(0)).alias("record_count")
    return _classified(payloads).select(*payloads.columns, count, _reason(parsed).alias("reason"))


def _elements(payloads: DataFrame) -> DataFrame:
    """One row per record, as a VARIANT ``element`` with its ``record_index``.

    The outer form also gives a row for bodies without records, dropped
    afterwards: for the plain one Spark would first filter on the array, which
    parses every body once more.
    """
    exploded = _classified(payloads).select(*payloads.columns, F.posexplode_outer("_parsed.elements").alias("record_index", "element"))
    return exploded.where(F.col("record_index").isNotNull())


def payload_records(payloads: DataFrame) -> DataFrame:
    """One row per record with ``record_index`` from 0 and ``record`` as JSON text.

    Carries every payload column along.
    """
    return _elements(payloads).withColumn("record", F.to_json("element")).drop("element")


def stamped_records(payloads: DataFrame, ts_text: Column, date_text: Column) -> DataFrame:
    """As ``payload_records``, with ``ingested_timestamp`` and ``ingested_date`` added to each record or replaced."""
    return _elements(payloads).withColumn("record", stamp_record(F.col("element"), ts_text, date_text)).drop("element")


def payload_dead_letters(payloads: DataFrame) -> DataFrame:
    """Payloads that yield no landing, with the reason."""
    return classify_payloads(payloads).where(F.col("reason").isNotNull()).drop("record_count")


def stamp_record(record: Column, ts_text: Column, date_text: Column) -> Column:
    """A VARIANT record as JSON text with ``ingested_timestamp`` and ``ingested_date`` added or replaced.

    Other fields are kept, including NULL ones.  A record that is not an
    object is returned unchanged.
    """
    as_map = F.try_variant_get(record, "$", "map<string,variant>")
    kept = F.map_filter(as_map, lambda k, _: ~k.isin("ingested_timestamp", "ingested_date"))
    stamps = F.create_map(
        F.lit("ingested_timestamp"),
        F.parse_json(F.concat(F.lit('"'), ts_text, F.lit('"'))),
        F.lit("ingested_date"),
        F.parse_json(F.concat(F.lit('"'), date_text, F.lit('"'))),
    )
    return F.when(as_map.isNotNull(), F.to_json(F.map_concat(kept, stamps))).otherwise(F.to_json(record))


# DuckDB formulations used as independent checks.
PAYLOAD_SHAPES_SQL = """
SELECT capture_id, account_id, dataset, response_shape,
  CASE
    WHEN NOT json_valid(body) THEN 'not_json'
    WHEN json_type(body) = 'ARRAY' THEN NULL
    WHEN json_type(body) = 'OBJECT' AND response_shape = 'object' THEN NULL
    WHEN json_type(body) = 'OBJECT' AND response_shape = 'items'
         AND coalesce(json_type(body, '$.items'), 'NULL') IN ('ARRAY', 'NULL') THEN NULL
    ELSE 'unexpected_shape'
  END AS reason,
  CASE
    WHEN NOT json_valid(body) THEN 0
    WHEN json_type(body) = 'ARRAY' THEN json_array_length(body)
    WHEN json_type(body) = 'OBJECT' AND response_shape = 'object' THEN 1
    WHEN json_type(body) = 'OBJECT' AND response_shape = 'items' AND json_type(body, '$.items') = 'ARRAY'
      THEN json_array_length(body, '$.items')
    ELSE 0
  END AS record_count
FROM payloads
"""

PAYLOAD_DEAD_LETTERS_SQL = f"""
SELECT capture_id, dataset, response_shape, reason FROM ({PAYLOAD_SHAPES_SQL}) WHERE reason IS NOT NULL
"""

INGEST_COUNTS_SQL = f"""
SELECT dataset, count(*) AS payloads, sum(record_count)::BIGINT AS records, count(reason) AS dead_letters
FROM ({PAYLOAD_SHAPES_SQL}) GROUP BY ROLLUP (dataset)
"""

# Records of accepted payloads, one per element, with their position.
PAYLOAD_RECORDS_SQL = f"""
WITH a AS (
  SELECT capture_id, account_id, dataset, captured_at, body,
    CASE
      WHEN json_type(body) = 'ARRAY' THEN '$'
      WHEN response_shape = 'items' THEN '$.items'
    END AS base,
    record_count
  FROM ({PAYLOAD_SHAPES_SQL}) s JOIN payloads USING (capture_id, account_id, dataset, response_shape)
  WHERE reason IS NULL AND record_count > 0
)
SELECT capture_id, dataset, i::INTEGER AS record_index,
  CASE WHEN base IS NULL THEN body ELSE json_extract(body, base || '[' || i || ']')::VARCHAR END AS record
FROM a, range(0, CAST(record_count AS BIGINT)) t(i)
"""
