"""The schema that a feed of JSON records really has."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow import session
from ledgerflow.functions.transactions import is_json_object, parsed_json
from ledgerflow.operators.records import distinct_records, keyed_with_value, materialized
from ledgerflow.plans.transactions import CLASSIFIED_TRANSACTIONS_CTE
from ledgerflow.sources.landed import read_landed

JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def json_fields(raw: DataFrame) -> DataFrame:
    """field, type, records, first_ts, last_ts and optional of the outermost fields of all keyed JSON objects.

    A number is an integer when it is written without fraction and exponent,
    whatever its size. A parsed value no longer tells 1 from 1.0, so the text of
    the field's last occurrence decides.
    """
    docs = distinct_records(keyed_with_value(raw)).select("ts", "value", parsed_json(F.col("value")).alias("doc"))
    objects = docs.where(F.col("doc").isNotNull() & is_json_object(F.col("value")))
    texts = F.map_entries(F.from_json("value", "map<string,string>"))
    fields = objects.select("ts", texts.alias("texts"), F.explode(F.map_entries(F.try_variant_get("doc", "$", "map<string,variant>"))).alias("f"))
    text = F.element_at(F.filter("texts", lambda e: e["key"] == F.col("f.key")), -1)["value"]
    kinds = fields.select("ts", F.col("f.key").alias("field"), text.alias("text"), F.schema_of_variant("f.value").alias("kind"))
    other = (F.when(F.startswith(F.col("kind"), F.lit("ARRAY")), "array").when(F.startswith(F.col("kind"), F.lit("OBJECT")), "object")
             .when(F.regexp_like("text", F.lit("^-?[0-9]+$")), "integer").otherwise("number"))
    named = F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair]), F.col("kind")), other)
    figures = [F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")]
    by_type = materialized(kinds.groupBy("field", named.alias("type")).agg(*figures))
    in_all = by_type.groupBy("field").agg(F.sum("records").alias("holding"))
    total = objects.agg(F.count(F.lit(1))).scalar()
    return by_type.join(in_all, "field").select("field", "type", "records", "first_ts", "last_ts", (F.col("holding") < total).alias("optional"))


def transactions_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the transaction feed with their JSON types, and whether they may be missing."""
    return json_fields(read_landed(session.prepare(spark), data_dir, "bank_transactions"))


TRANSACTIONS_SCHEMA_SQL = f"""WITH {CLASSIFIED_TRANSACTIONS_CTE},
f AS (SELECT k AS field, record_id, CASE WHEN t = 'VARCHAR' THEN 'string' WHEN t IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(t)
             WHEN regexp_full_match(v, '-?[0-9]+') THEN 'integer' ELSE 'number' END AS type FROM lastmem),
n AS (SELECT field, count(*) AS holding FROM f GROUP BY field)
SELECT field, type, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
       any_value(holding) < (SELECT count(*) FROM cls WHERE r0 IS NULL) AS optional
FROM f JOIN n USING (field) JOIN rec USING (record_id) GROUP BY field, type"""
