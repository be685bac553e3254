"""The JSON-lines feed: each line is one swap record as a JSON object.

Lines are parsed into VARIANT so that values of any JSON type can be turned into
text the way the Parquet records hold them (a numeric ``orderId`` becomes its
decimal text). Acceptance rules: one JSON object with a string ``chain``, a
valid ``YYYY-MM-DD`` ``date`` and an ``hour`` that is an integer 0-23 or a
decimal string of one. Redelivered lines (identical text) count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routestats.functions import json_route as J
from routestats.operators.filters import keep_flagged
from routestats.schemas import SWAP_COLUMNS

_TEXT_FIELDS = ("orderId", "inputToken", "outputToken", "request", "BlockTime", "chain")

# Columns of an accepted feed record, in the order the feed's consumers use.
RECORD_COLUMNS = ["chain", "date", "hour", "orderId", "inputToken", "outputToken", "request", "BlockTime"]


def _field(doc: Column, name: str, kind: str) -> Column:
    return F.try_variant_get(doc, f"{J.DOC}.{name}", kind)


def _hour(doc: Column) -> Column:
    """Integer hour, from a JSON integer or a decimal string of one; NULL otherwise."""
    as_text = _field(doc, "hour", "string")
    is_digits = as_text.rlike(r"^-?[0-9]+\z")
    value = F.when(is_digits, as_text.try_cast("int"))
    return value


def _date(doc: Column) -> Column:
    text = _field(doc, "date", "string")
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(text, "yyyy-MM-dd"))


def _is_string(doc: Column, name: str) -> Column:
    return F.schema_of_variant(F.try_variant_get(doc, f"{J.DOC}.{name}", "variant")) == F.lit("STRING")


def parse_lines(lines: DataFrame, text_col: str = "line") -> DataFrame:
    """Every line with its parsed fields and an ``accepted`` flag and ``reason``.

    Fields are NULL when absent; ``date`` and ``hour`` are NULL when invalid.
    """
    doc = F.col("_doc")
    parsed = lines.withColumn("_doc", J.parse_document(text_col))
    is_obj = J.is_object(F.try_variant_get(doc, J.DOC, "variant"))
    fields = [_field(doc, name, "string").alias(name) for name in _TEXT_FIELDS]
    out = parsed.select(
        "*",
        *fields,
        _date(doc).alias("date"),
        _hour(doc).alias("hour"),
        is_obj.alias("_is_obj"),
        _is_string(doc, "chain").alias("_chain_is_text"),
    )
    hour_ok = F.col("hour").between(0, 23)
    reason = (
        F.when(doc.isNull(), F.lit("not one valid JSON document"))
        .when(~F.col("_is_obj"), F.lit("not a JSON object"))
        .when(~F.coalesce(F.col("_chain_is_text"), F.lit(False)), F.lit("chain missing or not a string"))
        .when(F.col("date").isNull(), F.lit("date missing or not YYYY-MM-DD"))
        .when(~F.coalesce(hour_ok, F.lit(False)), F.lit("hour missing or not an integer 0-23"))
    )
    return out.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull()).drop(
        "_doc", "_is_obj", "_chain_is_text"
    )


def scan_ndjson_lines(lines: DataFrame) -> DataFrame:
    """Every line that is one JSON object, as a swap record; repeated deliveries kept."""
    parsed = parse_lines(lines)
    ok = F.col("reason").isNull() | ~F.col("reason").isin("not one valid JSON document", "not a JSON object")
    return keep_flagged(parsed.select(*SWAP_COLUMNS, ok.alias("_ok")), "_ok")


def read_ndjson(spark: SparkSession, path: str) -> DataFrame:
    """Read newline-delimited JSON text files as swap records, keeping every parsable object line."""
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return scan_ndjson_lines(lines)


def accepted_records(lines: DataFrame) -> DataFrame:
    """Distinct accepted lines (identical text counts once) as swap records, with the ``line`` itself last.

    De-duplication is by line text, so a redelivery is dropped whichever copy
    arrives first; the shuffle is keyed by the text itself.
    """
    parsed = parse_lines(lines.select("line").distinct())
    return keep_flagged(parsed.select(*RECORD_COLUMNS, "line", "accepted"), "accepted")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that are not accepted, with their id and the reason."""
    parsed = parse_lines(lines).withColumn("rejected", ~F.col("accepted"))
    return keep_flagged(parsed.select("line_id", "received_at", "line", "reason", "rejected"), "rejected")
