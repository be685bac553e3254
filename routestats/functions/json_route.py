"""Column expressions that read the JSON route document of a swap.

A route document looks like
``{"swapInfo": {"routePlans": [{"subRouters": [{"dexes": [{"dex", "weight"}]}]}]}}``.
It is parsed once into a VARIANT, which keeps irregular values (a scalar among
the DEX entries, numbers written as strings, plans given as an object) that a
typed schema would silently drop.

Spark's JSON reader stops after the first complete value and ignores whatever
follows it. To accept only text that is exactly one JSON document, the text is
parsed inside a two-element array whose second element is a fixed marker: the
parse only yields ``[document, marker]`` when nothing trails the document.
Duplicate keys make the parse fail, so such documents count as malformed.
Paths into the parsed value therefore start with ``$[0]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marker appended after the document text to detect trailing content.
DOCUMENT_END_MARK = "␟routestats-end-of-document"

DOC = "$[0]"
ROUTE_PLANS_PATH = "$[0].swapInfo.routePlans"
ROUTE_PLANS_TEXT_PATH = "$.swapInfo.routePlans"

# Largest decimal a weight is read into before rounding; anything wider is not an int.
_WEIGHT_DECIMAL = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_document(text: Column | str, strict: bool = False) -> Column:
    """VARIANT ``[document, marker]`` if ``text`` is one valid JSON document, else NULL.

    With ``strict``, a present payload that is not well-formed fails the query
    instead of giving NULL.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{DOCUMENT_END_MARK}"]')))
    well_formed = (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(DOCUMENT_END_MARK)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()
    if strict:
        failure = F.raise_error(F.concat(F.lit("malformed route payload: "), _col(text)))
        return F.when(_col(text).isNull(), F.lit(None)).when(well_formed, wrapped).otherwise(failure.cast("variant"))
    return F.when(well_formed, wrapped)


def is_well_formed(text: Column | str) -> Column:
    """True when ``text`` is one valid JSON document without duplicate keys."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{DOCUMENT_END_MARK}"]')))
    return F.coalesce(F.try_variant_get(wrapped, "$[1]", "string") == F.lit(DOCUMENT_END_MARK), F.lit(False)) & F.try_variant_get(
        wrapped, "$[2]", "variant"
    ).isNull()


def plans_array(doc: Column) -> Column:
    """``routePlans`` as ``array<variant>`` when it is a JSON array."""
    return F.try_variant_get(doc, ROUTE_PLANS_PATH, "array<variant>")


def plans_object(doc: Column) -> Column:
    """``routePlans`` as ``map<string,variant>`` when it is a JSON object of plans."""
    return F.try_variant_get(doc, ROUTE_PLANS_PATH, "map<string,variant>")


def route_plans(doc: Column) -> Column:
    """All plans of a document as ``array<variant>``: array elements, or an object's member values."""
    return F.coalesce(plans_array(doc), F.map_values(plans_object(doc)))


def indexed_route_plans(doc: Column, text: Column | str) -> Column:
    """Plans with their 0-based position in the document, ``array<struct<plan_index, plan>>``.

    VARIANT objects keep their keys sorted, so for plans given as an object the
    document order of the keys is read from the text; this only runs for such rows.
    """
    as_array = F.transform(plans_array(doc), lambda p, i: F.struct(i.alias("plan_index"), p.alias("plan")))
    keys_in_order = F.json_object_keys(F.get_json_object(_col(text), ROUTE_PLANS_TEXT_PATH))
    as_object = F.when(
        plans_object(doc).isNotNull(),
        F.transform(
            keys_in_order,
            lambda k, i: F.struct(i.alias("plan_index"), F.element_at(plans_object(doc), k).alias("plan")),
        ),
    )
    return F.coalesce(as_array, as_object)


def plan_count(doc: Column) -> Column:
    """Number of plans under ``routePlans`` (array elements or object members), NULL otherwise."""
    as_array, as_object = plans_array(doc), plans_object(doc)
    return F.coalesce(F.when(as_array.isNotNull(), F.size(as_array)), F.when(as_object.isNotNull(), F.size(as_object))).cast("int")


def sub_routers(plan: Column) -> Column:
    """A plan's ``subRouters`` array, NULL if missing or not an array."""
    return F.try_variant_get(plan, "$.subRouters", "array<variant>")


def dex_entries(router: Column) -> Column:
    """A sub-router's ``dexes`` array (any elements), NULL if missing or not an array."""
    return F.try_variant_get(router, "$.dexes", "array<variant>")


def is_object(value: Column) -> Column:
    """True when a VARIANT value is a JSON object."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def raw_dex(entry: Column) -> Column:
    """The ``dex`` value of a DEX entry decoded to text (numbers as written); NULL if absent or null."""
    return F.try_variant_get(entry, "$.dex", "string")


def clean_dex_name(raw: Column) -> Column:
    """The grouping name: the raw value with every double quote removed, nothing else changed."""
    return F.translate(raw, '"', "")


def raw_weight(entry: Column) -> Column:
    """The ``weight`` value as text (strings unquoted), NULL if absent."""
    return F.try_variant_get(entry, "$.weight", "string")


def weight_to_int(text: Column, strict: bool = False) -> Column:
    """Number or numeric string rounded half up to int; NULL for junk or beyond int range.

    With ``strict``, a present weight that is not such a number fails the query.
    """
    value = F.round(text.try_cast(_WEIGHT_DECIMAL), 0).try_cast("int")
    if strict:
        failure = F.raise_error(F.concat(F.lit("weight is not a whole-number value: "), text))
        return F.when(text.isNotNull() & value.isNull(), failure.cast("int")).otherwise(value)
    return value
