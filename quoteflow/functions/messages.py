"""Judging and typing price-event messages.

A message is an event when it is UTF-8 text holding one strict JSON object (``NaN``
and ``Infinity`` are not JSON) whose ``event_id``, ``symbol`` and ``ingested_at`` are
non-null strings, whose ``ingested_at`` reads ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00``,
whose ``price_usd`` and ``change_24h_pct`` are numbers a DOUBLE can hold, null or absent, and whose
``source_updated_at`` is an integer, null or absent.  Other fields do not matter.

The text is parsed once into a VARIANT (Spark's strict JSON parser), and field types
are read from the variant, so a quoted number is told apart from a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quoteflow.functions.timefmt import epoch_seconds_to_ntz, iso_text_to_ntz

REQUIRED_FIELDS = ("event_id", "symbol", "ingested_at")

# Reasons a message is set aside, checked in this order.
NOT_JSON = "not_json"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"

_JSON_SPACE = " \t\n\r"


def utf8_text(value: Column) -> Column:
    """The value as text when it is valid UTF-8, else NULL."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def printable_text(value: Column) -> Column:
    """The value as text, invalid UTF-8 sequences replaced; NULL stays NULL."""
    return F.make_valid_utf8(value.cast("string"))


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def marked_json(text: Column) -> Column:
    """The text parsed as the first element of an array that ends with the text's own hash.

    The parser stops after the first value; this way anything more in the text breaks or lengthens the array.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), _mark(text), F.lit('"]')))


def _is_whole(marked: Column, text: Column) -> Column:
    return F.try_variant_get(marked, "$[1]", "string") == _mark(text)


def json_object(text: Column) -> Column:
    """A VARIANT holding the text's JSON object, or NULL when the text is not one JSON object."""
    core = F.btrim(text, F.lit(_JSON_SPACE))
    is_object_text = core.startswith("{") & core.endswith("}")
    pair = F.when(is_object_text, marked_json(text))
    whole = F.transform(F.array(pair), lambda p: F.when(_is_whole(p, text), F.variant_get(p, "$[0]", "variant")))
    return F.get(whole, F.lit(0))


def field_kind(doc: Column, field: str) -> Column:
    """Type name of a top-level field: NULL when absent, ``VOID`` for JSON null."""
    return F.schema_of_variant(F.variant_get(doc, f"$.{field}", "variant"))


def _is_number(kind: Column) -> Column:
    return kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL(")


def _is_integer(kind: Column) -> Column:
    # Integers beyond 64 bits are decimals of 19 digits or more; shorter ones had a ".0".
    return (kind == "BIGINT") | kind.rlike(r"^DECIMAL\((19|[23]\d),0\)$")


def _absent_or_null(kind: Column) -> Column:
    return kind.isNull() | (kind == "VOID")


EVENT_TYPES = {"event_id": "string", "symbol": "string", "ingested_at": "string", "price_usd": "double",
               "change_24h_pct": "double", "source_updated_at": "bigint"}
EVENT_FIELDS = tuple(EVENT_TYPES)


def object_fields(doc: Column, extra_numbers: tuple[str, ...] = (), path: str = "$") -> Column:
    """The event fields and ``extra_numbers`` of the JSON object at ``path``.

    A struct of ``found``, every field as a VARIANT that tells its type, and ``typed``, every field
    as its column's type; both are NULL if there is no object.  Each walks over the object once,
    whatever the number of fields.
    """
    types = EVENT_TYPES | dict.fromkeys(extra_numbers, "double")
    found, typed = (F.try_variant_get(doc, path, f"struct<{', '.join(f'`{name}` {kind}' for name, kind in kinds.items())}>")
                    for kinds in (dict.fromkeys(types, "variant"), types))
    return F.struct(found.alias("found"), typed.alias("typed"))


def text_fields(marked: Column, text: Column, extra_numbers: tuple[str, ...] = ()) -> Column:
    """:func:`object_fields` of a text, ``marked`` being a column with its :func:`marked_json`; NULL
    when the text is not one JSON object."""
    return F.when(_is_whole(marked, text), object_fields(marked, extra_numbers, "$[0]"))


def field_kinds(fields: Column, extra_numbers: tuple[str, ...] = ()) -> Column:
    """Struct of the fields' type names: NULL for an absent field, ``VOID`` for JSON null."""
    return F.struct(*(F.schema_of_variant(fields["found"][name]).alias(name) for name in EVENT_FIELDS + extra_numbers))


def ingestion_time(fields: Column) -> Column:
    """The time that ``ingested_at`` reads, or NULL."""
    return iso_text_to_ntz(fields["typed"]["ingested_at"])


def judge_event(fields: Column, kinds: Column, ingested_at: Column, extra_numbers: tuple[str, ...] = ()) -> Column:
    """Struct of the reason (NULL for an event), the typed event fields and ``extra_numbers``.

    The arguments are columns holding the outputs of :func:`object_fields`, :func:`field_kinds`
    and :func:`ingestion_time`.  All should be computed in earlier projections: they are the
    costly steps, and conditional branches would otherwise repeat them.
    """
    k = {f: kinds.getField(f) for f in EVENT_FIELDS + extra_numbers}
    ingested_at = F.when(k["ingested_at"] == "STRING", ingested_at)
    numbers = {f: F.when(_is_number(k[f]), fields["typed"][f]) for f in ("price_usd", "change_24h_pct", *extra_numbers)}
    price, change = numbers["price_usd"], numbers["change_24h_pct"]
    infinite = F.coalesce(F.abs(price) == float("inf"), F.lit(False)) | F.coalesce(
        F.abs(change) == float("inf"), F.lit(False))
    missing = None
    for f in REQUIRED_FIELDS:
        cond = _absent_or_null(k[f])
        missing = cond if missing is None else (missing | cond)
    well_typed = (
        (k["event_id"] == "STRING") & (k["symbol"] == "STRING") & ingested_at.isNotNull()
        & (_absent_or_null(k["price_usd"]) | _is_number(k["price_usd"]))
        & (_absent_or_null(k["change_24h_pct"]) | _is_number(k["change_24h_pct"]))
        & (_absent_or_null(k["source_updated_at"]) | _is_integer(k["source_updated_at"]))
        & ~infinite
    )
    reason = (F.when(fields["found"].isNull(), F.lit(NOT_JSON))
              .when(missing, F.lit(MISSING_FIELD))
              .when(~well_typed, F.lit(BAD_TYPE)))
    epoch = F.when(_is_integer(k["source_updated_at"]), fields["typed"]["source_updated_at"])
    return F.struct(
        reason.alias("reason"),
        *(F.when(k[f] == "STRING", fields["typed"][f]).alias(f) for f in ("event_id", "symbol")),
        price.alias("price_usd"),
        change.alias("change_24h_pct"),
        epoch_seconds_to_ntz(epoch).alias("source_updated_at"),
        ingested_at.alias("ingested_at"),
        *(numbers[f].alias(f) for f in extra_numbers),
    )


def optional_number(doc: Column, field: str) -> Column:
    """A top-level JSON number as DOUBLE; NULL when absent, null or not a number."""
    return F.when(_is_number(field_kind(doc, field)),
                  F.try_variant_get(doc, f"$.{field}", "double"))
