"""Column expressions that decode and encode post and like events.

A message value is checked strictly, the way a typed JSON reader would:
it must be UTF-8 text holding exactly one JSON object whose fields are
among the ten event fields and hold scalars only.  Parsing goes through
Spark's VARIANT type so that each field's JSON type is known and numbers
keep the digits they were written with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chirpflow.schemas import EVENT_COLUMNS, EVENT_FIELDS

EMPTY = "empty"
MALFORMED = "malformed"
UNKNOWN_FIELD = "unknown_field"
NO_TWEET = "no_tweet"
VALID = "valid"

_KNOWN = "array(" + ", ".join(f"'{name}'" for name in EVENT_FIELDS) + ")"


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
#: Objects and arrays are looked into this deep for the end of a field's value.
_DEPTH = 12


def _nested(depth: int) -> str:
    """Pattern for a JSON object or array with others up to ``depth`` inside."""
    inner = f"|{_nested(depth - 1)}" if depth else ""
    return rf'[\[{{](?:[^\[\]{{}}"]++|{_STRING}{inner})*+[\]}}]'


def as_written(text: Column, field: str, parsed: Column) -> Column:
    """A top-level field's text, with numbers as they stand in the JSON ``text``.

    Parsing turns 1.50 into 1.5, 1e3 into 1000.0 and -0 into 0; only then is
    the number looked up in the text.
    """
    before = rf'(?:[^\[\]{{}}"]++|(?!"{field}"\s*:){_STRING}|{_nested(_DEPTH)})*+'
    token = F.regexp_extract(text, rf'(?s)^\s*\{{{before}"{field}"\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
    changed = parsed.rlike(r"^-?([0-9]+\.|0$|Infinity)")
    # Nested, so that the text is searched for changed numbers only.
    return F.when(changed, F.when(token != "", token).otherwise(parsed)).otherwise(parsed)


def _only_value(text: Column, kind: str, options: dict[str, str]) -> Column:
    """``text`` parsed as one value of ``kind`` with nothing after it, else null.

    JSON readers stop at the end of the first value.  In an array with an empty
    object behind it, whatever follows that value breaks the array or makes it longer.
    """
    values = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), f"array<{kind}>", options)
    # A lambda names the parsed values; written out twice, they would be parsed twice.
    return F.transform(F.array(values), lambda found: F.when(F.size(found) == 2, found[0]))[0]


def json_object(value: Column) -> Column:
    """The value parsed as a JSON object (``map<string, variant>``), else null.

    Binary values must be valid UTF-8; anything that is not one JSON object
    (arrays, scalars, truncated text, ``*``) gives null.
    """
    text = F.concat(F.lit("["), value.cast("string"), F.lit(",{}]"))
    values = F.try_parse_json(text).try_cast("array<variant>")
    return F.when(F.is_valid_utf8(value) & (F.size(values) == 2), values[0].try_cast("map<string,variant>"))


def json_fields(value: Column) -> Column:
    """The value's top-level fields as ``map<string, string>``, else null.

    One JSON parse gives every field as text: strings as they are, numbers
    as written, nested objects and arrays as their JSON text.  Null when the
    value is not UTF-8 text holding a JSON object.
    """
    return F.when(F.is_valid_utf8(value), _only_value(value.cast("string"), "map<string,string>", _STRICT))


def parse_once(df: DataFrame, column: str) -> DataFrame:
    """Pass ``column`` through a one-element explode, fixing where it is computed.

    Filters on columns derived from a parsed value cannot be pushed below a
    generator, so the optimizer does not copy an expensive parse into
    pushed-down filters (which would parse every value twice).
    """
    return df.withColumn(column, F.explode(F.array(F.col(column))))


def variant_text(obj: Column, field: str) -> Column:
    """One field of a parsed object as text: strings as is, numbers as written."""
    return obj.getItem(field).cast("string")


def _holds_nested(value: Column) -> Column:
    """True when some field of the JSON object holds an object or an array."""
    return F.exists(
        F.map_values(json_object(value)),
        lambda v: F.schema_of_variant(v).startswith("OBJECT") | F.schema_of_variant(v).startswith("ARRAY"),
    )


def event_status(value: Column, fields: Column, require_tweet_id: bool = False) -> Column:
    """Why a record is rejected, or ``valid``; the checks run in a fixed order.

    ``fields`` is :func:`json_fields` of the value.  Only when a field's
    text starts like an object or an array is the value parsed again with
    types (as a VARIANT) to tell a nested value from a string.
    """
    looks_nested = F.exists(
        F.map_values(fields),
        lambda v: F.coalesce(v.startswith("{") | v.startswith("["), F.lit(False)),
    )
    unknown = F.exists(F.map_keys(fields), lambda k: ~F.array_contains(F.expr(_KNOWN), k))
    status = (
        F.when(value.isNull() | (F.octet_length(value) == 0), F.lit(EMPTY))
        .when(fields.isNull(), F.lit(MALFORMED))
        .when(looks_nested & F.coalesce(_holds_nested(value), F.lit(True)), F.lit(MALFORMED))
        .when(unknown, F.lit(UNKNOWN_FIELD))
    )
    if require_tweet_id:
        status = status.when(fields.getItem("tweetId").isNull(), F.lit(NO_TWEET))
    return status.otherwise(F.lit(VALID))


def retweet_flag_to_bool(flag: Column) -> Column:
    """``y``/``Y`` is a repost, ``n``/``N`` is not, anything else is unknown."""
    return F.when(flag.isin("y", "Y"), F.lit(True)).when(flag.isin("n", "N"), F.lit(False))


def bool_to_retweet_flag(is_retweet: Column) -> Column:
    return F.when(is_retweet, F.lit("y")).otherwise(F.lit("n"))


def with_decoded_event(
    df: DataFrame, value: str = "rec_value", require_tweet_id: bool = False
) -> DataFrame:
    """Add ``status`` and the ten event fields (library column names).

    Fields are null unless the status is ``valid``.  ``is_retweet`` is the
    repost flag decoded to a boolean.
    """
    parsed = parse_once(df.withColumn("_fields", json_fields(F.col(value))), "_fields")
    status = event_status(F.col(value), F.col("_fields"), require_tweet_id)
    parsed = parse_once(parsed.withColumn("status", status), "status")
    ok = F.col("status") == VALID
    fields = [
        F.when(ok, as_written(F.col(value).cast("string"), wire, F.col("_fields").getItem(wire))).alias(EVENT_COLUMNS[wire])
        for wire in EVENT_FIELDS
    ]
    out = parsed.select("*", *fields).drop("_fields")
    return out.withColumn("is_retweet", retweet_flag_to_bool(F.col("is_retweet_flag")))


def event_json(
    event_type: Column,
    text: Column,
    tweet_id: Column,
    retweet_flag: Column,
    author: Column,
    conference: Column,
    hashtag: Column,
    language: Column,
    created_at: Column,
    original_tweet_id: Column,
) -> Column:
    """JSON text of one event object with every field present, nulls explicit."""
    payload = F.struct(
        event_type.cast("string").alias("eventType"),
        text.cast("string").alias("text"),
        tweet_id.cast("string").alias("tweetId"),
        retweet_flag.cast("string").alias("isARetweet"),
        author.cast("string").alias("author"),
        conference.cast("string").alias("tagFilter"),
        hashtag.cast("string").alias("hashtag"),
        language.cast("string").alias("language"),
        created_at.cast("string").alias("createdAt"),
        original_tweet_id.cast("string").alias("originalTweetId"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})
