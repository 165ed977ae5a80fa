"""The post wire record: seven text fields joined by a two-character delimiter.

Field order: space-joined hashtags, text, latitude, longitude, account creation
time, display name, receive time. An empty field means an absent value. There is
no quoting, so a delimiter inside the text shifts every later field; such records
are rejected rather than stored shifted.

Everything here is a built-in Column expression, so encoding and decoding run
inside whole-stage code generation with no Python in the hot path.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Field separator of post records: U+00BA U+00BF.
DELIMITER = "º¿"
# Layout of both times in a record, always UTC, to the second.
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
TIME_REGEX = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
# A decimal number as Java prints or reads it, exponent allowed ("41.5", "1.0E-4").
NUMBER_REGEX = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"

# Rejection reasons, in the order they are checked.
REASONS = ("null_key", "null_value", "field_count", "bad_timestamp", "bad_coordinate")
N_FIELDS = 7


def _text(c: Column) -> Column:
    return F.coalesce(c, F.lit(""))


def format_time(c: Column) -> Column:
    """Render a timestamp to the second, in the session zone (UTC)."""
    return F.date_format(c, "yyyy-MM-dd HH:mm:ss")


def java_double_text(c: Column) -> Column:
    """Shortest decimal text of a double in Java's layout ('41.5', '0.0', '1.0E-4')."""
    return c.cast("string")


def encode_value(hashtags: Column, text: Column, latitude: Column, longitude: Column,
                 user_created_at: Column, user_name: Column, received_at: Column) -> Column:
    """Join the seven fields; every field is coalesced to '' so none is skipped."""
    parts = [
        _text(F.array_join(hashtags, " ")),
        _text(text),
        _text(java_double_text(latitude)),
        _text(java_double_text(longitude)),
        _text(format_time(user_created_at)),
        _text(user_name),
        _text(format_time(received_at)),
    ]
    return F.concat_ws(DELIMITER, *parts)


def split_fields(value: Column) -> Column:
    """Split on every delimiter, keeping empty fields (also trailing ones).

    A record written without an author in the nine-field form (fields 4-7 empty,
    receive time ninth) is repaired to the seven-field form.
    """
    raw = F.split(value, DELIMITER, -1)
    nine_field_form = (F.size(raw) == 9) & (F.get(raw, 4) == "") & (F.get(raw, 5) == "") \
        & (F.get(raw, 6) == "") & (F.get(raw, 7) == "")
    repaired = F.array(*[F.get(raw, i) for i in range(4)], F.lit(""), F.lit(""), F.get(raw, 8))
    return F.when(nine_field_form, repaired).otherwise(raw)


def parse_time(c: Column) -> Column:
    """A strict 'yyyy-MM-dd HH:mm:ss' UTC time, or NULL."""
    return F.when(c.rlike(TIME_REGEX), F.try_to_timestamp(c, F.lit(TIME_FORMAT)))


def parse_number(c: Column) -> Column:
    """A decimal number (exponent allowed) as a double, or NULL."""
    return F.when(c.rlike(NUMBER_REGEX), c.try_cast("double"))


def reject_reason(key: Column, value: Column, fields: Column) -> Column:
    """The first failing check of a record, or NULL for a storable record."""
    f = [F.get(fields, i) for i in range(N_FIELDS)]
    bad_time = parse_time(f[6]).isNull() | ((f[4] != "") & parse_time(f[4]).isNull())
    bad_coordinate = (((f[2] != "") & parse_number(f[2]).isNull())
                      | ((f[3] != "") & parse_number(f[3]).isNull()))
    return (F.when(key.isNull(), "null_key")
            .when(value.isNull(), "null_value")
            .when(F.size(fields) != N_FIELDS, "field_count")
            .when(bad_time, "bad_timestamp")
            .when(bad_coordinate, "bad_coordinate"))


def decoded_columns(fields: Column) -> dict[str, Column]:
    """Typed post columns of a valid record. Empty fields are NULL, except the text."""
    f = [F.get(fields, i) for i in range(N_FIELDS)]
    return {
        "hashtags": F.array_remove(F.split(f[0], " ", -1), ""),
        "text": f[1],
        "latitude": F.when(f[2] != "", parse_number(f[2])),
        "longitude": F.when(f[3] != "", parse_number(f[3])),
        "user_created_at": F.when(f[4] != "", parse_time(f[4])),
        "user_name": F.when(f[5] != "", f[5]),
        "received_at": parse_time(f[6]),
    }
