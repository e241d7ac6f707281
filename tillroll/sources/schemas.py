"""Declared schemas of the ten store tables, and of the lists that describe the catalogue.

Money is DECIMAL(12,2), fractions DECIMAL(4,2), keys BIGINT and times are
TIMESTAMP_NTZ (no zone).  ``REFERENCES`` lists every foreign key between the
tables as (child table, child column, parent table, parent column).
"""

from __future__ import annotations

from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(12, 2)
_FRACTION = T.DecimalType(4, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "genre": _schema(("genre_id", _L), ("name", _S)),
    "artist": _schema(("artist_id", _L), ("name", _S)),
    "album": _schema(("album_id", _L), ("title", _S), ("artist_id", _L)),
    "track": _schema(
        ("track_id", _L), ("name", _S), ("album_id", _L), ("media_type_id", _L), ("genre_id", _L),
        ("composer", _S), ("milliseconds", _L), ("bytes", _L), ("unit_price", _MONEY),
    ),
    "employee": _schema(
        ("employee_id", _L), ("first_name", _S), ("last_name", _S), ("title", _S),
        ("reports_to", _L), ("hire_date", _TS), ("country", _S),
    ),
    "campaign": _schema(
        ("campaign_id", _L), ("name", _S), ("channel", _S), ("start_ts", _TS), ("end_ts", _TS),
        ("country", _S), ("discount", _FRACTION),
    ),
    "patron": _schema(
        ("customer_id", _L), ("first_name", _S), ("last_name", _S), ("company", _S), ("address", _S),
        ("city", _S), ("state", _S), ("country", _S), ("postal_code", _S), ("phone", _S), ("fax", _S),
        ("email", _S), ("support_rep_id", _L), ("segment", _S),
    ),
    "invoice": _schema(
        ("invoice_id", _L), ("customer_id", _L), ("invoice_date", _TS), ("billing_address", _S),
        ("billing_city", _S), ("billing_state", _S), ("billing_country", _S),
        ("billing_postal_code", _S), ("total", _MONEY),
    ),
    "invoice_line": _schema(
        ("invoice_line_id", _L), ("invoice_id", _L), ("track_id", _L), ("unit_price", _MONEY),
        ("quantity", _I), ("discount", _FRACTION), ("employee_id", _L),
    ),
    "activity": _schema(
        ("event_id", _L), ("customer_id", _L), ("ts", _TS), ("received_ts", _TS), ("action", _S),
        ("campaign_id", _L), ("amount", _MONEY), ("props", _S),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Lists beside the store tables: kinds of files, and playlists with their tracks.
SCHEMAS |= {
    "media_type": _schema(("media_type_id", _L), ("name", _S)),
    "playlist": _schema(("playlist_id", _L), ("name", _S)),
    "playlist_track": _schema(("playlist_id", _L), ("track_id", _L)),
}

# Foreign keys between store tables: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("invoice", "customer_id", "patron", "customer_id"),
    ("activity", "customer_id", "patron", "customer_id"),
    ("invoice_line", "invoice_id", "invoice", "invoice_id"),
    ("invoice_line", "track_id", "track", "track_id"),
    ("track", "album_id", "album", "album_id"),
    ("album", "artist_id", "artist", "artist_id"),
    ("track", "genre_id", "genre", "genre_id"),
    ("invoice_line", "employee_id", "employee", "employee_id"),
    ("patron", "support_rep_id", "employee", "employee_id"),
    ("employee", "reports_to", "employee", "employee_id"),
    ("activity", "campaign_id", "campaign", "campaign_id"),
)


def key_column(table: str) -> str:
    """The first column of a table, its identifying key."""
    return SCHEMAS[table].fields[0].name
