"""Declared schemas: the source tables as the store defines them, and warehouse targets.

A :class:`TableSpec` carries what Parquet cannot enforce: required columns, text limits
in characters, the primary key, and the numeric range of each narrow column. The
contract checks in :mod:`starvault.operators.contracts` turn a spec into rules.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_SIMPLE_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "int": IntegerType(),
    "string": StringType(),
    "date": DateType(),
    "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def to_data_type(name: str) -> DataType:
    """The Spark type of a declared type name such as ``bigint`` or ``decimal(12,2)``."""
    if name in _SIMPLE_TYPES:
        return _SIMPLE_TYPES[name]
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if m:
        return DecimalType(int(m.group(1)), int(m.group(2)))
    raise ValueError(f"unsupported declared type {name!r}")


@dataclass(frozen=True)
class Column:
    name: str
    type: str
    required: bool = False
    max_length: int | None = None

    @property
    def data_type(self) -> DataType:
        return to_data_type(self.type)

    @property
    def range_checked(self) -> bool:
        """Narrow numeric targets, whose values may not fit: int and decimal."""
        return self.type == "int" or self.type.startswith("decimal")


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    key: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> StructType:
        return StructType([StructField(c.name, c.data_type, True) for c in self.columns])

    def column(self, name: str) -> Column:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)


def _spec(name: str, key: tuple[str, ...], *cols: tuple) -> TableSpec:
    return TableSpec(name, tuple(Column(*c) for c in cols), key)


# --------------------------------------------------------------------------------------
# Source tables, as the operational store declares them (lengths are its varchar limits).
# --------------------------------------------------------------------------------------

SOURCE_SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        _spec("artist", ("artist_id",), ("artist_id", "bigint", True), ("name", "string", False, 120)),
        _spec("genre", ("genre_id",), ("genre_id", "bigint", True), ("name", "string", False, 120)),
        _spec("media_type", ("media_type_id",), ("media_type_id", "bigint", True), ("name", "string", False, 120)),
        _spec("playlist", ("playlist_id",), ("playlist_id", "bigint", True), ("name", "string", False, 120)),
        _spec(
            "album", ("album_id",),
            ("album_id", "bigint", True), ("title", "string", True, 160), ("artist_id", "bigint", True),
        ),
        _spec(
            "employee", ("employee_id",),
            ("employee_id", "bigint", True), ("last_name", "string", True, 20),
            ("first_name", "string", True, 20), ("title", "string", False, 30),
            ("reports_to", "bigint"), ("birth_date", "timestamp_ntz"), ("hire_date", "timestamp_ntz"),
            ("address", "string", False, 70), ("city", "string", False, 40), ("state", "string", False, 40),
            ("country", "string", False, 40), ("postal_code", "string", False, 10),
            ("phone", "string", False, 24), ("fax", "string", False, 24), ("email", "string", False, 60),
        ),
        _spec(
            "track", ("track_id",),
            ("track_id", "bigint", True), ("name", "string", True, 200), ("album_id", "bigint"),
            ("media_type_id", "bigint", True), ("genre_id", "bigint"), ("composer", "string", False, 220),
            ("milliseconds", "bigint", True), ("bytes", "bigint"), ("unit_price", "decimal(10,2)", True),
        ),
        _spec(
            "store_customer", ("customer_id",),
            ("customer_id", "bigint", True), ("first_name", "string", True, 40),
            ("last_name", "string", True, 20), ("company", "string", False, 80),
            ("address", "string", False, 70), ("city", "string", False, 40), ("state", "string", False, 40),
            ("country", "string", False, 40), ("postal_code", "string", False, 10),
            ("phone", "string", False, 24), ("fax", "string", False, 24), ("email", "string", True, 60),
            ("support_rep_id", "bigint"),
        ),
        _spec(
            "invoice", ("invoice_id",),
            ("invoice_id", "bigint", True), ("customer_id", "bigint", True),
            ("invoice_date", "timestamp_ntz", True), ("billing_address", "string", False, 70),
            ("billing_city", "string", False, 40), ("billing_state", "string", False, 40),
            ("billing_country", "string", False, 40), ("billing_postal_code", "string", False, 10),
            ("total", "decimal(10,2)", True),
        ),
        _spec(
            "invoice_line", ("invoice_line_id",),
            ("invoice_line_id", "bigint", True), ("invoice_id", "bigint", True),
            ("track_id", "bigint", True), ("unit_price", "decimal(10,2)", True), ("quantity", "int", True),
        ),
        _spec("playlist_track", ("playlist_id", "track_id"), ("playlist_id", "bigint", True), ("track_id", "bigint", True)),
    ]
}

# Columns of the customer table, in table order, shared by snapshots and the vault.
CUSTOMER_ATTRIBUTES = [
    "first_name", "last_name", "company", "address", "city", "state", "country",
    "postal_code", "phone", "fax", "email",
]
CUSTOMER_COLUMNS = ["customer_id", *CUSTOMER_ATTRIBUTES, "support_rep_id"]

# --------------------------------------------------------------------------------------
# Star schema targets. Text limits are the warehouse's (twice the source's in most
# columns); `created_at` is the load time of the run.
# --------------------------------------------------------------------------------------

DIM_CUSTOMER = _spec(
    "dim_customer", ("customer_id",),
    ("customer_id", "bigint", True), ("first_name", "string", True, 80), ("last_name", "string", True, 40),
    ("company", "string", False, 160), ("address", "string", False, 140), ("city", "string", False, 80),
    ("state", "string", False, 80), ("country", "string", False, 80), ("postal_code", "string", False, 20),
    ("phone", "string", False, 48), ("fax", "string", False, 48), ("email", "string", True, 120),
    ("support_rep_id", "bigint"), ("created_at", "timestamp"),
)

DIM_EMPLOYEE = _spec(
    "dim_employee", ("employee_id",),
    ("employee_id", "bigint", True), ("last_name", "string", True, 40), ("first_name", "string", True, 80),
    ("title", "string", False, 60), ("reports_to", "bigint"), ("birth_date", "timestamp_ntz"),
    ("hire_date", "timestamp_ntz"), ("address", "string", False, 140), ("city", "string", False, 80),
    ("state", "string", False, 80), ("country", "string", False, 80), ("postal_code", "string", False, 20),
    ("phone", "string", False, 48), ("fax", "string", False, 48), ("email", "string", False, 120),
    ("created_at", "timestamp"),
)

DIM_GENRE = _spec(
    "dim_genre", ("genre_id",),
    ("genre_id", "bigint", True), ("name", "string", True, 120), ("created_at", "timestamp"),
)

DIM_TRACK = _spec(
    "dim_track", ("track_id",),
    ("track_id", "bigint", True), ("name", "string", True, 400), ("album_id", "bigint", True),
    ("genre_id", "bigint", True), ("media_type_id", "bigint", True), ("composer", "string", False, 440),
    ("milliseconds", "int", True), ("bytes", "int"), ("unit_price", "decimal(12,2)", True),
    ("created_at", "timestamp"),
)

DIM_ALBUM = _spec(
    "dim_album", ("album_id",),
    ("album_id", "bigint", True), ("title", "string", True, 160), ("artist_id", "bigint", True),
    ("created_at", "timestamp"),
)

DIM_ARTIST = _spec(
    "dim_artist", ("artist_id",),
    ("artist_id", "bigint", True), ("name", "string", True, 120), ("created_at", "timestamp"),
)

DIM_DATE = _spec(
    "dim_date", ("date_key",),
    ("date_key", "int", True), ("date", "date", True), ("day", "int", True), ("month", "int", True),
    ("quarter", "int", True), ("year", "int", True), ("day_of_week", "int", True),
    ("day_name", "string", True, 20), ("month_name", "string", True, 20), ("created_at", "timestamp"),
)

FACT_SALES = _spec(
    "fact_sales", ("sale_id",),
    ("sale_id", "bigint", True), ("invoice_id", "bigint", True), ("employee_id", "bigint", True),
    ("customer_id", "bigint", True), ("track_id", "bigint", True), ("artist_id", "bigint", True),
    ("album_id", "bigint", True), ("invoice_date", "date", True), ("unit_price", "decimal(12,2)", True),
    ("quantity", "int", True), ("total_amount", "decimal(12,2)", True), ("created_at", "timestamp"),
)

MART_SALES_BY_CUSTOMER = _spec(
    "mart_sales_by_customer", ("customer_id",),
    ("customer_id", "bigint"), ("full_name", "string"), ("country", "string"),
    ("first_purchase", "date"), ("last_purchase", "date"), ("revenue", "decimal(12,2)"),
    ("quantity", "bigint"),
)

MART_SALES_BY_ARTIST = _spec(
    "mart_sales_by_artist", ("invoice_date", "artist_name", "genre_name"),
    ("invoice_date", "date"), ("artist_name", "string"), ("genre_name", "string"),
    ("avg_price_track", "decimal(12,2)"), ("revenue", "decimal(12,2)"), ("quantity", "decimal(12,2)"),
)

MART_SALES_BY_ARTIST_CORRECTED = _spec(
    "mart_sales_by_artist_corrected", ("invoice_date", "artist_id", "genre_name"),
    ("invoice_date", "date"), ("artist_id", "bigint"), ("artist_name", "string"), ("genre_name", "string"),
    ("avg_price_track", "decimal(12,2)"), ("revenue", "decimal(12,2)"), ("quantity", "decimal(12,2)"),
)

MART_SALES_BY_EMPLOYEE = _spec(
    "mart_sales_by_employee", ("employee_id",),
    ("employee_id", "bigint"), ("full_name", "string"), ("clients_count", "bigint"),
    ("purchase_count", "bigint"), ("revenue_amount", "decimal(12,2)"),
)

MART_SALES_BY_EMPLOYEE_CORRECTED = TableSpec(
    "mart_sales_by_employee_corrected", MART_SALES_BY_EMPLOYEE.columns, MART_SALES_BY_EMPLOYEE.key
)

STAR_SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        DIM_CUSTOMER, DIM_EMPLOYEE, DIM_GENRE, DIM_TRACK, DIM_ALBUM, DIM_ARTIST, DIM_DATE, FACT_SALES,
        MART_SALES_BY_CUSTOMER, MART_SALES_BY_ARTIST, MART_SALES_BY_ARTIST_CORRECTED,
        MART_SALES_BY_EMPLOYEE, MART_SALES_BY_EMPLOYEE_CORRECTED,
    ]
}

FACT_SALES_REJECTS = _spec(
    "fact_sales_rejects", ("invoice_line_id",),
    ("invoice_line_id", "bigint", True), ("invoice_id", "bigint"), ("track_id", "bigint"),
    ("reason", "string", True, 20),
)
STAR_SPECS[FACT_SALES_REJECTS.name] = FACT_SALES_REJECTS
