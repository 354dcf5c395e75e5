"""Declared schemas of the ten retail tables and the category lists the analyses use."""

from __future__ import annotations

import re

from pyspark.sql import types as T


_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "TIMESTAMP": T.TimestampType(),
    "DECIMAL(12,2)": T.DecimalType(12, 2),
    "DECIMAL(18,4)": T.DecimalType(18, 4),
}


def _schema(columns: str) -> T.StructType:
    """Build a schema from ``"name TYPE, name TYPE"``; all columns are nullable."""
    fields = []
    for spec in re.split(r",\s*(?![^()]*\))", columns):
        name, type_name = spec.split(None, 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


CUSTOMER_INFO = _schema(
    "customer_id BIGINT, gender STRING, education STRING, avg_yearly_income STRING"
)
STORE_INFO = _schema(
    "store_id BIGINT, store_type STRING, store_city STRING, store_state STRING, store_sqft INT"
)
FOOD_INFO = _schema(
    "food_id BIGINT, brand_name STRING, srp DECIMAL(12,2), food_name STRING"
)
PROMOTION = _schema("promotion_id BIGINT, promotion_name STRING")
SALES_FACT = _schema(
    "sale_id BIGINT, store_id BIGINT, store_sales DECIMAL(18,4), store_cost DECIMAL(18,4), "
    "sales_country STRING, sold_at TIMESTAMP, ingested_at TIMESTAMP"
)
SALE_FOOD = _schema("sale_id BIGINT, food_id BIGINT")
CUSTOMER_FOOD = _schema("customer_id BIGINT, food_id BIGINT")
FOOD_STORE = _schema("food_id BIGINT, store_id BIGINT")
CUSTOMER_STORE = _schema("customer_id BIGINT, store_id BIGINT")
CUSTOMER_PROMO = _schema("customer_id BIGINT, promotion_id BIGINT")
CUSTOMER_MEDIA = _schema("customer_id BIGINT, media_type STRING")
STORE_POSITION = _schema("store_id BIGINT, latitude DOUBLE, longitude DOUBLE")

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "customer_info": CUSTOMER_INFO,
    "store_info": STORE_INFO,
    "food_info": FOOD_INFO,
    "promotion": PROMOTION,
    "sales_fact": SALES_FACT,
    "customer_food": CUSTOMER_FOOD,
    "food_store": FOOD_STORE,
    "customer_store": CUSTOMER_STORE,
    "customer_promo": CUSTOMER_PROMO,
    "customer_media": CUSTOMER_MEDIA,
}
# Tables that analyses can read beside the ten that are ingested and validated.
READABLE_SCHEMAS: dict[str, T.StructType] = {
    **TABLE_SCHEMAS,
    "sale_food": SALE_FOOD,
    "customer_info_next": CUSTOMER_INFO,
    "store_position": STORE_POSITION,
}
TABLE_NAMES: tuple[str, ...] = tuple(TABLE_SCHEMAS)
DIMENSIONS = ("customer_info", "store_info", "food_info", "promotion")

# Genders, in the order used for reports.
GENDERS = ("M", "F")

# Education levels: the listed order is both the report order and the tie order when a
# group's most common level is chosen.
EDUCATION_LEVELS = (
    "Graduate Degree",
    "Partial College",
    "High School Degree",
    "Bachelors Degree",
    "Partial High School",
)

# Income bands in display (ascending) order.
INCOME_BANDS = (
    "$10K - $30K",
    "$30K - $50K",
    "$50K - $70K",
    "$70K - $90K",
    "$90K - $110K",
    "$110K - $130K",
    "$130K - $150K",
    "$150K +",
)

# Income bands in the order that breaks ties when a group's most common band is chosen
# (the earlier entry wins). This is deliberately not the display order.
INCOME_TIE_ORDER = (
    "$150K +",
    "$70K - $90K",
    "$30K - $50K",
    "$50K - $70K",
    "$10K - $30K",
    "$130K - $150K",
    "$90K - $110K",
    "$110K - $130K",
)

# Short column stems for the income bands, in display order.
INCOME_STEMS = (
    "10k_30k",
    "30k_50k",
    "50k_70k",
    "70k_90k",
    "90k_110k",
    "110k_130k",
    "130k_150k",
    "150k",
)

# Standard advertising media and their column names, in report order.
MEDIA_TYPES = (
    "TV",
    "Radio",
    "Daily Paper",
    "Sunday Paper",
    "Street Flyer",
    "In-Store Coupon",
    "Email",
    "Mobile App",
    "Billboard",
    "Mail Catalog",
)
MEDIA_COLUMNS = (
    "tv",
    "radio",
    "daily_paper",
    "sunday_paper",
    "street_flyer",
    "in_store_coupon",
    "email",
    "mobile_app",
    "billboard",
    "mail_catalog",
)

# Sales countries as recorded by the tills.
SALES_COUNTRIES = ("USA", "Mexico", "Canada")

# Columns whose values must come from a closed list, per table.
CLOSED_LISTS: dict[str, dict[str, tuple[str, ...]]] = {
    "customer_info": {
        "gender": GENDERS,
        "education": EDUCATION_LEVELS,
        "avg_yearly_income": INCOME_BANDS,
    },
    "customer_media": {"media_type": MEDIA_TYPES},
    "sales_fact": {"sales_country": SALES_COUNTRIES},
}

# Which dimension an id column of a fact or link table refers to.
REFERENCES: dict[str, tuple[str, str]] = {
    "customer_id": ("customer_info", "customer_id"),
    "store_id": ("store_info", "store_id"),
    "food_id": ("food_info", "food_id"),
    "promotion_id": ("promotion", "promotion_id"),
}
