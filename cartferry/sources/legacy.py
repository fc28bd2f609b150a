"""Input tables and their declared schemas.

``legacy_*`` tables come from the legacy shop; ``prior_*`` tables hold the target shop's pre-migration data.
Only a table's first column is guaranteed non-null. Others may contain nulls, unknown codes or orphaned foreign keys.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, DecimalType, IntegralType

from cartferry.files import Folder
from cartferry.operators.layout import (
    BIGINT,
    DATE,
    INT,
    MONEY,
    TEXT,
    TIME,
    TINYINT,
    layout,
    require_columns,
)
from cartferry.runtime import map_concurrently
from cartferry.sources.warehouse import Warehouse

AREAS = "legacy_areas"
USERS = "legacy_users"
ORDERS = "legacy_orders"
ORDER_ITEMS = "legacy_order_items"
COUPONS = "legacy_coupons"
NOTIFIES = "legacy_payment_notifies"
COMMENTS = "legacy_comments"
COMMENT_DUMP = "legacy_comment_dump"
ORDER_CHANGES = "legacy_order_changes"
PRIOR_AREAS = "prior_shop_areas"
PRIOR_USERS = "prior_shop_user"
PRIOR_MEMBERS = "prior_shop_member"
PRIOR_ORDERS = "prior_shop_order"
PRIOR_ORDER_GOODS = "prior_shop_order_goods"
PRIOR_COMMENTS = "prior_shop_comment"
PRIOR_REFUNDS = "prior_shop_refund"

SHOP_TABLES = (AREAS, USERS, ORDERS, ORDER_ITEMS, COUPONS, NOTIFIES, COMMENTS)

_ORDER_TYPES = dict(
    id=BIGINT,
    salt=TEXT,
    user_id=BIGINT,
    state=INT,
    shipping_contact_name=TEXT,
    shipping_zipcode=TEXT,
    shipping_telephone=TEXT,
    shipping_address=TEXT,
    shipping_mobile=TEXT,
    items_total_price=MONEY,
    shipping_fee=MONEY,
    shipping_state=TEXT,
    shipping_city=TEXT,
    shipping_district=TEXT,
    cancel_time=TIME,
    request_refundment_time=TIME,
    affirm_refundment_time=TIME,
    complete_refundment_time=TIME,
    created_at=TIME,
    deal_time=TIME,
    send_goods_at=TIME,
    complete_time=TIME,
    updated_at=TIME,
    invoice_type=INT,
    buyer_order_message=TEXT,
    seller_memo=TEXT,
    invoice_title=TEXT,
    total_price=MONEY,
    integral=INT,
    order_type=TEXT,
)

SCHEMAS = {
    AREAS: layout(
        id=BIGINT, parent_id=BIGINT, lft=INT, rgt=INT, name=TEXT, active=TINYINT
    ),
    USERS: layout(
        id=BIGINT,
        username=TEXT,
        encrypted_password=TEXT,
        password_salt=TEXT,
        email=TEXT,
        name=TEXT,
        telephone=TEXT,
        mobile=TEXT,
        address=TEXT,
        qq=TEXT,
        msn=TEXT,
        gender=INT,
        birthday=DATE,
        integral=INT,
        zipcode=TEXT,
        user_type=TEXT,
        blocked_at=TIME,
        created_at=TIME,
        last_sign_in_at=TIME,
    ),
    ORDERS: layout(**_ORDER_TYPES),
    ORDER_ITEMS: layout(
        id=BIGINT,
        order_id=BIGINT,
        product_id=BIGINT,
        unit_price=MONEY,
        quantity=INT,
        swap_colors=TEXT,
        swap_colors_content=TEXT,
    ),
    COUPONS: layout(
        id=BIGINT,
        coupon_string=TEXT,
        coupon_number=TEXT,
        coupon_name=TEXT,
        obtain_reason=TEXT,
        limit_price=MONEY,
        discount_fee=MONEY,
        user_id=BIGINT,
        is_used=TINYINT,
        order_id=BIGINT,
        coupon_start=TIME,
        coupon_end=TIME,
        created_at=TIME,
        updated_at=TIME,
    ),
    NOTIFIES: layout(
        id=BIGINT,
        order_id=BIGINT,
        total_fee=MONEY,
        notify_time=TIME,
        trade_status=TEXT,
        body=TEXT,
        buyer_email=TEXT,
        buyer_id=TEXT,
        exterface=TEXT,
        is_success=TEXT,
        notify_id=TEXT,
        notify_type=TEXT,
        out_trade_no=TEXT,
        payment_type=TEXT,
        seller_email=TEXT,
        seller_id=TEXT,
        subject=TEXT,
        trade_no=TEXT,
        sign=TEXT,
        sign_type=TEXT,
    ),
    COMMENTS: layout(
        id=BIGINT,
        user_id=BIGINT,
        product_id=BIGINT,
        order_item_id=BIGINT,
        content=TEXT,
        disabled=TINYINT,
        is_like=TINYINT,
        created_at=TIME,
    ),
    COMMENT_DUMP: layout(line_no=BIGINT, raw_line=TEXT),
    ORDER_CHANGES: layout(change_id=BIGINT, op=TEXT, changed_at=TIME, **_ORDER_TYPES),
    PRIOR_ORDERS: layout(
        id=BIGINT,
        order_no=TEXT,
        user_id=BIGINT,
        pay_type=INT,
        distribution=INT,
        status=TINYINT,
        pay_status=TINYINT,
        distribution_status=TINYINT,
        accept_name=TEXT,
        postcode=TEXT,
        telphone=TEXT,
        country=INT,
        province=INT,
        city=INT,
        area=INT,
        address=TEXT,
        mobile=TEXT,
        payable_amount=MONEY,
        real_amount=MONEY,
        payable_freight=MONEY,
        real_freight=MONEY,
        pay_time=TIME,
        send_time=TIME,
        create_time=TIME,
        completion_time=TIME,
        accept_time=TIME,
        invoice=INT,
        invoice_title=TEXT,
        postscript=TEXT,
        note=TEXT,
        if_del=TINYINT,
        insured=MONEY,
        if_insured=TINYINT,
        pay_fee=MONEY,
        taxes=MONEY,
        discount=MONEY,
        if_print=TINYINT,
        prop=TEXT,
        exp=INT,
        point=INT,
        type=TINYINT,
        order_amount=MONEY,
        order_type=TINYINT,
    ),
    PRIOR_AREAS: layout(area_id=BIGINT, parent_id=BIGINT, area_name=TEXT, sort=INT),
    PRIOR_USERS: layout(id=BIGINT, username=TEXT, password=TEXT, email=TEXT),
    PRIOR_MEMBERS: layout(
        user_id=BIGINT,
        true_name=TEXT,
        telephone=TEXT,
        mobile=TEXT,
        area=TEXT,
        contact_addr=TEXT,
        qq=TEXT,
        msn=TEXT,
        sex=TINYINT,
        birthday=DATE,
        group_id=INT,
        exp=INT,
        point=INT,
        message_ids=TEXT,
        time=TIME,
        zip=TEXT,
        status=TINYINT,
        prop=TEXT,
        balance=MONEY,
        custom=TEXT,
        last_login=TIME,
    ),
    PRIOR_ORDER_GOODS: layout(
        id=BIGINT,
        order_id=BIGINT,
        goods_id=BIGINT,
        img=TEXT,
        product_id=BIGINT,
        goods_price=MONEY,
        real_price=MONEY,
        goods_nums=INT,
        goods_weight=MONEY,
        color=TEXT,
        goods_array=TEXT,
    ),
    PRIOR_COMMENTS: layout(
        id=BIGINT,
        user_id=BIGINT,
        goods_id=BIGINT,
        order_no=TEXT,
        contents=TEXT,
        point=INT,
        disable=TINYINT,
        status=TINYINT,
        is_like=TINYINT,
        time=TIME,
        comment_time=TIME,
    ),
    PRIOR_REFUNDS: layout(
        id=BIGINT,
        order_id=BIGINT,
        user_id=BIGINT,
        amount=MONEY,
        requested_at=TIME,
        reason=TEXT,
    ),
}


class TableReader(Protocol):
    """Interface for reading tables by name, implemented by ``Warehouse`` and ``Database`` among others."""

    def __contains__(self, name: str) -> bool: ...

    def read(self, name: str) -> DataFrame: ...


# A plain string is treated as the path of a ParquetFolder.
Source = str | TableReader


@dataclass(frozen=True)
class ParquetFolder:
    """A folder with one ``<table>.parquet`` file or directory per table."""

    spark: SparkSession
    location: str

    def __contains__(self, name: str) -> bool:
        return Folder(self.spark, self.location).exists(f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.location}/{name}.parquet")


@dataclass(frozen=True)
class CatalogDatabase:
    """A database in the session's catalog."""

    spark: SparkSession
    database: str

    def __contains__(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{name}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self.database}.{name}")


@dataclass(frozen=True)
class OverlayReader:
    """Reads tables rewritten by a cleanup job from ``front``, falling back to ``behind`` for all others."""

    front: Warehouse
    behind: Source

    def __contains__(self, name: str) -> bool:
        return name in self._holder(name)

    def read(self, name: str) -> DataFrame:
        return self._holder(name).read(name)

    def _holder(self, name: str) -> TableReader:
        return (
            self.front
            if name in self.front
            else as_reader(self.front.spark, self.behind)
        )


@dataclass(frozen=True)
class AliasedReader:
    """Maps logical table names to a source's physical names, such as ``{"legacy_users": "users"}``."""

    tables: TableReader
    table_names: Mapping[str, str]

    def __contains__(self, name: str) -> bool:
        return self.table_names.get(name, name) in self.tables

    def read(self, name: str) -> DataFrame:
        return self.tables.read(self.table_names.get(name, name))


def as_reader(spark: SparkSession, source: Source) -> TableReader:
    return source if hasattr(source, "read") else ParquetFolder(spark, str(source))


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table and conform it to its declared schema.

    The stored schema is validated against the declared one first. Passing the declared schema to the Parquet
    reader instead would silently fill missing columns with nulls.
    """
    df = as_reader(spark, source).read(name)
    expected_schema = SCHEMAS[name]
    if df.schema == expected_schema:
        return df
    require_columns(name, df.columns, expected_schema.names)
    actual_types = {field.name.lower(): field.dataType for field in df.schema}
    for field in expected_schema:
        if not _is_convertible(actual_types[field.name], field.dataType):
            raise ValueError(
                f"{name}.{field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    return df.to(expected_schema)


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read several tables concurrently, validating their schemas before any processing starts."""
    return map_concurrently(spark, lambda name: read_table(spark, source, name), names)


def read_shop(spark: SparkSession, source: Source, *names: str) -> dict[str, DataFrame]:
    """Read the given tables into a dict keyed by name. Defaults to all seven legacy shop tables."""
    names = tuple(dict.fromkeys(names)) or SHOP_TABLES
    return dict(zip(names, read_tables(spark, source, *names)))


def _is_convertible(actual: DataType, expected: DataType) -> bool:
    """Check type compatibility. Integer and decimal types may differ in width; an overflow then fails the read."""
    if isinstance(expected, IntegralType):
        return isinstance(actual, IntegralType) or (
            isinstance(actual, DecimalType) and actual.scale == 0
        )
    if isinstance(expected, DecimalType):
        return isinstance(actual, DecimalType) and actual.scale <= expected.scale
    return actual == expected
