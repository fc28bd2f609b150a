"""The ten target tables: their installed schemas and the schema changes required to load legacy data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql.types import StructField, StructType

from cartferry.operators.layout import (
    BIGINT,
    BOOLEAN,
    INT,
    MONEY,
    TEXT,
    TIME,
    TINYINT,
    AddColumn,
    ChangeColumn,
    DropColumn,
    SchemaChange,
    add_columns,
    column,
    evolve_schema,
    layout,
)
from cartferry.plans.codes import OrderState, Sex
from cartferry.sources import legacy
from cartferry.sources.warehouse import Warehouse

VARCHAR_LENGTH = 255
UNSIGNED_INT_RANGE = (0, 2**32 - 1)

# Payment notification fields copied to each receipt as string columns prefixed with "ali_".
PROVIDER_FIELDS = (
    "body",
    "buyer_email",
    "buyer_id",
    "exterface",
    "is_success",
    "notify_id",
    "notify_time",
    "notify_type",
    "out_trade_no",
    "payment_type",
    "seller_email",
    "seller_id",
    "subject",
    "total_fee",
    "trade_no",
    "trade_status",
    "sign",
    "sign_type",
)

# Order timestamp columns missing from the installed schema. They are added under their legacy names.
ADDED_ORDER_TIMES = (
    "cancel_time",
    "request_refundment_time",
    "affirm_refundment_time",
    "complete_refundment_time",
    "updated_at",
)


@dataclass(frozen=True, eq=False)
class TargetTable:
    """A target table definition. ``source`` is the legacy table it is loaded from, if any."""

    name: str
    key: str
    source: str | None
    installed: StructType
    changes: Sequence[SchemaChange] = ()

    @property
    def layout(self) -> StructType:
        return evolve_schema(self.installed, self.changes)

    def layout_in(self, target: Warehouse) -> StructType:
        """Return the evolved schema for ``target``, keeping site-specific columns and dropping working columns."""
        schema = (
            target.table(self.name).schema if self.name in target else self.installed
        )
        return evolve_schema(
            StructType(
                [field for field in schema if not field.metadata.get("working")]
            ),
            self.changes,
        )


def _varchar(name: str, **options) -> StructField:
    return column(name, TEXT, max_length=VARCHAR_LENGTH, **options)


def _describe_codes(codes: type[IntEnum]) -> str:
    return ", ".join(f"{code} {code.name.lower().replace('_', ' ')}" for code in codes)


SHOP_AREAS = TargetTable(
    "shop_areas",
    key="area_id",
    source=legacy.AREAS,
    installed=legacy.SCHEMAS[legacy.PRIOR_AREAS],
    changes=[
        AddColumn(
            column("lft", INT, required=True, comment="Left nested-set bound"),
            after="parent_id",
        ),
        AddColumn(
            column("rgt", INT, required=True, comment="Right nested-set bound"),
            after="lft",
        ),
        AddColumn(
            column("active", TINYINT, required=True, default=0, comment="1 in use"),
            after="area_name",
        ),
    ],
)

SHOP_USER = TargetTable(
    "shop_user",
    key="id",
    source=legacy.USERS,
    installed=evolve_schema(
        legacy.SCHEMAS[legacy.PRIOR_USERS],
        [ChangeColumn(column("username", TEXT, unique=True))],
    ),
    changes=[
        ChangeColumn(
            _varchar("username", required=True, comment="Display name; may repeat")
        ),
        ChangeColumn(
            column(
                "password", TEXT, max_length=128, required=True, comment="Password hash"
            )
        ),
        AddColumn(
            _varchar("password_salt", required=True, comment="Salt of the hash"),
            after="password",
        ),
        ChangeColumn(column("email", TEXT, unique=True, comment="Login")),
    ],
)

SHOP_MEMBER = TargetTable(
    "shop_member",
    key="user_id",
    source=legacy.USERS,
    installed=legacy.SCHEMAS[legacy.PRIOR_MEMBERS],
    changes=[
        ChangeColumn(_varchar("qq", comment="Chat handle")),
        ChangeColumn(
            column(
                "sex",
                TINYINT,
                required=True,
                default=Sex.UNDISCLOSED,
                comment=_describe_codes(Sex),
            )
        ),
        AddColumn(_varchar("history"), after="custom"),
    ],
)

SHOP_ORDER = TargetTable(
    "shop_order",
    key="id",
    source=legacy.ORDERS,
    installed=legacy.SCHEMAS[legacy.PRIOR_ORDERS],
    changes=[
        ChangeColumn(
            _varchar(
                "distribution", comment="Delivery details from the warehouse system"
            )
        ),
        ChangeColumn(
            column("status", TINYINT, default=0, comment=_describe_codes(OrderState))
        ),
        ChangeColumn(_varchar("province", comment="Name of the province")),
        ChangeColumn(_varchar("city", comment="Name of the city")),
        ChangeColumn(_varchar("area", comment="Name of the district")),
        *add_columns(
            [column(name, TIME) for name in ADDED_ORDER_TIMES], after="real_freight"
        ),
        DropColumn("accept_time"),
        ChangeColumn(_varchar("order_type", required=True, comment="Kind of order")),
    ],
)

SHOP_ORDER_GOODS = TargetTable(
    "shop_order_goods",
    key="id",
    source=legacy.ORDER_ITEMS,
    installed=legacy.SCHEMAS[legacy.PRIOR_ORDER_GOODS],
    changes=[
        AddColumn(
            _varchar("color_content", required=True, comment="Name of the colour"),
            after="color",
        ),
        ChangeColumn(_varchar("img", comment="Product picture")),
    ],
)

SHOP_COUPON = TargetTable(
    "shop_coupon",
    key="id",
    source=legacy.COUPONS,
    installed=layout(
        id=BIGINT,
        name=TEXT,
        rule=MONEY,
        money=MONEY,
        isActivity=TINYINT,
        startTime=TIME,
        endTime=TIME,
        updateTime=TIME,
    ),
    changes=[
        AddColumn(
            _varchar(
                "obtain_reason", required=True, comment="Why the coupons are handed out"
            )
        ),
        AddColumn(
            _varchar(
                "old_string", required=True, comment="Campaign code in the old shop"
            )
        ),
        AddColumn(
            column(
                "reg_obtain",
                BOOLEAN,
                required=True,
                default=False,
                comment="Given on sign-up",
            )
        ),
    ],
)

SHOP_COUPON_NUMBER = TargetTable(
    "shop_coupon_number",
    key="id",
    source=legacy.COUPONS,
    installed=layout(
        id=BIGINT,
        number=TEXT,
        cid=BIGINT,
        userid=BIGINT,
        money=MONEY,
        status=TINYINT,
        isUse=TINYINT,
        startTime=TIME,
        endTime=TIME,
        createTime=TIME,
    ),
    changes=[
        AddColumn(
            column("order_id", BIGINT, default=0, comment="Order it was spent on, or 0")
        )
    ],
)

SHOP_REFUNDMENT_DOC = TargetTable(
    "shop_refundment_doc",
    key="id",
    source=None,
    installed=legacy.SCHEMAS[legacy.PRIOR_REFUNDS],
)

SHOP_COLLECTION_DOC = TargetTable(
    "shop_collection_doc",
    key="id",
    source=legacy.NOTIFIES,
    installed=layout(
        id=BIGINT,
        order_id=BIGINT,
        user_id=BIGINT,
        amount=MONEY,
        time=TIME,
        payment_id=INT,
        pay_status=TINYINT,
        if_del=TINYINT,
    ),
    changes=[
        ChangeColumn(
            column(
                "user_id",
                BIGINT,
                value_range=UNSIGNED_INT_RANGE,
                comment="Payer, if known",
            )
        ),
        *add_columns(
            [_varchar(f"ali_{name}") for name in PROVIDER_FIELDS], after="user_id"
        ),
    ],
)

SHOP_COMMENT = TargetTable(
    "shop_comment",
    key="id",
    source=legacy.COMMENTS,
    installed=legacy.SCHEMAS[legacy.PRIOR_COMMENTS],
    changes=[
        ChangeColumn(
            column(
                "status",
                TINYINT,
                required=True,
                default=0,
                comment="0 hidden, 1 visible",
            )
        ),
        DropColumn("disable"),
    ],
)

TARGET_TABLES = (
    SHOP_AREAS,
    SHOP_USER,
    SHOP_MEMBER,
    SHOP_ORDER,
    SHOP_ORDER_GOODS,
    SHOP_COUPON,
    SHOP_COUPON_NUMBER,
    SHOP_REFUNDMENT_DOC,
    SHOP_COLLECTION_DOC,
    SHOP_COMMENT,
)

LOADED_TABLES = tuple(table for table in TARGET_TABLES if table.source)
