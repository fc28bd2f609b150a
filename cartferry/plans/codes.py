"""Enumerated codes used by the legacy and target shops."""

from __future__ import annotations

from enum import IntEnum


class OrderState(IntEnum):
    """Order state codes. Identical in both shops, so they are migrated unchanged."""

    AWAITING_PAYMENT = 0
    PAID = 1
    SHIPPED = 2
    COMPLETED = 3
    REFUND_REQUESTED = 8
    REFUND_CONFIRMED = 9
    REFUNDED = 10
    CANCELLED = -10


class Sex(IntEnum):
    """Codes for the legacy ``gender`` and target ``sex`` columns."""

    MALE = 1
    FEMALE = 2
    UNDISCLOSED = 3


class MemberGroup(IntEnum):
    """Codes for the target ``group_id`` column, which replaces the legacy ``user_type``."""

    ORDINARY = 4
    STAFF = 5
    PARTNER = 6


class MemberStatus(IntEnum):
    """Codes for the target member ``status`` column, which replaces the legacy ``blocked_at``."""

    NORMAL = 1
    BLOCKED = 3


SOLD_STATES = (OrderState.PAID, OrderState.SHIPPED, OrderState.COMPLETED)
PAID_STATES = (
    *SOLD_STATES,
    OrderState.REFUND_REQUESTED,
    OrderState.REFUND_CONFIRMED,
    OrderState.REFUNDED,
)

# Target id of the only payment provider used by the legacy shop.
PAYMENT_PROVIDER = 5
