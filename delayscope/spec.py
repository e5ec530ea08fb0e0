"""Column roles of the order data: label, features known at order time, barred columns.

One spec drives the feature table, the training pipeline, the event parser and
the replay encoder, so that batch, stream and what-if scoring see the same inputs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

LABEL = "label"
KEY = "order_item_id"

# Categorical features (7), in model order.
CATEGORICAL = (
    "shipping_mode", "market", "order_region", "customer_segment",
    "department_id", "category_id", "product_category_id",
)

# Numeric features (10), in model order.
NUMERIC = (
    "days_scheduled", "quantity", "price", "discount", "discount_ratio",
    "latitude", "longitude", "order_hour", "order_dow", "order_month",
)

# Columns that are only known after shipping, or that encode the outcome: they
# leak the label and must never reach the model.
BARRED = (
    "days_real", "ship_date_raw", "ship_ts", "delivery_status", "order_status",
    "profit", "order_profit_per_order", "benefit_per_order", "order_item_profit_ratio",
    "order_date_raw", "late_delivery_risk", "shipping_delay_days", "profit_margin",
)

# Renames from the raw order export to the typed order table.
ORDER_RENAMES = {
    "late_delivery_risk": "label",
    "order_item_product_price": "price",
    "order_item_discount": "discount",
    "order_item_discount_rate": "discount_rate",
    "order_item_quantity": "quantity",
    "order_profit_per_order": "profit",
}

# Keys of one order event as the producer sends them, with our column names
# and Spark types. Stream order: key, time, the 7 categoricals, the numerics.
EVENT_FIELDS = (
    ("order_item_id", "order_item_id", "bigint"),
    ("event_ts", "event_ts", "string"),
    ("Shipping Mode", "shipping_mode", "string"),
    ("Market", "market", "string"),
    ("Order Region", "order_region", "string"),
    ("Customer Segment", "customer_segment", "string"),
    ("Department Id", "department_id", "int"),
    ("Category Id", "category_id", "int"),
    ("Product Category Id", "product_category_id", "int"),
    ("Days for shipment (scheduled)", "days_scheduled", "int"),
    ("Order Item Quantity", "quantity", "int"),
    ("Order Item Product Price", "price", "double"),
    ("Order Item Discount", "discount", "double"),
    ("discount_ratio", "discount_ratio", "double"),
    ("Latitude", "latitude", "double"),
    ("Longitude", "longitude", "double"),
)

# Spark types of the 18 safe columns.
SAFE_TYPES = {
    "label": "int",
    "shipping_mode": "string", "market": "string", "order_region": "string",
    "customer_segment": "string", "department_id": "int", "category_id": "int",
    "product_category_id": "int", "days_scheduled": "int", "quantity": "int",
    "price": "double", "discount": "double", "discount_ratio": "double",
    "latitude": "double", "longitude": "double", "order_hour": "int",
    "order_dow": "int", "order_month": "int",
}


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns feed the model. Rejects any barred column."""

    categorical: tuple[str, ...] = CATEGORICAL
    numeric: tuple[str, ...] = NUMERIC
    label: str = LABEL
    one_hot_threshold: int = 50
    barred: tuple[str, ...] = field(default=BARRED)

    def __post_init__(self) -> None:
        bad = sorted(set(self.categorical + self.numeric) & set(self.barred))
        if bad:
            raise ValueError(f"barred columns may not be model features: {bad}")
        if self.label in self.categorical + self.numeric:
            raise ValueError("the label may not be a feature")

    @property
    def features(self) -> tuple[str, ...]:
        return self.categorical + self.numeric


DEFAULT_SPEC = FeatureSpec()
