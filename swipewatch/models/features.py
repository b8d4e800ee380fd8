"""Transaction feature definitions shared by the models.

Every feature is derived from a single row, so streaming inference is stateless, and none uses the
producer's fraud label, reason or risk score. Each has a small, fixed set of levels, so training
needs only per-level counts, whose number does not grow with the data.
"""

from collections.abc import Sequence

from swipewatch.schema import ENUM_SYMBOLS

MISSING = "missing"


def _log2_bucket_expr(
    expr: str, min_bucket: int, max_bucket: int, bucket_width: int = 1
) -> str:
    bucket = f"floor(log2(greatest({expr}, 1e-9)) / {bucket_width})"
    clamped = f"least(greatest({bucket}, {min_bucket}), {max_bucket})"
    return f"if({expr} IS NULL, '{MISSING}', string({clamped}))"


def _enum_feature_expr(field: str) -> str:
    symbols_sql = ", ".join(f"'{symbol}'" for symbol in ENUM_SYMBOLS[field])
    return f"if(upper(trim({field})) IN ({symbols_sql}), upper(trim({field})), '{MISSING}')"


# SQL expression that computes each feature's categorical level.
FEATURES = {
    "amount_level": _log2_bucket_expr("amount", 0, 13),
    "amount_to_average_level": _log2_bucket_expr(
        "try_divide(amount, customer_profile.average_transaction_amount)", -7, 6
    ),
    "activity_level": _log2_bucket_expr(
        "(customer_profile.transaction_count_24h + 1L)", 0, 5
    ),
    "channel_level": f"coalesce(string(is_online), '{MISSING}')",
    "category_level": _enum_feature_expr("merchant_category"),
    "card_level": _enum_feature_expr("card_type"),
}

# Message fields required to compute the features.
FEATURE_INPUTS = (
    "amount",
    "customer_profile",
    "is_online",
    "merchant_category",
    "card_type",
)


def feature_columns(names: Sequence[str] = tuple(FEATURES)) -> list[str]:
    return [f"{FEATURES[name]} AS {name}" for name in names]
