"""Schemas of the source tables and the feature table, as ``name: SQL type`` mappings."""

from collections.abc import Mapping

KEY = "restaurant_id"
PRICE = "total_service_price"
MONEY_TOTAL_TYPE = "decimal(28,2)"

SOURCE_SCHEMAS = {
    "restaurants": {
        "id": "bigint",
        "fantasy_name": "string",
        "has_clube": "boolean",
        "has_ifood": "boolean",
        "is_multistore": "boolean",
        "is_multistore_child": "boolean",
        "has_nfce": "boolean",
        "only_delivery": "boolean",
        "has_stone_pos": "boolean",
        "sessions_count": "bigint",
        "mrr": "decimal(18,2)",
        "created_at": "timestamp_ntz",
        "deleted_at": "timestamp_ntz",
    },
    "restaurant_users": {KEY: "bigint"},
    "table_sessions": {
        "id": "bigint",
        KEY: "bigint",
        "created_at": "timestamp_ntz",
        PRICE: "decimal(18,2)",
    },
    "individual_bills": {"session_id": "bigint", PRICE: "decimal(18,2)"},
    "ignored_restaurants": {KEY: "bigint"},
    "scoring_lines": {"line_id": "bigint", "file_name": "string", "line": "string"},
}

# Feature table columns, in CSV order. "soma" is revenue and "comandas" is paid tabs, for each of
# the last three weeks. The "_x" suffix marks dispersion of revenue, and "_y" dispersion of tabs.
FEATURE_TABLE_SCHEMA = {
    KEY: "bigint",
    "fantasy_name": "string",
    "has_club": "int",
    "has_ifood": "int",
    "is_multistore_related": "int",
    "has_fiscal": "int",
    "only_delivery": "int",
    "has_stone": "int",
    "sessions_count": "bigint",
    "mrr": "double",
    "created_at": "timestamp_ntz",
    "deleted_at": "timestamp_ntz",
    "survival_days": "double",
    "is_deleted": "int",
    "total_users": "bigint",
    "soma_ult_sem": "double",
    "soma_sem_anterior": "double",
    "soma_2_sem_anteriores": "double",
    "variance_x": "double",
    "std_dev_x": "double",
    "comandas_ult_sem": "bigint",
    "comandas_sem_anterior": "bigint",
    "comandas_2_sem_anteriores": "bigint",
    "variance_y": "double",
    "std_dev_y": "double",
    "average_table_session": "double",
}

_NON_FEATURE_COLUMNS = {
    KEY,
    "fantasy_name",
    "has_stone",
    "created_at",
    "deleted_at",
    "survival_days",
    "is_deleted",
}
FEATURES = tuple(
    name for name in FEATURE_TABLE_SCHEMA if name not in _NON_FEATURE_COLUMNS
)

# The application's session counter has no history, so using it at a past date leaks future data.
POINT_IN_TIME_FEATURES = tuple(name for name in FEATURES if name != "sessions_count")

SEGMENT_FLAGS = (
    "has_club",
    "has_ifood",
    "is_multistore_related",
    "has_fiscal",
    "only_delivery",
)
PRODUCT_FLAGS = (*SEGMENT_FLAGS, "has_stone")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column mapping to a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
