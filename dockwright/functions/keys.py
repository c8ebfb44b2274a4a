"""Column-name tests used by the key audits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def is_warehouse_key(name: str) -> bool:
    """Warehouse surrogate key names: ``dw`` prefix in any case, lower-case ``id`` suffix.

    ``dw_customer_id``, ``DW_customer_id``, ``dwid`` and ``dwell_grid`` pass;
    ``DW_CUSTOMER_ID``, ``customer_id`` and ``dw_customer_key`` do not.
    """
    return name.lower().startswith("dw") and name.endswith("id")


def shared_key_columns(
    main: DataFrame, check: DataFrame, is_key: Callable[[str], bool] = is_warehouse_key
) -> list[str]:
    """Key columns present, with the same spelling, in both tables (main's column order)."""
    check_cols = set(check.columns)
    return [c for c in main.columns if is_key(c) and c in check_cols]
