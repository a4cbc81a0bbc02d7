"""Set-based catalog queries that decide what each table's diff looks like."""

from snapfeed.plans.catalog import (
    TablePlan, collect_plans, plan_diffs, profile_columns, select_keys,
    select_tables, unresolved_tables,
)

__all__ = ["TablePlan", "collect_plans", "plan_diffs", "profile_columns",
           "select_keys", "select_tables", "unresolved_tables"]
