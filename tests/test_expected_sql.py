"""Every query with expected-result SQL returns what the SQL returns, on clean and odd tables."""

from __future__ import annotations

import pytest

from table_checks import duck, rows_of, same_multiset, table_folders
from tillroll.plans import (
    analytics,
    analytics_sql,
    deliveries,
    deliveries_sql,
    dimensions,
    dimensions_sql,
    generate,
    generate_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
)

CASES = {
    "member_total_sales": (reports.member_total_sales, reports_sql.MEMBER_TOTAL_SALES_SQL),
    "member_avg_basket": (reports.member_avg_basket, reports_sql.MEMBER_AVG_BASKET_SQL),
    "member_yearly_sales": (reports.member_yearly_sales, reports_sql.MEMBER_YEARLY_SALES_SQL),
    "product_total_sales": (reports.product_total_sales, reports_sql.PRODUCT_TOTAL_SALES_SQL),
    "product_avg_sales": (reports.product_avg_sales, reports_sql.PRODUCT_AVG_SALES_SQL),
    "member_lines": (reports.member_lines, reports_sql.MEMBER_LINES_SQL),
    "product_lines": (reports.product_lines, reports_sql.PRODUCT_LINES_SQL),
    "basket_totals": (reports.basket_totals, reports_sql.BASKET_TOTALS_SQL),
    "headers_by_date": (reports.headers_by_date, reports_sql.HEADERS_BY_DATE_SQL),
    "load_members": (dimensions.load_members, dimensions_sql.LOAD_MEMBERS_SQL),
    "load_products": (dimensions.load_products, dimensions_sql.LOAD_PRODUCTS_SQL),
    "load_stores": (dimensions.load_stores, dimensions_sql.LOAD_STORES_SQL),
    "incomplete_products": (dimensions.incomplete_products, dimensions_sql.INCOMPLETE_PRODUCTS_SQL),
    "member_conflicts": (dimensions.member_conflicts, dimensions_sql.MEMBER_CONFLICTS_SQL),
    "description_collisions": (dimensions.description_collisions, dimensions_sql.DESCRIPTION_COLLISIONS_SQL),
    "primary_key_violations": (quality.primary_key_violations, quality_sql.PRIMARY_KEY_VIOLATIONS_SQL),
    "foreign_key_violations": (quality.foreign_key_violations, quality_sql.FOREIGN_KEY_VIOLATIONS_SQL),
    "type_violations": (quality.type_violations, quality_sql.TYPE_VIOLATIONS_SQL),
    "line_rule_violations": (quality.line_rule_violations, quality_sql.LINE_RULE_VIOLATIONS_SQL),
    "line_date_mismatches": (quality.line_date_mismatches, quality_sql.LINE_DATE_MISMATCHES_SQL),
    "empty_baskets": (quality.empty_baskets, quality_sql.EMPTY_BASKETS_SQL),
    "column_profile": (quality.column_profile, quality_sql.COLUMN_PROFILE_SQL),
    "typed_daily_headers": (deliveries.typed_daily_headers, deliveries_sql.TYPED_DAILY_HEADERS_SQL),
    "typed_daily_lines": (deliveries.typed_daily_lines, deliveries_sql.TYPED_DAILY_LINES_SQL),
    "high_water_mark": (deliveries.high_water_mark, deliveries_sql.HIGH_WATER_MARK_SQL),
    "batch_freshness": (deliveries.batch_freshness, deliveries_sql.BATCH_FRESHNESS_SQL),
    "incremental_headers": (deliveries.incremental_headers, deliveries_sql.INCREMENTAL_HEADERS_SQL),
    "incremental_lines": (deliveries.incremental_lines, deliveries_sql.INCREMENTAL_LINES_SQL),
    "late_rows": (deliveries.late_rows, deliveries_sql.LATE_ROWS_SQL),
    "delivery_profile": (deliveries.delivery_profile, deliveries_sql.DELIVERY_PROFILE_SQL),
    "delivery_arrival_lag": (deliveries.delivery_arrival_lag, deliveries_sql.DELIVERY_ARRIVAL_LAG_SQL),
    "generate_headers": (generate.generate_headers, generate_sql.GENERATE_HEADERS_SQL),
    "generate_lines": (generate.generate_lines, generate_sql.GENERATE_LINES_SQL),
}
for _name in [
    "product_rank_in_category", "top_products_per_store", "basket_size_distribution", "product_pair_counts",
    "idle_members", "unsold_products", "home_store_share", "anonymous_basket_share", "store_yearly_sales",
    "category_yearly_sales", "monthly_sales", "daily_sales_calendar", "weekday_weekend_sales",
    "member_activity_span", "member_rfm", "member_yoy_sales", "member_churn_risk", "member_running_spend",
    "registration_cohort_sales", "member_profile", "store_daily_sales", "member_category_preference",
    "product_repeat_rate", "new_vs_returning_monthly", "sales_reconciliation",
]:
    CASES[_name] = (getattr(analytics, _name), getattr(analytics_sql, _name.upper() + "_SQL"))


def _ordered(sql: str) -> bool:
    s = sql.upper()
    return "ORDER BY" in s and s.rfind("ORDER BY") > s.rfind(")")


@pytest.mark.parametrize("folder", table_folders())
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, data_root, folder, name):
    fn, sql = CASES[name]
    path = f"{data_root}/{folder}"
    df = fn(spark, path)
    got = rows_of(df)
    rel = duck(path).sql(sql)
    expected = [tuple(r) for r in rel.fetchall()]
    from table_checks import norm

    expected = [tuple(norm(v) for v in r) for r in expected]
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    assert same_multiset(got, expected)
    if _ordered(sql):
        assert got == expected
