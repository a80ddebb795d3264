"""Independent SQL statements of what the jobs return, for differential tests.

Each ``sql/<name>.sql`` file states one result in plain SQL (DuckDB dialect)
over the raw tables, which are expected as views under their own names, and
over the results it builds on.  Reports also expect the star schema's ``dim_customer``,
``dim_product`` and ``fact_sales`` as tables.  ``expected_sql`` stacks those results as
common table expressions so every statement is self-contained.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Result -> results its statement reads (besides raw tables).
NEEDS: dict[str, list[str]] = {
    "silver_sales": ["sales_lines"],
    "dim_date": ["silver_sales"],
    "customer_fanout_audit": ["dim_customer"],
    "orphan_sales_lines": ["silver_sales", "silver_customers", "silver_products"],
    "uncategorized_products": ["silver_products", "silver_categories"],
    "product_dates_inverted": ["silver_products"],
    "collapsed_sales_lines": ["sales_lines"],
    "referential_integrity": ["silver_sales", "silver_customers", "silver_products",
                              "silver_categories", "silver_demographics", "silver_locations"],
    "gender_source_conflicts": ["silver_customers", "silver_demographics"],
    "price_consistency_audit": ["silver_sales"],
    "customers_without_sales": ["dim_customer", "fact_sales"],
    "products_without_sales": ["dim_product", "fact_sales"],
    "star_wide": ["fact_sales", "dim_customer", "dim_product", "dim_date"],
    "monthly_sales": ["star_wide"],
    "sales_by_country_category": ["star_wide"],
    "top_products_per_category": ["star_wide"],
    "customer_lifetime_value": ["star_wide"],
    "order_totals": ["silver_sales"],
    "order_fulfilment_times": ["silver_sales"],
    "late_shipments": ["fact_sales"],
    "revenue_running_total": ["monthly_sales"],
    "month_over_month_growth": ["monthly_sales"],
    "new_vs_returning_customers": ["star_wide"],
    "cohort_retention": ["star_wide"],
    "product_pairs_in_orders": ["silver_sales"],
    "sales_rollup_year_country_category": ["star_wide"],
    "yearly_category_pivot": ["star_wide"],
    "sales_by_product_line": ["star_wide"],
    "weekday_sales_pattern": ["star_wide"],
    "product_sales_summary": ["fact_sales"],
    "customer_age_sales": ["star_wide"],
    "product_margins": ["star_wide"],
    "sales_margin_at_order_date": ["silver_sales", "product_history_scd2"],
    "feed_rejects": ["feed_lines_parsed"],
    "silver_width_check": ["silver_customers", "silver_products", "silver_sales",
                           "silver_locations", "silver_demographics", "silver_categories"],
    "bronze_ingest": ["feed_lines_parsed"],
}



def statement(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in NEEDS.get(name, []):
        if dep not in seen:
            _order(dep, seen)
            if dep not in seen:
                seen.append(dep)
    return seen


def needs(name: str, deps: list[str]) -> None:
    """Declares the results a statement reads."""
    NEEDS[name] = list(deps)


def expected_sql(name: str) -> str:
    """A self-contained statement of result ``name``."""
    deps = [d for d in _order(name, []) if (SQL_DIR / f"{d}.sql").exists()]
    body = statement(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{statement(d)}\n)" for d in deps)
    lines = body.splitlines()
    while lines and lines[0].lstrip().startswith("--"):
        lines.pop(0)
    rest = "\n".join(lines)
    if rest.upper().startswith("WITH "):
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{body}"
