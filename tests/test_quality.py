from datetime import date

import pytest

from millrace.quality import constraints, constraints_sql, processed_sql
from millrace.quality.processed import dq_processed_rules
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    collect_by_key,
    query,
    run_jobs_concurrently,
    write_exports,
)

REPORTS = {
    name: report for name, report in vars(constraints).items() if name.startswith("dq_")
}


@pytest.fixture(scope="module")
def results(spark, any_plant):
    return run_jobs_concurrently(spark, any_plant, REPORTS)


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_reference_sql(results, any_plant, name):
    assert_tables_equal(
        results[name].result(),
        query(any_plant.folder, getattr(constraints_sql, name.upper())),
    )


def test_detects_constraint_violations_in_handcrafted_exports(spark, tmp_path):
    roles = {1: "Customer", 2: "Customer", 3: "Supplier"}
    emails = {1: None, 2: "N/A", 3: None}
    day = date(2025, 1, 2)
    plant = write_exports(
        tmp_path,
        companies=[
            {
                "company_id": n,
                "company_role": role,
                "email": emails[n],
                "company_code": "😀" * (19 + n),
            }
            for n, role in roles.items()
        ],
        purchase_orders=[
            {
                "purchase_order_id": 1,
                "supplier_id": 3,
                "order_date": day,
                "expected_delivery_date": day,
            },
            {
                "purchase_order_id": 2,
                "supplier_id": 1,
                "order_date": day,
                "expected_delivery_date": date(2025, 1, 1),
            },
            {"purchase_order_id": 3, "supplier_id": 1, "order_status": "pending"},
            {"purchase_order_id": 4},
            {"purchase_order_id": 4, "supplier_id": 99},
        ],
    )
    key_columns = ("table_name", "column_name")
    assert constraints.dq_primary_keys(spark, plant).collect() == [
        ("purchase_orders", 4, 2, 2, 4, 5)
    ]
    assert collect_by_key(constraints.dq_unique_values(spark, plant), "rule_name")[
        "email"
    ][2:] == (None, 2, 1, 2)
    foreign_keys = collect_by_key(
        constraints.dq_foreign_keys(spark, plant), *key_columns
    )
    assert foreign_keys["purchase_orders", "supplier_id"][3:] == (4, 1, 2, 1)
    checks = collect_by_key(constraints.dq_check_rules(spark, plant), *key_columns)
    assert checks["purchase_orders", "expected_delivery_date"][2:] == (
        "date_order",
        4,
        2,
        1,
        2,
    )
    assert checks["purchase_orders", "order_status"][2:] == ("list", 4, 3, 1, 3)
    lengths = collect_by_key(
        constraints.dq_required_and_lengths(spark, plant), *key_columns, "rule_kind"
    )
    assert lengths["companies", "company_code", "length"][3:] == (3, 2, 2)


def test_processed_rules_match_reference_sql_on_sample(spark, sample_plant):
    assert_matches_sql(
        dq_processed_rules(spark, sample_plant),
        sample_plant,
        processed_sql.DQ_PROCESSED_RULES,
    )


def test_detects_imputed_values_that_violate_rules(spark, tmp_path):
    roles = {1: "Supplier", 2: "Customer", 3: "Customer", 4: "Customer"}
    items = [
        {"item_id": n, "primary_supplier_id": supplier_id}
        for n, supplier_id in ((5, 1), (6, None), (7, 2))
    ]
    companies = [{"company_id": n, "company_role": role} for n, role in roles.items()]
    report_df = dq_processed_rules(
        spark, write_exports(tmp_path, companies=companies, inventory_items=items)
    )
    actual = {row[:3]: row[3:] for row in report_df.collect()}
    assert actual["companies", "email", "unique"] == (4, 2, 3)
    assert actual["inventory_items", "primary_supplier_id", "reference"] == (3, 2, 6)
    assert actual["inventory_items", "item_category", "required"] == (3, 0, None)
    assert (
        actual["inventory_items", "item_category", "list"]
        == actual["inventory_items", "created_at", "required"]
    )
    assert actual["inventory_items", "created_at", "required"] == (3, 3, 5)
    assert actual["purchase_order_lines", "item_id", "unique"] == (0, 0, None)
