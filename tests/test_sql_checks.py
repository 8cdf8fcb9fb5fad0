"""Every job with a SQL statement of its result agrees with it (DuckDB over the same bronze tables)."""

from __future__ import annotations

import pytest

from fleetmart import jobs
from fleetmart.plans import analytics_sql, audits_sql, operations_sql

from conftest import assert_same_rows

CHECKS = {
    "duplicate_row_report": audits_sql.DUPLICATE_ROW_REPORT_SQL,
    "bronze_null_report": audits_sql.BRONZE_NULL_REPORT_SQL,
    "money_parse_audit": audits_sql.MONEY_PARSE_AUDIT_SQL,
    "plate_spelling_variants": audits_sql.PLATE_SPELLING_VARIANTS_SQL,
    "device_supplier_changes": audits_sql.DEVICE_SUPPLIER_CHANGES_SQL,
    "device_reuse": audits_sql.DEVICE_REUSE_SQL,
    "logistics_without_contract": audits_sql.LOGISTICS_WITHOUT_CONTRACT_SQL,
    "contracts_without_shipment": audits_sql.CONTRACTS_WITHOUT_SHIPMENT_SQL,
    "unknown_installer_names": audits_sql.UNKNOWN_INSTALLER_NAMES_SQL,
    "brand_keyword_matches": audits_sql.BRAND_KEYWORD_MATCHES_SQL,
    "brand_dictionary_overlaps": audits_sql.BRAND_DICTIONARY_OVERLAPS_SQL,
    "contract_status_history": analytics_sql.CONTRACT_STATUS_HISTORY_SQL,
    "plate_lifecycle": analytics_sql.PLATE_LIFECYCLE_SQL,
    "monthly_churn": analytics_sql.MONTHLY_CHURN_SQL,
    "late_logistics_rows": analytics_sql.LATE_LOGISTICS_ROWS_SQL,
    "member_contact_changes": operations_sql.MEMBER_CONTACT_CHANGES_SQL,
}

CORE = ["contract_status_history", "plate_lifecycle", "monthly_churn", "money_parse_audit", "device_reuse"]


@pytest.mark.parametrize("name", sorted(CHECKS))
def test_job_matches_sql_at_sf0001(spark, sf_tiny, name):
    assert_same_rows(getattr(jobs, name)(spark, sf_tiny), CHECKS[name], sf_tiny)


@pytest.mark.parametrize("name", CORE)
def test_core_job_matches_sql_on_odd_tables(spark, odd_dir, name):
    assert_same_rows(getattr(jobs, name)(spark, odd_dir), CHECKS[name], odd_dir)


def test_checks_cover_existing_jobs():
    assert all(hasattr(jobs, n) for n in CHECKS)
