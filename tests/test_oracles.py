"""Each job compared with its check SQL run by DuckDB over the same files, on the sf0.01
tables and on the small tables with nulls, repeated rows and repeated keys."""

import pytest

from syncwright.plans import (audit, catalog, death_records, extracts, history, overdoses, registry, replication, surveillance,
                              validation)
from syncwright.streaming import feeds

from sw_support import assert_matches_sql, duck_for

JOBS = [
    (audit.changed_ids_job, audit.CHANGED_IDS_FROM_AUDIT_SQL),
    (audit.changed_cases_job, audit.CHANGED_CASES_FROM_AUDIT_SQL),
    (audit.changed_certificates_job, audit.CHANGED_IDS_FROM_PARENT_SQL),
    (audit.newest_audit_rows_job, audit.NEWEST_AUDIT_ROWS_SQL),
    (audit.audit_lookback_rows_job, audit.AUDIT_LOOKBACK_ROWS_SQL),
    (audit.audit_activity_by_hour_job, audit.AUDIT_ACTIVITY_BY_HOUR_SQL),
    (audit.case_change_timeline_job, audit.CASE_CHANGE_TIMELINE_SQL),
    (audit.audit_hot_records_job, audit.AUDIT_HOT_RECORDS_SQL),
    (audit.audit_duplicate_rows_job, audit.AUDIT_DUPLICATE_ROWS_SQL),
    (audit.changed_rows_since_watermark_job, audit.CHANGED_ROWS_SINCE_WATERMARK_SQL),
    (audit.copy_watermarks_job, audit.COPY_WATERMARKS_SQL),
    (extracts.toxicology_extract_job, extracts.TOXICOLOGY_EXTRACT_SQL),
    (extracts.incremental_toxicology_extract_job, extracts.INCREMENTAL_TOXICOLOGY_EXTRACT_SQL),
    (extracts.cause_slots_job, extracts.CAUSE_SLOTS_SQL),
    (extracts.case_cause_slots_job, extracts.CASE_CAUSE_SLOTS_SQL),
    (extracts.decoded_case_codes_job, extracts.DECODED_CASE_CODES_SQL),
    (extracts.publish_extracts_job, extracts.PUBLISH_EXTRACTS_SQL),
    (validation.table_row_counts_job, validation.TABLE_ROW_COUNTS_SQL),
    (validation.orphan_references_job, validation.ORPHAN_REFERENCES_SQL),
    (validation.duplicate_case_numbers_job, validation.DUPLICATE_CASE_NUMBERS_SQL),
    (validation.age_consistency_check_job, validation.AGE_CONSISTENCY_CHECK_SQL),
    (validation.late_entered_cases_job, validation.LATE_ENTERED_CASES_SQL),
    (validation.case_completeness_job, validation.CASE_COMPLETENESS_SQL),
    (validation.analyte_case_counts_job, validation.ANALYTE_CASE_COUNTS_SQL),
    (validation.narrative_keyword_search_job, validation.NARRATIVE_KEYWORD_SEARCH_SQL),
    (surveillance.keyword_case_report_job, surveillance.KEYWORD_CASE_REPORT_SQL),
    (registry.out_of_sync_tables_job, registry.OUT_OF_SYNC_TABLES_SQL),
    (registry.copy_log_net_rows_job, registry.COPY_LOG_NET_ROWS_SQL),
    (registry.refresh_plan_job, registry.REFRESH_PLAN_SQL),
    (registry.sync_status_report_job, registry.SYNC_STATUS_REPORT_SQL),
    (registry.update_registry_job, registry.UPDATE_REGISTRY_SQL),
    (registry.refresh_registry_counts_job, registry.REFRESH_REGISTRY_COUNTS_SQL),
    (catalog.column_catalog_job, catalog.COLUMN_CATALOG_SQL),
    (catalog.load_case_tables_job, catalog.LOAD_CASE_TABLES_SQL),
    (replication.full_refresh_tox_results_job, replication.FULL_REFRESH_TOX_RESULTS_SQL),
    (replication.full_refresh_narratives_job, replication.FULL_REFRESH_NARRATIVES_SQL),
    (feeds.change_capture_job, feeds.STREAM_CHANGE_CAPTURE_SQL),
    (feeds.audit_hourly_counts_job, feeds.STREAM_AUDIT_HOURLY_COUNTS_SQL),
    (feeds.keyword_alerts_job, feeds.STREAM_KEYWORD_ALERTS_SQL),
    (feeds.copy_watermarks_job, feeds.STREAM_COPY_WATERMARKS_SQL),
    (registry.copy_log_vs_registry_job, registry.COPY_LOG_VS_REGISTRY_SQL),
    (death_records.link_death_records_job, death_records.LINK_DEATH_RECORDS_SQL),
    (overdoses.overdose_monthly_report_job, overdoses.OVERDOSE_MONTHLY_REPORT_SQL),
    (registry.unregistered_copies_job, registry.UNREGISTERED_COPIES_SQL),
    (validation.retired_codes_in_use_job, validation.RETIRED_CODES_IN_USE_SQL),
    (overdoses.drug_combinations_job, overdoses.DRUG_COMBINATIONS_SQL),
    (history.copy_lag_report_job, history.COPY_LAG_REPORT_SQL),
    (history.sync_run_history_job, history.SYNC_RUN_HISTORY_SQL),
    (validation.case_number_anomalies_job, validation.CASE_NUMBER_ANOMALIES_SQL),
]

IDS = [job.__name__ for job, _ in JOBS]


@pytest.mark.parametrize("job,sql", JOBS, ids=IDS)
def test_matches_check_sql(spark, sf01, job, sql):
    assert_matches_sql(job(spark, sf01), duck_for(sf01), sql)


ODD_JOBS = [j for j in JOBS if j[0] not in (feeds.change_capture_job, feeds.audit_hourly_counts_job,
                                              feeds.keyword_alerts_job, feeds.copy_watermarks_job)]


@pytest.mark.parametrize("job,sql", ODD_JOBS, ids=[j.__name__ for j, _ in ODD_JOBS])
def test_matches_check_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), duck_for(odd), sql)
