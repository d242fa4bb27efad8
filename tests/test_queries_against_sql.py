"""Every query with reference SQL must return the same rows as that SQL does in DuckDB."""

from __future__ import annotations

import pytest

from recordflow.queries import discards, forms, lines, messages, stores, validation
from tests.support import assert_matches_sql

# Queries that use a different code path when a table is too large to broadcast or a key is hot.
SIZE_DEPENDENT_SQL = {
    discards.audit_staff_fixes: discards.FIX_OUTCOMES_SQL,
    discards.flag_missing_deliveries: discards.DELIVERY_VOLUMES_SQL,
    discards.latest_discard_examples: discards.LATEST_DISCARDS_SQL,
    discards.repair_from_last_valid: discards.REPAIRED_DISCARDS_SQL,
    discards.trace_resend_chains: discards.RESEND_CHAINS_SQL,
    discards.track_open_discards: discards.OPEN_DISCARDS_SQL,
    forms.validate_unique_key: forms.REPEATED_FORMS_SQL,
    lines.detect_member_drift: lines.MEMBER_DRIFT_SQL,
    lines.find_resent_files: lines.RESENT_FILES_SQL,
    lines.gate_files_by_reject_rate: lines.FILE_VERDICTS_SQL,
    lines.measure_file_novelty: lines.FILE_NOVELTY_SQL,
    lines.route_without_resent_files: lines.ORIGINAL_FILE_ACCOUNTS_SQL,
    messages.publish_changes_only: messages.CHANGE_MESSAGES_SQL,
    stores.erase_deleted_persons: stores.EVENTS_AFTER_ERASURE_SQL,
    validation.diagnose_unlisted_offices: validation.UNLISTED_OFFICES_SQL,
    validation.invalid_by_key: validation.EVENTS_WITHOUT_VALID_KEY_SQL,
    validation.validate_age_history: validation.IMPLAUSIBLE_AGES_SQL,
    validation.validate_references: validation.BROKEN_REFERENCES_SQL,
}
SQL_BY_QUERY = {
    **SIZE_DEPENDENT_SQL,
    discards.flag_reject_spikes: discards.REJECT_SPIKES_SQL,
    discards.summarize_rejects: discards.REJECT_SUMMARY_SQL,
    forms.compare_rule_sets: forms.CHANGED_VERDICTS_SQL,
    forms.count_error_combinations: forms.ERROR_COMBINATIONS_SQL,
    forms.count_failures_by_rule: forms.FAILURES_BY_RULE_SQL,
    forms.detect_field_drift: forms.FIELD_DRIFT_SQL,
    forms.profile_field_completeness: forms.FIELD_COMPLETENESS_SQL,
    forms.suggest_rules: forms.SUGGESTED_RULES_SQL,
    forms.validate_wide_forms: forms.FORM_ERRORS_SQL,
    lines.infer_source_schemas: lines.MEMBER_TYPES_SQL,
    lines.invalid_by_subtraction: lines.RECORDS_MINUS_VALID_SQL,
    lines.load_person_lines: lines.PERSON_RECORDS_SQL,
    lines.quarantine_unreadable_lines: lines.LINE_ROUTES_SQL,
    lines.recover_misshapen_records: lines.RECOVERED_RECORDS_SQL,
    messages.audit_topic_partitions: messages.PARTITION_HEALTH_SQL,
    messages.encode_keyed_messages: messages.KEYED_MESSAGES_SQL,
    messages.encode_whole_records: messages.WHOLE_RECORD_MESSAGES_SQL,
    messages.publish_to_topics: messages.TOPIC_MESSAGES_SQL,
    messages.reconcile_topic: messages.TOPIC_RECONCILIATION_SQL,
    stores.backfill_discard_days: stores.BACKFILLED_DISCARDS_SQL,
    stores.replay_fixed_discards: stores.REPLAYED_DISCARDS_SQL,
    stores.route_events_in_one_pass: stores.ROUTED_EVENTS_SQL,
    stores.run_chained_flows: stores.CHAIN_OUTCOMES_SQL,
    stores.upsert_valid_persons: stores.MERGED_REGISTRY_SQL,
    stores.write_discards_in_formats: stores.DISCARDS_BY_FORMAT_SQL,
    stores.write_discards_save_modes: stores.DISCARDS_BY_SAVE_MODE_SQL,
    stores.write_discards_to_paths: stores.DISCARDS_BY_LOCATION_SQL,
    validation.validate_custom_rules: validation.CUSTOM_RULE_ERRORS_SQL,
    validation.validate_in_stages: validation.STAGE_OUTCOMES_SQL,
    validation.validate_list_elements: validation.LIST_ELEMENT_ERRORS_SQL,
    validation.validate_nested_fields: validation.NESTED_FIELD_ERRORS_SQL,
    validation.validate_required_fields: validation.REQUIRED_FIELD_ERRORS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_sql(spark, tables, query):
    assert_matches_sql(query(spark, tables), SQL_BY_QUERY[query], tables)


@pytest.mark.parametrize("query", SIZE_DEPENDENT_SQL)
def test_query_matches_sql_when_hot_keys_are_split(large_scale, awkward, query):
    assert_matches_sql(query(large_scale, awkward), SQL_BY_QUERY[query], awkward)
