"""Each query with a DuckDB statement gives the same rows as DuckDB on the same feeds."""

import pytest

from caseledger.plans import activity, quality, stats, views
from oracle import assert_same

CASES = [
    (stats, "agent_success_rate"),
    (stats, "agent_operation_totals"),
    (stats, "leader_success_stats"),
    (stats, "incident_mean_grade"),
    (stats, "report_line_count"),
    (stats, "report_line_mismatch"),
    (stats, "report_followup_count"),
    (stats, "favourite_equipment_use"),
    (stats, "leader_agent_pairs"),
    (stats, "top_agents_by_success"),
    (stats, "incident_summary"),
    (stats, "equipment_usage"),
    (stats, "followup_latency"),
    (stats, "report_coverage_by_leader"),
    (quality, "typed_load_flags"),
    (quality, "missing_required_values"),
    (quality, "operation_key_repeats"),
    (quality, "incident_name_repeats"),
    (quality, "incident_nr_repeats"),
    (quality, "operation_exact_duplicates"),
    (quality, "collated_incident_duplicates"),
    (quality, "operation_orphans"),
    (quality, "equipment_type_orphans"),
    (quality, "agent_equipment_orphans"),
    (quality, "incident_change_blockers"),
    (quality, "salary_range_violations"),
    (quality, "ordinal_range_violations"),
    (quality, "number_rule_violations"),
    (quality, "negative_counter_violations"),
    (quality, "report_type_violations"),
    (quality, "code_name_violations"),
    (quality, "date_order_verdicts"),
    (quality, "denylisted_names"),
    (views, "leader_stats_view"),
    (views, "leader_names_view"),
    (views, "operation_history_view"),
    (views, "agents_below_salary_limit"),
    (views, "own_equipment_rows"),
    (views, "incident_history_join"),
    (views, "agent_favourite_equipment"),
    (views, "equipment_type_lookup"),
    (views, "all_agents"),
    (views, "all_operations"),
    (views, "lenient_operation_dates"),
    (views, "clamped_operation_dates"),
    (views, "agents_by_competence"),
    (views, "operations_by_end_date"),
    (activity, "monthly_operation_counts"),
    (activity, "operation_duration_by_type"),
    (activity, "agent_double_booking"),
    (activity, "agent_rest_days"),
    (activity, "late_operation_rows"),
    (activity, "code_name_reuse"),
    (activity, "unreported_incidents"),
    (activity, "overdue_ongoing_operations"),
    (activity, "agent_workload_by_month"),
    (activity, "leader_span_of_control"),
    (activity, "planned_end_slippage"),
    (activity, "incident_active_periods"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, module, name, folder, sf001, odd_dir):
    source = sf001 if folder == "sf0.01" else odd_dir
    df = getattr(module, name)(spark, source)
    assert_same(df, getattr(module, name.upper() + "_SQL"), source)
