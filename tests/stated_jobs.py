"""Map each job that can be expressed in SQL to its reference query."""

from rulesift.jobs import (
    cleaning,
    cleaning_sql,
    discovery,
    discovery_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    updates,
    updates_sql,
)

SQL_BY_JOB = {
    cleaning.clean_snapshot: cleaning_sql.CLEAN_SNAPSHOT,
    cleaning.snapshot_profile_report: cleaning_sql.SNAPSHOT_PROFILE_REPORT,
    cleaning.write_tsv: cleaning_sql.WRITE_TSV,
    cleaning.drop_header_rows: cleaning_sql.DROP_HEADER_ROWS,
    cleaning.wellformed_rows: cleaning_sql.WELLFORMED_ROWS,
    cleaning.malformed_rows: cleaning_sql.MALFORMED_ROWS,
    cleaning.row_counts: cleaning_sql.ROW_COUNTS,
    cleaning.drop_columns: cleaning_sql.DROP_COLUMNS,
    cleaning.select_kept: cleaning_sql.SELECT_KEPT,
    cleaning.sample_rows_by_key: cleaning_sql.SAMPLE_ROWS_BY_KEY,
    profiling.distinct_counts: profiling_sql.DISTINCT_COUNTS,
    profiling.missing_counts: profiling_sql.MISSING_COUNTS,
    profiling.value_frequencies: profiling_sql.VALUE_FREQUENCIES,
    profiling.frequency_mapping: profiling_sql.FREQUENCY_MAPPING,
    profiling.mapping_violations: profiling_sql.MAPPING_VIOLATIONS,
    profiling.one_to_one: profiling_sql.ONE_TO_ONE,
    profiling.uninformative_columns: profiling_sql.UNINFORMATIVE_COLUMNS,
    profiling.redundant_columns: profiling_sql.REDUNDANT_COLUMNS,
    profiling.profile_table: profiling_sql.PROFILE_TABLE,
    profiling.write_report: profiling_sql.CLEANED_VALUE_FREQUENCIES,
    profiling.profile_by_county: profiling_sql.PROFILE_BY_COUNTY,
    profiling.profile_drift: profiling_sql.PROFILE_DRIFT,
    profiling.equivalent_columns: profiling_sql.EQUIVALENT_COLUMNS,
    profiling.value_inclusion: profiling_sql.VALUE_INCLUSION,
    profiling.duplicate_records: profiling_sql.DUPLICATE_RECORDS,
    scoring.expand_candidates: scoring_sql.SOFT_RULE_OBSERVATIONS,
    scoring.pair_counts: scoring_sql.PAIR_COUNTS,
    scoring.group_sizes: scoring_sql.GROUP_SIZES,
    scoring.peak_counts: scoring_sql.PEAK_COUNTS,
    scoring.group_ratios: scoring_sql.GROUP_RATIOS,
    scoring.distinct_rhs_values: scoring_sql.DISTINCT_RHS_VALUES,
    scoring.soft_scores: scoring_sql.SOFT_SCORES,
    scoring.delta_scores: scoring_sql.DELTA_SCORES,
    scoring.delta_scores_two_edits: scoring_sql.DELTA_SCORES_TWO_EDITS,
    scoring.scores_on_samples: scoring_sql.SCORES_ON_SAMPLES,
    scoring.majority_distances: scoring_sql.MAJORITY_DISTANCES,
    scoring.pair_distances: scoring_sql.PAIR_DISTANCES,
    scoring.sample_cascade_hard: scoring_sql.SAMPLE_CASCADE_HARD,
    scoring.sample_cascade_delta: scoring_sql.SAMPLE_CASCADE_DELTA,
    scoring.worst_groups: scoring_sql.WORST_GROUPS,
    scoring.error_measures: scoring_sql.ERROR_MEASURES,
    scoring.information_scores: scoring_sql.INFORMATION_SCORES,
    scoring.numeric_delta_scores: scoring_sql.NUMERIC_DELTA_SCORES,
    scoring.scores_after_text_cleanup: scoring_sql.SCORES_AFTER_TEXT_CLEANUP,
    scoring.dependency_drift: scoring_sql.DEPENDENCY_DRIFT,
    scoring.dependency_matrix: scoring_sql.DEPENDENCY_MATRIX,
    discovery.discover_default_run: discovery_sql.DISCOVER_DEFAULT_RUN,
    discovery.discover_all_kinds: discovery_sql.DISCOVER_ALL_KINDS,
    discovery.discover_all: discovery_sql.DISCOVER_ALL,
    discovery.discover_trial_run: discovery_sql.DISCOVER_TRIAL_RUN,
    discovery.clean_then_discover: discovery_sql.CLEAN_THEN_DISCOVER,
    discovery.discover_hard: discovery_sql.DISCOVER_HARD,
    discovery.discover_soft: discovery_sql.DISCOVER_SOFT,
    discovery.discover_soft_peak: discovery_sql.DISCOVER_SOFT_PEAK,
    discovery.discover_delta: discovery_sql.DISCOVER_DELTA,
    discovery.discover_any_depth: discovery_sql.DISCOVER_ANY_DEPTH,
    discovery.discover_resume_after_stop: discovery_sql.DISCOVER_RESUME_AFTER_STOP,
    discovery.discover_per_county: discovery_sql.DISCOVER_PER_COUNTY,
    discovery.discover_ignoring_missing: discovery_sql.DISCOVER_IGNORING_MISSING,
    discovery.discover_by_row_error: discovery_sql.DISCOVER_BY_ROW_ERROR,
    discovery.discover_keys: discovery_sql.DISCOVER_KEYS,
    discovery.discover_value_rules: discovery_sql.DISCOVER_VALUE_RULES,
    discovery.discover_typed_join: discovery_sql.DISCOVER_TYPED_JOIN,
    discovery.threshold_sweep: discovery_sql.THRESHOLD_SWEEP,
    discovery.sample_false_discoveries: discovery_sql.SAMPLE_FALSE_DISCOVERIES,
    discovery.rank_by_redundancy: discovery_sql.RANK_BY_REDUNDANCY,
    discovery.greedy_determinants: discovery_sql.GREEDY_DETERMINANTS,
    quality.prune_implied: quality_sql.PRUNE_IMPLIED,
    quality.validate_declared_rules: quality_sql.VALIDATE_DECLARED_RULES,
    quality.quarantine_violating_rows: quality_sql.QUARANTINE_VIOLATING_ROWS,
    quality.repair_by_majority: quality_sql.REPAIR_BY_MAJORITY,
    quality.standardize_spellings: quality_sql.STANDARDIZE_SPELLINGS,
    quality.spelling_clusters: quality_sql.SPELLING_CLUSTERS,
    quality.split_lookup_tables: quality_sql.SPLIT_LOOKUP_TABLES,
    updates.merge_pair_counts: updates_sql.MERGE_PAIR_COUNTS,
    updates.merge_rule_catalog: updates_sql.MERGE_RULE_CATALOG,
    updates.rediscover_after_updates: updates_sql.REDISCOVER_AFTER_UPDATES,
    updates.backfill_rule_history: updates_sql.RULE_HISTORY,
    streams.stream_clean_lines: streams_sql.STREAM_CLEAN_LINES,
    streams.stream_column_profile: streams_sql.STREAM_COLUMN_PROFILE,
    streams.stream_soft_scores: streams_sql.STREAM_SOFT_SCORES,
    streams.stream_code_violations_daily: streams_sql.STREAM_CODE_VIOLATIONS_DAILY,
    streams.stream_first_violation: streams_sql.STREAM_FIRST_VIOLATION,
    streams.stream_delta_alerts: streams_sql.STREAM_DELTA_ALERTS,
    streams.stream_live_violations: streams_sql.STREAM_LIVE_VIOLATIONS,
}
