"""Clean wide tables and discover functional dependencies between their columns with Spark."""

from rulesift.dependency import Dependency
from rulesift.operators.columns import (
    drop_columns,
    first_columns,
    select_kept,
    trim_fields,
)
from rulesift.operators.contingency import (
    distinct_rhs_values,
    expand_candidates,
    group_ratios,
    group_sizes,
    pair_counts,
    peak_counts,
)
from rulesift.operators.distances import (
    delta_scores,
    majority_distances,
    pair_distances,
    rhs_value_pairs,
)
from rulesift.operators.lines import (
    drop_header_rows,
    malformed_rows,
    row_counts,
    wellformed_rows,
)
from rulesift.operators.mappings import frequency_mapping, mapping_violations
from rulesift.operators.profiling import (
    distinct_counts,
    missing_counts,
    one_to_one,
    profile_table,
    redundant_columns,
    uninformative_columns,
    value_frequencies,
)
from rulesift.operators.sampling import limit_rows, sample_rows
from rulesift.operators.scoring import soft_scores
from rulesift.plans.cascade import sample_cascade
from rulesift.plans.cleaning import Layout, clean_file, clean_table
from rulesift.plans.discovery import (
    discover_all,
    discover_delta,
    discover_file,
    discover_hard,
    discover_soft,
)
from rulesift.sources.tables import write_report
from rulesift.sources.tsv import read_lines, scan_tsv, write_tsv

__all__ = [
    "Dependency",
    "Layout",
    "clean_file",
    "clean_table",
    "delta_scores",
    "discover_all",
    "discover_delta",
    "discover_file",
    "discover_hard",
    "discover_soft",
    "distinct_counts",
    "distinct_rhs_values",
    "drop_columns",
    "drop_header_rows",
    "expand_candidates",
    "first_columns",
    "frequency_mapping",
    "group_ratios",
    "group_sizes",
    "limit_rows",
    "majority_distances",
    "malformed_rows",
    "mapping_violations",
    "missing_counts",
    "one_to_one",
    "pair_counts",
    "pair_distances",
    "peak_counts",
    "profile_table",
    "read_lines",
    "redundant_columns",
    "rhs_value_pairs",
    "row_counts",
    "sample_cascade",
    "sample_rows",
    "scan_tsv",
    "select_kept",
    "soft_scores",
    "trim_fields",
    "uninformative_columns",
    "value_frequencies",
    "wellformed_rows",
    "write_report",
    "write_tsv",
]
