"""Jobs that discover undeclared functional dependencies in the voter register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulesift.dependency import DELTA, TAU
from rulesift.jobs.register import (
    CLEANED_FIELDS,
    SNAPSHOT_LAYOUT,
    parse_fields,
    flatten_name_arrays,
    read_fields,
    read_table,
    read_voters,
    table_path,
)
from rulesift.operators.rules import value_rules
from rulesift.operators.skew import lookup_join
from rulesift.plans import cascade, discovery, greedy, variants
from rulesift.plans.cleaning import clean_file
from rulesift.plans.resumable import discover_resumably
from rulesift.sources.scratch import new_scratch_path
from rulesift.sources.tables import write_report

# Input columns for each search.
EXACT_SEARCH_COLUMNS = parse_fields(
    "county_id status_cd reason_cd ethnic_code ethnic_desc age precinct_abbrv municipality_abbrv"
    " ward_abbrv cong_dist_abbrv age_group"
)
SOFT_SEARCH_COLUMNS = parse_fields(
    "county_id status_cd voter_status_desc reason_cd state_cd sex_code sex precinct_abbrv"
    " nc_senate_abbrv"
)
DELTA_SEARCH_COLUMNS = parse_fields(
    "county_id res_city_desc zip_code precinct_abbrv municipality_desc ward_desc cong_dist_desc"
    " judic_dist_desc"
)
DEEP_SEARCH_COLUMNS = parse_fields(
    "county_id street_dir zip_code precinct_abbrv municipality_abbrv ward_abbrv cong_dist_abbrv"
    " fire_dist_abbrv"
)
RESUMED_SEARCH_COLUMNS = parse_fields(
    "county_id precinct_abbrv precinct_desc municipality_abbrv ward_desc cong_dist_desc"
    " judic_dist_desc dist_1_desc"
)
COUNTY_SEARCH_COLUMNS = parse_fields(
    "status_cd reason_cd zip_code precinct_abbrv municipality_abbrv ward_abbrv cong_dist_abbrv"
)
MISSING_VALUE_SEARCH_COLUMNS = parse_fields(
    "county_id zip_code mail_state mail_zipcode precinct_abbrv municipality_desc ward_desc"
    " township_desc"
)
ROW_ERROR_SEARCH_COLUMNS = parse_fields(
    "county_id status_cd voter_status_desc zip_code precinct_abbrv municipality_abbrv ward_abbrv"
    " nc_senate_abbrv"
)
KEY_SEARCH_COLUMNS = parse_fields(
    "county_id voter_reg_num ncid last_name first_name house_num zip_code registr_dt precinct_desc"
)
VALUE_SEARCH_COLUMNS = parse_fields(
    "county_id res_city_desc zip_code precinct_abbrv cong_dist_abbrv nc_senate_abbrv"
)
SWEEP_SEARCH_COLUMNS = parse_fields(
    "county_id status_cd voter_status_desc state_cd party_cd party_desc sex_code sex"
)
SAMPLED_SEARCH_COLUMNS = parse_fields(
    "county_id status_cd voter_status_desc reason_cd zip_code precinct_abbrv cong_dist_abbrv"
    " nc_senate_abbrv"
)
RANKED_SEARCH_COLUMNS = parse_fields(
    "county_id voter_reg_num ncid status_cd reason_cd race_code precinct_abbrv cong_dist_desc"
)
COVER_SEARCH_COLUMNS = parse_fields(
    "county_id county_desc precinct_abbrv municipality_abbrv ward_desc cong_dist_abbrv"
    " super_court_abbrv dist_1_abbrv"
)
GREEDY_TARGET_COLUMNS = parse_fields("cong_dist_desc nc_house_desc fire_dist_desc")
PERSON_AND_ADDRESS_COLUMNS = CLEANED_FIELDS[: CLEANED_FIELDS.index("zip_code") + 1]
ORDER_SEARCH_COLUMNS = (
    "o_custkey o_orderstatus o_orderdate o_orderpriority c_name c_nationkey c_mktsegment n_name"
    " r_name"
).split()

SWEEP_THRESHOLDS = (0.9, 0.95, 0.98, 0.99, 0.995)


def _resolve_report_path(spark: SparkSession, output: str | None) -> str:
    return output or new_scratch_path(spark, "dependencies")


def _save_report(
    dependencies: DataFrame, output: str | None, *columns: str
) -> DataFrame:
    """Save ``dependencies`` as a report table and return the selected ``columns``."""
    saved_df = write_report(
        dependencies.coalesce(1),
        _resolve_report_path(dependencies.sparkSession, output),
    )
    return flatten_name_arrays(saved_df.select(*columns))


def discover_default_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Search the extract with the default settings: five columns, exact dependencies."""
    input_path = table_path(data_dir, "extract_lines")
    dependencies = discovery.discover_file(
        spark, input_path, report=_resolve_report_path(spark, output)
    )
    return flatten_name_arrays(dependencies.select("kind", "lhs", "rhs", "depth"))


def discover_all_kinds(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find hard, soft and delta dependencies in the first 12 extract columns, scoring by p_peak."""
    dependencies = discovery.discover_file(
        spark,
        table_path(data_dir, "extract_lines"),
        n_columns=12,
        tau=TAU,
        delta=DELTA,
        score="p_peak",
        report=_resolve_report_path(spark, output),
    )
    return flatten_name_arrays(dependencies.drop("depth"))


def discover_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hard, soft and delta dependencies in all extract columns, scoring by the worst group."""
    input_path = table_path(data_dir, "extract_lines")
    return flatten_name_arrays(
        discovery.discover_file(spark, input_path, n_columns=None, tau=TAU, delta=DELTA)
    )


def discover_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dependencies in the extract's first 1,000 rows and validate them on the full file."""
    input_path = table_path(data_dir, "extract_lines")
    return flatten_name_arrays(
        discovery.trial_run(spark, input_path, n_columns=8, n_rows=1000)
    )


def clean_then_discover(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clean the raw snapshot, then search the output TSV for hard and delta dependencies."""
    output = output or new_scratch_path(spark, "snapshot")
    cleaned = clean_file(
        spark, table_path(data_dir, "snapshot_lines"), output, SNAPSHOT_LAYOUT
    )
    cleaned_df = cleaned.table(spark)
    dependencies = discovery.discover_all(
        cleaned_df, hard=True, delta=DELTA, columns=PERSON_AND_ADDRESS_COLUMNS
    )
    return _save_report(dependencies, f"{output}/dependencies", "kind", "lhs", "rhs")


def discover_hard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find minimal exact dependencies among the status, age and district columns."""
    dependencies = discovery.discover_hard(
        read_voters(spark, data_dir), EXACT_SEARCH_COLUMNS
    )
    return _save_report(dependencies, output, "lhs", "rhs", "depth")


def discover_hard_wide(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find minimal exact dependencies among all 45 cleaned columns (640,530 candidates)."""
    dependencies = discovery.discover_hard(read_voters(spark, data_dir), CLEANED_FIELDS)
    return _save_report(dependencies, output, "lhs", "rhs", "depth")


def discover_soft(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find minimal dependencies that hold approximately in every group, excluding exact ones."""
    dependencies = discovery.discover_soft(
        read_voters(spark, data_dir), columns=SOFT_SEARCH_COLUMNS
    )
    return _save_report(dependencies, output, "lhs", "rhs", "depth", "score")


def discover_soft_peak(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find soft dependencies using the peak score, which considers only the largest groups."""
    voters = read_voters(spark, data_dir)
    dependencies = discovery.discover_soft(
        voters, score="p_peak", columns=SOFT_SEARCH_COLUMNS
    )
    return _save_report(dependencies, output, "lhs", "rhs", "depth", "score")


def discover_delta(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find minimal dependencies among place names that hold within an edit distance of 1."""
    dependencies = discovery.discover_delta(
        read_voters(spark, data_dir), columns=DELTA_SEARCH_COLUMNS
    )
    return _save_report(dependencies, output, "lhs", "rhs", "depth", "max_dist")


def discover_any_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal exact dependencies among address columns, with no limit on LHS size."""
    dependencies = discovery.discover_hard(
        read_voters(spark, data_dir), DEEP_SEARCH_COLUMNS, max_lhs=None
    )
    return flatten_name_arrays(dependencies.select("lhs", "rhs", "depth"))


def discover_resume_after_stop(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stop the search after single-column LHS candidates, then resume from the checkpoint."""
    voters = read_voters(spark, data_dir)
    checkpoint_dir = output or new_scratch_path(spark, "search")
    discover_resumably(voters, checkpoint_dir, RESUMED_SEARCH_COLUMNS, stop_after=1)
    return flatten_name_arrays(
        discover_resumably(voters, checkpoint_dir, RESUMED_SEARCH_COLUMNS)
    )


def discover_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal exact dependencies per county and flag those that hold statewide."""
    voters = read_voters(spark, data_dir)
    return flatten_name_arrays(
        variants.discover_per_segment(voters, "county_id", COUNTY_SEARCH_COLUMNS)
    )


def discover_ignoring_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal dependencies, ignoring missing values that would otherwise mask them."""
    return flatten_name_arrays(
        variants.discover_ignoring_missing(
            read_voters(spark, data_dir), MISSING_VALUE_SEARCH_COLUMNS
        )
    )


def discover_by_row_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal dependencies that would hold after removing at most 0.5% of voter rows."""
    voters = read_voters(spark, data_dir)
    return flatten_name_arrays(
        variants.discover_by_row_error(voters, 0.005, ROW_ERROR_SEARCH_COLUMNS)
    )


def discover_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate keys (minimal unique column combinations) among the identifying columns."""
    return flatten_name_arrays(
        variants.discover_keys(read_fields(spark, data_dir), KEY_SEARCH_COLUMNS)
    )


def discover_value_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find value-level rules, such as a specific ZIP code determining a district."""
    return flatten_name_arrays(
        value_rules(read_voters(spark, data_dir), VALUE_SEARCH_COLUMNS, min_rows=30)
    )


def discover_typed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal exact dependencies in orders joined to customer, nation and region."""
    orders, customer, nation, region = (
        read_table(spark, data_dir, name)
        for name in ("orders", "customer", "nation", "region")
    )
    nation_lookup = nation.join(
        region, nation.n_regionkey == region.r_regionkey
    ).selectExpr("n_nationkey AS c_nationkey", "n_name", "r_name")
    customer_lookup = lookup_join(customer, nation_lookup, ["c_nationkey"]).selectExpr(
        "c_custkey AS o_custkey",
        "c_name",
        "c_nationkey",
        "c_mktsegment",
        "n_name",
        "r_name",
    )
    enriched_orders = lookup_join(orders, customer_lookup, ["o_custkey"])
    return flatten_name_arrays(
        discovery.discover_hard(enriched_orders, ORDER_SEARCH_COLUMNS).select(
            "lhs", "rhs", "depth"
        )
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal soft dependencies at several thresholds to help tune tau."""
    sweep_df = variants.threshold_sweep(
        read_voters(spark, data_dir), SWEEP_THRESHOLDS, SWEEP_SEARCH_COLUMNS
    )
    permille = F.round(1000 * F.col("tau")).cast("int")
    return flatten_name_arrays(
        sweep_df.select(permille.alias("tau_permille"), "lhs", "rhs", "score")
    )


def sample_false_discoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dependencies that are exact on a sample but fail on the full table, per sample size."""
    voters = read_voters(spark, data_dir)
    return cascade.sample_false_discoveries(
        voters, SAMPLED_SEARCH_COLUMNS, key="row_id"
    )


def rank_by_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank exact dependencies by the number of cells they make redundant."""
    return flatten_name_arrays(
        variants.rank_by_redundancy(read_voters(spark, data_dir), RANKED_SEARCH_COLUMNS)
    )


def reduce_to_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact dependencies among district columns and flag those in the minimal cover."""
    return flatten_name_arrays(
        variants.reduce_to_cover(read_voters(spark, data_dir), COVER_SEARCH_COLUMNS)
    )


def greedy_determinants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily pick the cleaned columns that most reduce violations for three district columns."""
    return greedy.greedy_determinants(
        read_voters(spark, data_dir), GREEDY_TARGET_COLUMNS, CLEANED_FIELDS
    )
