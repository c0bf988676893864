"""Schema definitions and table readers for the voter register.

``voters``
    One loaded snapshot: a unique ``row_id`` and the raw fields.
``snapshot_lines``, ``extract_lines``
    Raw lines ``line_id, file_name, line_text`` of a later snapshot and of a narrow extract.
``voter_updates``
    The change feed since the ``voters`` snapshot; see :mod:`rulesift.operators.changes`.
``fd_candidates``, ``declared_rules``
    Candidate dependencies ``cand_id, lhs, rhs`` submitted by analysts for scoring, and rules
    ``rule_id, kind, lhs, rhs`` declared by data stewards.
``code_book``
    Published code-to-label mappings: ``left_col, right_col, left_value, right_value``.
``review_labels``
    Manual review labels ``row_id, is_faulty`` for rows of ``voters``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulesift.dependency import Dependency
from rulesift.operators.columns import require_columns, select_columns
from rulesift.plans.cleaning import Layout
from rulesift.sources.rules import load_dependencies

# The fields of a snapshot, in file order.
FIELDS = """
    snapshot_dt county_id county_desc voter_reg_num ncid status_cd voter_status_desc reason_cd
    voter_status_reason_desc absent_ind name_prefx_cd last_name first_name midl_name name_sufx_cd
    house_num half_code street_dir street_name street_type_cd street_sufx_cd unit_designator
    unit_num res_city_desc state_cd zip_code mail_addr1 mail_addr2 mail_addr3 mail_addr4 mail_city
    mail_state mail_zipcode area_cd phone_num race_code race_desc ethnic_code ethnic_desc party_cd
    party_desc sex_code sex age birth_place registr_dt precinct_abbrv precinct_desc
    municipality_abbrv municipality_desc ward_abbrv ward_desc cong_dist_abbrv cong_dist_desc
    super_court_abbrv super_court_desc judic_dist_abbrv judic_dist_desc nc_senate_abbrv
    nc_senate_desc nc_house_abbrv nc_house_desc county_commiss_abbrv county_commiss_desc
    township_abbrv township_desc school_dist_abbrv school_dist_desc fire_dist_abbrv fire_dist_desc
    water_dist_abbrv water_dist_desc sewer_dist_abbrv sewer_dist_desc sanit_dist_abbrv
    sanit_dist_desc rescue_dist_abbrv rescue_dist_desc munic_dist_abbrv munic_dist_desc
    dist_1_abbrv dist_1_desc dist_2_abbrv dist_2_desc confidential_ind cancellation_dt vtd_abbrv
    vtd_desc load_dt age_group
""".split()

# The fields that cleaning always drops, in file order.
EXCLUDED_FIELDS = """
    snapshot_dt county_desc voter_reg_num ncid voter_status_desc voter_status_reason_desc
    absent_ind name_prefx_cd name_sufx_cd street_sufx_cd unit_designator mail_addr1 mail_addr2
    mail_addr3 mail_addr4 race_desc ethnic_desc party_desc sex registr_dt precinct_abbrv
    municipality_abbrv ward_abbrv cong_dist_abbrv super_court_abbrv judic_dist_abbrv
    nc_senate_abbrv nc_house_abbrv county_commiss_abbrv township_abbrv school_dist_abbrv
    fire_dist_abbrv water_dist_abbrv sewer_dist_abbrv sanit_dist_abbrv rescue_dist_abbrv
    munic_dist_abbrv dist_1_abbrv dist_2_abbrv dist_2_desc confidential_ind cancellation_dt
    vtd_abbrv vtd_desc load_dt
""".split()

SNAPSHOT_LAYOUT = Layout(
    FIELDS, EXCLUDED_FIELDS, profile_from=FIELDS.index("sewer_dist_abbrv")
)
CLEANED_FIELDS = SNAPSHOT_LAYOUT.kept()


def parse_fields(names: str) -> list[str]:
    """Validate space-separated field names and return them in file order."""
    require_columns(FIELDS, names.split())
    return sorted(names.split(), key=FIELDS.index)


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_voters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``row_id`` and all fields of the loaded snapshot."""
    schema = ", ".join(["row_id long", *(f"{name} string" for name in FIELDS)])
    return spark.read.schema(schema).parquet(table_path(data_dir, "voters"))


def read_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded snapshot without ``row_id``."""
    return select_columns(read_voters(spark, data_dir), FIELDS)


def read_candidates(spark: SparkSession, data_dir: str) -> dict[int, Dependency]:
    """Read the candidates with one to three valid LHS fields and a valid RHS field."""
    return load_dependencies(
        read_table(spark, data_dir, "fd_candidates"), "cand_id", FIELDS
    )


def read_rules(
    spark: SparkSession, data_dir: str, *kinds: str
) -> dict[int, Dependency]:
    """Read declared rules of the given kinds with one to three valid LHS fields and a valid RHS."""
    rules_df = read_table(spark, data_dir, "declared_rules").where(
        F.col("kind").isin(*kinds)
    )
    return load_dependencies(rules_df, "rule_id", FIELDS)


def flatten_name_arrays(df: DataFrame) -> DataFrame:
    """Convert each ``array<string>`` column to a comma-separated string for readability."""
    array_columns = [name for name, dtype in df.dtypes if dtype == "array<string>"]
    return df.withColumns({name: F.array_join(name, ",") for name in array_columns})
