"""Data quality checks for the two manually maintained mappings from app logins to employee codes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    trim,
)

from shiftledger.functions.badges import ascii_lower, is_hr_eligible
from shiftledger.functions.labels import explode_labels
from shiftledger.operators.graphs import with_components
from shiftledger.operators.identity import union_mappings
from shiftledger.operators.joins import lookup_join
from shiftledger.rules import DEFAULT_RULES, Rules


def get_mapping_keys(sales_mapping: DataFrame, crm_mapping: DataFrame) -> DataFrame:
    """Return the distinct logins in each mapping, including null."""
    return union_mappings(sales_mapping, crm_mapping).select("app", "login").distinct()


def mapping_conflicts(sales_mapping: DataFrame, crm_mapping: DataFrame) -> DataFrame:
    """Return logins and codes whose mapping rows would duplicate, misattribute or suppress published days."""
    entries = (
        union_mappings(sales_mapping, crm_mapping)
        .groupBy("app", "login", "code")
        .count()
    )
    mapping_rows = F.sum("count").alias("mapping_rows")

    has_login = col("login").isNotNull()
    login_problem = explode_labels(
        several_codes=has_login & (col("codes") > 1),
        null_code=has_login & col("lacks_code"),
        repeated_row=has_login & (col("most_copies") > 1),
        null_key=~has_login,
    )
    login_conflicts = (
        entries.groupBy("app", "login")
        .agg(
            mapping_rows,
            count("code").alias("codes"),
            bool_or(col("code").isNull()).alias("lacks_code"),
            F.max("count").alias("most_copies"),
        )
        .select(
            "app",
            login_problem.alias("problem"),
            coalesce("login", lit("")).alias("subject"),
            "mapping_rows",
        )
    )
    code_conflicts = (
        entries.where("code IS NOT NULL")
        .groupBy("app", "code")
        .agg(mapping_rows, count("login").alias("logins"))
        .where("logins > 1")
        .selectExpr(
            "app", "'shared_code' AS problem", "code AS subject", "mapping_rows"
        )
    )
    return login_conflicts.unionByName(code_conflicts)


def unmapped_logins(
    tasks: DataFrame,
    crm_records: DataFrame,
    sales_mapping: DataFrame,
    crm_mapping: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return logins with activity but no mapping. `near_key` is a mapping key that differs only in padding or case."""
    activity = tasks.selectExpr(
        "'sales' AS app", "user_erp_id AS login", "punch_date"
    ).unionByName(
        crm_records.where("eng_id IS NOT NULL").selectExpr(
            "'crm' AS app", "eng_id AS login", "punch_date"
        )
    )
    logins = activity.groupBy("app", "login").agg(
        count("*").alias("source_rows"),
        count_distinct("punch_date").alias("work_days"),
        F.min("punch_date").alias("first_day"),
        F.max("punch_date").alias("last_day"),
    )
    mapping_keys = get_mapping_keys(sales_mapping, crm_mapping)
    normalized_login = ascii_lower(trim("login"))
    near_keys = mapping_keys.groupBy("app", normalized_login.alias("tidy")).agg(
        F.min("login").alias("near_key")
    )
    return (
        logins.join(mapping_keys, ["app", "login"], "left_anti")
        .withColumn("tidy", normalized_login)
        .join(near_keys, ["app", "tidy"], "left")
        .select(
            *logins.columns,
            is_hr_eligible(col("login"), rules).alias("reaches_hr"),
            "near_key"
        )
    )


def identity_clusters(sales_mapping: DataFrame, crm_mapping: DataFrame) -> DataFrame:
    """Cluster logins and codes into connected components. Multiple codes in a cluster indicate a mapping conflict."""
    edges = union_mappings(sales_mapping, crm_mapping).selectExpr(
        "app || ':' || login AS a", "'code:' || code AS b"
    )
    identities = (
        edges.selectExpr("explode(array(a, b)) AS member_id").dropna().distinct()
    )
    members = with_components(identities, col("member_id"), edges)
    clusters = members.groupBy("component").agg(
        F.min("member_id").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_if(col("member_id").startswith("code:")).alias("cluster_codes"),
    )
    return lookup_join(members, clusters, ["component"]).drop("component")
