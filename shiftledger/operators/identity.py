"""Map app logins to company employee codes.

A mapping is a manually maintained table with a key column and `new_e_code`. It grows with the workforce, so it
is broadcast only while it is small enough.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from shiftledger.functions.badges import normalize_key
from shiftledger.operators.joins import lookup_join
from shiftledger.rules import DEFAULT_RULES, Rules


def _entries(mapping: DataFrame, key_col: str, rules: Rules) -> DataFrame:
    return mapping.select(
        normalize_key(col(key_col), rules).alias("login"),
        col("new_e_code").alias("code"),
    )


def build_sales_lookup(
    sales_mapping: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one `code` per sales `login`, choosing the smallest when entries conflict."""
    return (
        _entries(sales_mapping, "sales_id", rules)
        .groupBy("login")
        .agg(F.min("code").alias("code"))
    )


def build_crm_lookup(crm_mapping: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return every CRM `login` and `code`. Duplicates are kept, so a joined record appears once per match."""
    return _entries(crm_mapping, "employee_id", rules)


def union_mappings(sales_mapping: DataFrame, crm_mapping: DataFrame) -> DataFrame:
    """Union both mappings as `app`, `login` and `code`, with values exactly as entered."""
    sales_df = _entries(sales_mapping, "sales_id", DEFAULT_RULES).select(
        lit("sales").alias("app"), "*"
    )
    return sales_df.unionByName(
        build_crm_lookup(crm_mapping).withColumn("app", lit("crm"))
    )


def allows_unmapped_login(
    login: Column, code_lookup: DataFrame, rules: Rules = DEFAULT_RULES
) -> Column:
    """Return a condition for whether a login with no mapping is published under its own name.

    Under SQL NOT IN semantics, a null on either side makes the result unknown, unless the lookup is empty.
    """
    if not rules.null_key_hides_unmapped:
        return lit(True)
    has_null_key = code_lookup.agg(F.max(col("login").isNull())).scalar()
    return has_null_key.isNull() | (login.isNotNull() & ~has_null_key)


def resolve_employees(
    df: DataFrame,
    login_col: str,
    code_lookup: DataFrame,
    rules: Rules = DEFAULT_RULES,
    skewed: bool = True,
) -> DataFrame:
    """Add `is_mapped` and `employee_id`, which is the company code if the login is mapped and the login otherwise.

    A single left join produces both mapped and unmapped rows. Pass `skewed=False` to skip hot key detection
    when the input is already aggregated to a few rows per login.
    """
    keyed_df = df.withColumn("_login", normalize_key(col(login_col), rules))
    lookup_df = code_lookup.selectExpr(
        "login AS _login", "code AS _code", "true AS _listed"
    )
    joined_df = (lookup_join if skewed else DataFrame.join)(
        keyed_df, lookup_df, ["_login"], "left"
    )
    is_mapped = col("_listed").isNotNull()
    return joined_df.where(
        is_mapped | allows_unmapped_login(col(login_col), code_lookup, rules)
    ).select(
        *df.columns,
        when(is_mapped, col("_code")).otherwise(col(login_col)).alias("employee_id"),
        is_mapped.alias("is_mapped"),
    )
