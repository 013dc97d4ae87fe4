"""Entity resolution: identify registry entries that belong to the same company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    lower,
    pmod,
    trim,
    xxhash64,
)

from quarterbook.functions.names import bare_spelling
from quarterbook.functions.numbers import sum_or_zero
from quarterbook.functions.tax_ids import cnpj_root
from quarterbook.operators.cleaning import canonicalize_keys, with_column_no_pushdown
from quarterbook.operators.components import connected_components
from quarterbook.operators.joins import join_skewed
from quarterbook.operators.near_matches import find_similar_pairs
from quarterbook.operators.warehouse import totals_by
from quarterbook.schemas import KEY
from quarterbook.scratch import checkpoint

NUM_SALT_BUCKETS = 1024


def _build_company_edges(keyed_registry: DataFrame) -> DataFrame:
    """Link each key to the smallest key per CNPJ root and per name, avoiding all-pairs edges."""
    attribute_map = create_map(
        lit("root"),
        cnpj_root(col("cnpj")),
        lit("name"),
        lower(trim("legal_name")),
    )
    exploded = keyed_registry.select(KEY, explode(attribute_map).alias("kind", "trait"))
    attributes = exploded.filter(col("trait") != "")
    min_keys = attributes.groupBy("kind", "trait").agg(F.min(KEY).alias("first_key"))
    return join_skewed(attributes, min_keys, ["kind", "trait"]).select(KEY, "first_key")


def resolve_company_groups(registry: DataFrame, expenses: DataFrame) -> DataFrame:
    """Assign each key to a company group by transitively matching CNPJ roots and names."""
    keyed_registry = canonicalize_keys(registry)
    components = connected_components(
        _build_company_edges(keyed_registry)
    ).withColumnRenamed("node", KEY)
    members = checkpoint(
        keyed_registry.select(KEY)
        .distinct()
        .join(components, KEY, "left")
        .join(totals_by(expenses, KEY), KEY, "left")
        .select(KEY, coalesce("component", KEY).alias("group_id"), "total")
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), sum_or_zero("total").alias("group_total")
    )
    return join_skewed(members, groups, ["group_id"]).select(KEY, *groups.columns)


def find_similar_names(registry: DataFrame) -> DataFrame:
    """Find pairs of legal names whose normalized forms are within edit distance 2.

    Matching runs on distinct normalized forms, which are then joined back to the original names.
    The final join is salted to spread forms shared by many names across tasks. The names are
    never broadcast, because Spark would estimate their size from the compressed table.
    """
    distinct_names = (
        registry.select(col("legal_name").alias("name")).dropna().distinct()
    )
    normalized = with_column_no_pushdown(
        distinct_names, "word", bare_spelling(col("name"))
    )
    names = checkpoint(normalized.filter(col("word") != ""))
    duplicates = names.groupBy("word").count().filter(col("count") > 1)
    exact_matches = duplicates.select(
        "word", col("word").alias("other"), lit(0).alias("distance")
    )
    salt = pmod(xxhash64("other_name"), NUM_SALT_BUCKETS)
    salted_names = names.toDF("other_name", "other").withColumn("salt", salt)
    used_salts = salted_names.select("other", "salt").distinct().hint("merge")
    word_pairs = join_skewed(
        find_similar_pairs(names).unionByName(exact_matches), used_salts, ["other"]
    )
    matched_names = join_skewed(names, word_pairs.hint("merge"), ["word"])
    name_pairs = matched_names.join(salted_names.hint("merge"), ["other", "salt"])
    return name_pairs.filter(
        (col("distance") > 0) | (col("name") < col("other_name"))
    ).select(
        least("name", "other_name").alias("name_a"),
        greatest("name", "other_name").alias("name_b"),
        "distance",
    )
