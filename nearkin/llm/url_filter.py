"""URL allowlists and blocklists of any size, using only built-in Spark expressions.

Each rule is indexed by one literal token that every matching URL must contain, choosing the token that is
least frequent among the URLs. An equi-join on a URL's tokens retrieves its candidate rules, and only
those rules' regular expressions are evaluated.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    map_from_arrays,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    translate,
    when,
)

from nearkin.llm.corpus import store
from nearkin.operators.joins import skew_aware_join

VERDICTS = ("allow", "block")
RULE_SCHEMA = "pattern string, verdict string"

HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
TOKEN_PATTERN = "[A-Za-z0-9]+"

# A pattern token that is also a complete URL token: not adjacent to a wildcard or the pattern's unanchored end.
WHOLE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"

# Added to every URL's tokens. Serves as the index key for rules without a complete token.
CATCH_ALL_TOKEN = ""


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Match each row's ``url`` against the rules, adding ``host``, ``path``, ``rule`` and ``verdict`` columns.

    ``rules`` has a ``pattern`` and a ``verdict`` (allow or block). A pattern is a host with an optional
    path prefix, such as ``example.com/en/``; ``*`` is a wildcard within either part. It matches that
    host and all its subdomains. Host matching ignores ASCII case; path matching is case-sensitive.
    The longest matching pattern takes precedence. Ties prefer block over allow, then the lexicographically
    greater pattern. If nothing matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. Rules with no pattern or an invalid
    verdict are ignored. Each input row is returned exactly once, including duplicates and null ids. Existing
    columns with any of the four output names are overwritten. Either DataFrame may be empty.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_pages = pages.select(
        struct("*").alias("row"),
        _lower_ascii(regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
    ).withColumn("target", concat("host", "path"))
    token_array = array_union(
        regexp_extract_all("target", lit(TOKEN_PATTERN), 0), array(lit(CATCH_ALL_TOKEN))
    )
    tokens = parsed_pages.select("target", explode(token_array).alias("token"))

    matches = skew_aware_join(tokens, build_rule_index(rules, tokens), "token").filter(
        regexp_like("target", "regex")
    )
    best_matches = matches.groupBy("target").agg(
        F.max(struct(length("pattern"), "verdict", "pattern")).alias("winner")
    )
    output_row = (
        col("row")
        .withField("host", col("host"))
        .withField("path", col("path"))
        .withField("rule", col("winner.pattern"))
        .withField("verdict", coalesce("winner.verdict", lit(default)))
    )
    return (
        skew_aware_join(parsed_pages, best_matches, "target", "left")
        .select(output_row.alias("row"))
        .select("row.*")
    )


def create_rule_table(spark: SparkSession, verdicts: Mapping[str, str]) -> DataFrame:
    """Create a rules DataFrame from a small pattern-to-verdict mapping. Prefer reading large lists from files."""
    rule_map = map_from_arrays(lit(list(verdicts)), lit(list(verdicts.values())))
    return spark.range(1, numPartitions=1).select(
        explode(rule_map).alias("pattern", "verdict")
    )


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Materialize the valid rules, each with its ``regex`` and its least frequent ``token`` in ``url_tokens``."""
    host = _lower_ascii(substring_index("pattern", "/", 1))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    path_regex = when(path == "", "(?![^/])").otherwise(_wildcard_to_regex(path, ".*"))
    literals = regexp_extract_all(
        concat(host, when(path == "", "/").otherwise(path)), lit(WHOLE_TOKEN_PATTERN), 0
    )
    valid_rules = rules.select("pattern", "verdict").filter(
        (col("pattern") != "") & col("verdict").isin(*VERDICTS)
    )
    rule_tokens = store(
        valid_rules.select(
            "*",
            concat(
                lit(r"(?s)^(?:[^/]*\.)?"), _wildcard_to_regex(host, "[^/]*"), path_regex
            ).alias("regex"),
            explode_outer(array_distinct(literals)).alias("token"),
        ).fillna({"token": CATCH_ALL_TOKEN})
    )
    frequencies = (
        skew_aware_join(
            url_tokens, rule_tokens.select("token").distinct(), "token", "left_semi"
        )
        .groupBy("token")
        .count()
    )
    rarest_token = min_by("token", struct(coalesce("count", lit(0)), "token")).alias(
        "token"
    )
    return store(
        skew_aware_join(rule_tokens, frequencies, "token", "left")
        .groupBy("pattern", "verdict", "regex")
        .agg(rarest_token)
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _wildcard_to_regex(pattern: Column, wildcard_regex: str) -> Column:
    return replace(
        regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"),
        lit("*"),
        lit(wildcard_regex),
    )
