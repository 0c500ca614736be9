import random
import re
from collections import Counter
from fnmatch import fnmatchcase

from pyspark.sql.functions import explode, lit

from nearkin.llm.plans import URL_RULES
from nearkin.llm.url_filter import RULE_SCHEMA, apply_url_rules, build_rule_index
from tests.compare import create_dataframe, collect_rows
from tests.llm.prose import with_conflicting_columns

COLUMNS = ("url", "host", "path", "rule", "verdict")

# All URLs are synthetic test data.
EXPECTED_VERDICTS = [
    (
        "https://WWW.Example.com/en/a?x=/b#c",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    ("https://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("https://example.com?next=/en/", "example.com", "", None, "allow"),
    ("x://a.net/fr/\nb://c.com/", "a.net", "/fr/\nb://c.com/", "net/fr/", "block"),
    ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
    ("http://É.NET/es", "É.net", "/es", None, "allow"),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def create_pages_df(spark, urls):
    return with_conflicting_columns(
        create_dataframe(
            spark, "page_id bigint, url string", [(None, url) for url in urls]
        )
    )


def test_known_urls_have_expected_verdicts(spark):
    verdicts_df = apply_url_rules(
        create_pages_df(spark, [row[0] for row in EXPECTED_VERDICTS] * 2),
        create_dataframe(spark, RULE_SCHEMA, URL_RULES.items()),
    )
    assert Counter(collect_rows(verdicts_df, *COLUMNS)) == Counter(
        EXPECTED_VERDICTS * 2
    )
    assert not re.search(
        "Python|Cartesian|NestedLoop",
        verdicts_df._jdf.queryExecution().executedPlan().toString(),
    )


def brute_force_url_verdict(url, rules):
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = []
    for pattern, verdict in rules:
        rule_host, slash, rule_path = pattern.partition("/")
        host_matches = any(
            fnmatchcase(host.lower(), prefix + rule_host.lower())
            for prefix in ("", "*.")
        )
        if host_matches and fnmatchcase(path, f"{slash}{rule_path}*"):
            matching_rules.append((len(pattern), verdict, pattern))
    _, verdict, pattern = max(matching_rules, default=(0, "block", None))
    return url, host.lower(), path, pattern, verdict


def test_indexed_rule_lookup_matches_brute_force(tight_spark):
    rng = random.Random(11)

    def generate_address(*wildcards):
        host = ".".join(
            rng.choices(["a", "ab", "B", "a-b", "(c", *wildcards], k=rng.randint(2, 3))
        )
        return host + "".join(
            rng.choices(
                ["/", "/x", "/xy", "/a.b", "/$1+", *wildcards], k=rng.randint(0, 3)
            )
        )

    rules = [
        (generate_address("*", "a*"), rng.choice(["allow", "block"]))
        for _ in range(300)
    ] + [("*/xy/x", "allow")]
    urls = [f"http://{generate_address()}" for _ in range(600)] + [
        "http://a.b/" + "x/" * 50_000
    ]
    invalid_rules = [(None, "block"), ("", "allow"), ("*", None), ("*", "maybe")]
    verdicts_df = apply_url_rules(
        create_pages_df(tight_spark, urls),
        create_dataframe(tight_spark, RULE_SCHEMA, rules * 2 + invalid_rules),
        default="block",
    )
    assert Counter(collect_rows(verdicts_df, *COLUMNS)) == Counter(
        brute_force_url_verdict(url, rules) for url in urls
    )


def test_rules_are_indexed_by_rarest_complete_token(spark):
    tokens_df = spark.range(1).select(
        explode(lit(["com"] * 5 + ["shop"] * 2 + ["en"] * 3)).alias("token")
    )
    token_by_pattern = {
        "shop.com/en/": "shop",
        "com/en/rare": "en",
        "com/rare/": "rare",
        "rare*.com": "com",
        "*/ads": "",
    }
    index_df = build_rule_index(
        create_dataframe(
            spark, RULE_SCHEMA, [(pattern, "block") for pattern in token_by_pattern]
        ),
        tokens_df,
    )
    assert dict(collect_rows(index_df, "pattern", "token")) == token_by_pattern


def test_empty_tables(spark):
    assert apply_url_rules(
        create_pages_df(spark, []),
        create_dataframe(spark, RULE_SCHEMA, URL_RULES.items()),
    ).isEmpty()
    unmatched_df = apply_url_rules(
        create_pages_df(spark, ["http://a.com/"]),
        create_dataframe(spark, RULE_SCHEMA, []),
    )
    assert collect_rows(unmatched_df, "rule", "verdict") == [(None, "allow")]
