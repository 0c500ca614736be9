"""DuckDB reference queries for the reports in ``plans`` that can be expressed in SQL, for tests on small corpora."""

from string import ascii_lowercase, ascii_uppercase


def _lower_ascii_sql(text_expr: str) -> str:
    return f"translate(coalesce({text_expr}, ''), '{ascii_uppercase}', '{ascii_lowercase}')"


URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES
    ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
    ('net', '/es/', 'block'), ('net', '/fr/', 'block')),
parts AS (
    SELECT page_id, {_lower_ascii_sql("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1"""

NEAREST_EMBEDDINGS = """
WITH vectors AS MATERIALIZED (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS weights FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.weights, c.weights)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 100 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 10"""


def _build_ngram_ctes(
    table: str, key_column: str, word_pattern: str, ngram_size: int
) -> str:
    """Build the CTEs ``<table>_words`` (each text's ``words``) and ``<table>_runs`` (its distinct n-grams)."""
    return f"""
{table}_words AS (SELECT {key_column}, regexp_extract_all({_lower_ascii_sql("text")}, '{word_pattern}') AS words FROM {table}),
{table}_runs AS (
    SELECT DISTINCT {key_column}, least(len(words), {ngram_size}) AS width, unnest(list_transform(
        range(greatest(len(words) - {ngram_size} + 1, 1)), lambda i: array_to_string(words[i + 1:i + {ngram_size}], ' '))) AS run
    FROM {table}_words WHERE len(words) > 0)"""


NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE {_build_ngram_ctes("documents", "doc_id", "[^ [:space:]]+", 5)},
sizes AS (SELECT doc_id, count(run) AS n_shingles FROM documents LEFT JOIN documents_runs USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS id_a, b.doc_id AS id_b, count(*) AS n
    FROM documents_runs a JOIN documents_runs b USING (run) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT id_a, id_b FROM shared JOIN sizes a ON a.doc_id = id_a JOIN sizes b ON b.doc_id = id_b
    WHERE 100 * n >= 80 * (a.n_shingles + b.n_shingles - n)),
reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, id_b FROM reachable JOIN links ON id_a = other)
SELECT doc_id, n_shingles, min(other) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL"""

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

BENCHMARK_OVERLAP = f"""
WITH {_build_ngram_ctes("benchmark", "item_id", _WORD_PATTERN, 13)}, {_build_ngram_ctes("documents", "doc_id", _WORD_PATTERN, 13)},
places AS (
    SELECT doc_id, width, unnest(range(len(words) - width + 1)) AS start, unnest(list_transform(
        range(len(words) - width + 1), lambda i: array_to_string(words[i + 1:i + width], ' '))) AS run
    FROM documents_words, (SELECT DISTINCT width FROM benchmark_runs)),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS word
    FROM places JOIN benchmark_runs USING (width, run)),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n, list_sort(list(DISTINCT item_id::VARCHAR)) AS items
    FROM hit_words GROUP BY ALL)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM documents_words LEFT JOIN hits USING (doc_id)"""
