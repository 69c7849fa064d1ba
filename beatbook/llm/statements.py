"""DuckDB SQL reference implementations of two jobs, used by the tests to check results. Not designed to scale."""

from beatbook.llm.recipe import URL_RULES

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

URL_VERDICTS = f"""
WITH urls AS (
    SELECT row_number() OVER () AS place, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1), '{_UPPER}', '{_UPPER.lower()}') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, rule_host, rule_path) AS (
    VALUES {", ".join(map(str, URL_RULES))}
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY place ORDER BY length(rule) DESC) = 1
"""

BENCHMARK_OVERLAP = rf"""
WITH texts AS (
    SELECT is_item, id,
        regexp_extract_all(translate(coalesce(text, ''), '{_UPPER}', '{_UPPER.lower()}'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark
    )
), windows AS (
    SELECT is_item, id, size, unnest(generate_series(1, len(words) - size + 1)) AS first,
        unnest(list_transform(generate_series(1, len(words) - size + 1),
            lambda start: array_to_string(words[start : start + size - 1], ' '))) AS passage
    FROM texts, (SELECT DISTINCT least(len(words), 10) AS size FROM texts WHERE is_item AND len(words) > 0)
    WHERE NOT is_item OR size = least(len(words), 10)
), hits AS (
    SELECT doc.id, item.id::VARCHAR AS item_id, unnest(range(doc.first, doc.first + doc.size)) AS word
    FROM windows AS doc JOIN windows AS item USING (passage) WHERE item.is_item AND NOT doc.is_item
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
    count(DISTINCT item_id) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""
