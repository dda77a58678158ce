"""DuckDB SQL equivalents of the corpus queries."""

from wardlight.llm.queries import URL_RULES

URL_VERDICTS = f"""
    WITH rules (rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
    parsed AS (
        SELECT page_id,
            translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
    FROM parsed LEFT JOIN LATERAL (
        SELECT rule_host || rule_path AS rule, verdict FROM rules
        WHERE ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
        ORDER BY length(rule_host || rule_path) DESC, length(rule_host) DESC LIMIT 1
    ) ON true
"""
