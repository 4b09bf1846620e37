WITH passing AS (
    SELECT term AS domain, count(*) AS cnt
    FROM {post_terms} AS used
    WHERE kind = 'domain' AND NOT EXISTS {covering_entries}
    GROUP BY ALL
),
hosts AS (
    SELECT *,
           string_split(regexp_split_to_array(domain, '[?#]')[1], '@')[-1] AS with_port,
           regexp_replace(string_split(with_port, ':')[1], '[^A-Za-z0-9]+$', '') AS host
    FROM passing
)
SELECT domain, host, arg_max(term, length(term)) AS term, cnt
FROM hosts
JOIN {blocklist_entries} ON term_scope = 'dominio' AND (host = term OR ends_with(host, '.' || term))
GROUP BY domain, host, cnt
