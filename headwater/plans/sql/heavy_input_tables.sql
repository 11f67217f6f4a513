SELECT table_name, count(*) AS read_count, sum(count(*)) OVER ()::BIGINT AS total_reads
FROM {{table_reads}}
GROUP BY table_name
QUALIFY read_count >= 0.005 * total_reads
