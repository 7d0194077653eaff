SELECT table_name, raw_id, count(*) AS row_count
FROM bronze_loads
WHERE raw_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
