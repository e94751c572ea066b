-- uses: stage_airports
SELECT if(id IS NULL, 'null_key', 'duplicate') AS violation, id, count(*) AS row_count
FROM stage_airports
GROUP BY id
HAVING id IS NULL OR count(*) > 1
