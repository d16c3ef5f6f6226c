WITH sections AS (
    SELECT *, count(*) OVER (PARTITION BY rte_id) AS n
    FROM (SELECT DISTINCT rte_id, from_stop_id, to_stop_id FROM current_links)
)
SELECT a.rte_id AS rte_id_a, b.rte_id AS rte_id_b, a.n AS sections_a, b.n AS sections_b, count(*) AS shared_sections,
       count(*) / (a.n + b.n - count(*)) AS jaccard
FROM sections a JOIN sections b USING (from_stop_id, to_stop_id)
WHERE a.rte_id < b.rte_id GROUP BY a.rte_id, b.rte_id, a.n, b.n
