WITH signs AS (
    SELECT vec_id, list_filter(range(1, len(embedding) + 1),
                               lambda i: embedding[i] > 0 AND NOT isnan(embedding[i])) AS set_bits
    FROM embeddings
    WHERE len(embedding) > 0
),
distances AS (
    SELECT q.vec_id AS query_id, n.vec_id AS neighbour_id,
           len(q.set_bits) + len(n.set_bits) - 2 * len(list_intersect(q.set_bits, n.set_bits))
               AS distance
    FROM signs q, signs n
    WHERE q.vec_id % 100 = 0
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY distance, neighbour_id) AS place
    FROM distances
)
SELECT query_id, place::INTEGER AS "rank", neighbour_id, distance::INTEGER AS distance
FROM ranked
WHERE place <= 10
