-- uses: shape_edges, usable_shapes
-- Pairs of zones that share a point, in both orders: two edges meet, or a vertex of one lies inside the other.
WITH zones AS (
    FROM usable_shapes WHERE source = 'zone'
), edges AS (
    SELECT *, row_number() OVER () AS edge_no FROM shape_edges WHERE source = 'zone'
), near AS (
    SELECT DISTINCT a.id AS a_id, b.id AS b_id
    FROM zones a JOIN zones b ON a.id <> b.id AND a.min_lng <= b.max_lng AND b.min_lng <= a.max_lng
                             AND a.min_lat <= b.max_lat AND b.min_lat <= a.max_lat
), met AS (
    SELECT a_id, b_id
    FROM near JOIN edges a ON a.id = a_id JOIN edges b ON b.id = b_id
    GROUP BY a_id, b_id, a.edge_no
    HAVING 1 = count(*) FILTER ((b.y1 > a.y1) <> (b.y2 > a.y1)
                                AND a.x1 < b.x1 + (b.x2 - b.x1) * (a.y1 - b.y1) / nullif(b.y2 - b.y1, 0)) % 2
        OR bool_or(least(a.x1, a.x2) <= greatest(b.x1, b.x2) AND least(b.x1, b.x2) <= greatest(a.x1, a.x2)
               AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) AND least(b.y1, b.y2) <= greatest(a.y1, a.y2)
               AND ((a.x2 - a.x1) * (b.y1 - a.y1) - (a.y2 - a.y1) * (b.x1 - a.x1))
                 * ((a.x2 - a.x1) * (b.y2 - a.y1) - (a.y2 - a.y1) * (b.x2 - a.x1)) <= 0
               AND ((b.x2 - b.x1) * (a.y1 - b.y1) - (b.y2 - b.y1) * (a.x1 - b.x1))
                 * ((b.x2 - b.x1) * (a.y2 - b.y1) - (b.y2 - b.y1) * (a.x2 - b.x1)) <= 0)
)
SELECT a_id, b_id FROM met UNION SELECT b_id, a_id FROM met
