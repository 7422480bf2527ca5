WITH usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
      AND len([x FOR x IN embedding IF x <> 0]) > 0
), means AS (
    SELECT label AS query_label, list(mean ORDER BY place) AS query
    FROM (SELECT label, place, avg(vector[place]) AS mean FROM usable, range(1, 65) t(place) GROUP BY ALL)
    WHERE label IS NOT NULL
    GROUP BY label
    HAVING bool_or(mean <> 0)
), scored AS (
    SELECT query_label, unnest(if(label = query_label, ['all', 'label'], ['all'])) AS scope, vec_id,
           list_cosine_similarity(query, vector) AS similarity
    FROM means, usable
)
SELECT query_label, scope,
       (row_number() OVER (PARTITION BY query_label, scope
                           ORDER BY round(similarity, 9) DESC, vec_id))::INT AS hit_rank,
       vec_id, similarity
FROM scored
QUALIFY hit_rank <= 10
