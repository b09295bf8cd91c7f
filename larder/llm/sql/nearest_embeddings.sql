WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scores AS (
    SELECT asking.vec_id AS query_id, offered.vec_id,
           coalesce(list_sum(list_transform(
               list_zip(asking.vector, offered.vector), lambda pair: pair[1] * pair[2]
           )), 0)::BIGINT AS score
    FROM vectors asking JOIN vectors offered ON asking.vec_id <> offered.vec_id
    WHERE asking.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
