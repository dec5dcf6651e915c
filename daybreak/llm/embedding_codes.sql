-- Every part against every entry, for vectors of one length. Whole numbers of this size are exact as doubles.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT vec_id, label, part, len(embedding) // 4 AS width,
           [floor(1024 * x::DOUBLE) FOR x IN embedding[part * width + 1:(part + 1) * width]] AS point
    FROM embeddings, range(4) parts(part)
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), codebooks(rounds, part, entry, centre) AS (
    SELECT 0, part, row_number() OVER (PARTITION BY part ORDER BY vec_id) - 1 AS entry, point
    FROM points QUALIFY entry < 256
    UNION ALL (
        WITH members AS (
            SELECT part, point, arg_min(entry, (list_distance(point, centre), entry)) AS entry
            FROM points JOIN codebooks USING (part) WHERE rounds < 4 GROUP BY vec_id, part, point
        ), means AS (
            SELECT part, entry, place, floor(sum(x) / count(*)) AS mean
            FROM (SELECT *, unnest(point) AS x, generate_subscripts(point, 1) AS place FROM members) GROUP BY ALL
        ), moves AS (
            SELECT part, entry, list(mean ORDER BY place) AS moved FROM means GROUP BY ALL
        )
        SELECT rounds + 1, part, entry, coalesce(moved, centre)
        FROM codebooks LEFT JOIN moves USING (part, entry) WHERE rounds < 4
    )
), nearest AS (
    SELECT vec_id, label, part, arg_min(entry, (list_distance(point, centre), entry)) AS entry,
           round(min(list_distance(point, centre)) ** 2)::BIGINT AS distance
    FROM points JOIN codebooks USING (part) WHERE rounds = 4 GROUP BY ALL
), digest AS (
    SELECT sha256(string_agg(array_to_string(centre::BIGINT[], ','), ',' ORDER BY part, entry)) AS codebooks_sha256
    FROM codebooks WHERE rounds = 4
)
SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error,
       sum(sum(distance)) OVER (PARTITION BY label)::BIGINT AS label_error, codebooks_sha256
FROM nearest, digest GROUP BY vec_id, label, codebooks_sha256
