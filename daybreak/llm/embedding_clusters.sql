-- Every vector against every centroid. Whole numbers of this size are exact as doubles.
WITH RECURSIVE points AS MATERIALIZED (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS point
    FROM embeddings
    WHERE len(embedding) = 64 AND len([x FOR x IN embedding IF isfinite(x)]) = 64
), centroids(rounds, cluster, centroid) AS (
    SELECT 0, row_number() OVER (ORDER BY sha256('1:' || vec_id)) - 1 AS cluster, point
    FROM points QUALIFY cluster < 16
    UNION ALL (
        WITH members AS (
            SELECT point, arg_min(cluster, (list_distance(point, centroid), cluster)) AS cluster
            FROM points, centroids WHERE rounds < 3 GROUP BY vec_id, point
        ), means AS (
            SELECT cluster, place, floor(sum(point[place]) / count(*)) AS mean
            FROM members, range(1, 65) places(place) GROUP BY ALL
        ), moves AS (
            SELECT cluster, list(mean ORDER BY place) AS moved FROM means GROUP BY ALL
        )
        SELECT rounds + 1, cluster, coalesce(moved, centroid)
        FROM centroids LEFT JOIN moves USING (cluster) WHERE rounds < 3
    )
), assigned AS (
    SELECT vec_id, cluster::INT AS cluster, round(list_distance(point, centroid) ** 2)::BIGINT AS distance, centroid
    FROM points, centroids WHERE rounds = 3
    QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster) = 1
)
SELECT vec_id, cluster, distance, sum(distance) OVER (PARTITION BY cluster)::BIGINT AS cluster_inertia,
       sum(distance) OVER ()::BIGINT AS inertia, sha256(array_to_string(centroid::BIGINT[], ',')) AS centroid_sha256
FROM assigned
