-- Extends the chains that have just improved by one link, until none improves.
WITH RECURSIVE links AS MATERIALIZED (
    SELECT pulocationid AS from_zone, dolocationid AS to_zone,
           list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS direct_seconds
    FROM clean_trips
    WHERE pulocationid <> dolocationid
    GROUP BY pulocationid, dolocationid
    HAVING count(*) >= 3
), best (from_zone, to_zone, best_seconds, hops) USING KEY (from_zone, to_zone) AS (
    SELECT from_zone, to_zone, direct_seconds, 1 FROM links
    UNION ALL
    SELECT longer.*
    FROM (
        SELECT best.from_zone, links.to_zone, best_seconds + direct_seconds AS total, hops + 1 AS n
        FROM best JOIN links ON links.from_zone = best.to_zone
        WHERE best.from_zone <> links.to_zone
        QUALIFY row_number() OVER (PARTITION BY best.from_zone, links.to_zone ORDER BY total, n) = 1
    ) longer
    LEFT JOIN recurring.best known USING (from_zone, to_zone)
    WHERE known.hops IS NULL OR (total, n) < (known.best_seconds, known.hops)
)
SELECT * FROM best LEFT JOIN links USING (from_zone, to_zone)
