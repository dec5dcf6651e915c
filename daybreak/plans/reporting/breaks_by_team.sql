-- uses: triaged_exceptions
SELECT run_date, owner_team, root_cause, count(*) AS breaks, count(*) FILTER (priority = 'P1') AS p1_breaks,
       count(*) FILTER (priority = 'P2') AS p2_breaks, count(*) FILTER (priority = 'P3') AS p3_breaks,
       sum((mv_impact_cad * 100)::HUGEINT) / 100 AS mv_impact_cad
FROM triaged_exceptions GROUP BY ALL
