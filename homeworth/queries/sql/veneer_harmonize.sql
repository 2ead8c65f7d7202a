WITH $cells
SELECT dataset, id,
       CASE WHEN coalesce(area, 0) = 0 THEN 'None' WHEN masvnrtype NOT IN ($missing_tokens) THEN masvnrtype
            ELSE 'Missing' END AS masvnrtype,
       area AS masvnrarea, CAST(coalesce(area > 0, false) AS INT) AS hasveneer
FROM (SELECT *, CASE WHEN isfinite(masvnrarea) THEN masvnrarea END AS area FROM houses)
