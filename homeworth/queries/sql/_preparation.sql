-- Fits the parameters on the 'train' rows of raw (dataset, id, column_name, x, value) and prepares all its rows.
facts AS (
    PIVOT raw ON column_name IN (masvnrarea, yrsold, yearbuilt, yearremodadd, garageyrblt) USING max(x) GROUP BY dataset, id
),
derived AS (
    SELECT dataset, id, column_name, x,
           CASE WHEN column_name = 'masvnrtype' AND coalesce(masvnrarea, 0) = 0 THEN 'None' ELSE value END AS value,
           CASE WHEN column_name LIKE 'condition_' THEN 'Cond_' WHEN column_name LIKE 'exterior%' THEN 'Ext_' END AS prefix
    FROM raw JOIN facts USING (dataset, id)
    UNION ALL BY NAME
    SELECT dataset, id, column_name, CASE WHEN years < 0 THEN 0 ELSE years END AS x
    FROM (
        SELECT dataset, id, yrsold - yearbuilt AS houseage, yrsold - yearremodadd AS sinceremod, yrsold - garageyrblt AS garageage
        FROM facts
    ) UNPIVOT INCLUDE NULLS (years FOR column_name IN (houseage, sinceremod, garageage))
),
indicators AS (
    SELECT dataset, id,
           CAST(coalesce(masvnrarea > 0, false) AS INT) AS hasveneer,
           CAST(coalesce(yearremodadd > yearbuilt, false) AS INT) AS isremodeled,
           CAST(coalesce(yrsold - yearbuilt <= 1, false) AS INT) AS isnew,
           CAST(garageyrblt IS NULL AS INT) AS garageagemissing
    FROM facts
),
fitted_medians AS (
    SELECT column_name, median(x) AS fill_value
    FROM derived WHERE dataset = 'train' AND column_name NOT IN ($text_names) GROUP BY ALL
),
fitted_drops AS (
    SELECT column_name FROM derived
    WHERE dataset = 'train' AND column_name IN ($text_names) AND column_name != 'street' AND prefix IS NULL
    GROUP BY column_name, value HAVING 100 * count(*) >= 98 * (SELECT count(*) FROM homes_train)
),
filled AS (
    SELECT derived.* REPLACE (coalesce(x, fill_value) AS x)
    FROM derived LEFT JOIN fitted_medians USING (column_name) ANTI JOIN fitted_drops USING (column_name)
),
nominal AS (
    SELECT dataset, id, column_name,
           coalesce(if(column_name = 'mssubclass', regexp_replace(CAST(x AS VARCHAR), '\.0\z', ''), value), 'Missing') AS value
    FROM filled WHERE column_name IN ($nominal_names)
),
frequent AS (
    SELECT column_name, value FROM nominal WHERE dataset = 'train' GROUP BY ALL HAVING count(*) >= 8 OR value = 'Missing'
),
fitted_levels AS (
    SELECT *, true AS kept FROM frequent
    UNION SELECT column_name, 'Missing', true FROM nominal ANTI JOIN frequent USING (column_name)
),
paired AS (
    SELECT dataset, id, prefix, value, $token_of_value AS token FROM filled WHERE prefix IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY dataset, id, prefix) = 2
),
fitted_labels AS (SELECT DISTINCT prefix, token FROM paired WHERE dataset = 'train' AND value IS NOT NULL),
raised AS (
    SELECT dataset, id, prefix AS source_name, prefix || token AS flag FROM paired JOIN fitted_labels USING (prefix, token)
    UNION
    SELECT dataset, id, column_name, column_name || '__' || if(kept, $token_of_value, 'OTHER')
    FROM nominal LEFT JOIN fitted_levels USING (column_name, value)
),
features AS (
    SELECT dataset, id, column_name,
           CASE WHEN filled.id IS NULL THEN 0 WHEN column_name IN ($ordinal_names) THEN coalesce(code_rank, -1) ELSE x END AS x
    FROM (
        SELECT dataset, id, unnest([$measure_names, $ordinal_names, 'houseage', 'sinceremod', 'garageage']) AS column_name
        FROM facts
    )
    ANTI JOIN fitted_drops USING (column_name)
    LEFT JOIN filled USING (dataset, id, column_name)
    LEFT JOIN (SELECT column_name, code AS value, code_rank FROM code_book) USING (column_name, value)
),
prepared AS (
    SELECT dataset, id, neighborhood, measures, CAST(COLUMNS([$ordinal_names]) AS INT), houseage, sinceremod, garageage,
           hasveneer, isremodeled, isnew, garageagemissing, coalesce(flags, []) AS flags
    FROM indicators
    JOIN (
        PIVOT features ON column_name IN ($ordinal_columns, houseage, sinceremod, garageage) USING max(x) GROUP BY dataset, id
    ) USING (dataset, id)
    JOIN (
        SELECT dataset, id, list(x ORDER BY column_name) AS measures FROM features WHERE column_name IN ($measure_names) GROUP BY ALL
    ) USING (dataset, id)
    LEFT JOIN (SELECT dataset, id, value AS neighborhood FROM filled WHERE column_name = 'neighborhood') USING (dataset, id)
    LEFT JOIN (SELECT dataset, id, list(flag ORDER BY flag) AS flags FROM raised GROUP BY ALL) USING (dataset, id)
)
