WITH $cells
SELECT dataset, id,
       if(sold < yearbuilt, 0, sold - yearbuilt) AS houseage,
       if(sold < yearremodadd, 0, sold - yearremodadd) AS sinceremod,
       if(sold < garageyrblt, 0, sold - garageyrblt) AS garageage,
       if(yearremodadd > yearbuilt, 1, 0) AS isremodeled,
       if(houseage <= 1, 1, 0) AS isnew,
       if(garageyrblt IS NULL, 1, 0) AS garageagemissing
FROM (SELECT *, CAST(yrsold AS BIGINT) AS sold FROM houses)
