WITH tract_rows AS (
    SELECT DISTINCT * FROM census
    WHERE GeographicLevel = 'Census Tract' AND CityName IS NOT NULL
      AND Data_Value IS NOT NULL AND PopulationCount > 0
)
SELECT StateAbbr, CityName, MeasureId, count(DISTINCT TractFIPS) AS tracts,
    CAST(sum(PopulationCount) AS BIGINT) AS population,
    sum(Data_Value * PopulationCount) / CAST(sum(PopulationCount) AS DOUBLE) AS value
FROM tract_rows GROUP BY StateAbbr, CityName, MeasureId
