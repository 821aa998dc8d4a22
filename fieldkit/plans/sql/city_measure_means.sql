WITH city_rows AS (
    SELECT DISTINCT * FROM census WHERE GeographicLevel = 'City'
),
matched AS (
    SELECT r.CityName, c.county_fips, c.state_id, c.density, r.MeasureId, r.Data_Value, r.PopulationCount
    FROM city_rows r JOIN cities c ON r.CityName = c.city AND r.StateAbbr = c.state_id
    WHERE c.county_name IS NOT NULL AND r.Data_Value IS NOT NULL
),
means AS (
    SELECT CityName, county_fips, state_id, density, MeasureId,
        CAST(sum(PopulationCount) AS BIGINT) AS population_count,
        CASE WHEN sum(PopulationCount) = 0 THEN NULL
             ELSE sum(Data_Value * PopulationCount) / CAST(sum(PopulationCount) AS DOUBLE) END AS value
    FROM matched
    WHERE CityName IS NOT NULL AND county_fips IS NOT NULL AND state_id IS NOT NULL
      AND density IS NOT NULL AND MeasureId IS NOT NULL
    GROUP BY CityName, county_fips, state_id, density, MeasureId
),
wide AS (
    SELECT CityName, county_fips, state_id, population_count, density,
        map_from_entries(list(struct_pack(k := MeasureId, v := value) ORDER BY MeasureId)) AS measures
    FROM means WHERE value IS NOT NULL
    GROUP BY CityName, county_fips, state_id, population_count, density
)
SELECT CityName, county_fips, state_id, density, MeasureId, population_count, value FROM means
