WITH us AS (
    SELECT * FROM daily WHERE COUNTRY_SHORT_NAME = 'United States'
),
parsed AS (
    SELECT *,
        CASE
            WHEN regexp_full_match(REPORT_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(REPORT_DATE, '%Y-%m-%d') AS DATE)
            WHEN regexp_full_match(REPORT_DATE, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN CAST(try_strptime(REPORT_DATE, '%m/%d/%Y') AS DATE)
        END AS parsed_date
    FROM us
),
valid AS (
    SELECT COUNTY_FIPS_NUMBER AS county_fips, parsed_date AS report_date,
           PEOPLE_POSITIVE_CASES_COUNT AS cases, PEOPLE_DEATH_COUNT AS deaths
    FROM parsed
    WHERE COUNTY_FIPS_NUMBER IS NOT NULL AND parsed_date IS NOT NULL
),
days AS (
    SELECT county_fips, report_date, max(cases) AS cases, max(deaths) AS deaths, count(*) AS n
    FROM valid GROUP BY county_fips, report_date
),
firsts AS (
    SELECT county_fips, min(report_date) AS first_date FROM days WHERE cases > 0 GROUP BY county_fips
),
aligned AS (
    SELECT d.county_fips, d.report_date, f.first_date,
           CAST(datediff('day', f.first_date, d.report_date) AS INTEGER) AS days_since, d.cases, d.deaths
    FROM days d JOIN firsts f ON d.county_fips = f.county_fips
),
population AS (
    SELECT county_fips, CAST(coalesce(sum(population), 0) AS BIGINT) AS population, count(*) AS places
    FROM cities WHERE county_fips IS NOT NULL GROUP BY county_fips
),
at_day AS (
    SELECT a.county_fips, a.first_date, a.cases, a.deaths,
        CASE WHEN p.population = 0 THEN NULL ELSE CAST(a.cases AS DOUBLE) / CAST(p.population AS DOUBLE) * 1000000.0 END AS case1m,
        CASE WHEN p.population = 0 THEN NULL ELSE CAST(a.deaths AS DOUBLE) / CAST(p.population AS DOUBLE) * 1000000.0 END AS death1m
    FROM aligned a JOIN population p ON a.county_fips = p.county_fips
    WHERE a.days_since = 100
),
at_start AS (
    SELECT a.county_fips,
        CASE WHEN p.population = 0 THEN NULL ELSE CAST(a.cases AS DOUBLE) / CAST(p.population AS DOUBLE) * 1000000.0 END AS case1m,
        CASE WHEN p.population = 0 THEN NULL ELSE CAST(a.deaths AS DOUBLE) / CAST(p.population AS DOUBLE) * 1000000.0 END AS death1m
    FROM aligned a JOIN population p ON a.county_fips = p.county_fips
    WHERE a.days_since = 86
),
growth AS (
    SELECT e.county_fips, e.case1m - s.case1m AS case14, e.death1m - s.death1m AS death14
    FROM at_day e JOIN at_start s ON e.county_fips = s.county_fips
),
city_rows AS (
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
),
outcome AS (
    SELECT w.CityName, w.county_fips, w.state_id, w.density, w.population_count, w.measures,
           r.first_date, r.case1m, r.death1m, g.case14, g.death14
    FROM wide w
    JOIN at_day r ON w.county_fips = r.county_fips
    JOIN growth g ON w.county_fips = g.county_fips
)
SELECT CityName, state_id, county_fips, density, population_count, measures['CHECKUP'] AS checkup, death1m
FROM outcome
