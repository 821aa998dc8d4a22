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
curves AS (
    SELECT a.days_since, CAST(a.cases AS DOUBLE) / CAST(p.population AS DOUBLE) * 1000000.0 AS v
    FROM aligned a JOIN population p ON a.county_fips = p.county_fips
    WHERE a.days_since >= 0 AND p.population > 0
)
SELECT days_since, count(v) AS counties, avg(v) AS mean_cases_per_1m, max(v) AS max_cases_per_1m
FROM curves GROUP BY days_since HAVING count(v) > 0
