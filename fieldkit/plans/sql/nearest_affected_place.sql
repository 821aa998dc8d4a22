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
firsts AS (
    SELECT county_fips, min(report_date) AS first_date FROM valid WHERE cases > 0 GROUP BY county_fips
),
places AS (
    SELECT c.id, c.county_fips, radians(c.lat) AS lat, radians(c.lng) AS lng, f.first_date
    FROM cities c LEFT JOIN firsts f USING (county_fips)
    WHERE c.county_fips IS NOT NULL AND c.lat BETWEEN -90 AND 90 AND c.lng BETWEEN -180 AND 180
),
pairs AS (
    SELECT a.id, b.id AS nearest_id, b.first_date AS nearest_date,
           round(2 * 6371 * asin(sqrt(least(1, sin((b.lat - a.lat) / 2) ** 2
               + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2))), 3) AS distance_km
    FROM places a JOIN places b ON b.first_date < coalesce(a.first_date, DATE '9999-01-01')
),
best AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY id ORDER BY distance_km, nearest_id) = 1
)
SELECT p.id, p.county_fips, p.first_date, b.nearest_id, b.nearest_date, b.distance_km,
       CAST(datediff('day', b.nearest_date, p.first_date) AS INTEGER) AS days_earlier
FROM places p LEFT JOIN best b USING (id)
