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
)
SELECT REPORT_DATE AS report_date, count(*) AS rows FROM parsed WHERE parsed_date IS NULL GROUP BY REPORT_DATE
