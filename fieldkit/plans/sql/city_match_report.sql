WITH places AS (
    SELECT CityName, StateAbbr, count(*) AS rows FROM census WHERE GeographicLevel = 'City'
    GROUP BY CityName, StateAbbr
)
SELECT p.CityName, p.StateAbbr, p.rows,
    EXISTS (SELECT 1 FROM cities c
            WHERE lower(trim(c.city)) = lower(trim(p.CityName))
              AND lower(trim(c.state_id)) = lower(trim(p.StateAbbr))) AS near_match
FROM places p
WHERE NOT EXISTS (SELECT 1 FROM cities c WHERE c.city = p.CityName AND c.state_id = p.StateAbbr)
