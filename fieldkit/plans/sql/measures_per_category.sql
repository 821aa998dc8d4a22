WITH lookup AS (
    SELECT DISTINCT MeasureId, Measure, Short_Question_Text, Category
    FROM census WHERE GeographicLevel = 'City'
)
SELECT Category, count(MeasureId) AS measures FROM lookup WHERE Category IS NOT NULL GROUP BY Category
