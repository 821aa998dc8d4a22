SELECT DISTINCT MeasureId, Measure, Short_Question_Text, Category
FROM census WHERE GeographicLevel = 'City'
