SELECT CityName, StateAbbr, MeasureId, Measure, Short_Question_Text, Category,
       DataValueTypeID, Data_Value, PopulationCount
FROM census WHERE GeographicLevel = 'City'
