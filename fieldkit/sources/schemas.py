"""Declared input schemas. Inputs are never read with schema inference."""

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B = StringType(), LongType(), DoubleType(), BooleanType()

MESSAGES = _struct(("id", L), ("message", S), ("original", S), ("genre", S))

CATEGORIES = _struct(("id", L), ("categories", S))

DAILY = _struct(
    ("COUNTRY_SHORT_NAME", S),
    ("REPORT_DATE", S),
    ("COUNTY_FIPS_NUMBER", L),
    ("COUNTY_NAME", S),
    ("PROVINCE_STATE_NAME", S),
    ("PEOPLE_POSITIVE_CASES_COUNT", L),
    ("PEOPLE_DEATH_COUNT", L),
    ("CONTINENT_NAME", S),
    ("DATA_SOURCE_NAME", S),
    ("COUNTRY_ALPHA_3_CODE", S),
    ("COUNTRY_ALPHA_2_CODE", S),
)

CITIES = _struct(
    ("city", S),
    ("city_ascii", S),
    ("state_id", S),
    ("state_name", S),
    ("county_fips", L),
    ("county_name", S),
    ("county_fips_all", S),
    ("county_name_all", S),
    ("lat", D),
    ("lng", D),
    ("population", L),
    ("density", D),
    ("source", S),
    ("military", B),
    ("incorporated", B),
    ("timezone", S),
    ("ranking", L),
    ("zips", S),
    ("id", L),
)

CENSUS = _struct(
    ("Year", L),
    ("StateAbbr", S),
    ("StateDesc", S),
    ("CityName", S),
    ("GeographicLevel", S),
    ("DataSource", S),
    ("Category", S),
    ("UniqueID", S),
    ("Measure", S),
    ("Data_Value_Unit", S),
    ("DataValueTypeID", S),
    ("Data_Value_Type", S),
    ("Data_Value", D),
    ("Low_Confidence_Limit", D),
    ("High_Confidence_Limit", D),
    ("Data_Value_Footnote", S),
    ("PopulationCount", L),
    ("Geolocation", S),
    ("CategoryID", S),
    ("MeasureId", S),
    ("CityFIPS", L),
    ("TractFIPS", L),
    ("Short_Question_Text", S),
    ("States", L),
    ("Counties", L),
)

INBOX = _struct(("request_id", L), ("received_at", TimestampType()), ("channel", S), ("query", S))

NOUN_LEXICON = _struct(("lemma", S))

NOUN_EXCEPTIONS = _struct(("word", S), ("lemma", S))

SCHEMAS = {
    "messages": MESSAGES,
    "categories": CATEGORIES,
    "daily": DAILY,
    "cities": CITIES,
    "census": CENSUS,
    "inbox": INBOX,
    "noun_lexicon": NOUN_LEXICON,
    "noun_exceptions": NOUN_EXCEPTIONS,
}
