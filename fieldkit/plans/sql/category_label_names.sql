WITH first_row AS (
    SELECT categories AS packed FROM categories
    WHERE categories IS NOT NULL
    ORDER BY id, categories
    LIMIT 1
),
names AS (
    SELECT list_transform(string_split(packed, ';'), lambda x: substring(x, 1, greatest(length(x) - 2, 0))) AS names
    FROM first_row
)
SELECT CAST(position AS INTEGER) AS position, substring(item, 1, greatest(length(item) - 2, 0)) AS label
FROM (
    SELECT unnest(string_split(packed, ';')) AS item,
           unnest(range(1, len(string_split(packed, ';')) + 1)) AS position
    FROM first_row
)
