WITH first_row AS (
    SELECT categories AS packed FROM categories
    WHERE categories IS NOT NULL
    ORDER BY id, categories
    LIMIT 1
),
names AS (
    SELECT list_transform(string_split(packed, ';'), lambda x: substring(x, 1, greatest(length(x) - 2, 0))) AS names
    FROM first_row
),
labels AS (
    SELECT unnest(names) AS label FROM names
),
chars AS (
    SELECT label, regexp_extract_all(replace(label, '_', ' '), '.') AS cs FROM labels
)
SELECT label,
    array_to_string(list_transform(cs, lambda c, i:
        CASE WHEN i > 1 AND regexp_full_match(cs[i - 1], '\p{L}') THEN lower(c) ELSE upper(c) END), '') AS title
FROM chars
