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
counted AS (SELECT id, categories, count(*) AS occurrences FROM categories GROUP BY id, categories),
reasons AS (
    SELECT c.id, c.categories, c.occurrences,
        CASE
            WHEN c.categories IS NULL THEN 'null'
            WHEN len(string_split(c.categories, ';')) <> len(n.names) THEN 'item_count'
            WHEN NOT list_bool_and(list_transform(range(1, len(n.names) + 1),
                     lambda i: substring(string_split(c.categories, ';')[i], 1,
                               greatest(length(string_split(c.categories, ';')[i]) - 2, 0)) = n.names[i])) THEN 'name_mismatch'
            WHEN NOT list_bool_and(list_transform(string_split(c.categories, ';'),
                     lambda x: length(x) > 0 AND right(x, 1) BETWEEN '0' AND '9')) THEN 'bad_value'
        END AS reason
    FROM counted c, names n
)
SELECT id, categories, reason, occurrences FROM reasons WHERE reason IS NOT NULL
