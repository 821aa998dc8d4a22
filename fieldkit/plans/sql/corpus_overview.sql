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
checked AS (
    SELECT c.id, c.categories, string_split(c.categories, ';') AS items, n.names
    FROM (SELECT DISTINCT id, categories FROM categories) c, names n
),
valid AS (
    SELECT id, categories, names, list_transform(items, lambda x: ascii(right(x, 1)) - 48) AS vals
    FROM checked
    WHERE categories IS NOT NULL
      AND len(items) = len(names)
      AND list_bool_and(list_transform(range(1, len(names) + 1),
            lambda i: substring(items[i], 1, greatest(length(items[i]) - 2, 0)) = names[i]))
      AND list_bool_and(list_transform(items, lambda x: length(x) > 0 AND right(x, 1) BETWEEN '0' AND '9'))
),
msgs AS (SELECT DISTINCT id, message, original, genre FROM messages),
etl AS (
    SELECT m.id, m.message, m.original, m.genre, v.vals, v.names
    FROM msgs m JOIN valid v ON m.id = v.id
),
genres AS (
    SELECT genre, count(message) AS genre_messages FROM etl WHERE genre IS NOT NULL GROUP BY genre
),
totals AS (
    SELECT genre, i, sum(vals[i]) AS total
    FROM (SELECT genre, vals, unnest(range(1, len(vals) + 1)) AS i FROM etl WHERE genre IS NOT NULL)
    GROUP BY genre, i
)
SELECT t.genre, n.names[t.i] AS label, CAST(t.total AS BIGINT) AS label_total,
       CAST(g.genre_messages AS BIGINT) AS genre_messages
FROM totals t JOIN genres g ON t.genre = g.genre, names n
