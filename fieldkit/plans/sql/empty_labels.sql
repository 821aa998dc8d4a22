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
usable AS (
    SELECT * FROM etl WHERE vals[list_position(names, 'related')] IS DISTINCT FROM 2
),
position_sums AS (
    SELECT i, sum(vals[i]) AS s
    FROM (SELECT vals, unnest(range(1, len(vals) + 1)) AS i FROM usable)
    GROUP BY i
),
kept AS (SELECT list(i ORDER BY i) AS ks FROM position_sums WHERE s > 0),
training AS (
    SELECT u.id, u.message, u.names, u.vals, k.ks FROM usable u, kept k
),
positions AS (SELECT unnest(range(1, len(names) + 1)) AS i, names FROM names)
SELECT CAST(p.i AS INTEGER) AS position, p.names[p.i] AS label
FROM positions p LEFT JOIN position_sums s ON p.i = s.i
WHERE coalesce(s.s, 0) = 0
