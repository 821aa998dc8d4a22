WITH RECURSIVE first_row AS (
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
doc_ids AS (SELECT DISTINCT id FROM training),
doc_text AS (
    SELECT id, string_agg(message, ' ' ORDER BY message) AS text
    FROM (SELECT DISTINCT id, message FROM training WHERE message IS NOT NULL)
    GROUP BY id
),
raw_tokens AS (
    SELECT id, flatten(list_transform(regexp_extract_all(lower(text), '[a-z0-9]+'), lambda t:
        CASE t WHEN 'cannot' THEN ['can', 'not'] WHEN 'gimme' THEN ['gim', 'me']
               WHEN 'gonna' THEN ['gon', 'na'] WHEN 'gotta' THEN ['got', 'ta']
               WHEN 'lemme' THEN ['lem', 'me'] WHEN 'wanna' THEN ['wan', 'na'] ELSE [t] END)) AS toks
    FROM doc_text
),
doc_tokens AS (
    SELECT id, CAST(position AS INTEGER) AS position, token
    FROM (SELECT id, unnest(toks) AS token, unnest(range(1, len(toks) + 1)) AS position FROM raw_tokens)
),
distinct_tokens AS (SELECT DISTINCT token FROM doc_tokens),
rules AS (
    SELECT * FROM (VALUES (1, 's', ''), (2, 'ses', 's'), (3, 'ves', 'f'), (4, 'xes', 'x'), (5, 'zes', 'z'),
                          (6, 'ches', 'ch'), (7, 'shes', 'sh'), (8, 'men', 'man'), (9, 'ies', 'y')) r(ri, ending, rep)
),
rule_tokens AS (
    SELECT token FROM distinct_tokens WHERE token NOT IN (SELECT word FROM noun_exceptions)
),
forms AS (
    SELECT t.token, 1 AS rnd, [r.ri] AS path,
           substring(t.token, 1, length(t.token) - length(r.ending)) || r.rep AS form
    FROM rule_tokens t, rules r WHERE suffix(t.token, r.ending)
    UNION ALL
    SELECT f.token, f.rnd + 1, list_append(f.path, r.ri),
           substring(f.form, 1, length(f.form) - length(r.ending)) || r.rep
    FROM forms f, rules r WHERE suffix(f.form, r.ending)
),
candidates AS (
    SELECT token, 1 AS rnd, CAST([] AS INTEGER[]) AS path, token AS candidate FROM distinct_tokens
    UNION ALL SELECT token, rnd, path, form FROM forms
    UNION ALL
    SELECT e.word, 1, [CAST(dense_rank() OVER (PARTITION BY e.word ORDER BY e.lemma) AS INTEGER)], e.lemma
    FROM noun_exceptions e WHERE e.word IN (SELECT token FROM distinct_tokens)
),
ranked AS (
    SELECT token, candidate,
           row_number() OVER (PARTITION BY token ORDER BY rnd, length(candidate), path) AS k
    FROM candidates WHERE candidate IN (SELECT lemma FROM noun_lexicon)
),
token_lemma AS (
    SELECT d.token, coalesce(r.candidate, d.token) AS lemma
    FROM distinct_tokens d LEFT JOIN ranked r ON d.token = r.token AND r.k = 1
),
doc_lemmas AS (
    SELECT t.id, t.position, trim(l.lemma) AS lemma FROM doc_tokens t JOIN token_lemma l ON t.token = l.token
),
grams AS (
    SELECT id, position, 1 AS n, lemma AS ngram FROM doc_lemmas
    UNION ALL
    SELECT a.id, a.position, 2 AS n, a.lemma || ' ' || b.lemma
    FROM doc_lemmas a JOIN doc_lemmas b ON a.id = b.id AND b.position = a.position + 1
),
counts AS (SELECT id, ngram AS term, count(*) AS count FROM grams GROUP BY id, ngram),
freqs AS (
    SELECT term, count(*) AS df, (SELECT count(*) FROM doc_ids) AS n_docs FROM counts GROUP BY term
)
SELECT term, df, CAST(n_docs AS BIGINT) AS n_docs FROM freqs
