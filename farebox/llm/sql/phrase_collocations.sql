WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(
               unnest(regexp_split_to_array(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[.,;:!?\x0A-\x0D]')),
               '[^\x20\x09]+') AS words
    FROM documents
),
runs AS (
    SELECT lang, unnest(words) AS first, unnest(words[2:]) AS second, unnest(words[3:]) AS third
    FROM pieces
),
sizes AS (SELECT lang, count(*) AS n FROM runs GROUP BY lang),
frequent AS (
    SELECT lang, phrase, string_split(phrase, ' ') AS words, count(*) AS f
    FROM (
        SELECT lang,
               unnest([first, first || ' ' || second, first || ' ' || second || ' ' || third]) AS phrase
        FROM runs
    )
    WHERE phrase IS NOT NULL
    GROUP BY lang, phrase
    HAVING f >= 10
),
inside AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS words, f FROM frequent WHERE len(words) = 3
),
cuts AS (
    SELECT lang, phrase, words, f AS a, unnest(range(1, len(words))) AS k
    FROM frequent c
    WHERE NOT EXISTS (FROM inside i WHERE i.lang = c.lang AND i.words = c.words AND 100 * i.f >= 50 * c.f)
),
scored AS (
    SELECT c.lang, c.phrase, c.a, head.f AS l, tail.f AS r,
           CAST(1000000 * CAST(c.a AS HUGEINT) * c.a // (CAST(head.f AS HUGEINT) * tail.f) AS BIGINT) AS score
    FROM cuts c
    JOIN frequent head ON head.lang = c.lang AND head.words = c.words[:c.k]
    JOIN frequent tail ON tail.lang = c.lang AND tail.words = c.words[c.k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, c.k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
JOIN sizes USING (lang)
QUALIFY rank <= 2000
ORDER BY lang, rank
