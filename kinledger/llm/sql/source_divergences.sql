WITH
texts AS (
    SELECT row_number() OVER () AS text_id, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT text_id, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
vocabulary AS (
    SELECT lang, term, 1 + 1000000000::HUGEINT * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM uses GROUP BY lang, term HAVING count(DISTINCT text_id) >= 10
),
sources AS (SELECT DISTINCT lang, source FROM texts),
shares AS (
    SELECT lang, source, term, q, n,
        1 + 1000000000::HUGEINT * (coalesce(n, 0) + 2) // sum(coalesce(n, 0) + 2) OVER (PARTITION BY lang, source) AS p
    FROM sources JOIN vocabulary USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
),
items AS (
    SELECT one.lang, one.source, 'pair' AS part, other.source AS item,
        coalesce(sum((a.p - b.p) * (a.p - b.p) // (a.p + b.p)), 0)::BIGINT AS value
    FROM sources one JOIN sources other ON one.lang = other.lang AND one.source <> other.source
    LEFT JOIN shares a ON a.lang = one.lang AND a.source = one.source
    LEFT JOIN shares b ON b.lang = other.lang AND b.source = other.source AND b.term = a.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 10
