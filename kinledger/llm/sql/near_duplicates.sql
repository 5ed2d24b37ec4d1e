WITH RECURSIVE
sized AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN document_shingles USING (doc_id) GROUP BY doc_id
),
overlapping AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS shared
    FROM document_shingles a JOIN document_shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
),
linked AS (
    SELECT a, b
    FROM overlapping JOIN sized x ON x.doc_id = a JOIN sized y ON y.doc_id = b
    WHERE 100 * shared >= 80 * (x.n_shingles + y.n_shingles - shared)
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN linked ON a = other
)
SELECT doc_id, n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sized.doc_id) AS component_id,
    (SELECT count(*) FROM linked WHERE a = sized.doc_id) AS n_links
FROM sized
