-- Every 50-byte window is compared with all equal ones. Positions count from 1.
WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS data FROM documents),
starts AS (SELECT doc_id, data, unnest(range(1, octet_length(data) - 48)) AS start FROM texts),
repeats AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, start, data[start:start + 49] AS bytes FROM starts)
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY bytes)
),
-- What stays are the gaps before each repeated window and before the end of the text.
gaps AS (
    SELECT doc_id, start, lag(start + 50) OVER (PARTITION BY doc_id ORDER BY start) AS resume
    FROM (SELECT * FROM repeats UNION ALL SELECT doc_id, octet_length(data) + 1 FROM texts)
),
remainders AS (
    SELECT
        doc_id,
        max(octet_length(data)) AS n_bytes,
        count(*) FILTER (start <= octet_length(data) AND start > coalesce(resume, 0)) AS n_spans,
        unhex(coalesce(
            string_agg(hex(data[coalesce(resume, 1):start - 1]), '' ORDER BY start)
                FILTER (start > coalesce(resume, 1)),
            ''
        )) AS kept
    FROM gaps JOIN texts USING (doc_id)
    GROUP BY doc_id
)
SELECT doc_id, n_bytes, n_bytes - octet_length(kept) AS n_removed, n_spans, sha256(kept) AS kept_sha256
FROM remainders
