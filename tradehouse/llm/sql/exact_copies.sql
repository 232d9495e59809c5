SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY digest ORDER BY size DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY digest) AS group_size,
       doc_id = keep_id AS kept,
       digest AS text_sha256
FROM (
    SELECT doc_id,
           length(coalesce(text, '')) AS size,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS digest
    FROM documents
)
