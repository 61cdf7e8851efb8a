-- The occurrences of paragraphs that have no counterpart in the other version of their document.
WITH texts AS (
    SELECT DISTINCT doc_id, version_no, string_split(text, chr(10)) AS lines FROM document_versions
    WHERE version_no IN (1, 2)
), pieces AS (
    SELECT doc_id, version_no, generate_subscripts(lines, 1) AS line_no,
           regexp_replace(unnest(lines), '\r\z', '') AS paragraph
    FROM texts
), paragraphs AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id, version_no ORDER BY line_no)::INT AS paragraph_no,
           row_number() OVER (PARTITION BY doc_id, version_no, paragraph ORDER BY line_no) AS nth
    FROM pieces WHERE regexp_matches(paragraph, '[^ \t]')
)
SELECT doc_id, if(version_no = 1, 'removed', 'added') AS change_kind, paragraph_no, paragraph
FROM paragraphs
ANTI JOIN (SELECT doc_id, 3 - version_no AS version_no, paragraph, nth FROM paragraphs)
USING (doc_id, version_no, paragraph, nth)
