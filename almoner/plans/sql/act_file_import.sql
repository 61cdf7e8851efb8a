-- Status and values of every raw payment line.
WITH split AS (
    SELECT line_id, string_split(if(ends_with(raw_line, chr(13)), raw_line[:-2], raw_line), chr(9)) AS parts
    FROM act_import_lines
), cleaned AS (
    SELECT line_id, [nullif(nullif(trim(part, ' '), ''), '\N') FOR part IN parts] AS fields FROM split
), checked AS (
    SELECT *,
           CASE WHEN regexp_full_match(fields[2], '\d{4}-\d\d-\d\d|\d{8}')
                THEN try_strptime(replace(fields[2], '-', ''), '%Y%m%d')::DATE END AS day,
           CASE WHEN len(fields) IS DISTINCT FROM 4 THEN 'bad_shape'
                WHEN NOT coalesce(regexp_full_match(fields[1], '\d{1,18}'), false) THEN 'bad_contact'
                WHEN fields[2] IS NOT NULL AND coalesce(year(day), 0) < 1900 THEN 'bad_date'
                WHEN NOT regexp_full_match(fields[3], '-?\d{1,12}(\.\d\d?)?') THEN 'bad_amount'
                ELSE 'ok' END AS status
    FROM cleaned
)
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN fields[1]::BIGINT END AS contact_id,
       CASE WHEN status = 'ok' THEN day END AS act_date,
       CASE WHEN status = 'ok' THEN fields[3]::DOUBLE END AS amount,
       CASE WHEN status = 'ok'
            THEN translate(fields[4], 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') END AS act_type_id
FROM checked
