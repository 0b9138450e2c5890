-- The query slug of each place, and the lines that share it.
WITH separated AS (
    SELECT line_no,
           regexp_replace(regexp_replace(line, '[\r\n]', '', 'g'), '[\t-\r\x1c-\x1f\x{85}\pZ]', '%2C%20', 'g') AS text
    FROM places
), slugs AS (
    SELECT line_no, translate(replace(text, 'ñ', '%C3%B1'), 'áéíóú', 'aeiou') AS slug FROM separated
)
SELECT *, count(*) OVER same AS same_slug_lines, min(line_no) OVER same AS first_line_no
FROM slugs
WINDOW same AS (PARTITION BY slug)
