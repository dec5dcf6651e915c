-- The delivered lines with the date that their folder stands for, if any.
SELECT *, CASE WHEN regexp_full_match(folder, '[0-9]{8}') AND folder >= '0001'
               THEN try_cast(concat_ws('-', folder[1:4], folder[5:6], folder[7:8]) AS DATE) END AS feed_date
FROM feed_lines
